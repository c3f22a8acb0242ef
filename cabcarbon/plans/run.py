"""The whole job: raw monthly files to the emissions report.

Stages, each stored in the tables of one database:

1. ``load``: conform both colours' monthly files and the lookup;
2. ``clean``: deduplicate and apply the cleaning rules, with counts;
3. ``export``: enrich the cleaned trips and write one CSV export per colour;
4. ``analyse``: read the exports back, prepare them, and store the report,
   the monthly comparison and the chart series.

The table ``stages`` has a property for every complete stage: what it was made from.  A
rerun skips stages already complete for the same arguments and files, so a job stopped
at any stage resumes from the first unfinished one with the same results, and no
stage builds on one that is out of date.
"""

from __future__ import annotations

import hashlib
from itertools import takewhile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.operators.enrich import enrich_trips
from cabcarbon.operators.export_analysis import prepare_for_analysis
from cabcarbon.operators.report import report_from_stats
from cabcarbon.operators.stats import co2_bucket_stats
from cabcarbon.operators.totals import monthly_chart_series, monthly_comparison, monthly_totals_from_stats
from cabcarbon.plans.load import load_trip_months, read_trip_table
from cabcarbon.plans.storage import CLEANED_TRIPS, database_folder, store_clean_trips, store_table
from cabcarbon.schema import COLOURS
from cabcarbon.sources.exports import read_export_text, write_enriched_exports
from cabcarbon.sources.monthly import DEFAULT_LAYOUT
from cabcarbon.sources.tables import path_missing

STAGES = ("load", "clean", "export", "analyse")


class OutdatedStageError(RuntimeError):
    """A stage was asked for whose earlier stages are not complete for the same files and arguments."""


def input_state(spark: SparkSession, files_root: str, lookup_csv: str, *grid) -> str:
    """What a run depends on: its arguments and the names, sizes and times of its files."""
    seen = []
    for path in (files_root, lookup_csv):
        try:
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        except AnalysisException as error:
            if not path_missing(error):
                raise
            continue
        state = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        seen += map(str, files.agg(F.count("*"), F.sum(state)).first())
    return hashlib.sha256(repr((files_root, lookup_csv, *map(list, grid[:-1]), grid[-1], seen)).encode()).hexdigest()


def _mark(spark: SparkSession, database: str, marks: dict[str, str]) -> None:
    """Note for stages what they were made from; an empty text if they are not complete."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.stages (stage string) USING parquet")
    properties = ", ".join(f"'made_from.{stage}'='{inputs}'" for stage, inputs in marks.items())
    spark.sql(f"ALTER TABLE {database}.stages SET TBLPROPERTIES ({properties})")


def complete_stages(spark: SparkSession, database: str, inputs: str) -> set[str]:
    """The stages that are complete for these inputs, as are all before them."""
    if not spark.catalog.tableExists(f"{database}.stages"):
        return set()
    made = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {database}.stages").collect()}
    return set(takewhile(lambda stage: made.get(f"made_from.{stage}") == inputs, STAGES))


def run_trips_to_report(spark: SparkSession, files_root: str, lookup_csv: str, database: str,
                        colours=COLOURS, years=(2023, 2024), months=range(1, 13),
                        layout: str = DEFAULT_LAYOUT, resume: bool = True,
                        stages=STAGES) -> DataFrame | None:
    """Run every stage of ``stages`` not yet complete; return the stored report
    once the last stage is complete, else None.

    With ``resume=False`` the chosen stages run again, replacing their outputs.
    Running only the first stages lets a scheduler spread them over time; a
    later call picks up from there.  A stage whose earlier stages are not complete
    for the files as they are now is refused.
    """
    unknown = set(stages) - set(STAGES)
    if unknown:
        raise ValueError(f"unknown stages: {sorted(unknown)}")
    inputs = input_state(spark, files_root, lookup_csv, colours, years, months, layout)

    def load():
        load_trip_months(spark, files_root, lookup_csv, database, colours, years, months, layout)

    def clean():
        store_clean_trips(read_trip_table(spark, database), database)

    def export():
        factors = spark.table(f"{database}.vehicle_emissions")
        write_enriched_exports(enrich_trips(spark.table(f"{database}.{CLEANED_TRIPS}"), factors), exports)

    def analyse():
        # Text cells are parsed once; the statistics read the trips twice.
        prepared = store_table(prepare_for_analysis(read_export_text(spark, exports, colours)), f"{database}.prepared_trips")
        stats = store_table(co2_bucket_stats(prepared, with_largest=True).coalesce(1), f"{database}.bucket_stats")
        monthly = monthly_totals_from_stats(stats, colours)
        store_table(monthly_comparison(monthly), f"{database}.monthly_comparison")
        store_table(monthly_chart_series(monthly), f"{database}.monthly_chart_series")
        store_table(report_from_stats(stats), f"{database}.emissions_report")

    exports = f"{database_folder(spark, database)}/exports"
    for i, (stage, work) in enumerate(zip(STAGES, (load, clean, export, analyse))):
        done = complete_stages(spark, database, inputs)
        if stage not in stages or resume and stage in done:
            continue
        missing = [s for s in STAGES[:i] if s not in done]
        if missing:
            raise OutdatedStageError(f"{stage} needs {', '.join(missing)} to run first for these files and arguments")
        # From here on, neither this stage nor those that build on it are complete.
        _mark(spark, database, dict.fromkeys(STAGES[i:], ""))
        work()
        _mark(spark, database, {stage: inputs})
    if STAGES[-1] not in complete_stages(spark, database, inputs):
        return None
    return spark.table(f"{database}.emissions_report")
