"""Loading monthly trip files into the stored, conformed trip table.

``trips`` is partitioned by ``taxi_type`` and ``source_file``, and each partition is the
folder that one delivered file was decoded into.  Loading or replacing a file points
its partition to a new folder, so readers find all rows of the file as before or all of the
new ones, and the partitions themselves tell which files are complete.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.functions.time import calendar_year, minute_boundaries, month_of_year
from cabcarbon.functions.trip import trip_co2_kgs
from cabcarbon.operators.audit import table_row_counts
from cabcarbon.operators.cleaning import DEFAULT_RULES, CleaningRules, keeps_all
from cabcarbon.operators.enrich import attach_emission_factor, keep_moving_trips
from cabcarbon.plans.storage import database_folder, new_version, store_table
from cabcarbon.schema import COLOURS, CONFORMED_COLUMNS, CONFORMED_FIELDS, TRIP_COLUMNS, ddl, struct_type
from cabcarbon.sources.lookup import load_emission_factors
from cabcarbon.sources.monthly import (
    DEFAULT_LAYOUT,
    LoadedFile,
    MonthlyFile,
    ingest_manifest,
    loaded_rows,
    monthly_grid,
    require_read,
    store_file,
    store_files,
)

TRIPS = "trips"


@dataclass
class LoadResult:
    """What a full load stored: trips, the lookup, the manifest and row counts."""

    trips: DataFrame
    emissions: DataFrame
    manifest: DataFrame
    row_counts: DataFrame


def read_trip_table(spark: SparkSession, database: str) -> DataFrame:
    """The stored trips in conformed column order; empty if nothing was ever loaded."""
    if not spark.catalog.tableExists(f"{database}.{TRIPS}"):
        return spark.createDataFrame([], struct_type(CONFORMED_FIELDS))
    return spark.table(f"{database}.{TRIPS}").select(*CONFORMED_COLUMNS)


def _partition(taxi_type: str, source_file: str) -> str:
    return f"PARTITION (taxi_type='{taxi_type}', source_file='{source_file}')"


def stored_files(spark: SparkSession, database: str) -> set[tuple[str, str]]:
    """(colour, file name) of every file whose rows are in the trip table."""
    if not spark.catalog.tableExists(f"{database}.{TRIPS}"):
        return set()
    names = [r.partition for r in spark.sql(f"SHOW PARTITIONS {database}.{TRIPS}").collect()]
    return {tuple(part.split("=", 1)[1] for part in name.split("/")) for name in names}


def partition_folders(spark: SparkSession, database: str) -> dict[tuple[str, str], str]:
    """The folder that holds each stored file's rows, by colour and file name."""
    folders = {}
    for name in stored_files(spark, database):
        described = spark.sql(f"DESCRIBE EXTENDED {database}.{TRIPS} {_partition(*name)}")
        folders[name] = described.filter("col_name = 'Location'").first().data_type
    return folders


def accept_files(spark: SparkSession, database: str, loaded: list[LoadedFile], only_these: bool = False) -> None:
    """Make the loaded files' rows those of the trip table.

    Files that failed keep the rows of earlier loads.  With ``only_these`` the rows of all other files go.
    """
    table = f"{database}.{TRIPS}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl(CONFORMED_FIELDS)}) USING parquet "
              f"PARTITIONED BY (taxi_type, source_file) LOCATION '{database_folder(spark, database)}/{TRIPS}'")
    before = stored_files(spark, database)
    folders = {(f.file.taxi_type, f.file.file_name): f.folder for f in loaded if f.status == "loaded"}
    for name in folders.keys() & before:
        spark.sql(f"ALTER TABLE {table} {_partition(*name)} SET LOCATION '{folders[name]}'")
    added = [f"{_partition(*name)} LOCATION '{folders[name]}'" for name in folders.keys() - before]
    if added:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(added)}")
    kept = folders.keys() | {(f.file.taxi_type, f.file.file_name) for f in loaded if f.status == "failed"}
    gone = [_partition(*name) for name in before - kept]
    if only_these and gone:
        spark.sql(f"ALTER TABLE {table} DROP {', '.join(gone)}")


def load_trip_files(spark: SparkSession, files: list[MonthlyFile], database: str, **how) -> list[LoadedFile]:
    """Replace the trip table by the rows of these files and return what became of each.

    Each file is decoded once.  ``how`` is passed to ``store_file``, for example the number of tries.
    """
    loaded = store_files(spark, files, new_version(spark, f"{database}.{TRIPS}"), **how)
    accept_files(spark, database, loaded, only_these=True)
    return loaded


def load_trip_months(spark: SparkSession, files_root: str, lookup_csv: str, database: str,
                     colours=COLOURS, years=(2023, 2024), months=range(1, 13),
                     layout: str = DEFAULT_LAYOUT, **how) -> LoadResult:
    """Load every monthly file of the grid and the lookup, replacing the tables of ``database``.

    Absent or damaged months are skipped and reported in the manifest.  If storage keeps a file
    from being read, the others are loaded and the job fails.  Running it twice leaves the same tables.
    """
    loaded = load_trip_files(spark, monthly_grid(files_root, colours, years, months, layout), database, **how)
    require_read(loaded)
    emissions = store_table(load_emission_factors(spark, lookup_csv, view_name=None), f"{database}.vehicle_emissions")
    emissions.createOrReplaceTempView("vehicle_emissions")
    manifest = store_table(ingest_manifest(spark, loaded).coalesce(1), f"{database}.ingest_manifest")
    # The manifest already counts every stored row per file; sum it per colour.
    trip_counts = manifest.groupBy(F.concat(F.col("taxi_type"), F.lit("_trips")).alias("table_name")).agg(
        F.sum("rows").cast("bigint").alias("rows"))
    lookup_count = table_row_counts({"vehicle_emissions": emissions})
    row_counts = store_table(trip_counts.unionByName(lookup_count).coalesce(1), f"{database}.row_counts")
    return LoadResult(read_trip_table(spark, database), emissions, manifest, row_counts)


def _deliver(spark: SparkSession, file: MonthlyFile, database: str) -> LoadedFile:
    """A delivered file decoded into a folder of the trip table, which does not show it yet."""
    loaded = store_file(spark, file, new_version(spark, f"{database}.{TRIPS}"))
    require_read([loaded])
    if loaded.status == "skipped":
        raise FileNotFoundError(f"monthly file is absent or damaged: {file.path}")
    return loaded


def replace_trip_file(spark: SparkSession, database: str, file: MonthlyFile) -> DataFrame:
    """Replace one delivered file's rows in the trip table with ``file``'s rows.

    Rows of every other file stay untouched; a file never loaded before is
    added.  Applying the same file again gives the same table.
    """
    accept_files(spark, database, [_deliver(spark, file, database)])
    return read_trip_table(spark, database)


def preview_trip_file(spark: SparkSession, database: str, file: MonthlyFile, factors: DataFrame,
                      rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trips and CO2 per colour, year and month before and after replacing one file's rows.

    The trip table stays as it is.  Every row is marked with the sides it
    belongs to, so that one deduplication serves both.
    """
    stored, delivered = read_trip_table(spark, database), loaded_rows(spark, [_deliver(spark, file, database)])
    replaced = F.col("taxi_type").eqNullSafe(file.taxi_type) & F.col("source_file").eqNullSafe(file.file_name)
    rows = (stored.withColumns({"before": F.lit(True), "after": ~replaced})
            .unionByName(delivered.withColumns({"before": F.lit(False), "after": F.lit(True)})))
    trips = rows.filter(keeps_all(rules)).groupBy(*TRIP_COLUMNS).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    pickup = F.col("pickup_datetime")
    moving = keep_moving_trips(trips.withColumn("duration_minutes", minute_boundaries(pickup, F.col("dropoff_datetime"))))
    co2 = trip_co2_kgs(F.col("trip_distance"), F.col("co2_grams_per_mile"))
    sides = ("before", "after")
    return (attach_emission_factor(moving, factors)
            .groupBy("taxi_type", calendar_year(pickup).alias("year"), month_of_year(pickup).alias("month"))
            .agg(*[F.count_if(F.col(side)).alias(f"trips_{side}") for side in sides],
                 *[F.coalesce(F.sum(F.when(F.col(side), co2)), F.lit(0.0)).alias(f"kg_{side}") for side in sides])
            .filter("trips_before + trips_after > 0"))


def resume_trip_load(spark: SparkSession, files_root: str, database: str, colours=COLOURS, years=(2023, 2024),
                     months=range(1, 13), layout: str = DEFAULT_LAYOUT, max_files: int | None = None) -> DataFrame:
    """Load the grid's files one at a time, skipping files already finished.

    A file's rows show only once all are written, so a run stopped at any
    point resumes with no lost or repeated rows.  ``max_files`` bounds how many
    files this run loads.  Returns the rows of all finished files.
    """
    done = stored_files(spark, database)
    count = 0
    for file in monthly_grid(files_root, colours, years, months, layout):
        if (file.taxi_type, file.file_name) in done:
            continue
        if max_files is not None and count >= max_files:
            break
        loaded = store_file(spark, file, new_version(spark, f"{database}.{TRIPS}"))
        require_read([loaded])
        if loaded.status == "loaded":
            accept_files(spark, database, [loaded])
            count += 1
    return read_trip_table(spark, database)
