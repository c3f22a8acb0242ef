"""Enriched-trip CSV exports: one headed CSV dataset per colour.

Timestamps are written with six fraction digits and doubles in Java's
shortest round-trip form, so reading an export back loses nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.schema import COLOURS, ENRICHED_FIELDS
from cabcarbon.session import unsorted_writes

# Wall-clock timestamps in the exports, microseconds always written.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def export_path(root: str, colour: str) -> str:
    """Where the export of ``colour`` lives under ``root``."""
    return f"{root.rstrip('/')}/taxi_type={colour}"


def _has_export(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.option("header", True).csv(path).columns
        return True
    except AnalysisException:
        return False


def write_enriched_exports(enriched: DataFrame, root: str, colours=COLOURS) -> None:
    """Write one headed CSV export per ``taxi_type`` under ``root``, replacing it.

    One job writes every colour: rows go to their colour's folder as each
    task writes them, so nothing is collected or shuffled.  A colour of
    ``colours`` without rows gets an export with only the header.
    """
    spark = enriched.sparkSession
    with unsorted_writes(spark):
        (enriched.write.mode("overwrite").partitionBy("taxi_type")
         .option("header", True).option("timestampNTZFormat", TIMESTAMP_FORMAT)
         .csv(root))
    for colour in colours:
        path = export_path(root, colour)
        if not _has_export(spark, path):
            empty = spark.createDataFrame([], enriched.drop("taxi_type").schema)
            empty.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_export_text(spark: SparkSession, root: str, colours=COLOURS) -> DataFrame:
    """The exports of ``colours`` as text cells, read by header, with ``taxi_type``.

    Raises ``FileNotFoundError`` naming the first export that does not exist.
    """
    frames = []
    for colour in colours:
        path = export_path(root, colour)
        try:
            frame = spark.read.option("header", True).csv(path)
        except AnalysisException as err:
            raise FileNotFoundError(f"enriched export not found: {path}") from err
        frames.append(frame.select(F.lit(colour).alias("taxi_type"), *frame.columns))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def read_enriched_exports(spark: SparkSession, root: str, colours=COLOURS) -> DataFrame:
    """The exports read back with the enriched types, columns bound by name."""
    text = read_export_text(spark, root, colours)
    return text.select(*[F.col(name).try_cast(sql_type).alias(name) for name, sql_type in ENRICHED_FIELDS])
