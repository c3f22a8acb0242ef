"""Reading the stored tables of a data folder, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The trip table of each colour within a data folder.
TRIP_TABLES = {"yellow": "yellow_trips", "green": "green_trips"}
EMISSIONS_TABLE = "vehicle_emissions"
EXPORTS_TABLE = "trip_exports"


def path_missing(error: Exception) -> bool:
    """Whether a read failed because nothing is stored at its path; any other failure is a fault."""
    return isinstance(error, AnalysisException) and error.getCondition() == "PATH_NOT_FOUND"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as Parquet under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def register_views(spark: SparkSession, tables_dir: str, names=(*TRIP_TABLES.values(), EMISSIONS_TABLE)) -> None:
    """Register each stored table as a temporary view under its own name, so
    SQL and ``spark.table`` can read it."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
