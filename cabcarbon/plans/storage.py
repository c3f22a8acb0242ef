"""Stored tables that Spark's catalog names.

Every version of a table is written to a folder of its own, and the catalog's entry is
pointed to it once it is complete.  Readers find the old version or the new
one, and a write that stops changes nothing.  Rows read back start from files in
shared storage, so a lost executor costs a re-read, not a recomputation.  Earlier
versions stay until the storage's own retention rules remove them.

To find tables again in a later session, use a catalog that outlives one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcarbon.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    quarantine_from_copies,
    summary_from_copies,
    trip_copies,
)
from cabcarbon.operators.conform import conform_column
from cabcarbon.schema import TRIP_FIELDS, struct_type
from cabcarbon.session import fresh_folder, unsorted_writes

CLEANED_TRIPS = "cleaned_trips"


def open_database(spark: SparkSession, name: str) -> str:
    """``name``, a database that is created in the shared checkpoint folder if it does not exist."""
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE `{name}` LOCATION '{fresh_folder(spark, name)}'")
    return name


def database_folder(spark: SparkSession, database: str) -> str:
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def new_version(spark: SparkSession, table: str) -> str:
    """A new, unused folder for rows of ``table``, named ``database.table``."""
    database, _, name = table.partition(".")
    return f"{database_folder(spark, database)}/{name}/{uuid.uuid4().hex}"


def point_table(spark: SparkSession, table: str, folder: str, schema: StructType) -> DataFrame:
    """Make ``table`` the Parquet files in ``folder``.  A table whose columns change is made anew."""
    if spark.catalog.tableExists(table) and spark.table(table).schema == schema:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, folder, "parquet", schema)
    return spark.table(table)


def store_table(df: DataFrame, table: str) -> DataFrame:
    """Replace ``table`` with ``df``, which may read that table, and return the stored rows."""
    spark = df.sparkSession
    folder = new_version(spark, table)
    df.write.parquet(folder)
    return point_table(spark, table, folder, spark.read.schema(df.schema).parquet(folder).schema)


def append_conformed(df: DataFrame, table: str) -> DataFrame:
    """Append ``df`` to ``table``, cast to the table's types.

    Columns are matched to the table's by name, ignoring case; a table column
    ``df`` lacks is null and extra columns are dropped, so a reordered or
    drifting batch lands in the right columns.  Returns the table.
    """
    spark = df.sparkSession
    by_lower = {c.lower(): c for c in df.columns}
    columns = [conform_column(df[by_lower[f.name.lower()]], df.schema[by_lower[f.name.lower()]].dataType,
                              f.dataType.simpleString()).alias(f.name) if f.name.lower() in by_lower
               else F.lit(None).cast(f.dataType).alias(f.name) for f in spark.table(table).schema.fields]
    df.select(*columns).write.insertInto(table)
    return spark.table(table)


def rewrite_table(spark: SparkSession, table: str, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Replace ``table`` with ``transform`` applied to it."""
    return store_table(transform(spark.table(table)), table)


def store_clean_trips(conformed: DataFrame, database: str,
                      rules: CleaningRules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replace the tables ``cleaned_trips`` and ``cleaning_summary`` of ``database``.

    Returns (cleaned trips, counts, removed rows with reasons).  Trips are
    shuffled and written once: each distinct trip with its copy count and first
    failing rule.  The trips that are kept have a folder of their own there, which is the
    cleaned table, and the removed rows are expanded from the others when read.
    """
    spark = conformed.sparkSession
    copies = trip_copies(conformed, rules).withColumn("kept", F.col("removed_by").isNull())
    folder = new_version(spark, f"{database}.{CLEANED_TRIPS}")
    with unsorted_writes(spark):
        copies.write.partitionBy("kept").parquet(folder)
    copies = spark.read.schema(copies.schema).parquet(folder)
    summary = store_table(summary_from_copies(copies), f"{database}.cleaning_summary")
    cleaned = point_table(spark, f"{database}.{CLEANED_TRIPS}", f"{folder}/kept=true", struct_type(TRIP_FIELDS))
    return cleaned, summary, quarantine_from_copies(copies)
