"""Merging the small files that deliveries leave in a stored table's partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.plans.storage import new_version
from cabcarbon.session import unsorted_writes

# Size up to which the files of a partition become one.
FILE_BYTES = 128 << 20


def partition_files(spark: SparkSession, table: str) -> DataFrame:
    """Rows, data files and bytes of each partition of ``table``; only file footers are read."""
    keys = spark.catalog.listColumns(table)
    keys = [c.name for c in keys if c.isPartition]
    files = spark.table(table).groupBy(*keys, F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("rows"), F.max("_metadata.file_size").alias("bytes"))
    return files.groupBy(*keys).agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"))


def compact_table(spark: SparkSession, table: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of each partition of ``table`` and report its rows, files_before and files_after.

    Partition columns are text without nulls.  A partition of up to ``file_bytes``
    gets one file; a larger one is merged if it has over twice the files it
    needs.  All partitions are rewritten by one job, into new folders.  Each is then
    pointed to its folder, so readers find its old files or the new
    ones, and a run that stops leaves the rest to the next.  Earlier files stay until the
    storage's retention removes them.  Don't add rows to the table meanwhile.
    """
    before = partition_files(spark, table).collect()  # one row per partition, as in the catalog
    keys = before[0].__fields__[:-3] if before else []
    needed = {tuple(r[k] for k in keys): -(-r.bytes // file_bytes) for r in before}
    crowded = [r for r in before if r.files > (1 if r.bytes <= file_bytes else 2 * needed[tuple(r[k] for k in keys)])]
    after = {}
    if crowded:
        parts = spark.createDataFrame([(*(r[k] for k in keys), needed[tuple(r[k] for k in keys)]) for r in crowded],
                                      [*keys, "__parts"])
        # Row numbers within a file deal a large partition's rows evenly, copies of one row too.
        rows = spark.table(table).withColumn("__row", F.col("_metadata.row_index")).join(F.broadcast(parts), keys)
        folder = new_version(spark, table)
        with unsorted_writes(spark):
            (rows.withColumn("__part", F.pmod("__row", "__parts")).repartition(len(crowded) + sum(needed.values()), *keys, "__part")
             .drop("__row", "__parts", "__part").write.partitionBy(*keys).parquet(folder))
        for r in crowded:
            values = ", ".join(f"{k}='{r[k]}'" for k in keys)
            path = "/".join(f"{k}={r[k]}" for k in keys)
            spark.sql(f"ALTER TABLE {table} PARTITION ({values}) SET LOCATION '{folder}/{path}'")
        after = {tuple(r[k] for k in keys): r.files for r in partition_files(spark, table).collect()}
    report = [(*(r[k] for k in keys), r.rows, r.files, after.get(tuple(r[k] for k in keys), r.files)) for r in before]
    columns = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    return spark.createDataFrame(report, ", ".join([*(f"{c} string" for c in columns), "rows long", "files_before long", "files_after long"]))
