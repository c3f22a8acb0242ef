"""Small frame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.schema import COLOURS

# Copies of one row generated where the row is; more go through chunks.
COPIES_IN_PLACE = 64
# Copies of one row generated by one task at most.
COPIES_PER_TASK = 100_000


def literal_frame(spark, rows, schema: str) -> DataFrame:
    """A small frame of literal rows (dimensions such as colours or months)."""
    return spark.createDataFrame(list(rows), schema)


def for_every_colour(per_colour: DataFrame, fill: dict[str, object], colours=COLOURS) -> DataFrame:
    """``per_colour`` with one row for each colour, absent ones filled from ``fill``.

    ``per_colour`` is an aggregate keyed by ``taxi_type``, at most one row per
    colour, so the join is between two tiny frames.
    """
    spark = per_colour.sparkSession
    dim = literal_frame(spark, [(c,) for c in colours], "taxi_type string")
    joined = dim.join(per_colour, "taxi_type", "left")
    return joined.select(
        "taxi_type",
        *[F.coalesce(F.col(c), F.lit(fill[c])).alias(c) if c in fill else F.col(c)
          for c in per_colour.columns if c != "taxi_type"],
    )


def repeat_rows(df: DataFrame, copies: Column, per_task: int = COPIES_PER_TASK,
                in_place: int = COPIES_IN_PLACE) -> DataFrame:
    """Each row of ``df`` repeated ``copies`` times (zero or fewer: dropped).

    A row needing at most ``in_place`` copies is expanded where it is, so no
    task grows its input more than ``in_place`` times.  A row needing more is
    cut into chunks of at most ``per_task`` copies; the chunks are spread over
    a fixed number of partitions (adaptive execution may not merge them back)
    and each is expanded in its own task, so one very repeated row never
    lands on a single task.
    """
    in_place = min(in_place, per_task)
    cols = df.columns
    n = copies.cast("bigint")
    counted = df.withColumn("_copies", n).filter(F.col("_copies") > 0)
    small = (counted.filter(F.col("_copies") <= in_place)
             .withColumn("_one", F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))))
             .select(*cols))
    chunks = (counted.filter(F.col("_copies") > in_place)
              .withColumn("_chunk", F.explode(F.sequence(
                  F.lit(0).cast("bigint"), F.floor((F.col("_copies") - 1) / per_task))))
              .withColumn("_size", F.least(F.lit(per_task).cast("bigint"),
                                           F.col("_copies") - F.col("_chunk") * per_task)))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = (chunks.repartition(tasks, F.xxhash64(*[F.col(c) for c in cols], F.col("_chunk")))
              .withColumn("_one", F.explode(F.array_repeat(F.lit(0), F.col("_size").cast("int"))))
              .select(*cols))
    return small.unionByName(spread)
