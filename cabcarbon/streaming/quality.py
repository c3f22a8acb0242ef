"""Watching the quality of monthly trip files while they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.operators.cleaning import (
    keep_nonempty,
    keep_nonzero_distance,
    keep_passengers,
    keep_within_distance,
    keep_within_duration,
)
from cabcarbon.sources.monthly import loaded_rows
from cabcarbon.streaming.ingest import TripFileStream

COUNTS = ("rows", "empty_rows", "null_passenger_rows", "zero_passenger_rows", "zero_distance_rows",
          "over_100_mile_rows", "over_one_day_rows")


def rule_counts(conformed: DataFrame) -> DataFrame:
    """Per delivered file, its rows and how many break each cleaning rule; a row may break several."""
    broken = {"empty_rows": ~keep_nonempty(), "null_passenger_rows": F.col("passenger_count").isNull(),
              "zero_passenger_rows": ~keep_passengers(), "zero_distance_rows": ~keep_nonzero_distance(),
              "over_100_mile_rows": ~keep_within_distance(100.0), "over_one_day_rows": ~keep_within_duration()}
    return conformed.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count("*").alias("rows"), *[F.count_if(c).alias(name) for name, c in broken.items()])


class DeliveryQualityStream(TripFileStream):
    """A restartable stream that counts the faults of every arriving monthly file.

    Files that cannot be read are reported as skipped and never stop it.  The
    counts of each micro-batch go into its own partition of ``deliveries``, so
    a batch replayed after a stop changes nothing.
    """

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        loaded = self._load_batch(batch)
        met = self.spark.createDataFrame([(f.file.file_name, f.file.taxi_type, f.status) for f in loaded],
                                         "file_name string, taxi_type string, status string")
        arrived = met.groupBy("file_name", "taxi_type").agg(F.max("status").alias("status"))  # skipped if any part is
        counted = arrived.join(rule_counts(loaded_rows(self.spark, loaded)), "file_name", "left").fillna(0, COUNTS)
        self._write_partition(counted.withColumn("batch_id", F.lit(batch_id)).coalesce(1), "deliveries")

    def deliveries(self) -> DataFrame:
        """One row per file that arrived: status, rows and rows that break each rule, 0 if skipped."""
        stored = self._read("deliveries", ("file_name", "taxi_type", "status", *COUNTS))
        if stored is None:
            return self.spark.createDataFrame([], "file_name string, taxi_type string, status string, "
                                              + ", ".join(f"{c} bigint" for c in COUNTS))
        files = stored.groupBy("file_name", "taxi_type").agg(F.max("status").alias("status"), *[F.sum(c).alias(c) for c in COUNTS])
        return files.select("file_name", "taxi_type", "status",
                            *[F.when(F.col("status") == "loaded", F.col(c)).otherwise(0).alias(c) for c in COUNTS])
