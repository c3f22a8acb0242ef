"""The emissions report: each colour's answers as labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.names import month_name, weekday_name
from cabcarbon.functions.numbers import fixed_decimals
from cabcarbon.functions.time import wall_clock_text
from cabcarbon.operators.stats import bucket_extremes, co2_bucket_stats, largest_trip

# Report metrics in reading order.
REPORT_METRICS = (
    "largest_trip",
    "heaviest_hour", "lightest_hour",
    "heaviest_weekday", "lightest_weekday",
    "heaviest_week", "lightest_week",
    "heaviest_month", "lightest_month",
)


def bucket_label(kind, bucket):
    """Weekdays and months by English name, hours and weeks in digits."""
    return (F.when(kind == "weekday", weekday_name(bucket))
            .when(kind == "month", month_name(bucket))
            .otherwise(bucket.cast("string")))


def report_from_stats(stats: DataFrame) -> DataFrame:
    """``taxi_type, metric, bucket, value, value_text`` from bucket statistics
    made with all four kinds and ``with_largest``."""
    largest = largest_trip(stats).select(
        "taxi_type", F.lit("largest_trip").alias("metric"),
        wall_clock_text(F.col("pickup_datetime")).alias("bucket"),
        F.col("trip_co2_kgs").alias("value"))
    ends = bucket_extremes(stats).select(
        "taxi_type", "bucket_kind",
        F.inline(F.array(
            F.struct(F.lit("heaviest").alias("end"), F.col("heaviest_bucket").alias("b"),
                     F.col("heaviest_avg_kgs").alias("value")),
            F.struct(F.lit("lightest").alias("end"), F.col("lightest_bucket").alias("b"),
                     F.col("lightest_avg_kgs").alias("value")))))
    extremes = ends.select(
        "taxi_type", F.concat_ws("_", "end", "bucket_kind").alias("metric"),
        bucket_label(F.col("bucket_kind"), F.col("b")).alias("bucket"), "value")
    return (largest.unionByName(extremes)
            .withColumn("value_text", fixed_decimals(F.col("value"), 6)))


def emissions_report(trips: DataFrame) -> DataFrame:
    """Nine labelled answers per colour with CO2 data:
    the largest trip (bucket = its pickup time) and the heaviest and lightest
    hour, weekday, ISO week and month by mean CO2 per trip."""
    return report_from_stats(co2_bucket_stats(trips, with_largest=True))


def in_report_order(report: DataFrame) -> DataFrame:
    """The report sorted by colour, then in ``REPORT_METRICS`` order."""
    position = F.array_position(F.array(*[F.lit(m) for m in REPORT_METRICS]), F.col("metric"))
    return report.orderBy("taxi_type", position, "metric")
