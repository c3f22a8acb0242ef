"""Mean and total CO2 per calendar bucket, and the largest trip.

``co2_bucket_stats`` first sums trips by hour, weekday, ISO week and month
together, by hash and combined on the map side, so the shuffle carries at
most some thousand sums per colour and task however many trips there are, and
a single hot bucket cannot skew it.  These sums are then expanded into one row
per bucket kind and added up.  Profiles, extremes, monthly totals and the
emissions report are all read off this small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bucket kinds and the enriched column each one groups by.
BUCKET_KINDS = {
    "hour": "hour_of_day",
    "weekday": "day_of_week",
    "week": "week_of_year",
    "month": "month_of_year",
}
# The kind of the one row per colour that covers all its trips.
WHOLE = "trip"

# Means closer than this, relative to the larger, count as tied.
TIE_TOLERANCE = 1e-12


def co2_bucket_stats(trips: DataFrame, kinds=tuple(BUCKET_KINDS), with_largest: bool = False) -> DataFrame:
    """``taxi_type, bucket_kind, bucket, trips, avg_co2_kgs, total_kg`` [+ ``largest``].

    Only trips with a non-null ``trip_co2_kgs`` count.  A trip whose bucket
    column is null is left out of that kind only.  With ``with_largest`` a
    row of kind ``'trip'`` (bucket null) per colour carries ``largest``: the
    trip with the highest CO2, ties going to the earliest pickup, then the
    earliest dropoff, then the smallest distance.
    """
    co2 = F.col("trip_co2_kgs")
    measured = trips.filter(co2.isNotNull())
    highest = [F.max(co2).alias("cell_highest")] if with_largest else []
    cells = measured.groupBy("taxi_type", *[BUCKET_KINDS[k] for k in kinds]).agg(
        F.count(F.lit(1)).alias("cell_trips"), F.sum(co2).alias("cell_kg"),
        F.try_sum(co2.try_cast("decimal(38,12)")).alias("cell_exact"), *highest)
    entries = [F.struct(F.lit(k).alias("bucket_kind"), F.col(BUCKET_KINDS[k]).cast("bigint").alias("bucket"))
               for k in kinds]
    if with_largest:
        entries.append(F.struct(F.lit(WHOLE).alias("bucket_kind"), F.lit(None).cast("bigint").alias("bucket")))
    sums = (cells.select("taxi_type", *[c for c in cells.columns if c.startswith("cell_")], F.inline(F.array(*entries)))
            .filter(F.col("bucket").isNotNull() | (F.col("bucket_kind") == WHOLE))
            .groupBy("taxi_type", "bucket_kind", "bucket")
            .agg(F.sum("cell_trips").alias("trips"), F.sum("cell_kg").alias("kg"), F.try_sum("cell_exact").alias("exact"),
                 *[F.max("cell_highest").alias("highest") for _ in highest]))
    # Decimal sums do not depend on the order of trips; doubles remain for sums too large for 20 decimals.
    exact = F.when(F.abs("kg") < 1e15, F.col("exact").try_cast("decimal(38,20)"))
    stats = sums.select("taxi_type", "bucket_kind", "bucket", "trips",
                        F.coalesce((exact / F.col("trips")).cast("double"), F.col("kg") / F.col("trips")).alias("avg_co2_kgs"),
                        F.coalesce(exact.cast("double"), "kg").alias("total_kg"), *["highest" for _ in highest])
    if not with_largest:
        return stats
    # With every sum in use, Spark shuffles the same cells wherever statistics are read, and aggregates the trips once.
    whole = (F.col("bucket_kind") == WHOLE) & F.col("avg_co2_kgs").isNotNull() & F.col("total_kg").isNotNull()
    largest = _largest_by_colour(measured, stats.filter(whole)).select(F.col("taxi_type").alias("_colour"), "largest")
    of_whole = whole & F.col("taxi_type").eqNullSafe(F.col("_colour")) & (F.col("highest") == F.col("largest.trip_co2_kgs"))
    return stats.join(F.broadcast(largest), of_whole, "left").drop("_colour", "highest")


def _largest_by_colour(measured: DataFrame, whole: DataFrame) -> DataFrame:
    """``taxi_type, largest``: only trips that reach their colour's highest CO2 are compared in full."""
    co2 = F.col("trip_co2_kgs")
    highest = whole.select(F.col("taxi_type").alias("_colour"), F.col("highest").alias("_highest"))
    details = ["pickup_datetime", "dropoff_datetime", "trip_distance", "duration_minutes", "trip_co2_kgs"]
    # One row per colour is broadcast.
    tied = measured.select("taxi_type", *details).join(
        F.broadcast(highest), F.col("taxi_type").eqNullSafe(F.col("_colour")) & (co2 == F.col("_highest")))
    return tied.groupBy("taxi_type").agg(F.min(F.struct(*details)).alias("largest"))


def co2_profile(trips: DataFrame, kind: str) -> DataFrame:
    """``taxi_type, <bucket column>, trips, avg_co2_kgs`` for one bucket kind."""
    column = BUCKET_KINDS[kind]
    return (trips.filter(F.col("trip_co2_kgs").isNotNull() & F.col(column).isNotNull())
            .groupBy("taxi_type", F.col(column).cast("bigint").alias(column))
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("trip_co2_kgs").alias("avg_co2_kgs")))


def bucket_extremes(stats: DataFrame) -> DataFrame:
    """Heaviest and lightest bucket per colour and kind, by mean CO2.

    A tie, within ``TIE_TOLERANCE`` relative, goes to the smaller bucket at
    both ends.  Works on bucket statistics, at most a hundred rows per colour.
    """
    per = Window.partitionBy("taxi_type", "bucket_kind")
    avg = F.col("avg_co2_kgs")
    marked = (stats.filter(F.col("bucket_kind") != WHOLE)
              .withColumn("_max", F.max(avg).over(per))
              .withColumn("_min", F.min(avg).over(per)))
    heavy = F.when(F.col("_max") - avg <= F.abs(F.col("_max")) * TIE_TOLERANCE,
                   F.struct(F.col("bucket"), avg.alias("avg")))
    light = F.when(avg - F.col("_min") <= F.abs(F.col("_min")) * TIE_TOLERANCE,
                   F.struct(F.col("bucket"), avg.alias("avg")))
    chosen = marked.groupBy("taxi_type", "bucket_kind").agg(
        F.min(heavy).alias("_heavy"), F.min(light).alias("_light"))
    return chosen.select(
        "taxi_type", "bucket_kind",
        F.col("_heavy.bucket").alias("heaviest_bucket"),
        F.col("_heavy.avg").alias("heaviest_avg_kgs"),
        F.col("_light.bucket").alias("lightest_bucket"),
        F.col("_light.avg").alias("lightest_avg_kgs"),
    )


def largest_trip(stats: DataFrame) -> DataFrame:
    """The largest trip per colour from statistics made ``with_largest``."""
    return (stats.filter(F.col("bucket_kind") == WHOLE)
            .select("taxi_type",
                    F.col("largest.pickup_datetime").alias("pickup_datetime"),
                    F.col("largest.dropoff_datetime").alias("dropoff_datetime"),
                    F.col("largest.trip_distance").alias("trip_distance"),
                    F.col("largest.trip_co2_kgs").alias("trip_co2_kgs"),
                    F.col("largest.duration_minutes").alias("duration_minutes")))


def largest_trip_ties(trips: DataFrame) -> DataFrame:
    """The highest CO2 per colour and how many trips share it exactly.

    Two aggregations: the maximum per colour, then a count of trips equal to
    it.  The maxima, one row per colour, are broadcast; tied trips are only
    counted, never gathered, however many there are.
    """
    co2 = F.col("trip_co2_kgs")
    measured = trips.filter(co2.isNotNull()).select("taxi_type", "trip_co2_kgs")
    maxima = measured.groupBy("taxi_type").agg(F.max("trip_co2_kgs").alias("max_co2_kgs"))
    return (measured.join(F.broadcast(maxima), "taxi_type")
            .groupBy("taxi_type", "max_co2_kgs")
            .agg(F.count_if(co2 == F.col("max_co2_kgs")).alias("tied_trips")))


def speed_profile_by_hour(trips: DataFrame) -> DataFrame:
    """Trips, mean speed and mean CO2 per colour and pickup hour.

    Relates congestion (slow hours) to emissions per trip; trips without a
    speed or an hour are left out.
    """
    return (trips.filter(F.col("avg_mph").isNotNull() & F.col("hour_of_day").isNotNull())
            .groupBy("taxi_type", "hour_of_day")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("avg_mph").alias("avg_mph"),
                 F.avg("trip_co2_kgs").alias("avg_co2_kgs")))
