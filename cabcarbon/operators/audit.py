"""Counts that check loading and cleaning: raw row counts, post-clean
verification, late rows per monthly file and a cheap distinct-trip estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.time import hour_boundaries, lasts_longer_than, month_start
from cabcarbon.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    keep_nonempty,
    keep_nonzero_distance,
    keep_passengers,
    keep_within_distance,
    keep_within_duration,
)
from cabcarbon.operators.frames import for_every_colour
from cabcarbon.schema import TRIP_COLUMNS


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its number of rows, every row counted."""
    counts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
              for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def quality_audit(cleaned: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Verify that cleaned trips break no cleaning rule.

    Counts, per colour, rows that are duplicates (rows minus distinct rows) or
    that a row rule would remove, plus the kept passenger cases of 100 and
    null.  ``passed`` is true when all six rule counts are zero.
    """
    copies = cleaned.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))

    def weighted(keep):
        return F.sum(F.when(~keep, F.col("copies")).otherwise(0))

    pc = F.col("passenger_count")
    per_colour = copies.groupBy("taxi_type").agg(
        (F.sum("copies") - F.count(F.lit(1))).alias("duplicate_rows"),
        weighted(keep_nonempty()).alias("empty_rows"),
        weighted(keep_passengers()).alias("zero_passenger_rows"),
        weighted(keep_nonzero_distance()).alias("zero_distance_rows"),
        weighted(keep_within_distance(rules.max_miles)).alias("over_100_mile_rows"),
        weighted(keep_within_duration(rules)).alias("over_one_day_rows"),
        F.sum(F.when(pc == 100, F.col("copies")).otherwise(0)).alias("hundred_passenger_rows"),
        F.sum(F.when(pc.isNull(), F.col("copies")).otherwise(0)).alias("null_passenger_rows"),
        F.sum("copies").alias("total_rows"),
    )
    counts = [c for c in per_colour.columns if c != "taxi_type"]
    filled = for_every_colour(per_colour, {c: 0 for c in counts})
    checked = counts[:6]
    return filled.select(
        "taxi_type",
        *[F.col(c).cast("bigint").alias(c) for c in counts],
        (sum((F.col(c) for c in checked[1:]), F.col(checked[0])) == 0).alias("passed"),
    )


def post_clean_checks(cleaned: DataFrame, max_hours: int = 24, max_seconds: float = 86400) -> DataFrame:
    """The post-clean counts as first coded, per colour.

    Zero, hundred and null passenger counts, and trips long by the coded
    hour-boundary rule (pickup more than ``max_hours`` hour boundaries after
    dropoff) and by elapsed time (dropoff more than ``max_seconds`` after
    pickup).
    """
    pc = F.col("passenger_count")
    p, d = F.col("pickup_datetime"), F.col("dropoff_datetime")
    per_colour = cleaned.groupBy("taxi_type").agg(
        F.count_if(pc == 0).alias("zero_passengers"),
        F.count_if(pc == 100).alias("hundred_passengers"),
        F.count_if(pc.isNull()).alias("null_passengers"),
        F.count_if(hour_boundaries(d, p) > max_hours).alias("long_by_hours"),
        F.count_if(lasts_longer_than(p, d, max_seconds)).alias("long_by_seconds"),
    )
    counts = [c for c in per_colour.columns if c != "taxi_type"]
    filled = for_every_colour(per_colour, {c: 0 for c in counts})
    return filled.select("taxi_type", *[F.col(c).cast("bigint").alias(c) for c in counts])


# The year and month a monthly trip file is named for.
FILE_MONTH = r"([0-9]{4})-([0-9]{2})\.parquet$"


def pickup_month_mismatch(trips: DataFrame) -> DataFrame:
    """Per monthly file, how many pickups fall in, before or after its month.

    The file's month is the ``YYYY-MM`` in its name.  ``empty_pickup``,
    ``in_month``, ``earlier`` and ``later`` add up to ``rows``.
    """
    sf = F.col("source_file")
    year = F.regexp_extract(sf, FILE_MONTH, 1).try_cast("int")
    month = F.regexp_extract(sf, FILE_MONTH, 2).try_cast("int")
    start, end = month_start(year, month), month_start(year, month, 1)
    p = F.col("pickup_datetime")
    return (trips.select("taxi_type", "source_file", "pickup_datetime")
            .groupBy("taxi_type", "source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(p.isNull()).alias("empty_pickup"),
                 F.count_if((p >= start) & (p < end)).alias("in_month"),
                 F.count_if(p < start).alias("earlier"),
                 F.count_if(p >= end).alias("later")))


def trip_fingerprint(columns=TRIP_COLUMNS):
    """A 64-bit hash of the trip columns that tells null apart from any value.

    Spark's hash skips nulls, so (null, 1) and (1, null) would collide; the
    null flags keep their positions apart.  -0.0 hashes as 0.0.
    """
    return F.xxhash64(*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns])


def approx_distinct_trips(conformed: DataFrame, lg_config_k: int = 18) -> DataFrame:
    """Exact rows and an HLL sketch estimate of distinct trips, per colour.

    No trip row is shuffled: each task folds its rows into one fixed-size
    sketch per colour (2^lg_config_k buckets, a few hundred kilobytes) and
    only the sketches are merged.  With 2^18 buckets the relative standard
    error is about 0.2%, so estimates stay well within 2%.
    """
    return (conformed.groupBy("taxi_type")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(trip_fingerprint(), lg_config_k)).cast("double")
                 .alias("distinct_trips_est")))
