"""Cleaning conformed trips: duplicates, then five removal rules.

A row is a duplicate of another when every trip column agrees, null equal to
null and 0.0 to -0.0; the monthly file (``source_file``) does not count, so
the same trip delivered in two files is one trip.  After deduplication a row
is removed when:

1. ``empty``: every column but ``taxi_type`` (and ``source_file``) is null;
2. ``zero_passengers``: ``passenger_count = 0``;
3. ``zero_distance``: ``trip_distance = 0``;
4. ``over_100_miles``: ``trip_distance`` exceeds the distance limit;
5. ``over_one_day``: dropoff is more than one day of elapsed time after
   pickup, or, in the rule as first coded, pickup lies more than 24 hour
   boundaries after dropoff.

A comparison with null never removes a row, so unknown passenger counts,
unknown or negative distances and reversed times stay.  Every rule depends on
the trip columns alone, so filtering commutes with deduplication: the rules
run first, where Parquet can skip data, and only surviving rows shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.time import hour_boundaries, seconds_interval
from cabcarbon.operators.frames import for_every_colour, literal_frame, repeat_rows
from cabcarbon.schema import COLOURS, MEASURED_COLUMNS, TRIP_COLUMNS

# Removal causes in the order they are charged, with their 1-based order.
RULES = ("duplicate", "empty", "zero_passengers", "zero_distance", "over_100_miles", "over_one_day")


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds of the cleaning rules.

    ``duration_rule`` is ``"elapsed"`` (remove trips lasting more than
    ``max_seconds``) or ``"hour_boundaries"`` (the rule as first coded: remove
    trips whose pickup lies more than ``max_hours`` hour boundaries after
    their dropoff).
    """

    max_miles: float = 100.0
    max_seconds: float = 86400
    duration_rule: str = "elapsed"
    max_hours: int = 24


DEFAULT_RULES = CleaningRules()
CODED_RULES = CleaningRules(duration_rule="hour_boundaries")


# Each keep_* predicate is true for rows the rule keeps and is never null.
def keep_nonempty() -> Column:
    # One greatest() over the null flags instead of a 21-way OR: Catalyst's
    # constraint inference expands long OR chains above a union combinatorially.
    return F.greatest(*[F.col(c).isNotNull() for c in MEASURED_COLUMNS])


def keep_passengers() -> Column:
    pc = F.col("passenger_count")
    return pc.isNull() | (pc != 0)


def keep_nonzero_distance() -> Column:
    d = F.col("trip_distance")
    return d.isNull() | (d != 0)


def keep_within_distance(max_miles: float = 100.0) -> Column:
    d = F.col("trip_distance")
    return d.isNull() | (d <= F.lit(float(max_miles)))


def keep_within_elapsed(max_seconds: float = 86400) -> Column:
    p, d = F.col("pickup_datetime"), F.col("dropoff_datetime")
    return p.isNull() | d.isNull() | ((d - p) <= seconds_interval(max_seconds))


def keep_within_hour_boundaries(max_hours: int = 24) -> Column:
    p, d = F.col("pickup_datetime"), F.col("dropoff_datetime")
    return p.isNull() | d.isNull() | (hour_boundaries(d, p) <= max_hours)


def keep_within_duration(rules: CleaningRules = DEFAULT_RULES) -> Column:
    if rules.duration_rule == "elapsed":
        return keep_within_elapsed(rules.max_seconds)
    if rules.duration_rule == "hour_boundaries":
        return keep_within_hour_boundaries(rules.max_hours)
    raise ValueError(f"unknown duration rule {rules.duration_rule!r}")


def rule_checks(rules: CleaningRules = DEFAULT_RULES) -> list[tuple[str, Column]]:
    """(rule name, keep predicate) for the five row rules, in charging order."""
    return [
        ("empty", keep_nonempty()),
        ("zero_passengers", keep_passengers()),
        ("zero_distance", keep_nonzero_distance()),
        ("over_100_miles", keep_within_distance(rules.max_miles)),
        ("over_one_day", keep_within_duration(rules)),
    ]


def keeps_all(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """True for rows that no row rule removes."""
    return reduce(lambda a, b: a & b, [keep for _, keep in rule_checks(rules)])


def first_failed_rule(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Name of the first row rule that removes the row, or null if none does."""
    checks = rule_checks(rules)
    expr = F.when(~checks[0][1], F.lit(checks[0][0]))
    for name, keep in checks[1:]:
        expr = expr.when(~keep, F.lit(name))
    return expr


def drop_empty_trips(conformed: DataFrame) -> DataFrame:
    """Rows with at least one non-null trip column; repeats kept."""
    return conformed.filter(keep_nonempty())


def drop_zero_passengers(conformed: DataFrame) -> DataFrame:
    """Rows without ``passenger_count = 0``; null and other counts stay."""
    return conformed.filter(keep_passengers())


def drop_zero_distance(conformed: DataFrame) -> DataFrame:
    """Rows without ``trip_distance = 0`` (-0.0 included); null and negative stay."""
    return conformed.filter(keep_nonzero_distance())


def drop_long_distance(conformed: DataFrame, max_miles: float = 100.0) -> DataFrame:
    """Rows without ``trip_distance > max_miles``; exactly the limit stays."""
    return conformed.filter(keep_within_distance(max_miles))


def drop_long_duration(conformed: DataFrame, max_seconds: float = 86400) -> DataFrame:
    """Rows whose dropoff is at most ``max_seconds`` of elapsed time after pickup."""
    return conformed.filter(keep_within_elapsed(max_seconds))


def drop_reversed_duration(conformed: DataFrame, max_hours: int = 24) -> DataFrame:
    """Rows whose pickup lies at most ``max_hours`` hour boundaries after dropoff."""
    return conformed.filter(keep_within_hour_boundaries(max_hours))


def dedupe_trips(conformed: DataFrame) -> DataFrame:
    """One row per distinct trip, ``source_file`` left out.

    The shuffle combines copies on the map side first, so a trip repeated
    many times sends one row per task, not one per copy.
    """
    return conformed.select(*TRIP_COLUMNS).distinct()


def clean_trips(conformed: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Distinct trips that pass every row rule, without ``source_file``."""
    return conformed.filter(keeps_all(rules)).select(*TRIP_COLUMNS).distinct()


def trip_copies(conformed: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Each distinct trip with ``copies`` (how many rows carry it) and
    ``removed_by`` (its first failing row rule, or null if it is kept)."""
    return (conformed.groupBy(*TRIP_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("removed_by", first_failed_rule(rules)))


def removed_rows_by_rule(conformed: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows removed per colour and cause, each charged to the first cause.

    ``duplicate`` counts every copy beyond the first; each distinct trip is
    then charged to its first failing row rule.  All twelve colour and rule
    pairs are present.
    """
    groups = trip_copies(conformed, rules)
    per_cause = (groups.groupBy("taxi_type", "removed_by")
                 .agg(F.count(F.lit(1)).alias("trips"), F.sum(F.col("copies") - 1).alias("extra")))
    by_rule = (per_cause.filter(F.col("removed_by").isNotNull())
               .select("taxi_type", F.col("removed_by").alias("rule"), F.col("trips").alias("removed")))
    duplicates = (per_cause.groupBy("taxi_type")
                  .agg(F.sum("extra").alias("removed"))
                  .select("taxi_type", F.lit("duplicate").alias("rule"), "removed"))
    spark = conformed.sparkSession
    dim = literal_frame(spark, [(c, r, i + 1) for c in COLOURS for i, r in enumerate(RULES)],
                        "taxi_type string, rule string, rule_order bigint")
    counts = by_rule.unionByName(duplicates)
    return (dim.join(counts, ["taxi_type", "rule"], "left")
            .select("taxi_type", "rule", "rule_order",
                    F.coalesce(F.col("removed"), F.lit(0)).cast("bigint").alias("removed")))


def quarantine_removed_trips(conformed: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Every row cleaning removes, with ``reason``, its first removal cause.

    A trip carried by k rows gives k - 1 ``duplicate`` rows; its kept copy
    appears again if a row rule removes it.  With the cleaned trips these rows
    make up the conformed rows exactly.
    """
    return quarantine_from_copies(trip_copies(conformed, rules))


def summary_from_copies(groups: DataFrame) -> DataFrame:
    """Cleaning counts per colour from ``trip_copies`` output."""
    per_colour = groups.groupBy("taxi_type").agg(
        F.sum("copies").alias("rows_before"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("removed_by").isNull()).alias("rows_after"),
    )
    filled = for_every_colour(per_colour, {"rows_before": 0, "distinct_rows": 0, "rows_after": 0})
    return filled.select(
        "taxi_type",
        F.col("rows_before").cast("bigint").alias("rows_before"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        (F.col("rows_before") - F.col("distinct_rows")).cast("bigint").alias("duplicates_removed"),
        F.col("rows_after").cast("bigint").alias("rows_after"),
        (F.col("rows_before") - F.col("rows_after")).cast("bigint").alias("rows_removed"),
    )


def cleaning_summary(conformed: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows before and after cleaning per colour, from one aggregation.

    ``duplicates_removed`` is rows minus distinct trips; ``rows_removed``
    counts every cause together.
    """
    return summary_from_copies(trip_copies(conformed, rules))


def kept_from_copies(groups: DataFrame) -> DataFrame:
    """The cleaned trips from ``trip_copies`` output."""
    return groups.filter(F.col("removed_by").isNull()).select(*TRIP_COLUMNS)


def quarantine_from_copies(groups: DataFrame) -> DataFrame:
    """The removed rows with their reasons from ``trip_copies`` output."""
    duplicates = repeat_rows(
        groups.filter(F.col("copies") > 1).select(*TRIP_COLUMNS, "copies"),
        F.col("copies") - 1,
    ).select(*TRIP_COLUMNS, F.lit("duplicate").alias("reason"))
    failed = (groups.filter(F.col("removed_by").isNotNull())
              .select(*TRIP_COLUMNS, F.col("removed_by").alias("reason")))
    return duplicates.unionByName(failed)
