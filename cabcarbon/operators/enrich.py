"""Attaching emission factors and deriving per-trip measures.

The factor is looked up at query time from the emission-factor table, never
written into the code: each colour maps to a vehicle type, by default yellow
to ``yellow_taxi`` and green to ``green_taxi``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.time import day_of_week, hour_of_day, iso_week, minute_boundaries, month_of_year
from cabcarbon.functions.trip import average_mph, trip_co2_kgs
from cabcarbon.schema import COLOURS, ENRICHED_COLUMNS

# The lookup's vehicle type for each taxi colour.
VEHICLE_TYPES = {"yellow": "yellow_taxi", "green": "green_taxi"}

# Most lookup rows sent to every task; a larger slice is joined by a shuffle instead.
MAX_BROADCAST_LOOKUP_ROWS = 10_000


class RepeatedVehicleTypeError(ValueError):
    """A vehicle type used for a colour occurs more than once in the lookup."""


def factor_per_colour(factors: DataFrame, vehicle_types: dict[str, str] = VEHICLE_TYPES) -> dict[str, int]:
    """Each mapped colour's ``co2_grams_per_mile``, read from the lookup now.

    Only rows of the mapped vehicle types are fetched, and at most twice as
    many as there are types, which is enough to see a repeat: the fetch is
    bounded however large the lookup grows.  A repeated vehicle type raises
    ``RepeatedVehicleTypeError`` naming it, rather than repeating trips.  A
    colour whose type is absent gets no entry.
    """
    wanted = sorted(set(vehicle_types.values()))
    rows = (factors.filter(F.col("vehicle_type").isin(wanted))
            .select("vehicle_type", F.col("co2_grams_per_mile").cast("bigint"))
            .limit(2 * len(wanted)).collect())
    seen: dict[str, int] = {}
    for vehicle_type, grams in rows:
        if vehicle_type in seen:
            raise RepeatedVehicleTypeError(
                f"vehicle_type occurs more than once in the emission factors: {vehicle_type}")
        seen[vehicle_type] = grams
    return {colour: seen[v] for colour, v in vehicle_types.items() if v in seen}


def factor_column(per_colour: dict[str, int]) -> Column:
    """``co2_grams_per_mile`` for the row's ``taxi_type``; null for other colours."""
    expr = F.lit(None).cast("bigint")
    for colour, grams in per_colour.items():
        expr = F.when(F.col("taxi_type") == colour, F.lit(grams).cast("bigint")).otherwise(expr)
    return expr


def attach_emission_factor(trips: DataFrame, factors: DataFrame,
                           vehicle_types: dict[str, str] = VEHICLE_TYPES) -> DataFrame:
    """Every trip once, with its colour's ``co2_grams_per_mile`` (null if absent).

    The lookup holds one value per colour, so it is resolved once and applied
    as a column expression: no join, and no trip moves.
    """
    return trips.withColumn("co2_grams_per_mile", factor_column(factor_per_colour(factors, vehicle_types)))


def bounded_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_LOOKUP_ROWS) -> DataFrame:
    """``small`` marked for broadcast if it has at most ``max_rows`` rows.

    The count runs once on the small side.  Beyond the bound the frame is
    left to a shuffle join, where adaptive execution splits skewed keys.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small


def attach_factor_by_literal(trips: DataFrame, factors: DataFrame, colours=COLOURS) -> DataFrame:
    """The lookup join as first coded: lookup rows whose ``vehicle_type`` is the
    colour's literal name (``'yellow'``, ``'green'``).

    A trip with n matching rows appears n times; with none, once with a null
    factor.  A lookup keyed by vehicle type has no such key, so every factor
    is null.
    """
    matches = (factors.filter(F.col("vehicle_type").isin(list(colours)))
               .select(F.col("vehicle_type").alias("taxi_type"),
                       F.col("co2_grams_per_mile").cast("bigint").alias("co2_grams_per_mile")))
    return trips.join(bounded_broadcast(matches), "taxi_type", "left")


def derive_trip_metrics(with_factor: DataFrame) -> DataFrame:
    """The enriched columns for every trip, before the moving-trip filter.

    ``duration_minutes`` counts minute boundaries crossed and may be zero,
    negative or null; ``avg_mph`` is 0.0 unless the duration is positive.
    """
    p, d = F.col("pickup_datetime"), F.col("dropoff_datetime")
    minutes = minute_boundaries(p, d)
    distance = F.col("trip_distance")
    derived = {
        "trip_co2_kgs": trip_co2_kgs(distance, F.col("co2_grams_per_mile")),
        "duration_minutes": minutes,
        "avg_mph": average_mph(distance, minutes),
        "hour_of_day": hour_of_day(p),
        "day_of_week": day_of_week(p),
        "week_of_year": iso_week(p),
        "month_of_year": month_of_year(p),
    }
    return with_factor.select(*[derived[c].alias(c) if c in derived else F.col(c)
                                for c in ENRICHED_COLUMNS])


def keep_moving_trips(metrics: DataFrame) -> DataFrame:
    """Trips with a positive distance and a positive duration; nulls go."""
    return metrics.filter((F.col("trip_distance") > 0) & (F.col("duration_minutes") > 0))


def enrich_trips(cleaned: DataFrame, factors: DataFrame,
                 vehicle_types: dict[str, str] = VEHICLE_TYPES) -> DataFrame:
    """Cleaned trips that moved, with factor, CO2, duration, speed and calendar parts."""
    return keep_moving_trips(derive_trip_metrics(attach_emission_factor(cleaned, factors, vehicle_types)))


def enrich_trips_as_coded(cleaned: DataFrame, factors: DataFrame) -> DataFrame:
    """Enrichment with the lookup join as first coded (literal colour keys)."""
    return keep_moving_trips(derive_trip_metrics(attach_factor_by_literal(cleaned, factors)))
