"""Per-trip measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trip_co2_kgs(distance: Column, grams_per_mile: Column) -> Column:
    """Kilograms of CO2: miles times grams per mile, over 1000.  Null propagates."""
    return (distance * grams_per_mile) / F.lit(1000.0)


def average_mph(distance: Column, minutes: Column) -> Column:
    """Miles per hour over ``minutes``; 0.0 when minutes is not positive or null."""
    return F.when(minutes > 0, distance / (minutes / F.lit(60.0))).otherwise(F.lit(0.0))
