"""Turning the enriched-trip CSV export back into analysable rows.

Every export cell is text.  The analysis needs ten columns; numbers are read
strictly (junk becomes null, no row is lost) and rows that cannot be
analysed are filtered out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.numbers import finite_number, wall_clock_timestamp, whole_number
from cabcarbon.functions.time import day_of_week, hour_of_day, iso_week, minute_boundaries, month_of_year
from cabcarbon.functions.trip import average_mph, trip_co2_kgs
from cabcarbon.operators.enrich import factor_column, factor_per_colour

# Columns the analysis cannot do without.
REQUIRED_EXPORT_COLUMNS = (
    "pickup_datetime", "dropoff_datetime", "trip_distance", "trip_co2_kgs", "duration_minutes",
    "avg_mph", "hour_of_day", "day_of_week", "week_of_year", "month_of_year",
)


class MissingColumnsError(ValueError):
    """An export lacks columns the analysis needs."""


def export_column_check(exports: DataFrame) -> DataFrame:
    """``column_name, present`` for each required column, matched exactly.

    Raises ``MissingColumnsError`` listing the missing names, if any.
    """
    present = set(exports.columns)
    missing = [c for c in REQUIRED_EXPORT_COLUMNS if c not in present]
    if missing:
        raise MissingColumnsError(f"export is missing required columns: {', '.join(missing)}")
    spark = exports.sparkSession
    return spark.createDataFrame([(c, c in present) for c in REQUIRED_EXPORT_COLUMNS],
                                 "column_name string, present boolean")


def require_export_columns(exports: DataFrame) -> None:
    """Raise ``MissingColumnsError`` unless every required column is present."""
    export_column_check(exports)


def coerce_export_values(exports: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Numbers and timestamps from the export's text cells, one row per export row.

    Measures become doubles, calendar parts bigints when whole, timestamps
    ``timestamp_ntz``; anything else is null.  ``avg_mph`` stays text.
    Columns named in ``more`` are added as doubles.
    """
    require_export_columns(exports)
    text = {c: F.col(c).cast("string") for c in exports.columns}
    return exports.select(
        F.col("taxi_type"),
        wall_clock_timestamp(text["pickup_datetime"]).alias("pickup_datetime"),
        wall_clock_timestamp(text["dropoff_datetime"]).alias("dropoff_datetime"),
        finite_number(text["trip_distance"]).alias("trip_distance"),
        finite_number(text["trip_co2_kgs"]).alias("trip_co2_kgs"),
        finite_number(text["duration_minutes"]).alias("duration_minutes"),
        F.col("avg_mph"),
        *[whole_number(finite_number(text[c])).alias(c)
          for c in ("hour_of_day", "day_of_week", "week_of_year", "month_of_year")],
        *[finite_number(text[c]).alias(c) for c in more],
    )


def prepare_for_analysis(exports: DataFrame) -> DataFrame:
    """Coerced export rows fit for analysis: known times, distance and CO2,
    positive distance and duration, and CO2 of at least zero."""
    coerced = coerce_export_values(exports)
    return coerced.filter(
        F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull()
        & (F.col("trip_distance") > 0) & (F.col("duration_minutes") > 0)
        & (F.col("trip_co2_kgs") >= 0))


def expected_cells() -> dict[str, Column]:
    """What each derived column of a coerced export row should hold; null if a cell it needs is null."""
    pickup, dropoff, distance = F.col("pickup_datetime"), F.col("dropoff_datetime"), F.col("trip_distance")
    minutes = minute_boundaries(pickup, dropoff)
    return {
        "co2_grams_per_mile": F.col("factor"),
        "trip_co2_kgs": trip_co2_kgs(distance, F.col("co2_grams_per_mile")),
        "duration_minutes": minutes,
        "avg_mph": F.when(minutes.isNotNull() & distance.isNotNull(), average_mph(distance, minutes)),
        "hour_of_day": hour_of_day(pickup),
        "day_of_week": day_of_week(pickup),
        "week_of_year": iso_week(pickup),
        "month_of_year": month_of_year(pickup),
    }


def export_consistency(exports: DataFrame, factors: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Per colour and derived column, how many export rows still follow from their trip and the lookup.

    One aggregation counts all columns.  A row is unreadable for a column if the
    stored or the expected value is null.
    """
    cells = (coerce_export_values(exports, more=("co2_grams_per_mile",)).withColumn("avg_mph", finite_number(F.col("avg_mph")))
             .withColumn("factor", factor_column(factor_per_colour(factors))))
    counts = []
    for name, expected in expected_cells().items():
        gap = F.abs(F.col(name) - expected)
        counts.append(F.struct(F.lit(name).alias("column_name"), F.count("*").alias("rows"),
                               F.count_if(gap.isNull()).alias("unreadable"), F.count_if(gap > tolerance).alias("mismatched"),
                               F.count_if(gap <= tolerance).alias("matched")))
    return cells.groupBy("taxi_type").agg(F.array(*counts).alias("counts")).select("taxi_type", F.inline("counts"))
