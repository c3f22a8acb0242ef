"""Taxis through the day: CO2 by the hour it was emitted, trips under way at once, empty arrivals, late deliveries.

Trips that start or end at one moment are added up before they are put in order,
so a day's order has at most as many rows as the day has moments with a trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.time import calendar_year, minute_boundaries, month_of_year, wall_hours, wall_microseconds, wall_time
from cabcarbon.functions.trip import trip_co2_kgs
from cabcarbon.operators.cleaning import DEFAULT_RULES, CleaningRules, keeps_all
from cabcarbon.operators.enrich import attach_emission_factor, keep_moving_trips
from cabcarbon.operators.rides import RIDE_COLUMNS, UNKNOWN_ZONES
from cabcarbon.schema import TRIP_COLUMNS

HOUR = 3_600_000_000


def pickup() -> Column:
    return F.col("pickup_datetime")


def dropoff() -> Column:
    return F.col("dropoff_datetime")


def hourly_emission_inventory(trips: DataFrame) -> DataFrame:
    """CO2 per colour and clock hour, each trip spread evenly over the time it was driven.

    A trip gives one row for each hour it touches, at most 25 after cleaning.
    """
    start, end = wall_microseconds(pickup()), wall_microseconds(dropoff())
    spans = trips.filter(F.col("trip_co2_kgs").isNotNull()).select("taxi_type", "trip_co2_kgs", start.alias("start"), end.alias("end"),
                                                                   wall_hours(pickup()).alias("first"), wall_hours(dropoff()).alias("last"))
    # A trip that ends on the hour is not driven in that hour.
    hours = F.sequence("first", F.col("last") - (F.col("end") == F.col("last") * HOUR).cast("bigint"))
    driven = spans.withColumn("hour", F.explode(hours))
    here = F.least(F.col("end"), (F.col("hour") + 1) * HOUR) - F.greatest(F.col("start"), F.col("hour") * HOUR)
    return (driven.groupBy("taxi_type", "hour")
            .agg(F.count("*").alias("trips"), F.sum(F.col("trip_co2_kgs") * here / (F.col("end") - F.col("start"))).alias("total_kg"))
            .select("taxi_type", wall_time(F.col("hour")).alias("hour_start"), "trips", "total_kg"))


def _rides(trips: DataFrame) -> DataFrame:
    """One row for each ride, however often it was billed."""
    return trips.select(*RIDE_COLUMNS).distinct()


def _running(changes: DataFrame, *group: str) -> DataFrame:
    """Changes (``change`` at ``moment``) added up by moment, with their total so far within each group as ``level``."""
    order = Window.partitionBy(*group).orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    return (changes.groupBy(*group, "moment").agg(F.sum("change").alias("change"))
            .withColumn("level", F.sum("change").over(order)))


def _change(date: Column, moment: Column, change: int) -> Column:
    return F.struct(date.alias("date"), moment.alias("moment"), F.lit(change).alias("change"))


def peak_taxis_under_way(trips: DataFrame) -> DataFrame:
    """Per colour and date the most trips under way at one moment, and the first such moment.

    A trip is under way from its pickup up to, but not at, its drop-off, on every date it touches.
    """
    first, last = pickup().cast("date"), dropoff().cast("date")
    # Every date after the first begins with the trip under way; one that ends at that very midnight cancels out.
    nights = F.filter(F.sequence(first, last), lambda d: d > first)
    changes = F.concat(F.array(_change(first, pickup(), 1), _change(last, dropoff(), -1)),
                       F.transform(nights, lambda d: _change(d, d.cast("timestamp_ntz"), 1)))
    levels = _running(_rides(trips).select("taxi_type", F.inline(changes)), "taxi_type", "date")
    best = F.max(F.struct("level", -wall_microseconds(F.col("moment")), "moment"))
    return (levels.groupBy("taxi_type", "date").agg(best.alias("best")).filter("best.level > 0")
            .select("taxi_type", "date", F.col("best.level").alias("peak_trips"), F.col("best.moment").alias("peak_time")))


def empty_taxi_arrivals(trips: DataFrame) -> DataFrame:
    """Pickups per colour and zone that no taxi freed there earlier on the same date can take.

    As few as possible are left over: on each date, the most by which pickups so far exceed drop-offs so far.
    """
    def end(zone: str, at: Column, change: int) -> Column:
        return F.struct(F.col(zone).alias("zone"), at.cast("date").alias("date"), at.alias("moment"), F.lit(change).alias("change"),
                        F.lit(int(change > 0)).alias("pickup"))

    ends = _rides(trips).select("taxi_type", F.inline(F.array(end("PULocationID", pickup(), 1), end("DOLocationID", dropoff(), -1))))
    ends = ends.filter(~F.col("zone").isin(*UNKNOWN_ZONES))
    missing = (_running(ends, "taxi_type", "zone", "date").groupBy("taxi_type", "zone", "date")
               .agg(F.greatest(F.max("level"), F.lit(0)).alias("missing"))
               .groupBy("taxi_type", "zone").agg(F.sum("missing").alias("empty_arrivals")))
    counts = ends.groupBy("taxi_type", "zone").agg(F.sum("pickup").alias("pickups"), F.count_if(F.col("pickup") == 0).alias("dropoffs"))
    return (counts.filter("pickups > 0").join(missing, ["taxi_type", "zone"])
            .select("taxi_type", "zone", "pickups", "dropoffs", "empty_arrivals",
                    (F.col("empty_arrivals") / F.col("pickups")).alias("empty_share")))


def late_delivery_revisions(conformed: DataFrame, factors: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """How each month's CO2 grew with every monthly file that brought trips of it.

    A trip belongs to the first file, by name, that carries it.  The few file names are
    numbered, so that trips are still combined by hash before their shuffle.
    """
    names = sorted(r[0] for r in conformed.select("source_file").distinct().collect() if r[0] is not None)
    files = F.array(*map(F.lit, names)) if names else F.array().cast("array<string>")
    trips = conformed.filter(keeps_all(rules)).groupBy(*TRIP_COLUMNS).agg(F.min(F.array_position(files, F.col("source_file"))).alias("file"))
    moving = keep_moving_trips(trips.withColumn("duration_minutes", minute_boundaries(pickup(), dropoff())))
    co2 = trip_co2_kgs(F.col("trip_distance"), F.col("co2_grams_per_mile"))
    month = Window.partitionBy("taxi_type", "year", "month")
    brought = (attach_emission_factor(moving, factors)
               .groupBy("taxi_type", calendar_year(pickup()).alias("year"), month_of_year(pickup()).alias("month"), "file")
               .agg(F.count("*").alias("new_trips"), F.coalesce(F.sum(co2), F.lit(0.0)).alias("new_kg")))
    so_far = F.sum("new_kg").over(month.orderBy("file").rowsBetween(Window.unboundedPreceding, 0))
    # The same order of sums for the whole month, so that its last file reaches exactly 1.
    whole = F.sum("new_kg").over(month.orderBy("file").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return brought.select("taxi_type", "year", "month", F.try_element_at(files, F.col("file").cast("int")).alias("source_file"),
                          "new_trips", "new_kg", so_far.alias("kg_so_far"),
                          F.when(whole != 0, so_far / whole).alias("share_so_far"))
