"""CO2 totals per month: the twelve-month series per colour, the side-by-side
comparison, the chart series and totals per actual year and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcarbon.functions.names import month_abbreviation
from cabcarbon.functions.time import calendar_year
from cabcarbon.functions.time import month_of_year as pickup_month
from cabcarbon.operators.frames import literal_frame
from cabcarbon.operators.stats import co2_bucket_stats
from cabcarbon.schema import COLOURS

MONTHS = range(1, 13)


def month_grid(spark: SparkSession, colours=COLOURS) -> DataFrame:
    """``taxi_type, month_of_year`` for every colour and month 1-12."""
    return literal_frame(spark, [(c, m) for c in colours for m in MONTHS], "taxi_type string, month_of_year bigint")


def complete_months(totals: DataFrame, colours=COLOURS) -> DataFrame:
    """``taxi_type, month_of_year, total_kg`` for every colour and month 1-12.

    ``totals`` holds at most one row per colour and month; missing months get
    0.0 and keys outside the grid are dropped.
    """
    return (month_grid(totals.sparkSession, colours).join(totals, ["taxi_type", "month_of_year"], "left")
            .select("taxi_type", "month_of_year",
                    F.coalesce(F.col("total_kg"), F.lit(0.0)).alias("total_kg")))


def monthly_totals_from_stats(stats: DataFrame, colours=COLOURS) -> DataFrame:
    """The twelve-month totals read off bucket statistics of kind ``month``."""
    monthly = (stats.filter(F.col("bucket_kind") == "month")
               .select("taxi_type", F.col("bucket").alias("month_of_year"), "total_kg"))
    return complete_months(monthly, colours)


def monthly_co2_totals(trips: DataFrame, colours=COLOURS) -> DataFrame:
    """Total kg per colour and calendar month of pickup, years pooled, 24 rows."""
    return monthly_totals_from_stats(co2_bucket_stats(trips, kinds=("month",)), colours)


def monthly_comparison(monthly: DataFrame) -> DataFrame:
    """``month, yellow_total_kg, green_total_kg`` from complete monthly totals."""
    def colour_total(colour):
        return F.coalesce(F.sum(F.when(F.col("taxi_type") == colour, F.col("total_kg"))), F.lit(0.0))

    return (monthly.groupBy(F.col("month_of_year").alias("month"))
            .agg(colour_total("yellow").alias("yellow_total_kg"),
                 colour_total("green").alias("green_total_kg")))


def monthly_chart_series(monthly: DataFrame) -> DataFrame:
    """The data of the two-line monthly chart: colour, month, label, total kg."""
    return monthly.select("taxi_type", F.col("month_of_year").alias("month"),
                          month_abbreviation(F.col("month_of_year")).alias("month_label"),
                          "total_kg")


def co2_totals_by_year_month(trips: DataFrame) -> DataFrame:
    """Trips and total kg per colour and actual pickup year and month.

    Only year-months with trips appear; stray years are their own rows.
    """
    p = F.col("pickup_datetime")
    return (trips.groupBy("taxi_type", calendar_year(p).alias("year"), pickup_month(p).alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.coalesce(F.sum("trip_co2_kgs"), F.lit(0.0)).alias("total_kg")))


def flat_fare_co2_share(trips: DataFrame, flat_rate: int = 2) -> DataFrame:
    """Share of each colour's monthly CO2 from airport flat-fare trips, 24 rows.

    Months without CO2 have no share; a trip of unknown tariff is not flat-fare.
    """
    flat = F.sum(F.when(F.col("RatecodeID") == flat_rate, F.col("trip_co2_kgs")))
    sums = trips.groupBy("taxi_type", "month_of_year").agg(flat.alias("flat"), F.sum("trip_co2_kgs").alias("total"))
    total = F.coalesce("total", F.lit(0.0))
    return (month_grid(trips.sparkSession).join(sums, ["taxi_type", "month_of_year"], "left")
            .select("taxi_type", "month_of_year", F.coalesce("flat", F.lit(0.0)).alias("flat_fare_kg"), total.alias("total_kg"))
            .withColumn("flat_fare_share", F.when(F.col("total_kg") != 0, F.col("flat_fare_kg") / F.col("total_kg"))))


def daily_co2_against_usual(trips: DataFrame, weeks: int = 4) -> DataFrame:
    """Each day's CO2 per colour beside the mean of the same weekday in the ``weeks`` before.

    Days without trips have no row and are left out of the means.
    """
    daily = (trips.filter(F.col("trip_co2_kgs").isNotNull())
             .groupBy("taxi_type", F.col("pickup_datetime").cast("date").alias("pickup_date"))
             .agg(F.count("*").alias("trips"), F.sum("trip_co2_kgs").alias("total_kg")))
    day = F.unix_date("pickup_date")
    earlier = Window.partitionBy("taxi_type", F.pmod(day, F.lit(7))).orderBy(day).rangeBetween(-7 * weeks, -7)
    return (daily.withColumn("usual_kg", F.avg("total_kg").over(earlier))
            .withColumn("ratio", F.when(F.col("usual_kg") != 0, F.col("total_kg") / F.col("usual_kg"))))


def zone_co2(trips: DataFrame, zone_column: str = "PULocationID") -> DataFrame:
    """Trips, total and mean kg of CO2 per colour and zone (pickup by default).

    Ranks the zones whose trips emit most.  A busy zone (an airport can hold a
    large share of all trips) is combined on the map side, so it sends one
    partial row per task, not its trips.
    """
    co2 = F.col("trip_co2_kgs")
    return (trips.filter(co2.isNotNull())
            .groupBy("taxi_type", zone_column)
            .agg(F.count(F.lit(1)).alias("trips"), F.sum(co2).alias("total_kg"), F.avg(co2).alias("avg_co2_kgs")))


def pickup_zone_co2(trips: DataFrame) -> DataFrame:
    """``zone_co2`` by pickup zone."""
    return zone_co2(trips, "PULocationID")


def dropoff_zone_co2(trips: DataFrame) -> DataFrame:
    """``zone_co2`` by drop-off zone."""
    return zone_co2(trips, "DOLocationID")


def fleet_factor_scenarios(trips: DataFrame, factors: DataFrame) -> DataFrame:
    """Total CO2 per colour if its fleet drove its miles in each vehicle type.

    Compares the fleets' actual emissions with electric, hybrid, diesel and
    other vehicle types of the lookup.  Miles per colour are one map-side
    combined sum, joined to the lookup's rows repeated for each colour.
    """
    miles = (trips.filter(F.col("trip_distance").isNotNull())
             .groupBy("taxi_type").agg(F.sum("trip_distance").alias("total_miles")))
    colours = F.explode(F.array(*map(F.lit, COLOURS))).alias("taxi_type")
    scenarios = factors.select("vehicle_type", "fuel_type", F.col("co2_grams_per_mile").cast("bigint"), colours)
    return (scenarios.join(miles, "taxi_type")
            .select("taxi_type", "vehicle_type", "fuel_type", "co2_grams_per_mile", "total_miles",
                    (F.col("total_miles") * F.col("co2_grams_per_mile") / F.lit(1000.0)).alias("total_kg")))
