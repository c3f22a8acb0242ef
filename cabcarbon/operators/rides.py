"""Rides behind the trip rows: billed more than once, shareable, carrying several
passengers, or with a distance that the route does not explain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.time import wall_minutes

# Trip rows equal in these are one ride; corrected fares and other details may differ.
RIDE_COLUMNS = ("taxi_type", "VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
                "trip_distance")
ROUTE = ("taxi_type", "PULocationID", "DOLocationID")
UNKNOWN_ZONES = (264, 265)


def known_route() -> Column:
    """True for trips whose pickup and drop-off zones are both known."""
    return ~F.col("PULocationID").isin(*UNKNOWN_ZONES) & ~F.col("DOLocationID").isin(*UNKNOWN_ZONES)


def co2_per_passenger_mile(trips: DataFrame) -> DataFrame:
    """CO2 per passenger-mile for each colour and pickup hour.

    Trips without CO2 or a positive passenger count are left out.  The ratio is
    that of the sums, so long trips weigh more than short ones.
    """
    return (trips.filter((F.col("passenger_count") > 0) & F.col("trip_co2_kgs").isNotNull())
            .groupBy("taxi_type", "hour_of_day")
            .agg(F.count("*").alias("trips"), F.sum(F.col("passenger_count") * F.col("trip_distance")).alias("passenger_miles"),
                 F.sum("trip_co2_kgs").alias("total_kg"))
            .withColumn("kg_per_passenger_mile", F.col("total_kg") / F.col("passenger_miles")))


def double_counted_rides(trips: DataFrame) -> DataFrame:
    """Per colour, the CO2 counted more than once because a ride has several trip rows."""
    rides = trips.groupBy(*RIDE_COLUMNS).agg(F.count("*").alias("rows"), F.max("trip_co2_kgs").alias("kg"))

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(rows * F.col("kg")), F.lit(0.0))

    return rides.groupBy("taxi_type").agg(
        F.sum("rows").alias("trips"), F.count("*").alias("rides"), F.count_if(F.col("rows") > 1).alias("repeated_rides"),
        total(F.col("rows")).alias("total_kg"), total(F.col("rows") - 1).alias("surplus_kg"))


def shared_ride_savings(trips: DataFrame, most_passengers: int = 2, slot_minutes: int = 10) -> DataFrame:
    """CO2 saved per colour and pickup hour if trips starting together on a route had been shared in pairs.

    Within a route and clock slot the heaviest trip pairs with the next one, and
    so on; each pair saves its lighter trip.  Trips of equal CO2 are counted
    before they are ranked, so a busy slot sends one row for each value.
    """
    rides = (trips.filter(F.col("passenger_count").between(1, most_passengers) & F.col("trip_co2_kgs").isNotNull() & known_route())
             .groupBy(*RIDE_COLUMNS, "hour_of_day").agg(F.max("trip_co2_kgs").alias("kg")))
    slot = F.floor(wall_minutes(F.col("pickup_datetime")) / slot_minutes).alias("slot")
    alike = rides.groupBy(*ROUTE, slot, "hour_of_day", "kg").agg(F.count("*").alias("trips"))
    order = Window.partitionBy(*ROUTE, "slot", "hour_of_day").orderBy(F.desc("kg"))
    last = F.sum("trips").over(order.rowsBetween(Window.unboundedPreceding, 0))
    # Every second place is the lighter trip of a pair.
    second = F.floor(F.col("last") / 2) - F.floor((F.col("last") - F.col("trips")) / 2)
    return (alike.withColumn("last", last).withColumn("pairs", second).groupBy("taxi_type", "hour_of_day")
            .agg(F.sum("trips").alias("trips"), F.sum("pairs").alias("pairs"),
                 F.sum(F.col("trips") * F.col("kg")).alias("total_kg"), F.sum(F.col("pairs") * F.col("kg")).alias("saved_kg")))


def suspect_trip_distances(trips: DataFrame, factor: float = 4.0, least_trips: int = 20) -> DataFrame:
    """Trips metered at more than ``factor`` times their route's median distance.

    Routes with fewer than ``least_trips`` trips have no usual distance.  The
    median is exact (the lower one of two middle values); tasks send each
    route's distinct distances with their counts, and the few figures per route
    are joined back to the trips.
    """
    known = trips.filter(known_route())
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY trip_distance)")
    routes = (known.groupBy(*ROUTE).agg(F.count("*").alias("route_trips"), median.alias("typical_distance"))
              .filter(F.col("route_trips") >= least_trips))
    return (known.join(routes, list(ROUTE)).filter(F.col("trip_distance") > factor * F.col("typical_distance"))
            .select("taxi_type", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "trip_distance",
                    "trip_co2_kgs", "route_trips", "typical_distance"))


def co2_concentration(trips: DataFrame, cells_per_kg: int = 100) -> DataFrame:
    """Share of each colour's CO2 that each tenth of its trips causes, lightest first.

    Tenths differ by at most one trip, the larger ones first.  Trips are counted
    by CO2 value; places in the order come from the totals of small ranges of
    CO2 and the counts within each range, so no task sorts a colour's trips.
    """
    values = (trips.filter(F.col("trip_co2_kgs").isNotNull()).groupBy("taxi_type", F.col("trip_co2_kgs").alias("kg"))
              .agg(F.count("*").alias("n")).withColumn("cell", F.floor(F.col("kg") * cells_per_kg)))
    colour = Window.partitionBy("taxi_type")
    cells = values.groupBy("taxi_type", "cell").agg(F.sum("n").alias("in_cell"))
    cells = cells.select("taxi_type", "cell", F.sum("in_cell").over(colour).alias("all"),
                         (F.sum("in_cell").over(colour.orderBy("cell")) - F.col("in_cell")).alias("before"))
    inside = F.sum("n").over(Window.partitionBy("taxi_type", "cell").orderBy("kg"))
    placed = values.withColumn("inside", inside).join(cells, ["taxi_type", "cell"])
    placed = placed.withColumn("last", F.col("before") + F.col("inside")).withColumn(
        "tenth", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(10).cast("bigint"))))

    def end(tenth: Column) -> Column:
        return F.floor(F.col("all") / 10) * tenth + F.least(tenth, F.col("all") % 10)

    here = F.least("last", end(F.col("tenth"))) - F.greatest(F.col("last") - F.col("n"), end(F.col("tenth") - 1))
    tenths = (placed.withColumn("here", here).filter("here > 0").groupBy("taxi_type", "tenth")
              .agg(F.sum("here").alias("trips"), F.max("kg").alias("max_kg"), F.sum(F.col("here") * F.col("kg")).alias("total_kg")))
    whole = F.sum("total_kg").over(colour)
    return tenths.withColumn("share", F.when(whole != 0, F.col("total_kg") / whole))
