"""Estimating a trip's CO2 before it starts.

Where a trip begins and ends says most about its length.  A route's estimate is
the mean CO2 of its earlier trips; routes with few of them lean on what is usual
for trips from the one zone and to the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.operators.enrich import bounded_broadcast

# Trips' worth of evidence that the zones' usual CO2 has against a route's own, and the colour's against a zone's.
PRIOR_TRIPS = 5
# Routes sent to every task, about 50 MB; more are joined by a shuffle.
MAX_BROADCAST_ROUTES = 1_000_000
# Stands for an unknown zone, whose trips are learned from like any zone's.
NO_ZONE = -1


def route_sums(learned: DataFrame) -> DataFrame:
    """``taxi_type, from_zone, to_zone, trips, kg`` of the trips with known CO2, at most one row per route."""
    zones = [F.coalesce(c, F.lit(NO_ZONE)).alias(name) for c, name in (("PULocationID", "from_zone"), ("DOLocationID", "to_zone"))]
    return (learned.filter(F.col("trip_co2_kgs").isNotNull()).groupBy("taxi_type", *zones)
            .agg(F.count("*").alias("trips"), F.sum("trip_co2_kgs").alias("kg")))


def estimate_trip_co2(trips: DataFrame, learned: DataFrame) -> DataFrame:
    """``trips`` with ``estimated_kg``, from ``learned``, trips that are over.

    Only a trip's colour and zones are used.  A zone never learned from counts as
    usual for the colour, and a colour never learned from as usual for all
    trips; without any trips to learn from estimates are 0.
    """
    # A checkpoint, so that the earlier trips are read once for all the sums below.
    routes = route_sums(learned).checkpoint()
    colours = routes.groupBy("taxi_type").agg((F.sum("kg") / F.sum("trips")).alias("usual"))
    overall = routes.agg(F.sum("kg") / F.sum("trips")).first()[0] or 0.0
    zones = {}
    for zone in ("from_zone", "to_zone"):
        sums = routes.groupBy("taxi_type", zone).agg(F.sum("trips").alias("trips"), F.sum("kg").alias("kg")).join(colours, "taxi_type")
        usual = (F.col("kg") + PRIOR_TRIPS * F.col("usual")) / (F.col("trips") + PRIOR_TRIPS)
        zones[zone] = sums.select("taxi_type", zone, (usual - F.col("usual")).alias(f"{zone}_more"))

    found = trips.withColumns({"from_zone": F.coalesce("PULocationID", F.lit(NO_ZONE)), "to_zone": F.coalesce("DOLocationID", F.lit(NO_ZONE))})
    found = found.join(bounded_broadcast(colours), "taxi_type", "left")
    for zone, more in zones.items():
        found = found.join(bounded_broadcast(more, MAX_BROADCAST_ROUTES), ["taxi_type", zone], "left")
    found = found.join(bounded_broadcast(routes, MAX_BROADCAST_ROUTES), ["taxi_type", "from_zone", "to_zone"], "left")
    none = F.lit(0.0)
    of_zones = F.greatest(none, F.coalesce("usual", F.lit(overall)) + F.coalesce("from_zone_more", none) + F.coalesce("to_zone_more", none))
    estimate = (F.coalesce("kg", none) + PRIOR_TRIPS * of_zones) / (F.coalesce("trips", F.lit(0)) + PRIOR_TRIPS)
    return found.select(*[trips[c] for c in trips.columns], estimate.alias("estimated_kg"))
