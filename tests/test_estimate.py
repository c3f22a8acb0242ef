"""Estimates of a trip's CO2: figures worked out by hand on made-up trips, and the error on later trips."""

import pytest
from pyspark.sql import functions as F

from cabcarbon import jobs
from cabcarbon.operators.estimate import estimate_trip_co2

TRIPS = "taxi_type string, PULocationID long, DOLocationID long, trip_co2_kgs double"


def test_estimates_lean_on_zones_where_routes_are_new(spark):
    learned = spark.createDataFrame([("yellow", 1, 2, 4.0)] * 5 + [("yellow", 3, 4, 2.0)] * 5 + [("yellow", None, 4, None)], TRIPS)
    asked = [("yellow", 1, 2), ("yellow", 1, 9), ("yellow", None, None), ("green", 1, 2), (None, 1, 2), ("yellow", 1, 2)]
    trips = spark.createDataFrame([(*a, 7.0) for a in asked], TRIPS)
    got = [(r.PULocationID, r.taxi_type, r.estimated_kg) for r in estimate_trip_co2(trips, learned).collect()]
    # Usual: 3.  Zone 1 and zone 2 are each (5 * 4 + 5 * 3) / 10 = 3.5, so their route is (5 * 4 + 5 * 4) / 10.
    assert sorted(got, key=str) == sorted([(1, "yellow", 4.0), (1, "yellow", 4.0), (1, "yellow", 3.5), (None, "yellow", 3.0),
                                           (1, "green", 3.0), (1, None, 3.0)], key=str)


def test_nothing_to_learn_from(spark):
    trips = spark.createDataFrame([("yellow", 1, 2, 7.0)], TRIPS)
    assert estimate_trip_co2(trips, trips.limit(0)).first().estimated_kg == 0
    assert estimate_trip_co2(trips.limit(0), trips).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_errors_are_under_half_of_those_of_the_mean(spark, data_root, size):
    tables = f"{data_root}/{size}"
    enriched = jobs.enriched_trips(spark, tables).filter("trip_co2_kgs IS NOT NULL")
    later = F.col("pickup_datetime") >= "2024-10-01"
    means = enriched.filter(~later).groupBy("taxi_type").agg(F.avg("trip_co2_kgs").alias("mean"))
    rows = jobs.estimate_trip_co2(spark, tables)
    error, usual, count = rows.join(means, "taxi_type").agg(
        F.sum(F.pow(F.col("estimated_kg") - F.col("trip_co2_kgs"), 2)), F.sum(F.pow(F.col("mean") - F.col("trip_co2_kgs"), 2)), F.count("*")).first()
    assert error <= usual / 2 and count == enriched.filter(later).count()
    assert rows.filter("estimated_kg IS NULL OR isnan(estimated_kg) OR estimated_kg < 0").isEmpty()
