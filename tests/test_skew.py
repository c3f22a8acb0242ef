"""A trip repeated a quarter of a million times: exact results, no hot task."""

from pyspark.sql import functions as F

from cabcarbon.operators import cleaning
from cabcarbon.operators.frames import COPIES_PER_TASK
from cabcarbon.schema import CONFORMED_FIELDS
from tests.helpers import conformed_frame, trip

HOT_COPIES = 250_001


def hot_frame(spark):
    """Made-up trips: one copied HOT_COPIES times, plus a few ordinary ones."""
    hot = trip(pickup="2024-01-08 09:00:00", dropoff="2024-01-08 09:15:00", distance=2, riders=1, fare=9)
    names = [name for name, _ in CONFORMED_FIELDS]
    base = conformed_frame(spark, [hot])
    copies = spark.range(HOT_COPIES).crossJoin(base).select(*names)
    others = conformed_frame(spark, [
        trip(pickup="2024-01-09 09:00:00", dropoff="2024-01-09 09:20:00", distance=3, riders=2, fare=12),
        trip(pickup="2024-01-09 10:00:00", dropoff="2024-01-09 10:20:00", distance=0, riders=2, fare=5),
    ])
    return copies.unionByName(others)


def test_hot_trip_is_deduplicated_and_quarantined_exactly(spark):
    assert HOT_COPIES > 2 * COPIES_PER_TASK
    conformed = hot_frame(spark)
    assert cleaning.clean_trips(conformed).count() == 2
    reasons = {r.reason: r["count"] for r in
               cleaning.quarantine_removed_trips(conformed).groupBy("reason").count().collect()}
    assert reasons == {"duplicate": HOT_COPIES - 1, "zero_distance": 1}
    removed = {r.rule: r.removed for r in cleaning.removed_rows_by_rule(conformed).collect()
               if r.taxi_type == "yellow"}
    assert removed["duplicate"] == HOT_COPIES - 1 and removed["zero_distance"] == 1


def test_hot_trip_copies_spread_over_tasks(spark):
    conformed = hot_frame(spark)
    quarantined = cleaning.quarantine_removed_trips(conformed).filter(F.col("reason") == "duplicate")
    per_task = quarantined.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(per_task) == HOT_COPIES - 1
    assert max(per_task) <= COPIES_PER_TASK


def test_stream_collapses_a_hot_trip_within_a_batch(spark, scratch):
    from cabcarbon.streaming.ingest import TripFileStream

    watch, out = f"{scratch}/watch", f"{scratch}/out"
    conformed = hot_frame(spark)
    raw = conformed.select(F.col("VendorID"), F.col("pickup_datetime").alias("tpep_pickup_datetime"),
                           F.col("dropoff_datetime").alias("tpep_dropoff_datetime"), "passenger_count",
                           "trip_distance", "fare_amount",
                           F.lit("yellow_tripdata_2024-01.parquet").alias("source_file"))
    raw.write.partitionBy("source_file").parquet(watch)
    stream = TripFileStream(spark, watch, out, colours=("yellow",))
    stream.start().awaitTermination()
    assert stream.cleaned_trips().count() == 2
