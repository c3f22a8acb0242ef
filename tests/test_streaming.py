"""The file stream ends where the batch jobs end, across restarts and replays."""

import pytest
from pyspark.sql import functions as F

from cabcarbon.operators import cleaning, enrich, totals
from cabcarbon.schema import TRIP_COLUMNS
from cabcarbon.sources.tables import read_table
from cabcarbon.streaming.ingest import TripFileStream
from tests.helpers import conformed_frame, emission_frame, trip

FILES = ["yellow_tripdata_2023-03.parquet", "green_tripdata_2023-03.parquet",
         "yellow_tripdata_2023-04.parquet", "green_tripdata_2023-04.parquet",
         "yellow_tripdata_2023-02.parquet"]


def arrive(spark, sf_dir, watch, names):
    for table in ("yellow_trips", "green_trips"):
        rows = read_table(spark, sf_dir, table).filter(F.col("source_file").isin(names))
        rows.write.mode("append").partitionBy("source_file").parquet(watch)


def test_stream_matches_batch_after_restarts(spark, sf0001, scratch):
    watch, out = f"{scratch}/watch", f"{scratch}/out"
    factors = emission_frame(spark)
    stream = TripFileStream(spark, watch, out, factors)
    arrive(spark, sf0001, watch, FILES[:1])
    stream.start().awaitTermination()
    arrive(spark, sf0001, watch, FILES[1:3])
    stream.start().awaitTermination()
    # A restart with nothing new changes nothing.
    stream.start().awaitTermination()
    arrive(spark, sf0001, watch, FILES[3:])
    stream.start().awaitTermination()

    raw = [read_table(spark, sf0001, t).filter(F.col("source_file").isin(FILES)) for t in ("yellow_trips", "green_trips")]
    from cabcarbon.operators.conform import conform_trips
    conformed = conform_trips(raw[0], "yellow").unionByName(conform_trips(raw[1], "green"))
    expected = cleaning.clean_trips(conformed)
    got = stream.cleaned_trips()
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0

    expected_enriched = enrich.enrich_trips(expected, factors)
    got_enriched = stream.enriched_trips()
    assert got_enriched.exceptAll(expected_enriched).count() == 0
    assert expected_enriched.exceptAll(got_enriched).count() == 0

    want = {(r.taxi_type, r.year, r.month): (r.trips, r.total_kg)
            for r in totals.co2_totals_by_year_month(expected_enriched).collect()}
    have = {(r.taxi_type, r.year, r.month): (r.trips, r.total_kg)
            for r in stream.totals_by_year_month().collect()}
    assert set(want) == set(have)
    for key, (trips, kg) in want.items():
        assert have[key][0] == trips and have[key][1] == pytest.approx(kg)


def test_a_trip_seen_before_is_not_added_again(spark, sf0001, scratch):
    watch, out = f"{scratch}/watch", f"{scratch}/out"
    stream = TripFileStream(spark, watch, out)
    arrive(spark, sf0001, watch, FILES[:1])
    stream.start().awaitTermination()
    before = stream.cleaned_trips().count()
    # The same trips delivered again under another file name.
    again = (read_table(spark, sf0001, "yellow_trips").filter(F.col("source_file") == FILES[0])
             .withColumn("source_file", F.lit("yellow_tripdata_2023-09.parquet")))
    again.write.mode("append").partitionBy("source_file").parquet(watch)
    stream.start().awaitTermination()
    assert stream.cleaned_trips().count() == before
    assert stream.cleaned_trips().select(*TRIP_COLUMNS).distinct().count() == before


def test_a_batch_is_compared_with_stored_trips_of_its_days_only(spark, scratch):
    # Made-up trips: only the first two share their colour and day of pickup with the later batch.
    stored = [trip(pickup="2024-01-05 09:00:00", distance=2), trip(distance=3), trip(pickup="2024-01-06 09:00:00", distance=4),
              trip("green", pickup="2024-01-05 09:00:00", distance=5)]
    stream = TripFileStream(spark, f"{scratch}/watch", f"{scratch}/out")
    stream._store_new_trips(conformed_frame(spark, stored), 0)
    later = conformed_frame(spark, [trip(pickup="2024-01-05 23:00:00", distance=2), trip(distance=3)])
    assert {r.trip_distance for r in stream._earlier_trips(later, 1).collect()} == {2.0, 3.0}
    stream._store_new_trips(later, 1)
    assert sorted(r.trip_distance for r in stream.cleaned_trips().collect()) == [2.0, 2.0, 3.0, 4.0, 5.0]


def test_drifted_and_unreadable_files_do_not_stop_the_stream(spark, sf0001, scratch):
    watch = f"{scratch}/watch"
    arrive(spark, sf0001, watch, FILES[1:2])
    rows = read_table(spark, sf0001, "yellow_trips").filter(F.col("source_file") == FILES[0]).drop("source_file")
    drifted = rows.withColumn("passenger_count", F.col("passenger_count").cast("double"))
    drifted.coalesce(1).write.parquet(f"{watch}/{FILES[0]}")
    # Invented for the test: a monthly file that is no Parquet, and a file of another kind.
    for name in (FILES[2], "notes.txt"):
        with open(f"{watch}/{name}", "w") as f:
            f.write("not a table")
    stream = TripFileStream(spark, watch, f"{scratch}/out", max_files=2)
    stream.start().awaitTermination()

    from cabcarbon.operators.conform import conform_trips
    green = read_table(spark, sf0001, "green_trips").filter(F.col("source_file") == FILES[1])
    expected = cleaning.clean_trips(conform_trips(rows, "yellow").unionByName(
        conform_trips(green.drop("source_file"), "green")))
    got = stream.cleaned_trips()
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0
    skipped = stream.file_statuses().filter("status = 'skipped'").collect()
    assert [r.path.rsplit("/", 1)[1] for r in skipped] == [FILES[2]]
    # Two files a batch at most, and few files for each month that a batch brings.
    batches = spark.read.parquet(f"{scratch}/out/files").groupBy("batch_id").count().collect()
    assert max(r["count"] for r in batches) <= 2
    clean = spark.read.parquet(f"{scratch}/out/clean")
    parts = clean.select("batch_id", "pickup_month", F.input_file_name()).distinct().groupBy("batch_id", "pickup_month")
    assert max(r["count"] for r in parts.count().collect()) == 1
