"""Taxis through the day and late deliveries against figures worked out by hand, on made-up trips."""

import datetime as dt

import pytest

from cabcarbon.operators import movements
from cabcarbon.operators.enrich import enrich_trips
from tests.helpers import conformed_frame, emission_frame, trip


def drive(start, end, distance=10, zones=(10, 20), **other):
    return trip(pickup=f"2024-03-{start}", dropoff=f"2024-03-{end}", distance=distance, riders=1, PULocationID=zones[0],
                DOLocationID=zones[1], **other)


@pytest.fixture
def enriched(spark):
    return lambda rows: enrich_trips(conformed_frame(spark, rows), emission_frame(spark))  # yellow: 0.41 kg a mile


def test_co2_is_spread_over_the_hours_driven(enriched):
    rows = [drive("04 10:50:00", "04 11:20:00"), drive("04 10:30:00", "04 11:00:00"), drive("04 23:59:59.5", "05 00:00:00.5")]
    got = {r.hour_start: (r.trips, r.total_kg / 4.1) for r in movements.hourly_emission_inventory(enriched(rows)).collect()}
    assert got == {dt.datetime(2024, 3, 4, 10): (2, pytest.approx(4 / 3)), dt.datetime(2024, 3, 4, 11): (1, pytest.approx(2 / 3)),
                   dt.datetime(2024, 3, 4, 23): (1, pytest.approx(1 / 2)), dt.datetime(2024, 3, 5): (1, pytest.approx(1 / 2))}


def test_trips_under_way_across_midnight(enriched):
    rows = [drive("04 23:50:00", "05 00:20:00"), drive("05 00:10:00", "05 00:30:00"), drive("05 00:10:00", "05 00:30:00", fare=3),
            drive("05 00:30:00", "06 00:00:00"), drive("06 08:00:00", "06 08:30:00")]
    got = {r.date.day: (r.peak_trips, r.peak_time) for r in movements.peak_taxis_under_way(enriched(rows)).collect()}
    assert got == {4: (1, dt.datetime(2024, 3, 4, 23, 50)), 5: (2, dt.datetime(2024, 3, 5, 0, 10)), 6: (1, dt.datetime(2024, 3, 6, 8))}


def test_pickups_without_a_free_taxi(enriched):
    rows = [drive("04 09:00:00", "04 09:20:00", zones=(7, 264)), drive("04 09:30:00", "04 09:50:00", zones=(7, 264)),
            drive("04 09:00:00", "04 09:10:00", zones=(264, 7)), drive("05 08:00:00", "05 08:10:00", zones=(7, 8)),
            drive("05 08:10:00", "05 08:30:00", zones=(8, 7))]
    got = {r.zone: tuple(r)[2:] for r in movements.empty_taxi_arrivals(enriched(rows)).collect()}
    # Zone 7 lacks one taxi on each day; in zone 8 a taxi is freed at the moment of the pickup.
    assert got == {7: (3, 2, 2, pytest.approx(2 / 3)), 8: (1, 1, 0, 0.0)}


def test_a_trip_belongs_to_the_first_file_that_brings_it(spark):
    march, april, may = (f"yellow_tripdata_2024-0{m}.parquet" for m in (3, 4, 5))
    rows = [drive("04 10:00:00", "04 11:00:00", 30, source_file=april), drive("04 10:00:00", "04 11:00:00", 30, source_file=march),
            drive("31 23:00:00", "31 23:30:00", 10, source_file=april), drive("31 23:00:00", "31 23:30:00", 10, source_file=may),
            drive("31 22:00:00", "31 22:30:00", 0, source_file=may)]
    got = movements.late_delivery_revisions(conformed_frame(spark, rows), emission_frame(spark)).orderBy("source_file").collect()
    assert [(r.source_file, r.month, r.new_trips, r.share_so_far) for r in got] == [(march, 3, 1, pytest.approx(0.75)), (april, 3, 1, 1.0)]
    assert got[1].kg_so_far == pytest.approx(16.4)
