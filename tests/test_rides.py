"""Ride analyses and file previews against figures worked out by hand, on made-up trips."""

import datetime as dt

import pytest

from cabcarbon.operators import rides, totals
from cabcarbon.operators.enrich import enrich_trips
from cabcarbon.plans.load import read_trip_table
from tests.helpers import conformed_frame, emission_frame, trip

MARCH = "yellow_tripdata_2024-03.parquet"


def ride(distance, minute=0, day=4, riders=1, zones=(10, 20), **other):
    start = f"2024-03-{day:02d} 10:{minute:02d}:00"
    return trip(pickup=start, dropoff=start.replace(" 10:", " 11:"), distance=distance, riders=riders, PULocationID=zones[0],
                DOLocationID=zones[1], source_file=MARCH, **other)


@pytest.fixture
def enriched(spark):
    return lambda rows: enrich_trips(conformed_frame(spark, rows), emission_frame(spark))  # yellow: 0.41 kg a mile


def test_shared_rides_pair_from_the_heaviest(enriched):
    # 10:00-10:09 holds 5, 4, 4 and 1 miles: pairs 5+4 and 4+1 save 4 and 1.  The trip at 10:10 stays alone.
    rows = [ride(5), ride(4, 1), ride(4, 2), ride(1, 9), ride(9, 10), ride(5, fare=3), ride(7, riders=3), ride(7, zones=(264, 20))]
    [r] = rides.shared_ride_savings(enriched(rows)).collect()
    assert (r.taxi_type, r.hour_of_day, r.trips, r.pairs) == ("yellow", 10, 5, 2)
    assert r.saved_kg == pytest.approx(5 * 0.41) and r.total_kg == pytest.approx(23 * 0.41)


def test_repeated_rides_count_once(enriched):
    [r] = rides.double_counted_rides(enriched([ride(5), ride(5, fare=3), ride(5, fare=4), ride(2)])).collect()
    assert (r.trips, r.rides, r.repeated_rides) == (4, 2, 1)
    assert r.surplus_kg == pytest.approx(10 * 0.41)


def test_suspect_distance_is_beyond_four_medians(enriched):
    # Twenty trips: the lower of the two middle distances is 2 miles, so 8 miles is usual and 8.1 is not.
    rows = [ride(2, i) for i in range(10)] + [ride(3, i) for i in range(8)] + [ride(8), ride(8.1)]
    few = [ride(1, i, zones=(1, 2)) for i in range(18)] + [ride(50, zones=(1, 2))]
    [r] = rides.suspect_trip_distances(enriched(rows + few)).collect()
    assert (r.trip_distance, r.route_trips, r.typical_distance) == (8.1, 20, 2.0)


def test_tenths_differ_by_at_most_one_trip(enriched):
    got = rides.co2_concentration(enriched([ride(d, d) for d in range(1, 14)])).orderBy("tenth").collect()
    assert [r.trips for r in got] == [2, 2, 2, 1, 1, 1, 1, 1, 1, 1]
    assert [round(r.max_kg / 0.41) for r in got] == [2, 4, 6, 7, 8, 9, 10, 11, 12, 13]
    assert sum(r.share for r in got) == pytest.approx(1)


def test_usual_day_is_the_same_weekday_before(enriched):
    got = {r.pickup_date.day: r for r in totals.daily_co2_against_usual(enriched(
        [ride(2, day=1), ride(90, day=2), ride(4, day=15), ride(9, day=22)])).collect()}
    assert got[1].usual_kg is None and got[1].ratio is None and got[2].usual_kg is None
    assert got[15].ratio == pytest.approx(2) and got[22].usual_kg == pytest.approx(3 * 0.41)
