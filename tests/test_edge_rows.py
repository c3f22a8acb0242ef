"""Hand-computed edge rows through cleaning and enrichment, in two time zones.

All rows are yellow with a factor of 410 g/mile.  ``outcome`` is the first
rule that removes the row; "moving" marks rows that survive cleaning but not
the moving-trip filter of enrichment.
"""

import pytest
from pyspark.sql import functions as F

from cabcarbon.operators import cleaning, enrich, stats
from tests.helpers import conformed_frame, emission_frame, trip

# (id, pickup, dropoff, miles, riders, fare, outcome, minutes, kg, mph, (hour, weekday, week, month))
EDGE_ROWS = [
    (1, "2024-01-07 10:00:00", "2024-01-07 10:30:00", 10, 1, 10, "kept", 30, 4.1, 20.0, (10, 0, 1, 1)),
    (2, "2024-01-07 10:00:00", "2024-01-07 10:30:00", 10, 1, 10, "duplicate", None, None, None, None),
    (3, "2024-01-07 10:00:00", "2024-01-07 10:30:00", 10, 1, 11, "kept", 30, 4.1, 20.0, (10, 0, 1, 1)),
    (4, None, None, None, None, None, "empty", None, None, None, None),
    (5, "2024-01-08 09:00:00", "2024-01-08 09:15:00", 5, 0, 10, "zero_passengers", None, None, None, None),
    (6, "2024-01-08 09:00:00", "2024-01-08 09:15:00", 5, None, 10, "kept", 15, 2.05, 20.0, (9, 1, 2, 1)),
    (7, "2024-01-08 09:00:00", "2024-01-08 09:15:00", 5, 100, 10, "kept", 15, 2.05, 20.0, (9, 1, 2, 1)),
    (8, "2024-01-08 09:00:00", "2024-01-08 09:15:00", 0, 1, 10, "zero_distance", None, None, None, None),
    (9, "2024-01-08 09:00:00", "2024-01-08 11:00:00", 100, 1, 10, "kept", 120, 41.0, 50.0, (9, 1, 2, 1)),
    (10, "2024-01-08 09:00:00", "2024-01-08 11:00:00", 100.25, 1, 10, "over_100_miles", None, None, None, None),
    (11, "2024-01-08 09:00:00", "2024-01-08 09:15:00", -1.5, 1, 10, "moving", None, None, None, None),
    (12, "2024-01-08 09:00:00", "2024-01-08 09:15:00", None, 1, 10, "moving", None, None, None, None),
    (13, "2024-01-07 10:00:00", "2024-01-08 10:00:00", 24, 1, 10, "kept", 1440, 9.84, 1.0, (10, 0, 1, 1)),
    (14, "2024-01-07 10:00:00", "2024-01-08 10:00:01", 24, 1, 10, "over_one_day", None, None, None, None),
    (15, "2024-01-08 16:00:00", "2024-01-07 10:00:00", 5, 1, 10, "moving", None, None, None, None),
    (16, "2024-01-07 10:00:59", "2024-01-07 10:01:01", 1, 1, 10, "kept", 1, 0.41, 60.0, (10, 0, 1, 1)),
    (17, "2024-01-07 10:00:01", "2024-01-07 10:00:59", 1, 1, 10, "moving", None, None, None, None),
    (18, "2024-03-10 02:30:00", "2024-03-10 03:10:00", 10, 1, 10, "kept", 40, 4.1, 15.0, (2, 0, 10, 3)),
    (19, "2021-01-01 00:00:00", "2021-01-01 00:05:00", 1, 1, 10, "kept", 5, 0.41, 12.0, (0, 5, 53, 1)),
    (20, "2024-12-30 23:00:00", "2024-12-31 01:00:00", 100, 1, 10, "kept", 120, 41.0, 50.0, (23, 1, 1, 12)),
]


@pytest.fixture(params=["UTC", "America/New_York"])
def zoned(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def edge_frame(spark):
    rows = [trip(pickup=r[1], dropoff=r[2], distance=r[3], riders=r[4], fare=r[5], VendorID=r[0])
            for r in EDGE_ROWS]
    # Row 2 copies row 1 exactly, so it also carries row 1's VendorID.
    rows[1] = trip(pickup=EDGE_ROWS[0][1], dropoff=EDGE_ROWS[0][2], distance=10, riders=1, fare=10, VendorID=1)
    # Row 4 is empty in every trip column.
    rows[3] = trip()
    return conformed_frame(spark, rows)


def test_first_failed_rule_of_each_row(zoned):
    groups = cleaning.trip_copies(edge_frame(zoned)).collect()
    by_vendor = {(g.VendorID if g.VendorID is not None else 4): g for g in groups}
    assert by_vendor[1].copies == 2
    for r in EDGE_ROWS:
        if r[0] == 2:
            continue
        expected = r[6] if r[6] not in ("kept", "moving") else None
        assert by_vendor[r[0]].removed_by == expected, r


def test_clean_and_enrich_values(zoned):
    cleaned = cleaning.clean_trips(edge_frame(zoned))
    kept_ids = {row.VendorID for row in cleaned.collect()}
    assert kept_ids == {r[0] for r in EDGE_ROWS if r[6] in ("kept", "moving")}
    enriched = {row.VendorID: row for row in
                enrich.enrich_trips(cleaned, emission_frame(zoned)).collect()}
    # enriched rows keep VendorID, which the test uses as the row id
    assert set(enriched) == {r[0] for r in EDGE_ROWS if r[6] == "kept"}
    for r in EDGE_ROWS:
        if r[6] != "kept":
            continue
        e = enriched[r[0]]
        assert e.duration_minutes == r[7], r
        assert e.trip_co2_kgs == pytest.approx(r[8]), r
        assert e.avg_mph == pytest.approx(r[9]), r
        assert (e.hour_of_day, e.day_of_week, e.week_of_year, e.month_of_year) == r[10], r
        assert e.co2_grams_per_mile == 410


def test_coded_duration_rule_swaps_rows_14_and_15(zoned):
    frame = edge_frame(zoned)
    default_ids = {r.VendorID for r in cleaning.clean_trips(frame).collect()}
    coded_ids = {r.VendorID for r in cleaning.clean_trips(frame, cleaning.CODED_RULES).collect()}
    assert 14 not in default_ids and 14 in coded_ids
    assert 15 in default_ids and 15 not in coded_ids


def test_largest_trip_breaks_ties_by_earliest_pickup(zoned):
    enriched = enrich.enrich_trips(cleaning.clean_trips(edge_frame(zoned)), emission_frame(zoned))
    largest = stats.largest_trip(stats.co2_bucket_stats(enriched, kinds=(), with_largest=True)).collect()
    assert len(largest) == 1
    assert largest[0].trip_co2_kgs == pytest.approx(41.0)
    assert str(largest[0].pickup_datetime) == "2024-01-08 09:00:00"
    ties = stats.largest_trip_ties(enriched).collect()
    assert [(t.max_co2_kgs, t.tied_trips) for t in ties] == [(pytest.approx(41.0), 2)]


def test_derive_trip_metrics_keeps_rows_the_filter_drops(zoned):
    cleaned = cleaning.clean_trips(edge_frame(zoned))
    metrics = {r.VendorID: r for r in enrich.derive_trip_metrics(
        enrich.attach_emission_factor(cleaned, emission_frame(zoned))).collect()}
    assert metrics[17].duration_minutes == 0 and metrics[17].avg_mph == 0.0
    assert metrics[15].duration_minutes < 0 and metrics[15].avg_mph == 0.0
    assert metrics[12].trip_co2_kgs is None
    assert metrics[11].trip_co2_kgs == pytest.approx(-1.5 * 410 / 1000)


def test_wall_clock_text_keeps_fractions(zoned):
    from cabcarbon.functions.time import wall_clock_text
    from tests.helpers import ts
    df = zoned.createDataFrame([(ts("2024-03-10 02:30:00"),), (ts("2024-01-01 10:00:00.5"),),
                                (ts("2024-01-01 10:00:00.000123"),)], "t timestamp_ntz")
    got = [r[0] for r in df.select(wall_clock_text(F.col("t"))).collect()]
    assert got == ["2024-03-10 02:30:00", "2024-01-01 10:00:00.500000", "2024-01-01 10:00:00.000123"]
