"""Reading numbers and timestamps from text cells, against plain Python."""

import math
import datetime as dt
import re
from functools import reduce
from operator import add

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabcarbon.functions.numbers import DECIMAL_TEXT, finite_number, wall_clock_timestamp, whole_number

CELL_ALPHABET = "0123456789+-.eE xNa\\t"


def python_number(cell):
    if cell is None:
        return None
    t = cell.strip(" \t\n\r\f\v")
    if not re.fullmatch(DECIMAL_TEXT[1:-1], t):
        return None
    value = float(t)
    return value if math.isfinite(value) else None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=CELL_ALPHABET, max_size=8),
                          st.from_regex(r"[+-]?[0-9]{1,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,3})?", fullmatch=True)),
                min_size=40, max_size=40))
def test_finite_number_matches_python(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(finite_number(F.col("c"))).collect()]
    want = [python_number(c) for c in cells]
    assert got == want


def test_whole_numbers_and_timestamps(spark):
    cells = ["7", "7.0", "3.5", "-0", "1e20", "12e-1", "120e-1"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(whole_number(finite_number(F.col("c")))).collect()]
    assert got == [7, 7, None, 0, None, None, 12]
    stamps = ["2024-02-29 23:59:59", "2023-02-29 10:00:00", "2024-01-01 10:00:00.1234567",
              "2024-01-01T10:00:00", " 2024-01-01 10:00:00.5 ", "2024-1-01 10:00:00"]
    df = spark.createDataFrame([(c,) for c in stamps], "c string")
    got = [None if r[0] is None else str(r[0]) for r in df.select(wall_clock_timestamp(F.col("c"))).collect()]
    assert got == ["2024-02-29 23:59:59", None, None, None, "2024-01-01 10:00:00.500000", None]


def test_fixed_decimals_rounds_once_and_halves_up(spark):
    from cabcarbon.functions.numbers import fixed_decimals
    values = [1.5660425, 1.5660424999999998, 1.56604249, 0.0000005, -0.5, 37.2, 1e300, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(fixed_decimals(F.col("v"))).collect()]
    assert got == ["1.566043", "1.566042", "1.566042", "0.000001", "-0.500000", "37.200000", None, None]


def test_report_means_do_not_depend_on_the_order_of_sums(spark):
    from cabcarbon.operators.report import emissions_report
    # 11.000005 kg over ten trips; added up one by one, doubles come to a little less, whose tenth rounds down.
    kilograms = [1.48, 0.57, 1.34, 1.44, 1.6, 0.73, 1.28, 0.67, 1.2, 0.690005]
    assert reduce(add, kilograms) / 10 < 1.1000005
    at = dt.datetime(2024, 5, 6, 7)
    trips = spark.createDataFrame(
        [("yellow", at, at, 1.0, 5, kg, 7, 1, 19, 5) for kg in kilograms],
        "taxi_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, trip_distance double, duration_minutes bigint, "
        "trip_co2_kgs double, hour_of_day bigint, day_of_week bigint, week_of_year bigint, month_of_year bigint")
    report = {r.metric: (r.bucket, r.value, r.value_text) for r in emissions_report(trips).collect()}
    assert len(report) == 9
    assert report["heaviest_weekday"] == ("Monday", 1.1000005, "1.100001")
    assert report["largest_trip"] == ("2024-05-06 07:00:00", max(kilograms), f"{max(kilograms):.6f}")
