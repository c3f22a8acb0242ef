"""Monthly files, lookups and exports on disk, in fresh folders."""

import os

import pytest
from pyspark.sql import functions as F

from cabcarbon.operators import enrich, export_analysis
from cabcarbon.plans import load as loading
from cabcarbon.plans import storage
from cabcarbon.schema import ENRICHED_COLUMNS, TRIP_COLUMNS
from cabcarbon.sources import exports
from tests.helpers import emission_frame, fresh_database, ts


def write_month(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}")


GREEN_LONG = ("VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
              "passenger_count bigint, trip_distance double, ehail_fee double, trip_type bigint")
# Reordered and differently cased, with passenger_count as double and an extra column.
GREEN_DOUBLE = ("trip_distance double, PASSENGER_COUNT double, LPEP_PICKUP_DATETIME timestamp_ntz, "
                "lpep_dropoff_datetime timestamp_ntz, vendorid bigint, surplus string")
YELLOW = ("VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
          "passenger_count bigint, trip_distance double, Airport_fee double")


@pytest.fixture
def month_files(spark, scratch):
    root = f"{scratch}/files"
    write_month(spark, root, "green_tripdata_2024-01.parquet",
                [(1, ts("2024-01-05 10:00:00"), ts("2024-01-05 10:20:00"), 2, 3.0, None, 1),
                 (2, ts("2023-12-31 23:50:00"), ts("2024-01-01 00:10:00"), 1, 2.0, None, 2)], GREEN_LONG)
    write_month(spark, root, "green_tripdata_2024-02.parquet",
                [(4.0, 2.5, ts("2024-02-05 10:00:00"), ts("2024-02-05 10:30:00"), 1, "x"),
                 (1.0, 3.5, ts("2024-02-06 10:00:00"), ts("2024-02-06 10:30:00"), 2, "y"),
                 (1.5, float("nan"), ts("2024-02-07 10:00:00"), ts("2024-02-07 10:30:00"), 2, "z")],
                GREEN_DOUBLE)
    write_month(spark, root, "yellow_tripdata_2024-01.parquet",
                [(2, ts("2024-01-09 08:00:00"), ts("2024-01-09 08:30:00"), 1, 7.0, 1.75)], YELLOW)
    # Not Parquet at all: an unreadable month.
    os.makedirs(root, exist_ok=True)
    with open(f"{root}/yellow_tripdata_2024-02.parquet", "wb") as f:
        f.write(b"this is not a parquet file")
    return root


def lookup_csv(spark, scratch, rows):
    path = f"{scratch}/lookup.csv"
    emission_frame(spark, rows).coalesce(1).write.option("header", True) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return path


def test_full_load_is_idempotent(spark, month_files, scratch):
    csv = lookup_csv(spark, scratch, None)
    out = fresh_database(spark)
    first = loading.load_trip_months(spark, month_files, csv, out, years=(2024,), months=(1, 2, 3))
    n1 = first.trips.count()
    second = loading.load_trip_months(spark, month_files, csv, out, years=(2024,), months=(1, 2, 3))
    assert second.trips.count() == n1 == 6
    counts = {r.table_name: r.rows for r in second.row_counts.collect()}
    assert counts == {"yellow_trips": 1, "green_trips": 5, "vehicle_emissions": 4}


def test_factor_join_fails_on_a_repeated_vehicle_type(spark):
    from tests.helpers import conformed_frame, trip
    trips = conformed_frame(spark, [trip(pickup="2024-01-01 10:00:00", dropoff="2024-01-01 10:10:00",
                                         distance=1, riders=1)]).drop("source_file")
    factors = emission_frame(spark, [("yellow_taxi", "gasoline", 1, 1, 410, 2018),
                                     ("yellow_taxi", "hybrid", 1, 1, 200, 2020)])
    with pytest.raises(Exception, match="yellow_taxi"):
        enrich.attach_emission_factor(trips, factors).collect()


def test_literal_join_repeats_or_nulls(spark):
    from tests.helpers import conformed_frame, trip
    trips = conformed_frame(spark, [trip(pickup="2024-01-01 10:00:00", dropoff="2024-01-01 10:10:00",
                                         distance=1, riders=1)]).drop("source_file")
    none = enrich.attach_factor_by_literal(trips, emission_frame(spark)).collect()
    assert [r.co2_grams_per_mile for r in none] == [None]
    twice = emission_frame(spark, [("yellow", "gasoline", 1, 1, 410, 2018), ("yellow", "hybrid", 1, 1, 200, 2020)])
    assert sorted(r.co2_grams_per_mile for r in enrich.attach_factor_by_literal(trips, twice).collect()) == [200, 410]


def test_export_round_trip_keeps_microseconds_and_nulls(spark, scratch):
    from tests.helpers import conformed_frame, trip
    trips = conformed_frame(spark, [
        trip(pickup="2024-01-01 10:00:00.123456", dropoff="2024-01-01 10:31:00", distance=3.3, riders=None),
        trip(taxi_type="green", pickup="2024-01-02 10:00:00", dropoff="2024-01-02 10:05:00", distance=1 / 3,
             riders=2, source_file="green_tripdata_2024-01.parquet"),
    ]).drop("source_file")
    enriched = enrich.enrich_trips(trips, emission_frame(spark))
    root = f"{scratch}/exports"
    exports.write_enriched_exports(enriched, root)
    back = exports.read_enriched_exports(spark, root)
    assert back.columns == list(ENRICHED_COLUMNS)
    assert sorted(map(str, back.collect())) == sorted(map(str, enriched.collect()))
    with pytest.raises(FileNotFoundError, match="taxi_type=blue"):
        exports.read_enriched_exports(spark, root, ("yellow", "blue"))


def test_missing_export_column_is_named(spark):
    frame = spark.createDataFrame([("yellow", "1")], "taxi_type string, trip_distance string")
    with pytest.raises(export_analysis.MissingColumnsError, match="avg_mph"):
        export_analysis.prepare_for_analysis(frame)


def test_coercion_of_junk_cells(spark):
    # Made-up export cells, including deliberately broken ones.
    cells = ["x", "NaN", "", "3.5", "3.0", " 7 ", "1e309", "ｘ", "-", "#VALUE!", None, "1e2"]
    rows = [("yellow", "2024-01-01 10:00:00", "2024-02-30 25:61:00", c, c, c, "1", c, c, c, c) for c in cells]
    cols = ("taxi_type pickup_datetime dropoff_datetime trip_distance trip_co2_kgs duration_minutes avg_mph "
            "hour_of_day day_of_week week_of_year month_of_year").split()
    frame = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    got = export_analysis.coerce_export_values(frame).collect()
    assert [r.hour_of_day for r in got] == [None, None, None, None, 3, 7, None, None, None, None, None, 100]
    assert [r.trip_distance for r in got] == [None, None, None, 3.5, 3.0, 7.0, None, None, None, None, None, 100.0]
    assert all(r.dropoff_datetime is None for r in got)
    assert all(str(r.pickup_datetime) == "2024-01-01 10:00:00" for r in got)
    assert all(r.avg_mph == "1" for r in got)


def test_colour_without_trips_has_no_extremes_and_zero_totals(spark):
    from cabcarbon.operators import stats, totals
    from tests.helpers import conformed_frame, trip
    trips = conformed_frame(spark, [trip(pickup="2024-05-01 10:00:00", dropoff="2024-05-01 10:30:00",
                                         distance=2, riders=1)]).drop("source_file")
    enriched = enrich.enrich_trips(trips, emission_frame(spark))
    ends = stats.bucket_extremes(stats.co2_bucket_stats(enriched)).collect()
    assert {r.taxi_type for r in ends} == {"yellow"}
    monthly_rows = totals.monthly_co2_totals(enriched).collect()
    green = [r for r in monthly_rows if r.taxi_type == "green"]
    assert len(green) == 12 and all(r.total_kg == 0.0 for r in green)
    yellow_may = [r for r in monthly_rows if r.taxi_type == "yellow" and r.month_of_year == 5]
    assert yellow_may[0].total_kg == pytest.approx(0.82)
    comparison = totals.monthly_comparison(totals.monthly_co2_totals(enriched)).collect()
    assert len(comparison) == 12 and sum(r.green_total_kg for r in comparison) == 0.0


def test_append_conformed_aligns_by_name(spark):
    table = f"{fresh_database(spark)}.flags"
    storage.store_table(spark.createDataFrame([(1, 2.0, "a")], "VendorID bigint, trip_distance double, flag string"), table)
    batch = spark.createDataFrame([("b", 3.5, 2.0, "extra")], "FLAG string, Trip_Distance double, vendorid double, x string")
    rows = sorted(storage.append_conformed(batch, table).collect())
    assert [tuple(r) for r in rows] == [(1, 2.0, "a"), (2, 3.5, "b")]


def test_register_views(spark, sf0001):
    from cabcarbon.sources.tables import register_views
    register_views(spark, sf0001)
    assert spark.sql("SELECT count(*) FROM vehicle_emissions").first()[0] == 8


def test_a_rewrite_that_stops_leaves_the_table_whole(spark):
    table = f"{fresh_database(spark)}.numbers"
    storage.store_table(spark.range(1000).selectExpr("id % 500 AS n"), table)
    failing = F.when(F.col("n") == 499, F.raise_error(F.lit("stopped"))).otherwise(F.col("n"))
    stopped = spark.table(table).select(failing.cast("bigint").alias("n"))
    for replace in (storage.store_table, lambda df, t: storage.rewrite_table(spark, t, lambda _: df), storage.append_conformed):
        with pytest.raises(Exception, match="stopped"):
            replace(stopped, table)
        assert spark.table(table).count() == 1000
    before = spark.table(table)
    assert storage.rewrite_table(spark, table, lambda df: df.distinct()).count() == 500
    assert spark.table(table).count() == 500 and before.count() == 1000
    # New columns make the table anew.
    assert storage.rewrite_table(spark, table, lambda df: df.withColumn("m", F.col("n") + 1)).columns == ["n", "m"]


def test_cleaning_again_replaces_trips_and_counts(spark, sf0001):
    from cabcarbon import jobs
    database = fresh_database(spark)
    first = jobs.clean_trips(spark, sf0001, database).count()
    jobs.clean_trips(spark, sf0001, database)
    assert spark.table(f"{database}.cleaned_trips").columns == list(TRIP_COLUMNS)
    assert spark.table(f"{database}.cleaned_trips").count() == first
    assert sum(r.rows_after for r in spark.table(f"{database}.cleaning_summary").collect()) == first


def test_nothing_to_load_still_gives_tables_and_exports(spark, scratch):
    from cabcarbon.plans.run import run_trips_to_report
    csv = lookup_csv(spark, scratch, None)
    out = fresh_database(spark)
    report = run_trips_to_report(spark, f"{scratch}/no-files", csv, out)
    assert report.count() == 0
    manifest = spark.table(f"{out}.ingest_manifest").collect()
    assert len(manifest) == 48 and all(r.status == "skipped" and r.rows == 0 for r in manifest)
    assert exports.read_enriched_exports(spark, f"{storage.database_folder(spark, out)}/exports").count() == 0
    comparison = spark.table(f"{out}.monthly_comparison").collect()
    assert len(comparison) == 12 and all(r.yellow_total_kg == 0.0 for r in comparison)


def damage(root, name, drop_checksums):
    """Overwrites part of a month's data, for the test.

    With its checksums kept, the file system notices first and reports an input error.
    """
    part = next(f for f in os.listdir(f"{root}/{name}") if f.startswith("part"))
    with open(f"{root}/{name}/{part}", "r+b") as f:
        f.seek(200)
        f.write(b"\xff" * 3000)
    for file in os.listdir(f"{root}/{name}"):
        if drop_checksums and file.endswith(".crc"):
            os.remove(f"{root}/{name}/{file}")


def many_green_trips(spark, root, name):
    write_month(spark, root, name, [(i, None, None, i % 5, i * 0.37, None, 1) for i in range(8000)], GREEN_LONG)
