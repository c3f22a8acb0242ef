"""Keeping stored tables in shape: merged files, and a summary that follows re-delivered months."""

import uuid

import pytest
from pyspark.sql import functions as F

from cabcarbon.operators.cleaning import clean_trips
from cabcarbon.operators.enrich import enrich_trips
from cabcarbon.operators.report import emissions_report
from cabcarbon.plans import compact, summary
from cabcarbon.plans import load as loading
from cabcarbon.plans.storage import open_database
from cabcarbon.session import unsorted_writes
from tests.helpers import fresh_database, ts

YELLOW = "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count bigint, trip_distance double"


def drive(day, miles, hour=8):
    return 1, ts(f"2024-{day} {hour:02}:00:00"), ts(f"2024-{day} {hour:02}:30:00"), 1, float(miles)


def rebuilt(spark, database, factors):
    rows = summary.summarise_emissions(enrich_trips(clean_trips(loading.read_trip_table(spark, database)), factors))
    return sorted(rows.drop("pickup_month", "exact_kg").collect())


def crowded_table(spark, files):
    table = f"{fresh_database(spark)}.stored"
    spark.sql(f"CREATE TABLE {table} (id long, month string) USING parquet PARTITIONED BY (month)")
    spark.range(3).selectExpr("id", "'alone'").coalesce(1).write.insertInto(table)
    for i in range(files):
        spark.range(50).selectExpr(f"id % 7 + {i}", "'2024-01'").coalesce(1).write.insertInto(table)
    return table


def test_small_files_are_merged(spark):
    table = crowded_table(spark, 4)
    rows, alone = sorted(spark.table(table).collect()), spark.table(table).filter("month = 'alone'").inputFiles()
    got = {r.month: tuple(r)[1:] for r in compact.compact_table(spark, table).collect()}
    assert got == {"2024-01": (200, 4, 1), "alone": (3, 1, 1)}
    assert sorted(spark.table(table).collect()) == rows and spark.table(table).filter("month = 'alone'").inputFiles() == alone
    files = sorted(spark.table(table).inputFiles())
    assert {tuple(r)[2:] for r in compact.compact_table(spark, table).collect()} == {(1, 1)} and sorted(spark.table(table).inputFiles()) == files


def test_large_partitions_keep_several_files(spark):
    table = crowded_table(spark, 9)
    rows = sorted(spark.table(table).collect())
    size = compact.partition_files(spark, table).filter("month = '2024-01'").first().bytes
    got = {r.month: r.files_after for r in compact.compact_table(spark, table, file_bytes=size // 3).collect()}
    assert 1 <= got["2024-01"] <= 4 and sorted(spark.table(table).collect()) == rows


def test_a_merge_that_stops_loses_nothing(spark, monkeypatch):
    table = crowded_table(spark, 3)
    rows = sorted(spark.table(table).collect())
    stopped = spark.table(table).withColumn("id", F.raise_error(F.lit("made-up stop")).cast("long"))
    with monkeypatch.context() as stop:
        stop.setattr(type(spark), "table", lambda *_: stopped)
        with pytest.raises(Exception):
            compact.compact_table(spark, table)
    assert sorted(spark.table(table).collect()) == rows
    assert compact.compact_table(spark, table).filter("files_after > 1").isEmpty() and sorted(spark.table(table).collect()) == rows


def test_partitioned_writes_need_no_sort(spark):
    """A sort would hold all rows of a task, however many they are."""
    table = f"{open_database(spark, 'unsorted_' + uuid.uuid4().hex)}.rows"
    spark.sql(f"CREATE TABLE {table} (id bigint, part string) USING parquet PARTITIONED BY (part)")
    explain = f"EXPLAIN INSERT INTO {table} SELECT id, string(id % 2) FROM range(10)"
    assert "Sort" in spark.sql(explain).first()[0]
    with unsorted_writes(spark):
        assert "Sort" not in spark.sql(explain).first()[0]
    assert "Sort" in spark.sql(explain).first()[0]
