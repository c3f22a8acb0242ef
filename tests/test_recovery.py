"""Stops and failures part-way through: nothing lost, nothing repeated."""

import pytest
from pyspark.sql import functions as F

from cabcarbon.operators import cleaning
from cabcarbon.operators.conform import conform_trips
from cabcarbon.plans.run import OutdatedStageError, run_trips_to_report
from cabcarbon.sources.tables import read_table
from cabcarbon.streaming.ingest import TripFileStream
from tests.helpers import emission_frame, fresh_database

FILES = ["yellow_tripdata_2024-05.parquet", "green_tripdata_2024-05.parquet", "yellow_tripdata_2024-06.parquet"]


class FailingOnce(TripFileStream):
    """Fails the first batch after its cleaned rows are written, as a crash would."""

    failed = False

    def _store_derived(self, batch_id):
        if not FailingOnce.failed:
            FailingOnce.failed = True
            raise RuntimeError("stopped mid-batch")
        super()._store_derived(batch_id)


def test_replayed_batch_neither_loses_nor_repeats(spark, sf0001, scratch):
    watch, out = f"{scratch}/watch", f"{scratch}/out"
    for table in ("yellow_trips", "green_trips"):
        (read_table(spark, sf0001, table).filter(F.col("source_file").isin(FILES))
         .write.mode("append").partitionBy("source_file").parquet(watch))
    factors = emission_frame(spark)
    stream = FailingOnce(spark, watch, out, factors)
    with pytest.raises(Exception):
        stream.start().awaitTermination()
    stream.start().awaitTermination()

    raw = [read_table(spark, sf0001, t).filter(F.col("source_file").isin(FILES)) for t in ("yellow_trips", "green_trips")]
    expected = cleaning.clean_trips(conform_trips(raw[0], "yellow").unionByName(conform_trips(raw[1], "green")))
    got = stream.cleaned_trips()
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    assert stream.enriched_trips().count() > 0
    totals = stream.totals_by_year_month().agg(F.sum("trips")).first()[0]
    assert totals == stream.enriched_trips().count()


def test_run_resumes_after_a_stop_between_stages(spark, sf0001, scratch):
    files = f"{scratch}/files"
    for table in ("yellow_trips", "green_trips"):
        read_table(spark, sf0001, table).write.mode("append").partitionBy("source_file").parquet(files)
    csv = f"{scratch}/lookup.csv"
    read_table(spark, sf0001, "vehicle_emissions").coalesce(1).write.option("header", True).csv(csv)
    layout = "source_file={name}"

    stopped = fresh_database(spark)
    assert run_trips_to_report(spark, files, csv, stopped, layout=layout, stages=("load", "clean")) is None
    resumed = run_trips_to_report(spark, files, csv, stopped, layout=layout)
    fresh = run_trips_to_report(spark, files, csv, fresh_database(spark), layout=layout)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, fresh.collect()))
    assert resumed.count() == 18
    again = run_trips_to_report(spark, files, csv, stopped, layout=layout, resume=False)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, fresh.collect()))

    # Another month in the same folder gives that month's report, not the stored one.
    may = run_trips_to_report(spark, files, csv, stopped, months=(5,), layout=layout).collect()
    assert sorted(map(tuple, may)) != sorted(map(tuple, fresh.collect()))


def test_no_stage_builds_on_an_outdated_one(spark, sf0001, scratch):
    files, csv, database = f"{scratch}/files", f"{scratch}/lookup.csv", fresh_database(spark)
    read_table(spark, sf0001, "vehicle_emissions").coalesce(1).write.option("header", True).csv(csv)
    may = read_table(spark, sf0001, "yellow_trips").filter(F.col("source_file") == FILES[0]).drop("source_file")
    may.limit(50).write.parquet(f"{files}/{FILES[0]}")
    first = run_trips_to_report(spark, files, csv, database).collect()

    may.write.mode("overwrite").parquet(f"{files}/{FILES[0]}")
    for stage in ("clean", "export", "analyse"):
        with pytest.raises(OutdatedStageError, match="load"):
            run_trips_to_report(spark, files, csv, database, stages=(stage,))
    assert run_trips_to_report(spark, files, csv, database, stages=()) is None
    second = run_trips_to_report(spark, files, csv, database).collect()
    assert sorted(map(tuple, first)) != sorted(map(tuple, second))
