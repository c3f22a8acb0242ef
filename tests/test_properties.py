"""Laws the cleaning jobs keep, on the small table copy with nulls, repeated
rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from cabcarbon import jobs
from cabcarbon.operators import audit, cleaning
from cabcarbon.operators.frames import repeat_rows
from cabcarbon.schema import TRIP_COLUMNS


@pytest.fixture(scope="module")
def odd(data_root):
    """The small table copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def conformed(spark, odd):
    return jobs.conformed_trips(spark, odd).cache()


def per_colour(df):
    return {r[0]: r[1] for r in df.groupBy("taxi_type").count().collect()}


def test_cleaning_is_idempotent(conformed):
    once = cleaning.clean_trips(conformed)
    again = cleaning.clean_trips(once.withColumn("source_file", F.lit(None).cast("string")))
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0


def test_kept_plus_quarantined_is_the_input(conformed):
    cleaned = cleaning.clean_trips(conformed)
    quarantined = cleaning.quarantine_removed_trips(conformed).drop("reason")
    rebuilt = cleaned.unionByName(quarantined)
    original = conformed.select(*TRIP_COLUMNS)
    assert rebuilt.exceptAll(original).count() == 0
    assert original.exceptAll(rebuilt).count() == 0


def test_removed_counts_add_up(conformed):
    removed = cleaning.removed_rows_by_rule(conformed).collect()
    assert len(removed) == 12
    kept = per_colour(cleaning.clean_trips(conformed))
    rows = per_colour(conformed)
    for colour in ("yellow", "green"):
        assert sum(r.removed for r in removed if r.taxi_type == colour) + kept[colour] == rows[colour]
    reasons = {(r.taxi_type, r.reason): r[1] for r in
               cleaning.quarantine_removed_trips(conformed).groupBy("taxi_type", "reason").count()
               .select("taxi_type", "count", "reason").collect()}
    for r in removed:
        assert reasons.get((r.taxi_type, r.rule), 0) == r.removed


def test_summary_agrees_with_the_cleaned_table(conformed):
    summary = {r.taxi_type: r for r in cleaning.cleaning_summary(conformed).collect()}
    kept = per_colour(cleaning.clean_trips(conformed))
    distinct = per_colour(cleaning.dedupe_trips(conformed))
    for colour in ("yellow", "green"):
        s = summary[colour]
        assert s.rows_after == kept[colour] and s.distinct_rows == distinct[colour]
        assert s.rows_before - s.rows_removed == s.rows_after


def test_audit_passes_on_cleaned_trips(conformed):
    assert all(r.passed for r in audit.quality_audit(cleaning.clean_trips(conformed)).collect())
    failing = audit.quality_audit(conformed.drop("source_file")).collect()
    assert not any(r.passed for r in failing)


def test_distinct_estimate_within_two_percent(conformed):
    exact = per_colour(cleaning.dedupe_trips(conformed))
    for r in audit.approx_distinct_trips(conformed).collect():
        assert abs(r.distinct_trips_est / exact[r.taxi_type] - 1) < 0.02


def test_repeat_rows_matches_brute_force(spark):
    counts = [0, 1, 2, 3, 5, 7, 10, 11]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(counts)], "id bigint, n bigint")
    got = sorted(r.id for r in repeat_rows(df, F.col("n"), per_task=3).collect())
    want = sorted(i for i, n in enumerate(counts) for _ in range(n))
    assert got == want


def test_results_do_not_depend_on_partitioning(spark, conformed):
    wide = {tuple(r) for r in cleaning.removed_rows_by_rule(conformed.repartition(13)).collect()}
    narrow = {tuple(r) for r in cleaning.removed_rows_by_rule(conformed.coalesce(1)).collect()}
    assert wide == narrow


def test_repeat_rows_in_place_and_chunked_paths_agree(spark):
    counts = [1, 63, 64, 65, 200, 1000]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(counts)], "id bigint, n bigint")
    got = sorted(r.id for r in repeat_rows(df, F.col("n"), per_task=100, in_place=64).collect())
    assert got == sorted(i for i, n in enumerate(counts) for _ in range(n))
