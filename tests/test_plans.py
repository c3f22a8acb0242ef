"""Physical plans: lookups without trip shuffles, pushed-down filters, no Python in the hot path."""

from cabcarbon import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_factor_lookup_moves_no_trip(spark, sf0001):
    text = plan_text(jobs.attach_emission_factor(spark, sf0001))
    assert "Join" not in text


def test_literal_lookup_join_is_broadcast(spark, sf0001):
    text = plan_text(jobs.attach_factor_by_literal(spark, sf0001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_rules_reach_the_parquet_scan(spark, sf0001):
    text = plan_text(jobs.cleaned_trips(spark, sf0001))
    assert "PushedFilters" in text and "passenger_count" in text.split("PushedFilters")[1]


def test_no_python_evaluation_in_any_table_job(spark, sf0001):
    for name in ("emissions_report", "co2_profiles_all_buckets", "removed_rows_by_rule", "quarantine_removed_trips",
                 "prepare_for_analysis", "monthly_comparison", "approx_distinct_trips", "largest_trip_ties"):
        text = plan_text(getattr(jobs, name)(spark, sf0001))
        assert "EvalPython" not in text and "PythonUDF" not in text, name


def wide_exchanges(plan: str) -> int:
    """Shuffles keyed on more than ten columns: those that move whole trip rows."""
    if "== Final Plan ==" in plan:
        plan = plan.split("== Final Plan ==", 1)[1].split("== Initial Plan ==", 1)[0]
    count = 0
    for line in plan.splitlines():
        if "Exchange hashpartitioning(" in line and "ReusedExchange" not in line:
            keys = line.split("Exchange hashpartitioning(", 1)[1].split("), ", 1)[0]
            count += keys.count(",") >= 10
    return count


def test_report_shuffles_trip_rows_once(spark, sf0001):
    df = jobs.emissions_report(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert wide_exchanges(plan) == 1


def test_dedupe_combines_copies_before_its_shuffle(spark, sf0001):
    # A partial aggregate right below the wide exchange: each task sends one
    # row per distinct trip, however many copies of it the task read.
    df = jobs.cleaned_trips(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    plan = plan.split("== Final Plan ==", 1)[1].split("== Initial Plan ==", 1)[0]
    lines = plan.splitlines()
    wide = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(" in line
            and line.split("Exchange hashpartitioning(", 1)[1].split("), ", 1)[0].count(",") >= 10]
    assert len(wide) == 1
    assert "HashAggregate" in lines[wide[0] + 1]


def test_only_tied_trips_are_sorted_for_the_largest(spark, sf0001):
    for job in (jobs.emissions_report, jobs.largest_trip):
        lines = plan_text(job(spark, sf0001)).splitlines()
        # Below each sort that feeds an aggregate lies the join that keeps trips with the highest CO2.
        for i, line in enumerate(lines):
            if "SortAggregate" in line and "partial_min(struct" in line:
                assert any("BroadcastHashJoin" in below for below in lines[i + 1:i + 4])
        assert "SortAggregate" not in "".join(line for line in lines if "sum(" in line or "count(" in line)


def test_the_largest_trip_takes_one_more_pass_over_the_trips(spark, sf0001):
    df = jobs.emissions_report(spark, sf0001)
    df.collect()
    plan = plan_text(df).split("== Final Plan ==", 1)[1].split("== Initial Plan ==", 1)[0]
    # Deduplicated trips are read for the statistics, then for the trips that reach the highest CO2.
    cells = [line for line in plan.splitlines() if "Exchange hashpartitioning(taxi_type" in line and "hour_of_day" in line
             and "ReusedExchange" not in line]
    assert len(cells) == 1
