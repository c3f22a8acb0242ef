"""Every job with expected-result SQL returns what the SQL returns, at sf0.01."""

import pytest

from cabcarbon import jobs
from cabcarbon.operators import (
    audit_sql,
    cleaning_sql,
    conform_sql,
    enrich_sql,
    export_analysis_sql,
    movements_sql,
    report_sql,
    rides_sql,
    stats_sql,
    totals_sql,
)
from tests.compare import compare_with_sql, duckdb_over

CASES = {
    "hourly_emission_inventory": (jobs.hourly_emission_inventory, movements_sql.HOURLY_EMISSION_INVENTORY_SQL),
    "peak_taxis_under_way": (jobs.peak_taxis_under_way, movements_sql.PEAK_TAXIS_UNDER_WAY_SQL),
    "empty_taxi_arrivals": (jobs.empty_taxi_arrivals, movements_sql.EMPTY_TAXI_ARRIVALS_SQL),
    "late_delivery_revisions": (jobs.late_delivery_revisions, movements_sql.LATE_DELIVERY_REVISIONS_SQL),
    "conform_trip_schema": (jobs.conform_trip_schema, conform_sql.CONFORM_TRIP_SCHEMA_SQL),
    "dedupe_trips": (jobs.dedupe_trips, cleaning_sql.DEDUPE_TRIPS_SQL),
    "drop_empty_trips": (jobs.drop_empty_trips, cleaning_sql.DROP_EMPTY_TRIPS_SQL),
    "drop_zero_passengers": (jobs.drop_zero_passengers, cleaning_sql.DROP_ZERO_PASSENGERS_SQL),
    "drop_zero_distance": (jobs.drop_zero_distance, cleaning_sql.DROP_ZERO_DISTANCE_SQL),
    "drop_long_distance": (jobs.drop_long_distance, cleaning_sql.DROP_LONG_DISTANCE_SQL),
    "drop_long_duration": (jobs.drop_long_duration, cleaning_sql.DROP_LONG_DURATION_SQL),
    "drop_reversed_duration": (jobs.drop_reversed_duration, cleaning_sql.DROP_REVERSED_DURATION_SQL),
    "clean_trips": (jobs.clean_trips, cleaning_sql.CLEAN_TRIPS_SQL),
    "clean_trips_coded_duration": (jobs.clean_trips_coded_duration, cleaning_sql.CLEAN_TRIPS_CODED_DURATION_SQL),
    "cleaning_summary": (jobs.cleaning_summary, cleaning_sql.CLEANING_SUMMARY_SQL),
    "removed_rows_by_rule": (jobs.removed_rows_by_rule, cleaning_sql.REMOVED_ROWS_BY_RULE_SQL),
    "quarantine_removed_trips": (jobs.quarantine_removed_trips, cleaning_sql.QUARANTINE_REMOVED_TRIPS_SQL),
    "quality_audit": (jobs.quality_audit, audit_sql.QUALITY_AUDIT_SQL),
    "post_clean_checks": (jobs.post_clean_checks, audit_sql.POST_CLEAN_CHECKS_SQL),
    "trip_row_counts": (jobs.trip_row_counts, audit_sql.TRIP_ROW_COUNTS_SQL),
    "pickup_month_mismatch": (jobs.pickup_month_mismatch, audit_sql.PICKUP_MONTH_MISMATCH_SQL),
    "attach_emission_factor": (jobs.attach_emission_factor, enrich_sql.ATTACH_EMISSION_FACTOR_SQL),
    "attach_factor_by_literal": (jobs.attach_factor_by_literal, enrich_sql.ATTACH_FACTOR_BY_LITERAL_SQL),
    "derive_trip_metrics": (jobs.derive_trip_metrics, enrich_sql.DERIVE_TRIP_METRICS_SQL),
    "enrich_trips": (jobs.enrich_trips, enrich_sql.ENRICH_TRIPS_SQL),
    "enrich_trips_as_coded": (jobs.enrich_trips_as_coded, enrich_sql.ENRICH_TRIPS_AS_CODED_SQL),
    "export_enriched_csv": (jobs.export_enriched_csv, enrich_sql.ENRICH_TRIPS_SQL),
    "avg_co2_by_hour": (jobs.avg_co2_by_hour, stats_sql.AVG_CO2_BY_HOUR_SQL),
    "avg_co2_by_weekday": (jobs.avg_co2_by_weekday, stats_sql.AVG_CO2_BY_WEEKDAY_SQL),
    "avg_co2_by_week": (jobs.avg_co2_by_week, stats_sql.AVG_CO2_BY_WEEK_SQL),
    "avg_co2_by_month": (jobs.avg_co2_by_month, stats_sql.AVG_CO2_BY_MONTH_SQL),
    "co2_profiles_all_buckets": (jobs.co2_profiles_all_buckets, stats_sql.CO2_PROFILES_ALL_BUCKETS_SQL),
    "extreme_hours": (jobs.extreme_hours, stats_sql.EXTREME_HOURS_SQL),
    "extreme_weekdays": (jobs.extreme_weekdays, stats_sql.EXTREME_WEEKDAYS_SQL),
    "extreme_weeks": (jobs.extreme_weeks, stats_sql.EXTREME_WEEKS_SQL),
    "extreme_months": (jobs.extreme_months, stats_sql.EXTREME_MONTHS_SQL),
    "extremes_all_buckets": (jobs.extremes_all_buckets, stats_sql.EXTREMES_ALL_BUCKETS_SQL),
    "largest_trip": (jobs.largest_trip, stats_sql.LARGEST_TRIP_SQL),
    "largest_trip_ties": (jobs.largest_trip_ties, stats_sql.LARGEST_TRIP_TIES_SQL),
    "monthly_co2_totals": (jobs.monthly_co2_totals, totals_sql.MONTHLY_CO2_TOTALS_SQL),
    "monthly_comparison": (jobs.monthly_comparison, totals_sql.MONTHLY_COMPARISON_SQL),
    "monthly_chart_series": (jobs.monthly_chart_series, totals_sql.MONTHLY_CHART_SERIES_SQL),
    "co2_totals_by_year_month": (jobs.co2_totals_by_year_month, totals_sql.CO2_TOTALS_BY_YEAR_MONTH_SQL),
    "emissions_report": (jobs.emissions_report, report_sql.EMISSIONS_REPORT_SQL),
    "pickup_zone_co2": (jobs.pickup_zone_co2, totals_sql.PICKUP_ZONE_CO2_SQL),
    "dropoff_zone_co2": (jobs.dropoff_zone_co2, totals_sql.DROPOFF_ZONE_CO2_SQL),
    "speed_profile_by_hour": (jobs.speed_profile_by_hour, stats_sql.SPEED_PROFILE_BY_HOUR_SQL),
    "fleet_factor_scenarios": (jobs.fleet_factor_scenarios, totals_sql.FLEET_FACTOR_SCENARIOS_SQL),
    "flat_fare_co2_share": (jobs.flat_fare_co2_share, totals_sql.FLAT_FARE_CO2_SHARE_SQL),
    "daily_co2_against_usual": (jobs.daily_co2_against_usual, totals_sql.DAILY_CO2_AGAINST_USUAL_SQL),
    "co2_per_passenger_mile": (jobs.co2_per_passenger_mile, rides_sql.CO2_PER_PASSENGER_MILE_SQL),
    "double_counted_rides": (jobs.double_counted_rides, rides_sql.DOUBLE_COUNTED_RIDES_SQL),
    "shared_ride_savings": (jobs.shared_ride_savings, rides_sql.SHARED_RIDE_SAVINGS_SQL),
    "suspect_trip_distances": (jobs.suspect_trip_distances, rides_sql.SUSPECT_TRIP_DISTANCES_SQL),
    "co2_concentration": (jobs.co2_concentration, rides_sql.CO2_CONCENTRATION_SQL),
    "export_consistency_check": (jobs.export_consistency_check, export_analysis_sql.EXPORT_CONSISTENCY_SQL),
    "check_export_columns": (jobs.check_export_columns, export_analysis_sql.CHECK_EXPORT_COLUMNS_SQL),
    "coerce_export_values": (jobs.coerce_export_values, export_analysis_sql.COERCE_EXPORT_VALUES_SQL),
    "prepare_for_analysis": (jobs.prepare_for_analysis, export_analysis_sql.PREPARE_FOR_ANALYSIS_SQL),
    "monthly_comparison_from_exports": (jobs.monthly_comparison_from_exports,
                                        export_analysis_sql.MONTHLY_COMPARISON_FROM_EXPORTS_SQL),
    "analyze_trip_export": (jobs.analyze_trip_export, export_analysis_sql.ANALYZE_TRIP_EXPORT_SQL),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duckdb_over(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, con, name):
    job, sql = CASES[name]
    compare_with_sql(job(spark, sf001), con, sql)
