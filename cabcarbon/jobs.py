"""Ready-to-run jobs over a folder of stored tables.

Each job takes a SparkSession and the folder holding the tables
(``yellow_trips``, ``green_trips``, ``vehicle_emissions``, ``trip_exports``,
one Parquet dataset each) and returns a DataFrame.  Jobs that store tables replace
those of ``database``, which is created in the shared checkpoint folder if it does not exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.functions.names import month_name, weekday_name
from cabcarbon.operators import audit, cleaning, enrich, estimate, export_analysis, movements, report, rides, stats, totals
from cabcarbon.operators.conform import conform_trips, union_all
from cabcarbon.plans.storage import open_database, store_clean_trips, store_table
from cabcarbon.session import fresh_folder
from cabcarbon.sources.exports import read_enriched_exports, write_enriched_exports
from cabcarbon.sources.tables import EMISSIONS_TABLE, EXPORTS_TABLE, TRIP_TABLES, read_table


# The database that jobs store their tables in, unless told otherwise.
DATABASE = "cabcarbon"


# ---- inputs ---------------------------------------------------------------

def conformed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both colours' raw trips in the conformed layout, every row kept."""
    return union_all([conform_trips(read_table(spark, tables_dir, table), colour)
                      for colour, table in TRIP_TABLES.items()])


def emission_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The emission-factor lookup."""
    return read_table(spark, tables_dir, EMISSIONS_TABLE)


def cleaned_trips(spark: SparkSession, tables_dir: str,
                  rules: cleaning.CleaningRules = cleaning.DEFAULT_RULES) -> DataFrame:
    """Distinct conformed trips that pass every cleaning rule (not stored)."""
    return cleaning.clean_trips(conformed_trips(spark, tables_dir), rules)


def enriched_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trips that moved, with factor, CO2, duration, speed and calendar parts."""
    return enrich.enrich_trips(cleaned_trips(spark, tables_dir), emission_factors(spark, tables_dir))


def trip_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched-trip export as read back from CSV: every cell text."""
    return read_table(spark, tables_dir, EXPORTS_TABLE)


# ---- conforming and cleaning ----------------------------------------------

def conform_trip_schema(spark, tables_dir):
    """Both colours' raw rows in one typed, name-aligned layout; no row dropped."""
    return conformed_trips(spark, tables_dir)


def dedupe_trips(spark, tables_dir):
    """One row per distinct trip, whichever monthly file carried it."""
    return cleaning.dedupe_trips(conformed_trips(spark, tables_dir))


def drop_empty_trips(spark, tables_dir):
    """Conformed rows with at least one non-null trip column."""
    return cleaning.drop_empty_trips(conformed_trips(spark, tables_dir))


def drop_zero_passengers(spark, tables_dir):
    """Conformed rows without a zero passenger count; unknown counts stay."""
    return cleaning.drop_zero_passengers(conformed_trips(spark, tables_dir))


def drop_zero_distance(spark, tables_dir):
    """Conformed rows without a zero distance; unknown and negative distances stay."""
    return cleaning.drop_zero_distance(conformed_trips(spark, tables_dir))


def drop_long_distance(spark, tables_dir):
    """Conformed rows of at most 100 miles; unknown distances stay."""
    return cleaning.drop_long_distance(conformed_trips(spark, tables_dir))


def drop_long_duration(spark, tables_dir):
    """Conformed rows lasting at most one day of elapsed time; reversed and unknown times stay."""
    return cleaning.drop_long_duration(conformed_trips(spark, tables_dir))


def drop_reversed_duration(spark, tables_dir):
    """The one-day rule as first coded: rows whose pickup is at most 24 hour boundaries after dropoff."""
    return cleaning.drop_reversed_duration(conformed_trips(spark, tables_dir))


def clean_trips(spark, tables_dir, database=DATABASE):
    """Clean, replacing the tables ``cleaned_trips`` and ``cleaning_summary``."""
    cleaned, _, _ = store_clean_trips(conformed_trips(spark, tables_dir), open_database(spark, database))
    return cleaned


def clean_trips_coded_duration(spark, tables_dir):
    """Cleaning with the one-day rule as first coded (hour boundaries, dropoff to pickup)."""
    return cleaned_trips(spark, tables_dir, cleaning.CODED_RULES)


def cleaning_summary(spark, tables_dir):
    """Rows before and after cleaning, distinct rows and removals, per colour."""
    result = cleaning.cleaning_summary(conformed_trips(spark, tables_dir))
    return result.orderBy("taxi_type")


def removed_rows_by_rule(spark, tables_dir):
    """Removed rows per colour and cause, each charged to its first cause."""
    result = cleaning.removed_rows_by_rule(conformed_trips(spark, tables_dir))
    return result.orderBy("taxi_type", "rule_order")


def quarantine_removed_trips(spark, tables_dir, database=DATABASE):
    """Removed rows with reasons, stored beside the cleaned trips."""
    _, _, quarantine = store_clean_trips(conformed_trips(spark, tables_dir), open_database(spark, database))
    return quarantine


def quality_audit(spark, tables_dir):
    """Rule violations left after cleaning (all zero when cleaning is right), plus kept passenger cases."""
    result = audit.quality_audit(cleaned_trips(spark, tables_dir))
    return result.orderBy("taxi_type")


def post_clean_checks(spark, tables_dir):
    """The post-clean counts as first coded: zero, hundred and null passengers, long trips two ways."""
    result = audit.post_clean_checks(cleaned_trips(spark, tables_dir))
    return result.orderBy("taxi_type")


def approx_distinct_trips(spark, tables_dir):
    """Rows and an HLL estimate of distinct trips per colour, without shuffling trips."""
    result = audit.approx_distinct_trips(conformed_trips(spark, tables_dir))
    return result.orderBy("taxi_type")


def trip_row_counts(spark, tables_dir):
    """Raw row counts of both trip tables and the emission lookup."""
    tables = {name: read_table(spark, tables_dir, name)
              for name in (*TRIP_TABLES.values(), EMISSIONS_TABLE)}
    result = audit.table_row_counts(tables)
    return result.orderBy("table_name")


def pickup_month_mismatch(spark, tables_dir):
    """Per monthly file, pickups inside, before and after the file's month: late and stray rows."""
    result = audit.pickup_month_mismatch(conformed_trips(spark, tables_dir))
    return result.orderBy("taxi_type", "source_file")


# ---- enrichment -----------------------------------------------------------

def attach_emission_factor(spark, tables_dir):
    """Cleaned trips with their colour's CO2 factor from the lookup."""
    return enrich.attach_emission_factor(cleaned_trips(spark, tables_dir), emission_factors(spark, tables_dir))


def attach_factor_by_literal(spark, tables_dir):
    """Cleaned trips joined to the lookup on the literal colour name, as first coded."""
    return enrich.attach_factor_by_literal(cleaned_trips(spark, tables_dir), emission_factors(spark, tables_dir))


def derive_trip_metrics(spark, tables_dir):
    """CO2, duration, speed and calendar parts for every cleaned trip, before the moving-trip filter."""
    with_factor = enrich.attach_emission_factor(cleaned_trips(spark, tables_dir),
                                                emission_factors(spark, tables_dir))
    return enrich.derive_trip_metrics(with_factor)


def enrich_trips(spark, tables_dir, database=DATABASE):
    """Enriched trips, stored as a table and written as one headed CSV export per colour."""
    stored = store_table(enriched_trips(spark, tables_dir), f"{open_database(spark, database)}.enriched_trips")
    write_enriched_exports(stored, fresh_folder(spark, "exports"))
    return stored


def enrich_trips_as_coded(spark, tables_dir):
    """Cleaning and enrichment exactly as first coded; CO2 comes out null with the shipped lookup."""
    return enrich.enrich_trips_as_coded(cleaned_trips(spark, tables_dir, cleaning.CODED_RULES),
                                        emission_factors(spark, tables_dir))


def export_enriched_csv(spark, tables_dir):
    """Write the per-colour CSV exports and read them back."""
    root = fresh_folder(spark, "export_enriched_csv")
    write_enriched_exports(enriched_trips(spark, tables_dir), root)
    return read_enriched_exports(spark, root)


# ---- profiles, extremes and totals ----------------------------------------

def _profile(spark, tables_dir, kind):
    return stats.co2_profile(enriched_trips(spark, tables_dir), kind)


def avg_co2_by_hour(spark, tables_dir):
    """Trips and mean CO2 per pickup hour and colour."""
    result = _profile(spark, tables_dir, "hour")
    return result.orderBy("taxi_type", "hour_of_day")


def avg_co2_by_weekday(spark, tables_dir):
    """Trips and mean CO2 per pickup weekday (Sunday 0) and colour, with names."""
    p = _profile(spark, tables_dir, "weekday")
    return p.select("taxi_type", "day_of_week", weekday_name(F.col("day_of_week")).alias("weekday_name"),
                    "trips", "avg_co2_kgs").orderBy("taxi_type", "day_of_week")


def avg_co2_by_week(spark, tables_dir):
    """Trips and mean CO2 per ISO week of pickup and colour, years pooled."""
    result = _profile(spark, tables_dir, "week")
    return result.orderBy("taxi_type", "week_of_year")


def avg_co2_by_month(spark, tables_dir):
    """Trips and mean CO2 per pickup month and colour, years pooled, with names."""
    p = _profile(spark, tables_dir, "month")
    return p.select("taxi_type", "month_of_year", month_name(F.col("month_of_year")).alias("month_name"),
                    "trips", "avg_co2_kgs").orderBy("taxi_type", "month_of_year")


def co2_profiles_all_buckets(spark, tables_dir):
    """All four mean-CO2 profiles from one aggregation of the enriched trips."""
    s = stats.co2_bucket_stats(enriched_trips(spark, tables_dir))
    result = s.select("taxi_type", "bucket_kind", "bucket", "trips", "avg_co2_kgs")
    return result.orderBy("taxi_type", "bucket_kind", "bucket")


def extremes_all_buckets(spark, tables_dir):
    """Heaviest and lightest bucket of every profile, per colour."""
    result = stats.bucket_extremes(stats.co2_bucket_stats(enriched_trips(spark, tables_dir)))
    return result.orderBy("taxi_type", "bucket_kind")


def _extremes(spark, tables_dir, kind, name, label=None):
    s = stats.co2_bucket_stats(enriched_trips(spark, tables_dir), kinds=(kind,))
    e = stats.bucket_extremes(s)
    cols = ["taxi_type", F.col("heaviest_bucket").alias(f"heaviest_{name}")]
    if label is not None:
        cols.append(label(F.col("heaviest_bucket")).alias(f"heaviest_{name}_name"))
    cols += ["heaviest_avg_kgs", F.col("lightest_bucket").alias(f"lightest_{name}")]
    if label is not None:
        cols.append(label(F.col("lightest_bucket")).alias(f"lightest_{name}_name"))
    cols.append("lightest_avg_kgs")
    return e.select(*cols).orderBy("taxi_type")


def extreme_hours(spark, tables_dir):
    """Heaviest and lightest pickup hour per colour by mean CO2."""
    return _extremes(spark, tables_dir, "hour", "hour")


def extreme_weekdays(spark, tables_dir):
    """Heaviest and lightest pickup weekday per colour by mean CO2, with names."""
    return _extremes(spark, tables_dir, "weekday", "weekday", weekday_name)


def extreme_weeks(spark, tables_dir):
    """Heaviest and lightest ISO week per colour by mean CO2."""
    return _extremes(spark, tables_dir, "week", "week")


def extreme_months(spark, tables_dir):
    """Heaviest and lightest pickup month per colour by mean CO2, with names."""
    return _extremes(spark, tables_dir, "month", "month", month_name)


def dropoff_zone_co2(spark, tables_dir):
    """Trips, total and mean CO2 per colour and drop-off zone."""
    result = totals.dropoff_zone_co2(enriched_trips(spark, tables_dir))
    return result.orderBy("taxi_type", F.desc("total_kg"), "DOLocationID")


def speed_profile_by_hour(spark, tables_dir):
    """Trips, mean speed and mean CO2 per colour and pickup hour."""
    result = stats.speed_profile_by_hour(enriched_trips(spark, tables_dir))
    return result.orderBy("taxi_type", "hour_of_day")


def largest_trip(spark, tables_dir):
    """The trip with the most CO2 per colour, ties to the earliest pickup."""
    result = stats.largest_trip(stats.co2_bucket_stats(enriched_trips(spark, tables_dir), kinds=(),
                                                     with_largest=True))
    return result.orderBy("taxi_type")


def largest_trip_ties(spark, tables_dir):
    """The highest CO2 per colour and how many trips share it."""
    result = stats.largest_trip_ties(enriched_trips(spark, tables_dir))
    return result.orderBy("taxi_type")


def monthly_co2_totals(spark, tables_dir):
    """Total CO2 per colour and calendar month, all twelve months present."""
    result = totals.monthly_co2_totals(enriched_trips(spark, tables_dir))
    return result.orderBy("taxi_type", "month_of_year")


def monthly_comparison(spark, tables_dir):
    """Yellow and green monthly CO2 totals side by side."""
    result = totals.monthly_comparison(totals.monthly_co2_totals(enriched_trips(spark, tables_dir)))
    return result.orderBy("month")


def monthly_chart_series(spark, tables_dir):
    """The monthly chart's data: colour, month, short label and total."""
    result = totals.monthly_chart_series(totals.monthly_co2_totals(enriched_trips(spark, tables_dir)))
    return result.orderBy("taxi_type", "month")


def co2_totals_by_year_month(spark, tables_dir):
    """Trips and total CO2 per colour and actual pickup year and month."""
    result = totals.co2_totals_by_year_month(enriched_trips(spark, tables_dir))
    return result.orderBy("taxi_type", "year", "month")


def pickup_zone_co2(spark, tables_dir):
    """Trips, total and mean CO2 per colour and pickup zone."""
    result = totals.pickup_zone_co2(enriched_trips(spark, tables_dir))
    return result.orderBy("taxi_type", F.desc("total_kg"), "PULocationID")


def fleet_factor_scenarios(spark, tables_dir):
    """Total CO2 per colour if its miles were driven in each vehicle type of the lookup."""
    result = totals.fleet_factor_scenarios(enriched_trips(spark, tables_dir), emission_factors(spark, tables_dir))
    return result.orderBy("taxi_type", "vehicle_type")


def flat_fare_co2_share(spark, tables_dir):
    """Share of each colour's monthly CO2 from airport flat-fare trips."""
    return totals.flat_fare_co2_share(enriched_trips(spark, tables_dir)).orderBy("taxi_type", "month_of_year")


def daily_co2_against_usual(spark, tables_dir):
    """Each day's CO2 per colour beside the same weekday's mean in the four weeks before."""
    return totals.daily_co2_against_usual(enriched_trips(spark, tables_dir)).orderBy("taxi_type", "pickup_date")


def co2_per_passenger_mile(spark, tables_dir):
    """CO2 per passenger-mile for each colour and pickup hour."""
    return rides.co2_per_passenger_mile(enriched_trips(spark, tables_dir)).orderBy("taxi_type", "hour_of_day")


def double_counted_rides(spark, tables_dir):
    """CO2 counted more than once because a ride has several trip rows."""
    return rides.double_counted_rides(enriched_trips(spark, tables_dir)).orderBy("taxi_type")


def shared_ride_savings(spark, tables_dir):
    """CO2 saved per colour and hour if trips starting together on a route had been shared."""
    return rides.shared_ride_savings(enriched_trips(spark, tables_dir)).orderBy("taxi_type", "hour_of_day")


def suspect_trip_distances(spark, tables_dir):
    """Trips metered far above the usual distance of their route."""
    return rides.suspect_trip_distances(enriched_trips(spark, tables_dir))


def co2_concentration(spark, tables_dir):
    """Share of each colour's CO2 by tenths of its trips, lightest first."""
    return rides.co2_concentration(enriched_trips(spark, tables_dir)).orderBy("taxi_type", "tenth")


def hourly_emission_inventory(spark, tables_dir):
    """CO2 by the clock hour in which it was emitted, as input for air-quality models."""
    return movements.hourly_emission_inventory(enriched_trips(spark, tables_dir))


def peak_taxis_under_way(spark, tables_dir):
    """The most trips of each colour under way at one moment of each day, to size a cleaner fleet."""
    return movements.peak_taxis_under_way(enriched_trips(spark, tables_dir))


def empty_taxi_arrivals(spark, tables_dir):
    """Taxis that must have driven empty to each zone, a source of CO2 that trip records leave out."""
    return movements.empty_taxi_arrivals(enriched_trips(spark, tables_dir))


def late_delivery_revisions(spark, tables_dir):
    """How each month's CO2 grew with every monthly file, to tell when its figures are final."""
    return movements.late_delivery_revisions(conformed_trips(spark, tables_dir), emission_factors(spark, tables_dir))


def emissions_report(spark, tables_dir):
    """The labelled answers per colour: largest trip and heaviest and lightest buckets."""
    return report.in_report_order(report.emissions_report(enriched_trips(spark, tables_dir)))


# ---- analysis of the enriched export --------------------------------------

def check_export_columns(spark, tables_dir):
    """Whether the export has each column the analysis needs; fails naming missing ones."""
    return export_analysis.export_column_check(trip_exports(spark, tables_dir))


def coerce_export_values(spark, tables_dir):
    """Export cells read as numbers and timestamps, junk as null, every row kept."""
    return export_analysis.coerce_export_values(trip_exports(spark, tables_dir))


def export_consistency_check(spark, tables_dir):
    """Whether the export's derived columns still follow from its trips and the current lookup."""
    checked = export_analysis.export_consistency(trip_exports(spark, tables_dir), emission_factors(spark, tables_dir))
    return checked.orderBy("taxi_type", "column_name")


def prepare_for_analysis(spark, tables_dir):
    """Export rows fit for analysis, after coercion."""
    return export_analysis.prepare_for_analysis(trip_exports(spark, tables_dir))


def monthly_comparison_from_exports(spark, tables_dir):
    """Yellow and green monthly CO2 totals from the export."""
    prepared = export_analysis.prepare_for_analysis(trip_exports(spark, tables_dir))
    result = totals.monthly_comparison(totals.monthly_co2_totals(prepared))
    return result.orderBy("month")


def analyze_trip_export(spark, tables_dir, database=DATABASE):
    """The report from the export, with the monthly comparison stored beside it."""
    prepared = export_analysis.prepare_for_analysis(trip_exports(spark, tables_dir))
    bucket_stats = stats.co2_bucket_stats(prepared, with_largest=True)
    stored = store_table(bucket_stats, f"{open_database(spark, database)}.export_bucket_stats")
    store_table(totals.monthly_comparison(totals.monthly_totals_from_stats(stored)), f"{database}.export_monthly_comparison")
    return report.in_report_order(report.report_from_stats(stored))


# ---- estimates --------------------------------------------------------------

# Trips from this day on are estimated from the earlier ones.
ESTIMATED_FROM = "2024-10-01"


def estimate_trip_co2(spark, tables_dir):
    """CO2 of every trip since ``ESTIMATED_FROM`` as foreseen from its colour and zones, beside what it emitted."""
    trips = enriched_trips(spark, tables_dir).select(
        "taxi_type", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "passenger_count", "trip_co2_kgs")
    later = F.col("pickup_datetime") >= F.lit(ESTIMATED_FROM).cast("timestamp_ntz")
    return estimate.estimate_trip_co2(trips.filter(later & F.col("trip_co2_kgs").isNotNull()), trips.filter(~later))
