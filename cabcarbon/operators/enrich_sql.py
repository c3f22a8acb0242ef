"""Expected-result SQL (DuckDB dialect) for factor lookups and per-trip measures."""

from cabcarbon.operators.cleaning_sql import CLEAN_TRIPS_CODED_CTE, CLEAN_TRIPS_CTE, TRIP_COLUMN_LIST
from cabcarbon.operators.conform_sql import CONFORMED_TRIPS_CTE

# Each colour's factor through its vehicle type.
FACTORS_CTE = """factors AS (
  SELECT m.taxi_type, e.co2_grams_per_mile
  FROM (VALUES ('yellow', 'yellow_taxi'), ('green', 'green_taxi')) AS m(taxi_type, vehicle_type)
  JOIN vehicle_emissions e ON e.vehicle_type = m.vehicle_type)"""

WITH_FACTOR_CTE = """with_factor AS (
  SELECT c.*, f.co2_grams_per_mile FROM clean c LEFT JOIN factors f ON f.taxi_type = c.taxi_type)"""
WITH_LITERAL_FACTOR_CTE = """with_factor AS (
  SELECT c.*, e.co2_grams_per_mile FROM clean c LEFT JOIN vehicle_emissions e ON e.vehicle_type = c.taxi_type)"""

METRICS_CTE = """metrics AS (
  SELECT taxi_type, pickup_datetime, dropoff_datetime, trip_distance, VendorID, RatecodeID,
         passenger_count, PULocationID, DOLocationID, payment_type, co2_grams_per_mile,
         (trip_distance * co2_grams_per_mile) / 1000.0 AS trip_co2_kgs,
         date_diff('minute', pickup_datetime, dropoff_datetime) AS duration_minutes,
         CASE WHEN date_diff('minute', pickup_datetime, dropoff_datetime) > 0
              THEN trip_distance / (date_diff('minute', pickup_datetime, dropoff_datetime) / 60.0::DOUBLE)
              ELSE 0.0::DOUBLE END AS avg_mph,
         hour(pickup_datetime) AS hour_of_day, dayofweek(pickup_datetime) AS day_of_week,
         week(pickup_datetime) AS week_of_year, month(pickup_datetime) AS month_of_year
  FROM with_factor)"""
ENRICHED_CTE = "enriched AS (SELECT * FROM metrics WHERE trip_distance > 0 AND duration_minutes > 0)"

# The common chain up to enriched trips, for queries built on them.
ENRICHED_CHAIN = f"{CONFORMED_TRIPS_CTE},\n{CLEAN_TRIPS_CTE},\n{FACTORS_CTE},\n{WITH_FACTOR_CTE},\n{METRICS_CTE},\n{ENRICHED_CTE}"

ATTACH_EMISSION_FACTOR_SQL = (f"WITH {CONFORMED_TRIPS_CTE},\n{CLEAN_TRIPS_CTE},\n{FACTORS_CTE},\n"
                              f"{WITH_FACTOR_CTE}\nSELECT {TRIP_COLUMN_LIST}, co2_grams_per_mile FROM with_factor")
ATTACH_FACTOR_BY_LITERAL_SQL = (f"WITH {CONFORMED_TRIPS_CTE},\n{CLEAN_TRIPS_CTE},\n{WITH_LITERAL_FACTOR_CTE}\n"
                                f"SELECT {TRIP_COLUMN_LIST}, co2_grams_per_mile FROM with_factor")
DERIVE_TRIP_METRICS_SQL = (f"WITH {CONFORMED_TRIPS_CTE},\n{CLEAN_TRIPS_CTE},\n{FACTORS_CTE},\n"
                           f"{WITH_FACTOR_CTE},\n{METRICS_CTE}\nSELECT * FROM metrics")
ENRICH_TRIPS_SQL = f"WITH {ENRICHED_CHAIN}\nSELECT * FROM enriched"
ENRICH_TRIPS_AS_CODED_SQL = (f"WITH {CONFORMED_TRIPS_CTE},\n{CLEAN_TRIPS_CODED_CTE},\n{WITH_LITERAL_FACTOR_CTE},\n"
                             f"{METRICS_CTE},\n{ENRICHED_CTE}\nSELECT * FROM enriched")
