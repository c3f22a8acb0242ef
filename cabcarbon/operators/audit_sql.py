"""Expected-result SQL (DuckDB dialect) for the loading and cleaning checks."""

from cabcarbon.operators.cleaning_sql import (
    CLEAN_TRIPS_CTE,
    KEEP_NONEMPTY,
    KEEP_NONZERO_DISTANCE,
    KEEP_PASSENGERS,
    KEEP_WITHIN_DISTANCE,
    KEEP_WITHIN_ELAPSED,
    TRIP_COLUMN_LIST,
)
from cabcarbon.operators.conform_sql import CONFORMED_TRIPS_CTE

COLOURS_TABLE = "(VALUES ('yellow'), ('green')) AS c(taxi_type)"

TRIP_ROW_COUNTS_SQL = """SELECT 'yellow_trips' AS table_name, count(*) AS rows FROM yellow_trips
UNION ALL SELECT 'green_trips', count(*) FROM green_trips
UNION ALL SELECT 'vehicle_emissions', count(*) FROM vehicle_emissions"""

POST_CLEAN_CHECKS_SQL = f"""WITH {CONFORMED_TRIPS_CTE},
{CLEAN_TRIPS_CTE},
per AS (
  SELECT taxi_type,
         count(*) FILTER (WHERE passenger_count = 0) AS zero_passengers,
         count(*) FILTER (WHERE passenger_count = 100) AS hundred_passengers,
         count(*) FILTER (WHERE passenger_count IS NULL) AS null_passengers,
         count(*) FILTER (WHERE date_diff('hour', dropoff_datetime, pickup_datetime) > 24) AS long_by_hours,
         count(*) FILTER (WHERE epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) > 86400000000)
           AS long_by_seconds
  FROM clean GROUP BY taxi_type)
SELECT c.taxi_type,
       CAST(coalesce(zero_passengers, 0) AS BIGINT) AS zero_passengers,
       CAST(coalesce(hundred_passengers, 0) AS BIGINT) AS hundred_passengers,
       CAST(coalesce(null_passengers, 0) AS BIGINT) AS null_passengers,
       CAST(coalesce(long_by_hours, 0) AS BIGINT) AS long_by_hours,
       CAST(coalesce(long_by_seconds, 0) AS BIGINT) AS long_by_seconds
FROM {COLOURS_TABLE} LEFT JOIN per USING (taxi_type)"""

QUALITY_AUDIT_SQL = f"""WITH {CONFORMED_TRIPS_CTE},
{CLEAN_TRIPS_CTE},
copies AS (SELECT {TRIP_COLUMN_LIST}, count(*) AS n FROM clean GROUP BY ALL),
per AS (
  SELECT taxi_type,
         sum(n) - count(*) AS duplicate_rows,
         coalesce(sum(n) FILTER (WHERE NOT {KEEP_NONEMPTY}), 0) AS empty_rows,
         coalesce(sum(n) FILTER (WHERE NOT {KEEP_PASSENGERS}), 0) AS zero_passenger_rows,
         coalesce(sum(n) FILTER (WHERE NOT {KEEP_NONZERO_DISTANCE}), 0) AS zero_distance_rows,
         coalesce(sum(n) FILTER (WHERE NOT {KEEP_WITHIN_DISTANCE}), 0) AS over_100_mile_rows,
         coalesce(sum(n) FILTER (WHERE NOT {KEEP_WITHIN_ELAPSED}), 0) AS over_one_day_rows,
         coalesce(sum(n) FILTER (WHERE passenger_count = 100), 0) AS hundred_passenger_rows,
         coalesce(sum(n) FILTER (WHERE passenger_count IS NULL), 0) AS null_passenger_rows,
         sum(n) AS total_rows
  FROM copies GROUP BY taxi_type),
filled AS (
  SELECT c.taxi_type,
         CAST(coalesce(duplicate_rows, 0) AS BIGINT) AS duplicate_rows,
         CAST(coalesce(empty_rows, 0) AS BIGINT) AS empty_rows,
         CAST(coalesce(zero_passenger_rows, 0) AS BIGINT) AS zero_passenger_rows,
         CAST(coalesce(zero_distance_rows, 0) AS BIGINT) AS zero_distance_rows,
         CAST(coalesce(over_100_mile_rows, 0) AS BIGINT) AS over_100_mile_rows,
         CAST(coalesce(over_one_day_rows, 0) AS BIGINT) AS over_one_day_rows,
         CAST(coalesce(hundred_passenger_rows, 0) AS BIGINT) AS hundred_passenger_rows,
         CAST(coalesce(null_passenger_rows, 0) AS BIGINT) AS null_passenger_rows,
         CAST(coalesce(total_rows, 0) AS BIGINT) AS total_rows
  FROM {COLOURS_TABLE} LEFT JOIN per USING (taxi_type))
SELECT *, (duplicate_rows + empty_rows + zero_passenger_rows + zero_distance_rows
           + over_100_mile_rows + over_one_day_rows) = 0 AS passed
FROM filled"""

PICKUP_MONTH_MISMATCH_SQL = f"""WITH {CONFORMED_TRIPS_CTE},
files AS (
  SELECT taxi_type, source_file, pickup_datetime,
         CAST(make_date(CAST(regexp_extract(source_file, '([0-9]{{4}})-([0-9]{{2}})\\.parquet$', 1) AS INTEGER),
                        CAST(regexp_extract(source_file, '([0-9]{{4}})-([0-9]{{2}})\\.parquet$', 2) AS INTEGER), 1)
              AS TIMESTAMP) AS start_ts
  FROM conformed)
SELECT taxi_type, source_file, count(*) AS rows,
       count(*) FILTER (WHERE pickup_datetime IS NULL) AS empty_pickup,
       count(*) FILTER (WHERE pickup_datetime >= start_ts
                          AND pickup_datetime < start_ts + INTERVAL 1 MONTH) AS in_month,
       count(*) FILTER (WHERE pickup_datetime < start_ts) AS earlier,
       count(*) FILTER (WHERE pickup_datetime >= start_ts + INTERVAL 1 MONTH) AS later
FROM files GROUP BY taxi_type, source_file"""
