"""Expected-result SQL (DuckDB dialect) for conforming raw trips.

Tests run it over the stored tables, registered as views under their names,
and compare the result with the Spark jobs.
"""

# Both colours' raw trips in the conformed layout; green's fractional
# passenger counts round half to even and NaN becomes null.
CONFORMED_TRIPS_CTE = """conformed AS (
  SELECT 'yellow' AS taxi_type, tpep_pickup_datetime AS pickup_datetime,
         tpep_dropoff_datetime AS dropoff_datetime, VendorID, passenger_count, trip_distance,
         RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount,
         extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, Airport_fee AS airport_fee, CAST(NULL AS DOUBLE) AS ehail_fee,
         CAST(NULL AS BIGINT) AS trip_type, source_file
  FROM yellow_trips
  UNION ALL
  SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, VendorID,
         CASE WHEN isnan(passenger_count) THEN NULL
              ELSE CAST(round_even(passenger_count, 0) AS BIGINT) END,
         trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, CAST(NULL AS DOUBLE), ehail_fee, trip_type, source_file
  FROM green_trips)"""

CONFORM_TRIP_SCHEMA_SQL = f"WITH {CONFORMED_TRIPS_CTE}\nSELECT * FROM conformed"
