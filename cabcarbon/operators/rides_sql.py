"""Expected-result SQL (DuckDB dialect) for the rides behind the trip rows."""

from cabcarbon.operators.enrich_sql import ENRICHED_CHAIN

CO2_PER_PASSENGER_MILE_SQL = f"""WITH {ENRICHED_CHAIN}
SELECT taxi_type, hour_of_day, count(*) AS trips, sum(passenger_count * trip_distance) AS passenger_miles,
       sum(trip_co2_kgs) AS total_kg, sum(trip_co2_kgs) / sum(passenger_count * trip_distance) AS kg_per_passenger_mile
FROM enriched WHERE passenger_count > 0 AND trip_co2_kgs IS NOT NULL GROUP BY ALL"""

DOUBLE_COUNTED_RIDES_SQL = f"""WITH {ENRICHED_CHAIN},
numbered AS (
  SELECT *, row_number() OVER ride AS n, count(*) OVER (PARTITION BY taxi_type, VendorID, pickup_datetime,
         dropoff_datetime, PULocationID, DOLocationID, trip_distance) AS same
  FROM enriched WINDOW ride AS (PARTITION BY taxi_type, VendorID, pickup_datetime, dropoff_datetime, PULocationID,
                                DOLocationID, trip_distance ORDER BY payment_type))
SELECT taxi_type, count(*) AS trips, count(*) FILTER (WHERE n = 1) AS rides,
       count(*) FILTER (WHERE n = 1 AND same > 1) AS repeated_rides, coalesce(sum(trip_co2_kgs), 0.0) AS total_kg,
       coalesce(sum(trip_co2_kgs) FILTER (WHERE n > 1), 0.0) AS surplus_kg
FROM numbered GROUP BY taxi_type"""

SHARED_RIDE_SAVINGS_SQL = f"""WITH {ENRICHED_CHAIN},
rides AS (
  SELECT DISTINCT taxi_type, VendorID, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, trip_distance,
         trip_co2_kgs, hour_of_day
  FROM enriched WHERE passenger_count IN (1, 2) AND trip_co2_kgs IS NOT NULL
    AND PULocationID NOT IN (264, 265) AND DOLocationID NOT IN (264, 265)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY taxi_type, PULocationID, DOLocationID,
         time_bucket(INTERVAL 10 MINUTE, pickup_datetime) ORDER BY trip_co2_kgs DESC) AS place FROM rides)
SELECT taxi_type, hour_of_day, count(*) AS trips, count(*) FILTER (WHERE place % 2 = 0) AS pairs,
       sum(trip_co2_kgs) AS total_kg, coalesce(sum(trip_co2_kgs) FILTER (WHERE place % 2 = 0), 0.0) AS saved_kg
FROM ranked GROUP BY ALL"""

SUSPECT_TRIP_DISTANCES_SQL = f"""WITH {ENRICHED_CHAIN},
known AS (SELECT * FROM enriched WHERE PULocationID NOT IN (264, 265) AND DOLocationID NOT IN (264, 265)),
routes AS (
  SELECT taxi_type, PULocationID, DOLocationID, count(*) AS route_trips,
         list_sort(list(trip_distance))[(count(*) + 1) // 2] AS typical_distance
  FROM known GROUP BY ALL)
SELECT taxi_type, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, trip_distance, trip_co2_kgs,
       route_trips, typical_distance
FROM known JOIN routes USING (taxi_type, PULocationID, DOLocationID)
WHERE route_trips >= 20 AND trip_distance > 4 * typical_distance"""

CO2_CONCENTRATION_SQL = f"""WITH {ENRICHED_CHAIN},
ranked AS (
  SELECT taxi_type, trip_co2_kgs AS kg, ntile(10) OVER (PARTITION BY taxi_type ORDER BY trip_co2_kgs) AS tenth
  FROM enriched WHERE trip_co2_kgs IS NOT NULL),
tenths AS (SELECT taxi_type, tenth, count(*) AS trips, max(kg) AS max_kg, sum(kg) AS total_kg FROM ranked GROUP BY ALL)
SELECT *, total_kg / nullif(sum(total_kg) OVER (PARTITION BY taxi_type), 0) AS share FROM tenths"""
