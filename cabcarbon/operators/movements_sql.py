"""Expected-result SQL (DuckDB dialect) for taxis through the day and late deliveries."""

from cabcarbon.operators.conform_sql import CONFORMED_TRIPS_CTE
from cabcarbon.operators.enrich_sql import ENRICHED_CHAIN, FACTORS_CTE
from cabcarbon.schema import MEASURED_COLUMNS, TRIP_COLUMNS

HOURLY_EMISSION_INVENTORY_SQL = f"""WITH {ENRICHED_CHAIN},
driven AS (
  SELECT *, unnest(range(date_trunc('hour', pickup_datetime), dropoff_datetime, INTERVAL 1 HOUR)) AS hour_start
  FROM enriched WHERE trip_co2_kgs IS NOT NULL)
SELECT taxi_type, hour_start, count(*) AS trips,
       sum(trip_co2_kgs * (epoch_us(least(dropoff_datetime, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(pickup_datetime, hour_start)))
           / (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime))) AS total_kg
FROM driven GROUP BY ALL"""

RIDES_CTE = """rides AS (SELECT DISTINCT taxi_type, VendorID, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, trip_distance
          FROM enriched)"""

# Trips under way are counted anew at each pickup and midnight.
PEAK_TAXIS_UNDER_WAY_SQL = f"""WITH {ENRICHED_CHAIN},
{RIDES_CTE},
moments AS (
  SELECT DISTINCT taxi_type, pickup_datetime AS moment FROM rides
  UNION SELECT DISTINCT taxi_type, CAST(CAST(dropoff_datetime AS DATE) AS TIMESTAMP) FROM rides
        WHERE CAST(dropoff_datetime AS DATE) > CAST(pickup_datetime AS DATE)),
started AS (SELECT taxi_type, pickup_datetime AS t, sum(count(*)) OVER (PARTITION BY taxi_type ORDER BY pickup_datetime) AS n
            FROM rides GROUP BY taxi_type, pickup_datetime),
ended AS (SELECT taxi_type, dropoff_datetime AS t, sum(count(*)) OVER (PARTITION BY taxi_type ORDER BY dropoff_datetime) AS n
          FROM rides GROUP BY taxi_type, dropoff_datetime),
levels AS (
  SELECT m.taxi_type, m.moment, CAST(coalesce(s.n, 0) - coalesce(e.n, 0) AS BIGINT) AS level
  FROM moments m ASOF LEFT JOIN started s ON s.taxi_type = m.taxi_type AND m.moment >= s.t
  ASOF LEFT JOIN ended e ON e.taxi_type = m.taxi_type AND m.moment >= e.t)
SELECT taxi_type, CAST(moment AS DATE) AS date, level AS peak_trips, moment AS peak_time FROM levels WHERE level > 0
QUALIFY row_number() OVER (PARTITION BY taxi_type, CAST(moment AS DATE) ORDER BY level DESC, moment) = 1"""

EMPTY_TAXI_ARRIVALS_SQL = f"""WITH {ENRICHED_CHAIN},
{RIDES_CTE},
ends AS (
  SELECT taxi_type, PULocationID AS zone, pickup_datetime AS moment, 1 AS pickup FROM rides
  UNION ALL SELECT taxi_type, DOLocationID, dropoff_datetime, 0 FROM rides),
levels AS (
  SELECT *, sum(2 * pickup - 1) OVER (PARTITION BY taxi_type, zone, CAST(moment AS DATE) ORDER BY moment) AS level
  FROM ends WHERE zone NOT IN (264, 265)),
days AS (
  SELECT taxi_type, zone, sum(pickup) AS pickups, sum(1 - pickup) AS dropoffs, greatest(max(level), 0) AS missing
  FROM levels GROUP BY taxi_type, zone, CAST(moment AS DATE))
SELECT taxi_type, zone, CAST(sum(pickups) AS BIGINT) AS pickups, CAST(sum(dropoffs) AS BIGINT) AS dropoffs,
       CAST(sum(missing) AS BIGINT) AS empty_arrivals, sum(missing) / sum(pickups) AS empty_share
FROM days GROUP BY taxi_type, zone HAVING sum(pickups) > 0"""

LATE_DELIVERY_REVISIONS_SQL = f"""WITH {CONFORMED_TRIPS_CTE},
{FACTORS_CTE},
firsts AS (SELECT {', '.join(TRIP_COLUMNS)}, min(source_file) AS source_file FROM conformed
  WHERE coalesce({', '.join(f'CAST({c} AS VARCHAR)' for c in MEASURED_COLUMNS)}) IS NOT NULL
    AND passenger_count IS DISTINCT FROM 0 AND trip_distance > 0 AND trip_distance <= 100
    AND dropoff_datetime - pickup_datetime <= INTERVAL 86400 SECOND
    AND date_diff('minute', pickup_datetime, dropoff_datetime) > 0
  GROUP BY {', '.join(TRIP_COLUMNS)}),
brought AS (
  SELECT f.taxi_type, year(pickup_datetime) AS year, month(pickup_datetime) AS month, source_file, count(*) AS new_trips,
         coalesce(sum(trip_distance * co2_grams_per_mile / 1000.0), 0) AS new_kg
  FROM firsts f LEFT JOIN factors USING (taxi_type) GROUP BY ALL)
SELECT *, sum(new_kg) OVER (PARTITION BY taxi_type, year, month ORDER BY source_file) AS kg_so_far,
       sum(new_kg) OVER (PARTITION BY taxi_type, year, month ORDER BY source_file)
         / nullif(sum(new_kg) OVER (PARTITION BY taxi_type, year, month), 0) AS share_so_far
FROM brought"""
