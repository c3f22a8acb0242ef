"""Expected-result SQL (DuckDB dialect) for monthly and year-month CO2 totals."""

from cabcarbon.operators.enrich_sql import ENRICHED_CHAIN

MONTHLY_TOTALS_CTE = """monthly AS (
  SELECT g.taxi_type, g.month_of_year, coalesce(sum(e.trip_co2_kgs), 0.0)::DOUBLE AS total_kg
  FROM (SELECT * FROM (VALUES ('yellow'), ('green')) AS c(taxi_type), range(1, 13) AS m(month_of_year)) AS g
  LEFT JOIN enriched e ON e.taxi_type = g.taxi_type AND e.month_of_year = g.month_of_year
  GROUP BY g.taxi_type, g.month_of_year)"""

COMPARISON_SELECT = """SELECT month_of_year AS month,
       sum(total_kg) FILTER (WHERE taxi_type = 'yellow') AS yellow_total_kg,
       sum(total_kg) FILTER (WHERE taxi_type = 'green') AS green_total_kg
FROM monthly GROUP BY month_of_year"""

MONTHLY_CO2_TOTALS_SQL = f"WITH {ENRICHED_CHAIN},\n{MONTHLY_TOTALS_CTE}\nSELECT * FROM monthly"
MONTHLY_COMPARISON_SQL = f"WITH {ENRICHED_CHAIN},\n{MONTHLY_TOTALS_CTE}\n{COMPARISON_SELECT}"
MONTHLY_CHART_SERIES_SQL = f"""WITH {ENRICHED_CHAIN},
{MONTHLY_TOTALS_CTE}
SELECT taxi_type, month_of_year AS month, strftime(make_date(2000, CAST(month_of_year AS INTEGER), 1), '%b')
       AS month_label, total_kg
FROM monthly"""

CO2_TOTALS_BY_YEAR_MONTH_SQL = f"""WITH {ENRICHED_CHAIN}
SELECT taxi_type, year(pickup_datetime) AS year, month(pickup_datetime) AS month, count(*) AS trips,
       coalesce(sum(trip_co2_kgs), 0.0)::DOUBLE AS total_kg
FROM enriched GROUP BY ALL"""


def zone_co2_sql(zone_column: str) -> str:
    return (f"WITH {ENRICHED_CHAIN}\n"
            f"SELECT taxi_type, {zone_column}, count(*) AS trips, sum(trip_co2_kgs) AS total_kg, "
            f"avg(trip_co2_kgs) AS avg_co2_kgs\n"
            f"FROM enriched WHERE trip_co2_kgs IS NOT NULL GROUP BY taxi_type, {zone_column}")


PICKUP_ZONE_CO2_SQL = zone_co2_sql("PULocationID")

FLEET_FACTOR_SCENARIOS_SQL = f"""WITH {ENRICHED_CHAIN},
miles AS (SELECT taxi_type, sum(trip_distance) AS total_miles FROM enriched
          WHERE trip_distance IS NOT NULL GROUP BY taxi_type)
SELECT m.taxi_type, v.vehicle_type, v.fuel_type, v.co2_grams_per_mile, m.total_miles,
       m.total_miles * v.co2_grams_per_mile / 1000.0 AS total_kg
FROM miles m, vehicle_emissions v"""

DROPOFF_ZONE_CO2_SQL = zone_co2_sql("DOLocationID")

FLAT_FARE_CO2_SHARE_SQL = f"""WITH {ENRICHED_CHAIN},
{MONTHLY_TOTALS_CTE},
flat AS (SELECT taxi_type, month_of_year, sum(trip_co2_kgs) AS kg FROM enriched WHERE RatecodeID = 2 GROUP BY ALL)
SELECT taxi_type, month_of_year, coalesce(kg, 0.0) AS flat_fare_kg, total_kg,
       coalesce(kg, 0.0) / nullif(total_kg, 0) AS flat_fare_share
FROM monthly LEFT JOIN flat USING (taxi_type, month_of_year)"""

DAILY_CO2_AGAINST_USUAL_SQL = f"""WITH {ENRICHED_CHAIN},
daily AS (
  SELECT taxi_type, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips, sum(trip_co2_kgs) AS total_kg
  FROM enriched WHERE trip_co2_kgs IS NOT NULL GROUP BY ALL)
SELECT d.taxi_type, d.pickup_date, d.trips, d.total_kg, avg(p.total_kg) AS usual_kg,
       d.total_kg / nullif(avg(p.total_kg), 0) AS ratio
FROM daily d LEFT JOIN daily p ON p.taxi_type = d.taxi_type AND d.pickup_date - p.pickup_date IN (7, 14, 21, 28)
GROUP BY d.taxi_type, d.pickup_date, d.trips, d.total_kg"""
