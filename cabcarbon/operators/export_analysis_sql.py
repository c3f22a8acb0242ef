"""Expected-result SQL (DuckDB dialect) for analysing the enriched-trip export."""

from cabcarbon.functions.numbers import DECIMAL_TEXT, TIMESTAMP_TEXT
from cabcarbon.operators.report_sql import REPORT_BODY
from cabcarbon.operators.totals_sql import COMPARISON_SELECT, MONTHLY_TOTALS_CTE


def number(cell: str) -> str:
    value = f"CASE WHEN regexp_full_match(trim({cell}), '{DECIMAL_TEXT}') THEN TRY_CAST(trim({cell}) AS DOUBLE) END"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def whole(cell: str) -> str:
    value = number(cell)
    return f"CASE WHEN {value} = floor({value}) THEN TRY_CAST({value} AS BIGINT) END"


def timestamp(cell: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({cell}), '{TIMESTAMP_TEXT}') "
            f"THEN TRY_CAST(trim({cell}) AS TIMESTAMP) END")


COERCED_CTE = f"""coerced AS (
  SELECT taxi_type, {timestamp('pickup_datetime')} AS pickup_datetime,
         {timestamp('dropoff_datetime')} AS dropoff_datetime,
         {number('trip_distance')} AS trip_distance, {number('trip_co2_kgs')} AS trip_co2_kgs,
         {number('duration_minutes')} AS duration_minutes, avg_mph,
         {whole('hour_of_day')} AS hour_of_day, {whole('day_of_week')} AS day_of_week,
         {whole('week_of_year')} AS week_of_year, {whole('month_of_year')} AS month_of_year
  FROM trip_exports)"""
PREPARED_CTE = """enriched AS (
  SELECT * FROM coerced
  WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND trip_distance > 0
    AND duration_minutes > 0 AND trip_co2_kgs >= 0)"""

COERCE_EXPORT_VALUES_SQL = f"WITH {COERCED_CTE}\nSELECT * FROM coerced"
PREPARE_FOR_ANALYSIS_SQL = f"WITH {COERCED_CTE},\n{PREPARED_CTE}\nSELECT * FROM enriched"
MONTHLY_COMPARISON_FROM_EXPORTS_SQL = f"WITH {COERCED_CTE},\n{PREPARED_CTE},\n{MONTHLY_TOTALS_CTE}\n{COMPARISON_SELECT}"
ANALYZE_TRIP_EXPORT_SQL = f"WITH {COERCED_CTE},\n{PREPARED_CTE},\n{REPORT_BODY}"
CHECK_EXPORT_COLUMNS_SQL = """SELECT column_name, column_name IN (SELECT name FROM pragma_table_info('trip_exports')) AS present
FROM (VALUES ('pickup_datetime'), ('dropoff_datetime'), ('trip_distance'), ('trip_co2_kgs'), ('duration_minutes'),
             ('avg_mph'), ('hour_of_day'), ('day_of_week'), ('week_of_year'), ('month_of_year')) AS r(column_name)"""

_MINUTES = "date_diff('minute', pickup_datetime, dropoff_datetime)"
# Expected value of each checked column.
EXPECTED_CELLS = {
    "co2_grams_per_mile": "factor",
    "trip_co2_kgs": "trip_distance * co2_grams_per_mile / 1000.0",
    "duration_minutes": _MINUTES,
    "avg_mph": f"CASE WHEN {_MINUTES} > 0 THEN trip_distance / ({_MINUTES} / 60.0::DOUBLE) "
               f"WHEN {_MINUTES} <= 0 AND trip_distance IS NOT NULL THEN 0 END",
    "hour_of_day": "hour(pickup_datetime)",
    "day_of_week": "dayofweek(pickup_datetime)",
    "week_of_year": "week(pickup_datetime)",
    "month_of_year": "month(pickup_datetime)",
}
EXPORT_CONSISTENCY_SQL = f"""WITH cells AS (
  SELECT taxi_type, {timestamp('pickup_datetime')} AS pickup_datetime, {timestamp('dropoff_datetime')} AS dropoff_datetime,
         {number('trip_distance')} AS trip_distance,
         {', '.join(f"{(whole if '_of_' in c else number)(c)} AS {c}" for c in EXPECTED_CELLS)},
         (SELECT max(co2_grams_per_mile) FROM vehicle_emissions v WHERE v.vehicle_type = x.taxi_type || '_taxi') AS factor
  FROM trip_exports x),
compared AS ({' UNION ALL '.join(f"SELECT taxi_type, '{c}' AS column_name, abs({c} - ({e})) AS gap FROM cells"
                                 for c, e in EXPECTED_CELLS.items())})
SELECT taxi_type, column_name, count(*) AS rows, count(*) FILTER (WHERE gap IS NULL) AS unreadable,
       count(*) FILTER (WHERE gap > 0.000001) AS mismatched, count(*) FILTER (WHERE gap <= 0.000001) AS matched
FROM compared GROUP BY ALL"""
