"""Expected-result SQL (DuckDB dialect) for the emissions report."""

from cabcarbon.operators.enrich_sql import ENRICHED_CHAIN
from cabcarbon.operators.stats_sql import ALL_PROFILES_CTE, EXTREMES_CTE, LARGEST_TRIP_CTE, MONTH_NAME, WEEKDAY_NAME


def bucket_label(column: str) -> str:
    return (f"CASE bucket_kind WHEN 'weekday' THEN {WEEKDAY_NAME.format(column)} "
            f"WHEN 'month' THEN {MONTH_NAME.format(column)} ELSE CAST({column} AS VARCHAR) END")


# The report over a CTE named ``enriched``.
REPORT_BODY = f"""{ALL_PROFILES_CTE},
{EXTREMES_CTE},
{LARGEST_TRIP_CTE},
answers AS (
  SELECT taxi_type, 'largest_trip' AS metric,
         strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S')
           || CASE WHEN strftime(pickup_datetime, '%f') = '000000' THEN ''
                   ELSE '.' || strftime(pickup_datetime, '%f') END AS bucket,
         trip_co2_kgs AS value
  FROM largest
  UNION ALL
  SELECT taxi_type, 'heaviest_' || bucket_kind, {bucket_label('heaviest_bucket')}, heaviest_avg_kgs FROM extremes
  UNION ALL
  SELECT taxi_type, 'lightest_' || bucket_kind, {bucket_label('lightest_bucket')}, lightest_avg_kgs FROM extremes)
SELECT *, CAST(CAST(round(value, 12) AS DECIMAL(38, 6)) AS VARCHAR) AS value_text FROM answers"""

EMISSIONS_REPORT_SQL = f"WITH {ENRICHED_CHAIN},\n{REPORT_BODY}"
