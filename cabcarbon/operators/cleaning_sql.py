"""Expected-result SQL (DuckDB dialect) for deduplication and the cleaning rules."""

from cabcarbon.operators.conform_sql import CONFORMED_TRIPS_CTE
from cabcarbon.schema import MEASURED_COLUMNS, TRIP_COLUMNS

TRIP_COLUMN_LIST = ", ".join(TRIP_COLUMNS)

# Keep conditions of the row rules, in charging order.
KEEP_NONEMPTY = "NOT (" + " AND ".join(f"{c} IS NULL" for c in MEASURED_COLUMNS) + ")"
KEEP_PASSENGERS = "(passenger_count IS NULL OR passenger_count <> 0)"
KEEP_NONZERO_DISTANCE = "(trip_distance IS NULL OR trip_distance <> 0)"
KEEP_WITHIN_DISTANCE = "(trip_distance IS NULL OR trip_distance <= 100)"
KEEP_WITHIN_ELAPSED = ("(pickup_datetime IS NULL OR dropoff_datetime IS NULL"
                       " OR epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) <= 86400000000)")
KEEP_WITHIN_HOUR_BOUNDARIES = ("(pickup_datetime IS NULL OR dropoff_datetime IS NULL"
                               " OR date_diff('hour', dropoff_datetime, pickup_datetime) <= 24)")

ROW_RULES = (
    ("empty", KEEP_NONEMPTY),
    ("zero_passengers", KEEP_PASSENGERS),
    ("zero_distance", KEEP_NONZERO_DISTANCE),
    ("over_100_miles", KEEP_WITHIN_DISTANCE),
    ("over_one_day", KEEP_WITHIN_ELAPSED),
)
KEEP_ALL = " AND ".join(keep for _, keep in ROW_RULES)
KEEP_ALL_CODED = " AND ".join(keep for _, keep in ROW_RULES[:-1]) + " AND " + KEEP_WITHIN_HOUR_BOUNDARIES
FIRST_FAILED_RULE = ("CASE " + " ".join(f"WHEN NOT {keep} THEN '{name}'" for name, keep in ROW_RULES)
                     + " END")

CLEAN_TRIPS_CTE = f"clean AS (SELECT DISTINCT {TRIP_COLUMN_LIST} FROM conformed WHERE {KEEP_ALL})"
CLEAN_TRIPS_CODED_CTE = f"clean AS (SELECT DISTINCT {TRIP_COLUMN_LIST} FROM conformed WHERE {KEEP_ALL_CODED})"

DEDUPE_TRIPS_SQL = f"WITH {CONFORMED_TRIPS_CTE}\nSELECT DISTINCT {TRIP_COLUMN_LIST} FROM conformed"
DROP_EMPTY_TRIPS_SQL = f"WITH {CONFORMED_TRIPS_CTE}\nSELECT * FROM conformed WHERE {KEEP_NONEMPTY}"
DROP_ZERO_PASSENGERS_SQL = f"WITH {CONFORMED_TRIPS_CTE}\nSELECT * FROM conformed WHERE {KEEP_PASSENGERS}"
DROP_ZERO_DISTANCE_SQL = f"WITH {CONFORMED_TRIPS_CTE}\nSELECT * FROM conformed WHERE {KEEP_NONZERO_DISTANCE}"
DROP_LONG_DISTANCE_SQL = f"WITH {CONFORMED_TRIPS_CTE}\nSELECT * FROM conformed WHERE {KEEP_WITHIN_DISTANCE}"
DROP_LONG_DURATION_SQL = f"WITH {CONFORMED_TRIPS_CTE}\nSELECT * FROM conformed WHERE {KEEP_WITHIN_ELAPSED}"
DROP_REVERSED_DURATION_SQL = (f"WITH {CONFORMED_TRIPS_CTE}\n"
                              f"SELECT * FROM conformed WHERE {KEEP_WITHIN_HOUR_BOUNDARIES}")
CLEAN_TRIPS_SQL = f"WITH {CONFORMED_TRIPS_CTE},\n{CLEAN_TRIPS_CTE}\nSELECT * FROM clean"
CLEAN_TRIPS_CODED_DURATION_SQL = f"WITH {CONFORMED_TRIPS_CTE},\n{CLEAN_TRIPS_CODED_CTE}\nSELECT * FROM clean"

# Distinct trips with their copy count and first failing rule.
TRIP_COPIES_CTE = f"""copies AS (
  SELECT *, {FIRST_FAILED_RULE} AS removed_by
  FROM (SELECT {TRIP_COLUMN_LIST}, count(*) AS n FROM conformed GROUP BY ALL))"""

CLEANING_SUMMARY_SQL = f"""WITH {CONFORMED_TRIPS_CTE},
{TRIP_COPIES_CTE},
per AS (SELECT taxi_type, sum(n) AS rows_before, count(*) AS distinct_rows,
               count(*) FILTER (WHERE removed_by IS NULL) AS rows_after
        FROM copies GROUP BY taxi_type)
SELECT c.taxi_type, CAST(coalesce(rows_before, 0) AS BIGINT) AS rows_before,
       CAST(coalesce(distinct_rows, 0) AS BIGINT) AS distinct_rows,
       CAST(coalesce(rows_before, 0) - coalesce(distinct_rows, 0) AS BIGINT) AS duplicates_removed,
       CAST(coalesce(rows_after, 0) AS BIGINT) AS rows_after,
       CAST(coalesce(rows_before, 0) - coalesce(rows_after, 0) AS BIGINT) AS rows_removed
FROM (VALUES ('yellow'), ('green')) AS c(taxi_type) LEFT JOIN per USING (taxi_type)"""

REMOVED_ROWS_BY_RULE_SQL = f"""WITH {CONFORMED_TRIPS_CTE},
{TRIP_COPIES_CTE},
counts AS (
  SELECT taxi_type, 'duplicate' AS rule, sum(n - 1) AS removed FROM copies GROUP BY taxi_type
  UNION ALL
  SELECT taxi_type, removed_by, count(*) FROM copies WHERE removed_by IS NOT NULL GROUP BY ALL)
SELECT d.taxi_type, d.rule, CAST(d.rule_order AS BIGINT) AS rule_order,
       CAST(coalesce(c.removed, 0) AS BIGINT) AS removed
FROM (SELECT * FROM (VALUES ('yellow'), ('green')) AS t(taxi_type),
      (VALUES ('duplicate', 1), ('empty', 2), ('zero_passengers', 3), ('zero_distance', 4),
              ('over_100_miles', 5), ('over_one_day', 6)) AS r(rule, rule_order)) AS d
LEFT JOIN counts c USING (taxi_type, rule)"""

QUARANTINE_REMOVED_TRIPS_SQL = f"""WITH {CONFORMED_TRIPS_CTE},
{TRIP_COPIES_CTE}
SELECT {TRIP_COLUMN_LIST}, 'duplicate' AS reason
FROM copies, range(n - 1) AS extra(i)
UNION ALL
SELECT {TRIP_COLUMN_LIST}, removed_by FROM copies WHERE removed_by IS NOT NULL"""
