"""Expected-result SQL (DuckDB dialect) for mean-CO2 profiles, extremes and the largest trip."""

from cabcarbon.operators.enrich_sql import ENRICHED_CHAIN

# Bucket kind -> enriched column, as in the Spark operators.
KIND_COLUMNS = (("hour", "hour_of_day"), ("weekday", "day_of_week"), ("week", "week_of_year"),
                ("month", "month_of_year"))
WEEKDAY_NAME = "list_extract(['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'], {} + 1)"
MONTH_NAME = "monthname(make_date(2000, CAST({} AS INTEGER), 1))"
TIE = "1e-12"


def profile_select(column: str) -> str:
    return (f"SELECT taxi_type, {column}, count(*) AS trips, avg(trip_co2_kgs) AS avg_co2_kgs FROM enriched "
            f"WHERE trip_co2_kgs IS NOT NULL AND {column} IS NOT NULL GROUP BY taxi_type, {column}")


AVG_CO2_BY_HOUR_SQL = f"WITH {ENRICHED_CHAIN}\n{profile_select('hour_of_day')}"
AVG_CO2_BY_WEEK_SQL = f"WITH {ENRICHED_CHAIN}\n{profile_select('week_of_year')}"
AVG_CO2_BY_WEEKDAY_SQL = (f"WITH {ENRICHED_CHAIN},\np AS ({profile_select('day_of_week')})\n"
                          f"SELECT taxi_type, day_of_week, {WEEKDAY_NAME.format('day_of_week')} AS weekday_name, "
                          f"trips, avg_co2_kgs FROM p")
AVG_CO2_BY_MONTH_SQL = (f"WITH {ENRICHED_CHAIN},\np AS ({profile_select('month_of_year')})\n"
                        f"SELECT taxi_type, month_of_year, {MONTH_NAME.format('month_of_year')} AS month_name, "
                        f"trips, avg_co2_kgs FROM p")

ALL_PROFILES_CTE = "profiles AS (" + "\n  UNION ALL ".join(
    f"SELECT taxi_type, '{kind}' AS bucket_kind, {column} AS bucket, count(*) AS trips, "
    f"avg(trip_co2_kgs) AS avg_co2_kgs FROM enriched WHERE trip_co2_kgs IS NOT NULL AND {column} IS NOT NULL "
    f"GROUP BY taxi_type, {column}" for kind, column in KIND_COLUMNS) + ")"

# Heaviest and lightest bucket per colour and kind; ties to the smaller bucket.
EXTREMES_CTE = f"""bounds AS (
  SELECT taxi_type, bucket_kind, max(avg_co2_kgs) AS mx, min(avg_co2_kgs) AS mn FROM profiles GROUP BY ALL),
extremes AS (
  SELECT p.taxi_type, p.bucket_kind,
         min(bucket) FILTER (WHERE mx - avg_co2_kgs <= abs(mx) * {TIE}) AS heaviest_bucket,
         arg_min(avg_co2_kgs, bucket) FILTER (WHERE mx - avg_co2_kgs <= abs(mx) * {TIE}) AS heaviest_avg_kgs,
         min(bucket) FILTER (WHERE avg_co2_kgs - mn <= abs(mn) * {TIE}) AS lightest_bucket,
         arg_min(avg_co2_kgs, bucket) FILTER (WHERE avg_co2_kgs - mn <= abs(mn) * {TIE}) AS lightest_avg_kgs
  FROM profiles p JOIN bounds b ON b.taxi_type = p.taxi_type AND b.bucket_kind = p.bucket_kind
  GROUP BY p.taxi_type, p.bucket_kind)"""

CO2_PROFILES_ALL_BUCKETS_SQL = f"WITH {ENRICHED_CHAIN},\n{ALL_PROFILES_CTE}\nSELECT * FROM profiles"
EXTREMES_ALL_BUCKETS_SQL = f"WITH {ENRICHED_CHAIN},\n{ALL_PROFILES_CTE},\n{EXTREMES_CTE}\nSELECT * FROM extremes"


def extreme_sql(kind: str, name: str, label: str | None = None) -> str:
    cols = [f"heaviest_bucket AS heaviest_{name}"]
    if label:
        cols.append(f"{label.format('heaviest_bucket')} AS heaviest_{name}_name")
    cols += ["heaviest_avg_kgs", f"lightest_bucket AS lightest_{name}"]
    if label:
        cols.append(f"{label.format('lightest_bucket')} AS lightest_{name}_name")
    cols.append("lightest_avg_kgs")
    return (f"WITH {ENRICHED_CHAIN},\n{ALL_PROFILES_CTE},\n{EXTREMES_CTE}\n"
            f"SELECT taxi_type, {', '.join(cols)} FROM extremes WHERE bucket_kind = '{kind}'")


EXTREME_HOURS_SQL = extreme_sql("hour", "hour")
EXTREME_WEEKDAYS_SQL = extreme_sql("weekday", "weekday", WEEKDAY_NAME)
EXTREME_WEEKS_SQL = extreme_sql("week", "week")
EXTREME_MONTHS_SQL = extreme_sql("month", "month", MONTH_NAME)

LARGEST_TRIP_CTE = """largest AS (
  SELECT taxi_type, pickup_datetime, dropoff_datetime, trip_distance, trip_co2_kgs, duration_minutes
  FROM enriched WHERE trip_co2_kgs IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY taxi_type
                             ORDER BY trip_co2_kgs DESC, pickup_datetime, dropoff_datetime, trip_distance) = 1)"""
LARGEST_TRIP_SQL = f"WITH {ENRICHED_CHAIN},\n{LARGEST_TRIP_CTE}\nSELECT * FROM largest"

LARGEST_TRIP_TIES_SQL = f"""WITH {ENRICHED_CHAIN},
mx AS (SELECT taxi_type, max(trip_co2_kgs) AS max_co2_kgs FROM enriched GROUP BY taxi_type
       HAVING max(trip_co2_kgs) IS NOT NULL)
SELECT mx.taxi_type, mx.max_co2_kgs, count(*) AS tied_trips
FROM enriched e JOIN mx ON e.taxi_type = mx.taxi_type AND e.trip_co2_kgs = mx.max_co2_kgs
GROUP BY mx.taxi_type, mx.max_co2_kgs"""

SPEED_PROFILE_BY_HOUR_SQL = f"""WITH {ENRICHED_CHAIN}
SELECT taxi_type, hour_of_day, count(*) AS trips, avg(avg_mph) AS avg_mph, avg(trip_co2_kgs) AS avg_co2_kgs
FROM enriched WHERE avg_mph IS NOT NULL AND hour_of_day IS NOT NULL GROUP BY taxi_type, hour_of_day"""
