"""Column layouts shared by every stage.

The conformed trip table holds both colours in one layout, keyed by
``taxi_type``.  A trip has no key of its own: its identity is the whole row
apart from ``source_file``, the monthly file that delivered it.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

COLOURS = ("yellow", "green")

# Conformed trip columns, in table order, with their Spark SQL types.
TRIP_FIELDS = (
    ("taxi_type", "string"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("VendorID", "bigint"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("RatecodeID", "bigint"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
    ("ehail_fee", "double"),
    ("trip_type", "bigint"),
)
TRIP_COLUMNS = tuple(name for name, _ in TRIP_FIELDS)
# Every trip column but the colour: a row with all of these null is empty.
MEASURED_COLUMNS = TRIP_COLUMNS[1:]
CONFORMED_FIELDS = TRIP_FIELDS + (("source_file", "string"),)
CONFORMED_COLUMNS = tuple(name for name, _ in CONFORMED_FIELDS)

# Source names that feed a conformed column besides its own name; the monthly
# files prefix the two timestamps with tpep_ (yellow) or lpep_ (green).
SOURCE_ALIASES = {
    "pickup_datetime": ("tpep_pickup_datetime", "lpep_pickup_datetime"),
    "dropoff_datetime": ("tpep_dropoff_datetime", "lpep_dropoff_datetime"),
}

# Enriched trips: the cleaned trip narrowed to nine columns, the joined factor
# and seven derived measures.
ENRICHED_FIELDS = (
    ("taxi_type", "string"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("trip_distance", "double"),
    ("VendorID", "bigint"),
    ("RatecodeID", "bigint"),
    ("passenger_count", "bigint"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("payment_type", "bigint"),
    ("co2_grams_per_mile", "bigint"),
    ("trip_co2_kgs", "double"),
    ("duration_minutes", "bigint"),
    ("avg_mph", "double"),
    ("hour_of_day", "bigint"),
    ("day_of_week", "bigint"),
    ("week_of_year", "bigint"),
    ("month_of_year", "bigint"),
)
ENRICHED_COLUMNS = tuple(name for name, _ in ENRICHED_FIELDS)

# The emission-factor lookup, one row per vehicle type.
EMISSION_FIELDS = (
    ("vehicle_type", "string"),
    ("fuel_type", "string"),
    ("mpg_city", "bigint"),
    ("mpg_highway", "bigint"),
    ("co2_grams_per_mile", "bigint"),
    ("vehicle_year_avg", "bigint"),
)

# Layouts of the monthly trip files as delivered, in file column order.
YELLOW_FILE_FIELDS = (
    ("VendorID", "bigint"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("RatecodeID", "bigint"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("Airport_fee", "double"),
)
GREEN_FILE_FIELDS = (
    ("VendorID", "bigint"),
    ("lpep_pickup_datetime", "timestamp_ntz"),
    ("lpep_dropoff_datetime", "timestamp_ntz"),
    ("store_and_fwd_flag", "string"),
    ("RatecodeID", "bigint"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("ehail_fee", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("payment_type", "bigint"),
    ("trip_type", "bigint"),
    ("congestion_surcharge", "double"),
)
FILE_FIELDS = {"yellow": YELLOW_FILE_FIELDS, "green": GREEN_FILE_FIELDS}


_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp_ntz": TimestampNTZType(),
}


def spark_type(sql_type: str) -> DataType:
    """The Spark DataType of one of the SQL type names used in this module."""
    return _TYPES[sql_type]


def struct_type(fields) -> StructType:
    """A nullable StructType from (name, SQL type) pairs."""
    return StructType([StructField(n, spark_type(t), True) for n, t in fields])


def ddl(fields) -> str:
    """A DDL schema string from (name, SQL type) pairs."""
    return ", ".join(f"`{n}` {t}" for n, t in fields)
