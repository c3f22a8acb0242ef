"""Building small conformed trip frames inside tests."""

from __future__ import annotations

import datetime as dt
import uuid

from cabcarbon.plans.storage import open_database
from cabcarbon.schema import CONFORMED_FIELDS, struct_type


def ts(text: str | None):
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt)


def trip(taxi_type="yellow", pickup=None, dropoff=None, distance=None, riders=None, fare=None,
         source_file="yellow_tripdata_2024-01.parquet", **other):
    """One conformed row; unspecified trip columns are null."""
    row = {name: None for name, _ in CONFORMED_FIELDS}
    row.update(taxi_type=taxi_type, pickup_datetime=ts(pickup), dropoff_datetime=ts(dropoff),
               trip_distance=None if distance is None else float(distance), passenger_count=riders,
               fare_amount=None if fare is None else float(fare), source_file=source_file)
    row.update(other)
    return tuple(row[name] for name, _ in CONFORMED_FIELDS)


def conformed_frame(spark, rows):
    return spark.createDataFrame(rows, struct_type(CONFORMED_FIELDS))


def emission_frame(spark, rows=None):
    """A small emission lookup: yellow_taxi 410, green_taxi 365 and unused types."""
    # Factors made up for the tests, not measured values.
    rows = rows or [
        ("yellow_taxi", "diesel", 17, 23, 410, 2011),
        ("green_taxi", "hybrid", 21, 27, 365, 2013),
        ("sedan", "electric", 90, 80, 5, 2022),
        ("van", "gasoline", 13, 19, 520, 2009),
    ]
    return spark.createDataFrame(rows, "vehicle_type string, fuel_type string, mpg_city bigint, "
                                       "mpg_highway bigint, co2_grams_per_mile bigint, vehicle_year_avg bigint")


def fresh_database(spark) -> str:
    """A new, empty database."""
    return open_database(spark, f"test_{uuid.uuid4().hex}")
