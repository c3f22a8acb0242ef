"""Conforming raw trip rows of either colour to one typed trip layout.

Columns are found by name, ignoring case, so reordered files and drift such
as ``Airport_fee``/``airport_fee`` line up.  Types are cast to the conformed
ones; a column the source lacks is null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    TimestampType,
)

from cabcarbon.schema import CONFORMED_FIELDS, SOURCE_ALIASES, spark_type


def conform_column(value: Column, source: DataType, target: str) -> Column:
    """Cast ``value`` of type ``source`` to the SQL type ``target``.

    A fractional value bound for an integer column is rounded half to even and
    NaN becomes null; any value the target type cannot hold becomes null.
    """
    wanted = spark_type(target)
    if source == wanted:
        return value
    if isinstance(wanted, IntegralType) and isinstance(source, (DoubleType, FloatType)):
        return F.when(~F.isnan(value), F.bround(value, 0).try_cast(target))
    if isinstance(wanted, IntegralType) and isinstance(source, DecimalType):
        return F.bround(value, 0).try_cast(target)
    if target == "timestamp_ntz" and isinstance(source, TimestampType):
        # An instant becomes its wall-clock reading in the session time zone.
        return value.cast(target)
    return value.try_cast(target)


def conform_trips(raw: DataFrame, taxi_type: str, source_file: Column | None = None) -> DataFrame:
    """Raw trips of one colour in the conformed layout.

    ``source_file`` defaults to the raw ``source_file`` column when there is
    one, else null.  Every row is kept, repeats and empty rows included.
    """
    by_lower = {c.lower(): c for c in raw.columns}
    types = {f.name: f.dataType for f in raw.schema.fields}
    columns = [F.lit(taxi_type).alias("taxi_type")]
    for name, target in CONFORMED_FIELDS[1:-1]:
        candidates = (name,) + SOURCE_ALIASES.get(name, ())
        found = next((by_lower[c.lower()] for c in candidates if c.lower() in by_lower), None)
        if found is None:
            columns.append(F.lit(None).cast(target).alias(name))
        elif found == name and types[found] == spark_type(target):
            # Passed through without an alias: Catalyst's constraint inference
            # copies every constraint once per alias it mentions, so a rule over
            # all trip columns would grow exponentially in the number of aliases.
            columns.append(raw[found])
        else:
            columns.append(conform_column(raw[found], types[found], target).alias(name))
    if source_file is None:
        source_file = raw[by_lower["source_file"]] if "source_file" in by_lower else F.lit(None)
    columns.append(source_file.cast("string").alias("source_file"))
    return raw.select(*columns)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Bag union of frames that share the conformed layout."""
    return reduce(lambda a, b: a.unionByName(b), frames)
