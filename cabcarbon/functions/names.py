"""English names of calendar buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Sunday first, so that index 0 is Sunday.
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

# English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# Three-letter English month abbreviations, January first.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _lookup(names, index: Column, first: int) -> Column:
    """``names[index - first]``; a number outside the range keeps its digits."""
    position = (index - first + 1).cast("int")
    hit = F.when(
        (index >= first) & (index < first + len(names)),
        F.element_at(F.array(*[F.lit(n) for n in names]), position),
    )
    return F.coalesce(hit, index.cast("string"))


def weekday_name(day_of_week: Column) -> Column:
    """0 -> 'Sunday' ... 6 -> 'Saturday'."""
    return _lookup(WEEKDAY_NAMES, day_of_week, 0)


def month_name(month: Column) -> Column:
    """1 -> 'January' ... 12 -> 'December'."""
    return _lookup(MONTH_NAMES, month, 1)


def month_abbreviation(month: Column) -> Column:
    """1 -> 'Jan' ... 12 -> 'Dec'."""
    return _lookup(MONTH_ABBREVIATIONS, month, 1)
