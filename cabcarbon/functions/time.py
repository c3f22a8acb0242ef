"""Wall-clock time arithmetic on ``timestamp_ntz`` columns.

Trip times are local wall-clock readings with no zone.  Spark's
``timestampdiff`` and ``date_trunc`` go through the session time zone, which
bends results around daylight-saving changes, so these helpers work from the
zone-free calendar parts instead: the date (days since the epoch), the hour
and the minute of a wall-clock value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_hours(ts) -> Column:
    """Hours from 1970-01-01 00:00 to the start of ``ts``'s hour."""
    ts = _col(ts)
    return F.unix_date(F.to_date(ts)).cast("bigint") * 24 + F.hour(ts)


def wall_minutes(ts) -> Column:
    """Minutes from 1970-01-01 00:00 to the start of ``ts``'s minute."""
    ts = _col(ts)
    return wall_hours(ts) * 60 + F.minute(ts)


def wall_microseconds(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to ``ts``."""
    ts = _col(ts)
    return wall_minutes(ts) * 60_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def wall_time(hours: Column) -> Column:
    """The ``timestamp_ntz`` that lies ``hours`` whole hours after 1970-01-01 00:00."""
    day = F.date_from_unix_date(F.floor(hours / 24).cast("int")).cast("timestamp_ntz")
    return day + F.make_dt_interval(hours=F.pmod(hours, F.lit(24)).cast("int"))


def hour_boundaries(start, end) -> Column:
    """Signed number of hour boundaries crossed going from ``start`` to ``end``.

    10:59 to 11:01 crosses one; 10:01 to 10:59 crosses none.
    """
    return wall_hours(end) - wall_hours(start)


def minute_boundaries(start, end) -> Column:
    """Signed number of minute boundaries crossed going from ``start`` to ``end``.

    10:00:59 to 10:01:01 crosses one; 10:00:01 to 10:00:59 crosses none.
    """
    return wall_minutes(end) - wall_minutes(start)


def seconds_interval(seconds) -> Column:
    """A day-time interval literal of ``seconds`` seconds (fractions allowed)."""
    return F.expr(f"INTERVAL '{float(seconds)!r}' SECOND")


def lasts_longer_than(start, end, seconds) -> Column:
    """True when ``end`` is more than ``seconds`` of elapsed time after ``start``.

    Subtracting two ``timestamp_ntz`` values is exact to the microsecond and
    ignores zones.  Null when either time is null.
    """
    return (_col(end) - _col(start)) > seconds_interval(seconds)


def hour_of_day(ts) -> Column:
    """Hour of the day, 0-23."""
    return F.hour(_col(ts)).cast("bigint")


def day_of_week(ts) -> Column:
    """Day of the week, Sunday 0 through Saturday 6."""
    return (F.dayofweek(_col(ts)) - 1).cast("bigint")


def iso_week(ts) -> Column:
    """ISO 8601 week number, 1-53 (2021-01-01 is week 53, 2024-12-30 week 1)."""
    return F.weekofyear(_col(ts)).cast("bigint")


def month_of_year(ts) -> Column:
    """Calendar month, 1-12."""
    return F.month(_col(ts)).cast("bigint")


def calendar_year(ts) -> Column:
    """Calendar year."""
    return F.year(_col(ts)).cast("bigint")


def wall_clock_text(ts) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, with ``.ffffff`` added when there is a fraction.

    Casting ``timestamp_ntz`` to string is zone-free but trims trailing zeros
    of the fraction, so the fraction is padded back to six digits.
    """
    s = _col(ts).cast("string")
    return F.when(
        F.length(s) > 19,
        F.concat(F.substring(s, 1, 20), F.rpad(F.substring(s, 21, 6), 6, "0")),
    ).otherwise(s)


def month_start(year: Column, month: Column, months_later: int = 0) -> Column:
    """Midnight starting the given month (plus ``months_later``), as ``timestamp_ntz``.

    Null when the month is not 1-12.
    """
    first = F.when((month >= 1) & (month <= 12), F.make_date(year, month, F.lit(1)))
    if months_later:
        first = F.add_months(first, months_later)
    return first.cast("timestamp_ntz")
