"""Reading numbers from text cells and writing them back as fixed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain or exponent decimal written in ASCII digits, with an optional sign.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# A wall-clock timestamp with an optional fraction of one to six digits.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$"

# White space ignored around a cell: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"

# The characters a decimal number may use.
NUMBER_CHARACTERS = "0123456789+-.eE"

# Timestamp shapes with every digit written as 'd': no fraction, or 1-6 digits.
TIMESTAMP_SHAPES = tuple("dddd-dd-dd dd:dd:dd" + ("." + "d" * n if n else "") for n in range(7))


def strip_text(text: Column) -> Column:
    """``text`` without surrounding white space."""
    return F.btrim(text, F.lit(WHITESPACE))


def finite_number(text: Column) -> Column:
    """The double a text cell spells, or null.

    Anything that is not a decimal in ASCII digits (``x``, ``NaN``, empty,
    fullwidth letters) is null, and so is a value too large to be finite
    (``1e309``).  Cells are screened by their characters, which is cheap,
    and the cast rejects malformed arrangements such as ``1e`` or ``--1``:
    together they accept exactly ``DECIMAL_TEXT``.
    """
    t = strip_text(text)
    screened = (F.length(t) > 0) & (F.length(F.translate(t, NUMBER_CHARACTERS, "")) == 0)
    value = t.try_cast("double")
    return F.when(screened & (F.abs(value) < F.lit(float("inf"))), value)


def whole_number(value: Column) -> Column:
    """``value`` as bigint when it is a whole number ('7.0' is 7, 3.5 is null)."""
    return F.when(value % 1 == 0, value.try_cast("bigint"))


def wall_clock_timestamp(text: Column) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` cell as ``timestamp_ntz``, else null.

    The cell's shape (digits masked) must be one of ``TIMESTAMP_SHAPES``;
    impossible dates and times such as 2024-02-30 or 25:61 are null.
    """
    t = strip_text(text)
    shape = F.translate(t, "0123456789", "dddddddddd")
    return F.when(shape.isin(*TIMESTAMP_SHAPES), t.try_cast("timestamp_ntz"))


def fixed_decimals(value: Column, digits: int = 6) -> Column:
    """``value`` as text with exactly ``digits`` decimals, halves rounded away from zero.

    What is rounded, once, is the shortest decimal that reads as ``value``, so
    1.5660425 becomes 1.566043 and 1.5660424999999998 becomes 1.566042.
    """
    # The cast rounds half up (away from zero); a decimal prints every digit
    # of its scale in plain notation.
    return value.try_cast(f"decimal(38,{digits})").cast("string")
