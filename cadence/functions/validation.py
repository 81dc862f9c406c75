"""Validation rules for loaded and exported rental rows, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.schema import CATEGORY_LEVELS, NUMERIC_COLUMNS

# ``\z`` is the very end of the text; ``$`` would also match before a last line break.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# An optional sign, digits with at most one point, and an optional exponent.
DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
DECIMAL_TEXT = rf"^{DECIMAL}\z"


def int32_or_null(c: Column) -> Column:
    """The integer written in ``c`` when it is an optional sign and ASCII digits
    within the 32-bit signed range; null otherwise (spaces, decimals, empty text)."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def is_int32_text(c: Column) -> Column:
    return F.coalesce(int32_or_null(c).isNotNull(), F.lit(False))


def is_valid_date(c: Column) -> Column:
    """True when ``c`` is a real calendar date written as ``yyyy-MM-dd``."""
    return F.coalesce(
        c.rlike(DATE_TEXT) & F.try_to_date(c, "yyyy-MM-dd").isNotNull(), F.lit(False)
    )


def in_levels(column: str) -> Column:
    """True when the category column holds a whole number inside its levels."""
    lo, hi = CATEGORY_LEVELS[column]
    c = F.col(column)
    return F.coalesce(c.between(lo, hi) & (c == F.floor(c)), F.lit(False))


def no_numeric_nulls() -> Column:
    cond = F.lit(True)
    for c in NUMERIC_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def hour_row_is_usable() -> Column:
    """The row-level rules of the clean hourly table: all 15 numbers present,
    a valid date and every category inside its levels."""
    cond = no_numeric_nulls() & is_valid_date(F.col("dteday"))
    for c in CATEGORY_LEVELS:
        cond = cond & in_levels(c)
    return cond
