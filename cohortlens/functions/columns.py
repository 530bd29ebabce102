"""Null, NaN, number and calendar expressions.

Salary files come from CSV exports where a missing cell can be NULL or NaN.
Spark treats NaN as a value (it sorts above every number and ``NaN > 0`` is
true), so measures are normalised to NULL before they are aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# A decimal number as written in the release files: optional sign, digits with
# an optional fraction, optional exponent, surrounding spaces allowed.
DECIMAL_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_nan(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_missing(c: Column | str, data_type: DataType | None = None) -> Column:
    """True for NULL, and for NaN in floating-point columns."""
    c = _col(c)
    if isinstance(data_type, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def year_int(c: Column | str, missing_as: int = 0) -> Column:
    """Raw (double) year truncated toward zero; NULL, NaN and out-of-range give ``missing_as``."""
    return F.coalesce(null_if_nan(_col(c).cast("double")).try_cast("int"), F.lit(missing_as))


def parse_decimal(c: Column | str) -> Column:
    """Text to double when it is a plain decimal number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast("double"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def utc_year(ts: Column | str) -> Column:
    """UTC calendar year of a timestamp."""
    return F.year(utc_day(ts))
