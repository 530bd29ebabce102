"""Column expressions shared by the operators; all are JVM-side built-ins."""

from cohortlens.functions.columns import (
    is_missing,
    null_if_nan,
    parse_decimal,
    utc_day,
    utc_year,
    year_int,
)

__all__ = ["is_missing", "null_if_nan", "parse_decimal", "utc_day", "utc_year", "year_int"]
