"""Missing-value profiles and year coercion statistics.

Every profile is one aggregation pass: a ``count_if`` per column computed
together, then turned into long form with ``inline`` on the single (or
per-release) result row. A value is missing when it is NULL, or NaN in a
floating-point column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import is_missing, null_if_nan, utc_year, year_int


def _missing_aggs(df: DataFrame, columns: Sequence[str]) -> list:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [F.count_if(is_missing(c, types[c])).alias(f"_m{i}") for i, c in enumerate(columns)]


def missing_by_column(df: DataFrame) -> DataFrame:
    """Per column with any missing value: count, percent of rows, Spark type name."""
    columns = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *_missing_aggs(df, columns))
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing_count"),
                 F.lit(types[c]).alias("data_type"))
        for i, c in enumerate(columns)
    ])
    return (
        counts.select("_rows", F.inline(entries))
        .where(F.col("missing_count") > 0)
        .select("column_name", "missing_count",
                (F.col("missing_count") * F.lit(100.0) / F.col("_rows")).alias("missing_percent"),
                "data_type")
        .orderBy(F.col("missing_count").desc(), "column_name")
    )


def missing_totals(df: DataFrame) -> DataFrame:
    """Total cells, missing cells and their percent (0 for an empty table)."""
    columns = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *_missing_aggs(df, columns))
    missing = sum((F.col(f"_m{i}") for i in range(len(columns))), F.lit(0)).cast("long")
    total = (F.col("_rows") * F.lit(len(columns))).cast("long")
    return counts.select(
        total.alias("total_cells"), missing.alias("missing_cells"),
        F.when(total == 0, F.lit(0.0)).otherwise(missing * F.lit(100.0) / total).alias("missing_percent"),
    )


def missing_by_release(df: DataFrame, loaded_col: str = "loaded_at") -> DataFrame:
    """Missing counts per release (UTC year of ``loaded_col``) and column.

    Every column but ``loaded_col`` gets a row per release, also when nothing
    is missing, so releases can be compared side by side.
    """
    columns = [c for c in df.columns if c != loaded_col]
    per_release = df.groupBy(utc_year(loaded_col).alias("release")).agg(
        F.count(F.lit(1)).alias("n_rows"), *_missing_aggs(df, columns))
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing_count"))
        for i, c in enumerate(columns)
    ])
    return per_release.select("release", "n_rows", F.inline(entries)).select(
        "release", "column_name", "n_rows", "missing_count",
        (F.col("missing_count") * F.lit(100.0) / F.col("n_rows")).alias("missing_percent"),
    )


def year_coercion(df: DataFrame, year_col: str = "year") -> DataFrame:
    """Each distinct raw year (NULL and NaN as one NULL), its integer year and row count."""
    raw = null_if_nan(F.col(year_col).cast("double")).alias("year_raw")
    return (
        df.groupBy(raw).agg(F.count(F.lit(1)).alias("n_rows"))
        .select("year_raw", year_int("year_raw").alias("year_int"), "n_rows")
    )
