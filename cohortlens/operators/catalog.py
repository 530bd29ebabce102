"""Filter lists for the analytics front end: distinct regions, universities,
specialties and years, plus the year range.

Each list is a distinct over one or a few columns: a partial aggregation that
collapses repeats before the shuffle, so even a region holding a third of the
rows costs one map-side hash entry per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import year_int


def distinct_values(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Sorted distinct non-NULL values of one column, compared exactly."""
    alias = alias or column
    return (
        df.select(F.col(column).alias(alias)).where(F.col(alias).isNotNull())
        .distinct().orderBy(alias)
    )


def year_range(df: DataFrame, year_col: str = "year") -> DataFrame:
    """Smallest and largest year as the analytics read it (missing years are 0)."""
    y = year_int(year_col)
    return df.agg(F.min(y).alias("min_year"), F.max(y).alias("max_year"))


def available_filters(df: DataFrame) -> DataFrame:
    """Long form ``(filter, value)`` of every filterable value.

    Filters: region (object_name), specialty, university, year (the integer
    year as text). One pass over the table: each row becomes four
    (filter, value) pairs, which a partial aggregation de-duplicates.
    """
    pairs = F.array(
        F.struct(F.lit("region").alias("filter"), F.col("object_name").alias("value")),
        F.struct(F.lit("specialty").alias("filter"), F.col("specialty").alias("value")),
        F.struct(F.lit("university").alias("filter"), F.col("university").alias("value")),
        F.struct(F.lit("year").alias("filter"), year_int("year").cast("string").alias("value")),
    )
    return (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .distinct()
        .orderBy("filter", "value")
    )
