"""Column standardisation fitted on one split and applied to any rows.

``(x - mean) / sd`` with the **population** deviation (MLlib's
``StandardScaler`` uses the sample one), dividing by 1 where sd is 0. The
fitted state is one row of means and deviations, so applying it is a
broadcast of a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def fit_standardizer(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: ``mean_<c>`` and ``sd_<c>`` for each column (NULL values ignored)."""
    return df.agg(*[a for c in columns for a in (
        F.avg(c).alias(f"mean_{c}"), F.stddev_pop(c).alias(f"sd_{c}"))])


def apply_standardizer(df: DataFrame, stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale ``columns`` in place; NULLs stay NULL, zero deviation divides by 1."""
    out = df.crossJoin(F.broadcast(stats))
    scaled = {
        c: ((F.col(c) - F.col(f"mean_{c}"))
            / F.when(F.col(f"sd_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"sd_{c}"))).alias(c)
        for c in columns
    }
    return out.select(*[scaled.get(c, F.col(c)) for c in df.columns])


def save_standardizer(stats: DataFrame, path: str) -> None:
    stats.coalesce(1).write.mode("errorifexists").parquet(path)


def load_standardizer(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
