"""Comparing distributions of values from their counts, for tables of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, group: Sequence[str], order: str, amount: str,
                   stage: Callable[[DataFrame, str], DataFrame], name: str) -> DataFrame:
    """``df`` with upto (sum of ``amount`` up to the row, in the order of ``order`` inside its group) and total.

    Rows are sorted by ranges and summed per range first, so a group of any
    size is shared by many tasks. ``stage`` stores the sorted rows as ``name``.
    ``group`` and ``order`` are never NULL and identify a row.
    """
    group = list(group)
    rows = stage(df.repartitionByRange(*group, order).withColumn("_range", F.spark_partition_id()), name)
    before = F.sum("_sum").over(Window.partitionBy(*group).orderBy("_range")) - F.col("_sum")
    ranges = rows.groupBy(*group, "_range").agg(F.sum(amount).alias("_sum")).select(
        *group, "_range", before.alias("_before"), F.sum("_sum").over(Window.partitionBy(*group)).alias("total"))
    within = F.sum(amount).over(Window.partitionBy(*group, "_range").orderBy(order))
    return rows.withColumn("_within", within).join(ranges, [*group, "_range"]).select(
        *df.columns, (F.col("_before") + F.col("_within")).alias("upto"), "total")


def distribution_distance(counts: DataFrame, reference: DataFrame, series: Sequence[str], group: str,
                          stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Largest difference between two cumulative distributions, per ``series`` (the two-sample Kolmogorov-Smirnov distance).

    ``counts`` has ``series``, value and n; ``reference`` has ``group`` (one of ``series``), value and n; both
    hold each value once. Between two values of a sample its share stays the same while the reference's only grows. So
    the largest difference lies at a value of the sample, or right before it. The distance is NULL without reference values.
    """
    steps = running_totals(counts, series, "value", "n", stage, "sample_steps")
    at = reference.unionByName(counts.select(group, "value", F.lit(0).cast("long").alias("n"))).groupBy(group, "value").agg(
        F.sum("n").alias("n"))
    at = running_totals(at, [group], "value", "n", stage, "reference_steps").select(
        group, "value", F.try_divide(F.col("upto"), F.col("total")).alias("_share"),
        F.try_divide(F.col("upto") - F.col("n"), F.col("total")).alias("_share_before"))
    apart = F.greatest(F.abs(F.col("upto") / F.col("total") - F.col("_share")),
                       F.abs((F.col("upto") - F.col("n")) / F.col("total") - F.col("_share_before")))
    return steps.join(at, [group, "value"]).groupBy(*series).agg(F.max(apart).alias("distance"))
