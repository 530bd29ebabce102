"""Joins between documents and small tables of findings about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def text_hash(text: Column) -> Column:
    """Tells rows with the same id but another text apart; NULL counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def small_side(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcast if it has at most a million (narrow) rows, else as it is.

    It is counted, so it should be a stored table.
    """
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def drop_documents(docs: DataFrame, rejected: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` without the rows whose id and text hash are in ``rejected`` (stored; ``id_col``, text_hash)."""
    gone = small_side(rejected.select(F.col(id_col).alias("_gone_id"), F.col("text_hash").alias("_gone_hash")))
    same = docs[id_col].eqNullSafe(F.col("_gone_id")) & (text_hash(docs[text_col]) == F.col("_gone_hash"))
    return docs.join(gone, same, "left_anti")


def with_positions(rows: DataFrame, group: str, order: list[str], stage, name: str) -> DataFrame:
    """``rows`` with position (from 0, in the order of ``order`` inside each ``group``) and total (rows of the group).

    Rows are sorted by ranges and counted per range, so a group of any size is shared by many tasks; rows that are
    equal in ``order`` are dealt over the ranges too. ``stage`` stores the sorted rows as ``name``; ``group`` is never NULL.
    """
    keys = [group, *order, "_input"]
    at = stage(rows.withColumn("_input", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(
        *keys).withColumn("_at", F.monotonically_increasing_id()), name)
    at = at.withColumn("_range", F.shiftright("_at", 33))
    own = Window.partitionBy("_group")
    ranges = at.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_part")).agg(
        F.count("*").alias("_n"), F.min("_at").alias("_first")).select(
        "_group", "_part", F.sum("_n").over(own).alias("total"),
        (F.sum("_n").over(own.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_shift"))
    return at.join(ranges, (at[group] == F.col("_group")) & (F.col("_range") == F.col("_part"))).withColumn(
        "position", F.col("_at") + F.col("_shift")).drop("_input", "_at", "_range", "_group", "_part", "_shift")
