"""Current snapshot of the salary table: per cell, the version from the latest release.

The latest row of a cell is ``max(struct(loaded_at, other columns...))``: a
partially aggregatable maximum, so a cell repeated across many releases
collapses map-side, and ties on ``loaded_at`` are broken by the row content,
which makes the result the same on every rerun.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.columns import null_if_nan, utc_year
from cohortlens.sources.versions import current_version, next_version

CELL_KEY = (
    "object_level", "object_name", "gender", "education_level", "university",
    "specialty_section", "specialty", "year",
)
MEASURES = ("average_salary_fact_avg", "average_salary_fact_med", "average_salary_norm_avg", "average_salary_norm_med",
            "percent_combine_work_and_study")


def latest_per_cell(df: DataFrame, key: Sequence[str] = CELL_KEY, version_col: str = "loaded_at") -> DataFrame:
    """One row per distinct cell key (NULL parts equal): the row with the largest ``version_col``."""
    key = list(key)
    rest = [c for c in df.columns if c not in key and c != version_col]
    latest = F.max(F.struct(F.col(version_col), *[F.col(c) for c in rest])).alias("_latest")
    picked = df.groupBy(*key).agg(latest)
    return picked.select(*[
        F.col(c) if c in key else F.col(f"_latest.{c}").alias(c) for c in df.columns
    ])


def merge_arrivals(stored: DataFrame, arrived: DataFrame, loaded_at: Column) -> DataFrame:
    """Each cell of the table and of newly arrived rows, with what happened to it.

    ``arrived`` has file_name and line_no; its last row per cell counts, and it is newer than all stored rows. Output:
    the cell key, outcome (``kept``, ``new``, ``corrected`` or ``unchanged``), file_name and n (rows of the arrived line),
    and the cell's current row as the struct ``row``. Only new and corrected rows get the time ``loaded_at``. NaN counts as NULL.
    """
    rest = [c for c in stored.columns if c not in CELL_KEY and c != "loaded_at"]
    stored, arrived = (df.withColumns({c: null_if_nan(c) for c in ("year", *MEASURES)}) for df in (stored, arrived))
    lines = arrived.groupBy("file_name", "line_no", *CELL_KEY, *rest).agg(F.count("*").alias("n"))
    newest = lines.groupBy(*CELL_KEY).agg(F.max(F.struct("file_name", "line_no", "n", *rest)).alias("new"))

    here, there = stored.alias("s"), newest.alias("a")
    same_cell = reduce(and_, [F.col(f"s.{c}").eqNullSafe(F.col(f"a.{c}")) for c in CELL_KEY])
    same = reduce(and_, [F.col(f"s.{c}").eqNullSafe(F.col(f"new.{c}")) for c in MEASURES])
    # Of rows loaded at the same time, one that equals the arrived row stays.
    old = here.join(there, same_cell, "left").select("s.*", same.alias("same")).groupBy(*CELL_KEY).agg(
        F.max(F.struct("loaded_at", "same", *rest)).alias("old"))
    cells = newest.unionByName(old, allowMissingColumns=True).groupBy(*CELL_KEY).agg(
        F.max("new").alias("new"), F.max("old").alias("old"))
    outcome = (F.when(F.col("new").isNull(), "kept").when(F.col("old").isNull(), "new")
               .when(F.col("old.same"), "unchanged").otherwise("corrected"))
    added = F.struct(loaded_at.alias("loaded_at"), *[F.col(f"new.{c}").alias(c) for c in rest])
    held = F.struct("old.loaded_at", *[F.col(f"old.{c}").alias(c) for c in rest])
    return cells.withColumn("outcome", outcome).select(
        *CELL_KEY, "outcome", "new.file_name", "new.n", F.when(F.col("outcome").isin("new", "corrected"), added).otherwise(held).alias("row"))


def first_and_latest(df: DataFrame, key: Sequence[str] = CELL_KEY, version_col: str = "loaded_at",
                     value_col: str = "average_salary_norm_med") -> DataFrame:
    """Per cell: the value in its first and in its latest release, and how many releases it has.

    A release is the UTC year of ``version_col``. A cell's value in a release
    is that of its last row there, ties broken by the row content, as in
    :func:`latest_per_cell`. Rows with a NULL key part are left out: they do
    not tell which cell they belong to.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key and c != version_col]
    last_row = F.max(F.struct(F.col(version_col), *[F.col(c) for c in rest]))
    known = df.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in key)))
    per_release = known.groupBy(*key, utc_year(version_col).alias("release")).agg(last_row.alias("_row"))
    value = F.struct("release", null_if_nan(F.col(f"_row.{value_col}")).alias("v"))
    per_cell = per_release.groupBy(*key).agg(
        F.min(value).alias("_first"), F.max(value).alias("_last"), F.count("*").alias("n_releases"))
    return per_cell.select(
        *key, F.col("_first.release").alias("first_release"), F.col("_last.release").alias("latest_release"),
        F.col("_first.v").alias("first_salary"), F.col("_last.v").alias("latest_salary"), "n_releases")


def read_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The current snapshot version, or None before the first merge."""
    path = current_version(spark, root)
    return spark.read.parquet(path) if path else None


def upsert_snapshot(spark: SparkSession, root: str, release: DataFrame,
                    key: Sequence[str] = CELL_KEY, version_col: str = "loaded_at") -> DataFrame:
    """Merge ``release`` rows into the snapshot at ``root`` and commit a new version.

    The new version is written beside the old one and becomes current only
    once Spark has committed it (its _SUCCESS marker), so a job that dies
    half way leaves the previous version in place; rerunning the same release
    yields the same rows. A row only replaces a cell when its ``version_col``
    is larger, so merging an older release never overwrites newer values.
    """
    current = read_snapshot(spark, root)
    merged_input = release if current is None else current.unionByName(release.select(*current.columns))
    merged = latest_per_cell(merged_input, key, version_col)
    target = next_version(spark, root)
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
