"""Top-N rankings of salary groups in their latest year, with yearly history.

One operator serves every ranking in the analytics: pairs of (specialty,
university) inside a region, or regions inside a (university, specialty)
series. ``within`` names the columns that delimit one ranking; a single
region is a filter on ``within`` followed by the same plan.

Plan: one partial (map-side combined) aggregation to yearly means, a small
aggregate for the latest year of each slice, a window ranking limited to N per
slice (Spark turns ``row_number <= N`` into a WindowGroupLimit), and a join of
the ranked keys back onto the yearly means. Nothing the size of the fact
table is ever windowed or broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import null_if_nan, year_int

SALARY = "average_salary_norm_med"


def salary_facts(raw: DataFrame, keys: Sequence[str], salary_col: str = SALARY,
                 year_col: str = "year") -> DataFrame:
    """Rows with a usable salary: ``keys``, integer ``year``, ``salary``.

    The year is read as the analytics read it (truncated, missing as 0); rows
    with a NULL or NaN salary are dropped. Repeated rows are kept and count
    each time.
    """
    salary = null_if_nan(F.col(salary_col))
    return (
        raw.select(*keys, year_int(year_col).alias("year"), salary.alias("salary"))
        .where(F.col("salary").isNotNull())
    )


def yearly_means(facts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Mean salary per group and year, with the number of rows behind it."""
    return facts.groupBy(*group, "year").agg(
        F.avg("salary").alias("salary"), F.count(F.lit(1)).alias("n_rows")
    )


def top_n_with_history(facts: DataFrame, rank_by: Sequence[str], within: Sequence[str],
                       top_n: int = 5, min_years: int | None = None) -> DataFrame:
    """Rank ``rank_by`` groups inside each ``within`` slice and return their history.

    * The latest year L of a slice is its largest year over all its rows,
      including rows whose ``rank_by`` keys are NULL.
    * A group ranks only if it has rows in L, by mean salary in L descending,
      ties broken by the ``rank_by`` keys ascending (code-point order); ranks
      are 1..top_n with no ties.
    * With ``min_years``, ranked groups with fewer distinct years are dropped
      afterwards, without renumbering.

    ``facts`` must come from :func:`salary_facts` and hold ``within`` and
    ``rank_by`` columns; rows whose ``within`` keys are NULL should be
    filtered by the caller. Output: ``within``, ``rank_by``, year, salary, rank.
    """
    if top_n < 1:
        raise ValueError("top_n must be at least 1")
    within, rank_by = list(within), list(rank_by)
    latest = facts.groupBy(*within).agg(F.max("year").alias("_latest"))

    keyed = facts.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in rank_by)))
    yearly = yearly_means(keyed, [*within, *rank_by])

    order = [F.col("salary").desc(), *[F.col(c).asc() for c in rank_by]]
    in_latest = yearly.join(latest, within).where(F.col("year") == F.col("_latest"))
    ranked = (
        in_latest.withColumn("rank", F.row_number().over(Window.partitionBy(*within).orderBy(*order)))
        .where(F.col("rank") <= top_n)
        .select(*within, *rank_by, "rank")
    )

    history = yearly.join(ranked, [*within, *rank_by])
    if min_years is not None:
        n_years = F.count(F.lit(1)).over(Window.partitionBy(*within, *rank_by))
        history = history.withColumn("_n_years", n_years).where(F.col("_n_years") >= min_years)
    return history.select(*within, *rank_by, "year", "salary", F.col("rank").cast("int").alias("rank"))


def exact_match(df: DataFrame, **values: str) -> DataFrame:
    """Rows whose columns equal the given values exactly (case and spaces count)."""
    cond = F.lit(True)
    for column, value in values.items():
        cond = cond & (F.col(column) == F.lit(value))
    return df.where(cond)
