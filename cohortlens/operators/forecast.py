"""Straight-line salary forecasts per series.

A series' points are its yearly mean salaries, each year weighing the same.
The least-squares line through them is fitted with Spark's regression
aggregates, in one grouped aggregation over the (small) points table, and
evaluated in centred form ``mean(y) + slope * (year - mean(year))``.
The bounds are fixed multiples of the forecast, not a statistical interval.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.ranking import yearly_means

# Fixed forecast bounds: 15% below and above the forecast value.
LOWER_FACTOR = 0.85
UPPER_FACTOR = 1.15


def series_points(facts: DataFrame, series: Sequence[str]) -> DataFrame:
    """One point per series and distinct year: the mean salary of that year."""
    return yearly_means(facts, series).select(*series, "year", "salary")


def fit_lines(points: DataFrame, series: Sequence[str]) -> DataFrame:
    """Per series: point count, means, slope, R², last year and its salary.

    Without ``series`` the whole input is one series and exactly one row
    comes back, even for an empty input.
    """
    aggs = [
        F.count(F.lit(1)).cast("int").alias("n_years"),
        F.avg("year").alias("mean_year"),
        F.avg("salary").alias("mean_salary"),
        F.regr_slope("salary", "year").alias("slope"),
        F.regr_r2("salary", "year").alias("r2"),
        F.max("year").alias("last_year"),
        F.max_by("salary", "year").alias("last_salary"),
    ]
    return points.groupBy(*series).agg(*aggs) if series else points.agg(*aggs)


def _line_at(year_col) -> F.Column:
    return F.col("mean_salary") + F.col("slope") * (year_col - F.col("mean_year"))


def forecast_rows(points: DataFrame, series: Sequence[str], years_ahead: int = 3) -> DataFrame:
    """History then forecast rows for every series with at least two points.

    Output: ``series``, year, type ('history' or 'forecast'), salary,
    confidence_lower, confidence_upper (bounds NULL on history rows; they
    swap order for a negative forecast, which is not clamped).
    """
    if years_ahead < 1:
        raise ValueError("years_ahead must be at least 1")
    series = list(series)
    fitted = fit_lines(points, series).where(F.col("n_years") >= 2)

    if not series:
        raise ValueError("forecast_rows needs the series key columns")
    n_points = F.count(F.lit(1)).over(Window.partitionBy(*series))
    history = (
        points.withColumn("_n", n_points).where(F.col("_n") >= 2)
        .select(*series, F.col("year").cast("int").alias("year"), F.lit("history").alias("type"),
                "salary", F.lit(None).cast("double").alias("confidence_lower"),
                F.lit(None).cast("double").alias("confidence_upper"))
    )
    ahead = fitted.withColumn("_h", F.explode(F.sequence(F.lit(1), F.lit(years_ahead))))
    year = F.col("last_year") + F.col("_h")
    value = _line_at(year)
    forecast = ahead.select(
        *series, year.cast("int").alias("year"), F.lit("forecast").alias("type"), value.alias("salary"),
        (value * F.lit(LOWER_FACTOR)).alias("confidence_lower"),
        (value * F.lit(UPPER_FACTOR)).alias("confidence_upper"),
    )
    return history.unionByName(forecast)


def forecast_summaries(points: DataFrame, series: Sequence[str], years_ahead: int = 3) -> DataFrame:
    """One summary row per series (or one row overall without ``series``).

    status is 'no_data' without points, 'too_few_years' with one, else 'ok'.
    When ok: last observed mean, last forecast, growth in percent (2 places,
    NULL on a zero base) and R² (3 places, 1 for a flat series).
    """
    if years_ahead < 1:
        raise ValueError("years_ahead must be at least 1")
    fitted = fit_lines(points, list(series))
    ok = F.col("n_years") >= 2
    last_forecast = _line_at(F.col("last_year") + F.lit(years_ahead))
    growth = F.round((F.try_divide(last_forecast, F.col("last_salary")) - F.lit(1.0)) * F.lit(100.0), 2)
    status = (F.when(F.col("n_years") == 0, F.lit("no_data"))
              .when(F.col("n_years") == 1, F.lit("too_few_years")).otherwise(F.lit("ok")))
    return fitted.select(
        *series,
        status.alias("status"),
        "n_years",
        F.when(ok, F.col("last_salary")).alias("avg_salary_last_year"),
        F.when(ok, last_forecast).alias("avg_salary_forecast"),
        F.when(ok & (F.col("last_salary") != 0), growth).alias("growth_rate_percent"),
        F.when(ok, F.round(F.coalesce(F.col("r2"), F.lit(1.0)), 3)).alias("r2_score"),
    )


def backtest(points: DataFrame, series: Sequence[str], years_ahead: int = 3) -> DataFrame:
    """How far straight-line forecasts of the past missed, per number of years ahead.

    Every year of a series that has earlier ones is forecast from: the line is
    fitted to the years up to it, with one running regression per series, so
    later years never change a forecast. A forecast counts if its year has a
    point. Output: horizon, n_forecasts, mean_error, mae, naive_mae (of staying
    at the last known salary) and within_bounds (share of salaries inside the
    forecast's bounds).
    """
    own = Window.partitionBy(*series).orderBy("year")
    known = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = F.array(*[F.struct(F.lit(h).alias("horizon"), F.max("salary").over(own.rangeBetween(h, h)).alias("actual"))
                      for h in range(1, years_ahead + 1)])
    fitted = points.select(
        "year", "salary", F.count(F.lit(1)).over(known).alias("n_years"), F.avg("year").over(known).alias("mean_year"),
        F.avg("salary").over(known).alias("mean_salary"), F.regr_slope("salary", "year").over(known).alias("slope"),
        ahead.alias("_ahead")).where("n_years >= 2")
    rows = fitted.select("*", F.inline("_ahead")).where(F.col("actual").isNotNull())
    value, actual = F.col("forecast"), F.col("actual")
    low = F.least(value * F.lit(LOWER_FACTOR), value * F.lit(UPPER_FACTOR))
    high = F.greatest(value * F.lit(LOWER_FACTOR), value * F.lit(UPPER_FACTOR))
    # Rounding must not move a salary that lies on a bound.
    inside = (actual >= low - F.abs(low) * 1e-9) & (actual <= high + F.abs(high) * 1e-9)
    return rows.withColumn("forecast", _line_at(F.col("year") + F.col("horizon"))).groupBy("horizon").agg(
        F.count(F.lit(1)).alias("n_forecasts"), F.avg(value - actual).alias("mean_error"), F.avg(F.abs(value - actual)).alias("mae"),
        F.avg(F.abs(F.col("salary") - actual)).alias("naive_mae"), F.avg(inside.cast("double")).alias("within_bounds"))
