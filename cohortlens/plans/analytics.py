"""Analytics jobs over the salary table of a data folder.

Each job reads ``<root>/graduate_salaries.parquet`` and returns a lazy
DataFrame. Text filters are exact (case and spaces count). Jobs that answer
for one region or series take it as a parameter; when it is omitted they
answer for the busiest one (most rows, ties by name), which is what a
dashboard shows first.

The ``*_SQL`` constants state the same results in plain SQL over the tables
(DuckDB dialect) and are used by the tests as independent references.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import null_if_nan
from cohortlens.operators import catalog
from cohortlens.operators.forecast import backtest, forecast_rows, forecast_summaries, series_points
from cohortlens.operators.matrix import PANEL_YEARS, pair_label, year_matrix
from cohortlens.operators.ranking import exact_match, salary_facts, top_n_with_history
from cohortlens.sources.tables import SALARY_TABLE, read_table

SERIES = ("object_name", "specialty", "university")
PAIR = ("specialty", "university")


def salaries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SALARY_TABLE)


def busiest(df: DataFrame, keys: Sequence[str]) -> tuple | None:
    """The key with the most rows (all parts non-NULL), ties by key ascending.

    Returns one small tuple to the driver, or None for an empty table.
    """
    keys = list(keys)
    row = (
        df.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
        .groupBy(*keys).count()
        .orderBy(F.col("count").desc(), *keys)
        .select(*keys).first()
    )
    return tuple(row) if row is not None else None


def _pick(df: DataFrame, keys: Sequence[str], given: dict) -> dict:
    if all(given.get(k) is not None for k in keys):
        return given
    chosen = busiest(df, keys)
    return dict(zip(keys, chosen)) if chosen else {k: "" for k in keys}


# ---------------------------------------------------------------- rankings


def top_specialties_all_regions(spark: SparkSession, root: str, top_n: int = 5) -> DataFrame:
    """Top-N specialty-university pairs of every region, with their yearly means."""
    raw = salaries(spark, root).where(F.col("object_name").isNotNull())
    facts = salary_facts(raw, SERIES)
    return top_n_with_history(facts, PAIR, ["object_name"], top_n).select(
        "object_name", "specialty", "university", "year", "salary", "rank")


def top_specialties_by_year(spark: SparkSession, root: str, region: str | None = None,
                            top_n: int = 5) -> DataFrame:
    """Top-N specialty-university pairs of one region by mean salary in its latest year."""
    raw = salaries(spark, root)
    region = _pick(raw, ["object_name"], {"object_name": region})["object_name"]
    facts = salary_facts(exact_match(raw, object_name=region), SERIES)
    return top_n_with_history(facts, PAIR, ["object_name"], top_n).select(
        "specialty", "university", "year", "salary", "rank")


def top_specialties_matrix(spark: SparkSession, root: str, region: str | None = None,
                           top_n: int = 5) -> DataFrame:
    """The pairs of :func:`top_specialties_by_year` as a label-by-year matrix."""
    history = top_specialties_by_year(spark, root, region, top_n)
    labelled = history.select(pair_label().alias("label"), "rank", "year", "salary")
    return year_matrix(labelled, ["label", "rank"], PANEL_YEARS).orderBy("rank")


def top_specialties_matrix_all_regions(spark: SparkSession, root: str, top_n: int = 5) -> DataFrame:
    """The year matrix of the top pairs for every region in one job."""
    history = top_specialties_all_regions(spark, root, top_n)
    labelled = history.select("object_name", "rank", pair_label().alias("label"), "year", "salary")
    return year_matrix(labelled, ["object_name", "rank", "label"], PANEL_YEARS)


def top_regions_all_series(spark: SparkSession, root: str, top_n: int = 5,
                           min_data_points: int = 2) -> DataFrame:
    """Top-N regions of every (university, specialty) pair, keeping regions with enough years."""
    raw = salaries(spark, root).where(F.col("university").isNotNull() & F.col("specialty").isNotNull())
    facts = salary_facts(raw, SERIES)
    return top_n_with_history(facts, ["object_name"], ["university", "specialty"], top_n,
                              min_years=min_data_points).select(
        "university", "specialty", "object_name", "year", "salary", "rank")


def top_regions_by_year(spark: SparkSession, root: str, university: str | None = None,
                        specialty: str | None = None, top_n: int = 5,
                        min_data_points: int = 2) -> DataFrame:
    """Top-N regions of one university and specialty; regions with too few years dropped."""
    raw = salaries(spark, root)
    p = _pick(raw, ["university", "specialty"], {"university": university, "specialty": specialty})
    facts = salary_facts(exact_match(raw, **p), SERIES)
    return top_n_with_history(facts, ["object_name"], ["university", "specialty"], top_n,
                              min_years=min_data_points).select("object_name", "year", "salary", "rank")


def top_regions_matrix(spark: SparkSession, root: str, university: str | None = None,
                       specialty: str | None = None, top_n: int = 5) -> DataFrame:
    """The regions of :func:`top_regions_by_year` (two years or more) as a matrix."""
    history = top_regions_by_year(spark, root, university, specialty, top_n, min_data_points=2)
    return year_matrix(history, ["object_name", "rank"], PANEL_YEARS).orderBy("rank")


# --------------------------------------------------------------- forecasts


def _series_facts(spark: SparkSession, root: str, region, specialty, university) -> DataFrame:
    raw = salaries(spark, root)
    p = _pick(raw, list(SERIES), {"object_name": region, "specialty": specialty, "university": university})
    return salary_facts(exact_match(raw, **p), SERIES), p


def salary_forecast(spark: SparkSession, root: str, region: str | None = None,
                    specialty: str | None = None, university: str | None = None,
                    years_ahead: int = 3) -> DataFrame:
    """Yearly means of one series, then a straight-line forecast with ±15% bounds."""
    facts, _ = _series_facts(spark, root, region, specialty, university)
    rows = forecast_rows(series_points(facts, SERIES), SERIES, years_ahead)
    return rows.select("year", "type", "salary", "confidence_lower", "confidence_upper")


def forecast_summary(spark: SparkSession, root: str, region: str | None = None,
                     specialty: str | None = None, university: str | None = None,
                     years_ahead: int = 3) -> DataFrame:
    """One row: status, last observed mean, last forecast, growth and R² of one series."""
    facts, p = _series_facts(spark, root, region, specialty, university)
    summary = forecast_summaries(series_points(facts, SERIES).select("year", "salary"), [], years_ahead)
    return summary.select(
        F.lit(p["object_name"]).alias("object_name"), F.lit(p["specialty"]).alias("specialty"),
        F.lit(p["university"]).alias("university"), "status", "avg_salary_last_year",
        "avg_salary_forecast", "growth_rate_percent", "r2_score")


def salary_forecast_all_series(spark: SparkSession, root: str, years_ahead: int = 3) -> DataFrame:
    """History and forecast rows of every series with two or more years."""
    raw = salaries(spark, root).where(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in SERIES)))
    return forecast_rows(series_points(salary_facts(raw, SERIES), SERIES), SERIES, years_ahead)


def forecast_every_series(spark: SparkSession, root: str, years_ahead: int = 3) -> DataFrame:
    """The forecast summary of every series that has a salary, in one job."""
    raw = salaries(spark, root).where(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in SERIES)))
    points = series_points(salary_facts(raw, SERIES), SERIES)
    return forecast_summaries(points, SERIES, years_ahead).select(
        *SERIES, "status", "n_years", "avg_salary_last_year", "avg_salary_forecast",
        "growth_rate_percent", "r2_score")


def backtest_salary_forecast(spark: SparkSession, root: str, years_ahead: int = 3) -> DataFrame:
    """Errors of the forecasts that every series' earlier years would have given, per number of years ahead."""
    raw = salaries(spark, root).where(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in SERIES)))
    return backtest(series_points(salary_facts(raw, SERIES), SERIES), SERIES, years_ahead)


# ------------------------------------------------------------ gender gap


def salary_gender_gap(spark: SparkSession, root: str) -> DataFrame:
    """Mean salary of female and male rows per region and year, and the gap.

    The 'total' subtotal rows are left out. gap = male - female;
    gap_percent = 100 * gap / male (NULL when either side is missing or the
    male mean is 0). One pivot with explicit values, so a single
    aggregation.
    """
    raw = salaries(spark, root).where(F.col("object_name").isNotNull() & F.col("gender").isin("female", "male"))
    facts = salary_facts(raw, ["object_name", "gender"])
    wide = facts.groupBy("object_name", "year").pivot("gender", ["female", "male"]).agg(F.avg("salary"))
    gap = F.col("male") - F.col("female")
    return wide.select(
        "object_name", "year", F.col("female").alias("female_salary"), F.col("male").alias("male_salary"),
        gap.alias("gap"), (F.lit(100.0) * F.try_divide(gap, F.col("male"))).alias("gap_percent"))


# -------------------------------------------------------- series coverage


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per series: first and last year with a salary, number of such years, and the gaps.

    Rows with an unknown year (read as 0) are left out. ``missing_years``
    lists, ascending, the years between first and last without a salary, so
    series with holes can be checked before they are forecast. The distinct
    (series, year) points are aggregated first, so each group holds at most
    one entry per year.
    """
    raw = salaries(spark, root).where(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in SERIES)))
    points = salary_facts(raw, SERIES).where(F.col("year") != 0).select(*SERIES, "year").distinct()
    per_series = points.groupBy(*SERIES).agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count(F.lit(1)).cast("int").alias("n_years"), F.collect_set("year").alias("_years"))
    missing = F.array_sort(F.array_except(F.sequence("first_year", "last_year"), F.col("_years")))
    return per_series.select(*SERIES, "first_year", "last_year", "n_years", missing.alias("missing_years"))


def university_salary_trend(spark: SparkSession, root: str) -> DataFrame:
    """Universities ranked by the least-squares yearly growth of their mean salary.

    A point is the mean of all rows of a university and year; years weigh the
    same. Rows without a university, year or salary are left out, and so are
    universities with a single point. The ranking sorts one row per university.
    """
    salary, year = null_if_nan("average_salary_norm_med"), null_if_nan("year")
    rows = salaries(spark, root).select("university", year.cast("int").alias("year"), salary.alias("salary")).dropna()
    points = rows.groupBy("university", "year").agg(F.avg("salary").alias("salary"))
    trends = points.groupBy("university").agg(
        F.count(F.lit(1)).cast("int").alias("n_years"), F.min("year").alias("first_year"),
        F.max("year").alias("last_year"), F.regr_slope("salary", "year").alias("yearly_growth")).where("n_years >= 2")
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("yearly_growth"), "university"))
    return trends.withColumn("trend_rank", rank)


# ------------------------------------------------------------ filter lists


def list_regions(spark: SparkSession, root: str) -> DataFrame:
    return catalog.distinct_values(salaries(spark, root), "object_name", "region")


def list_universities(spark: SparkSession, root: str) -> DataFrame:
    return catalog.distinct_values(salaries(spark, root), "university")


def list_specialties(spark: SparkSession, root: str, university: str | None = None) -> DataFrame:
    """Distinct specialties of one university (the busiest one by default)."""
    raw = salaries(spark, root)
    p = _pick(raw, ["university"], {"university": university})
    return catalog.distinct_values(exact_match(raw, **p), "specialty")


def year_range(spark: SparkSession, root: str) -> DataFrame:
    return catalog.year_range(salaries(spark, root))


def available_filters(spark: SparkSession, root: str) -> DataFrame:
    return catalog.available_filters(salaries(spark, root))


# ------------------------------------------------------------ reference SQL

_YEAR_INT_SQL = "COALESCE(TRY_CAST(trunc(CASE WHEN (isnan(year) OR CAST(year AS VARCHAR) = 'nan') THEN NULL ELSE year END) AS INTEGER), 0)"
_SALARY_SQL = "CASE WHEN (isnan(average_salary_norm_med) OR CAST(average_salary_norm_med AS VARCHAR) = 'nan') THEN NULL ELSE average_salary_norm_med END"

SALARY_FACTS_SQL = f"""
  SELECT object_name, specialty, university, {_YEAR_INT_SQL} AS year, {_SALARY_SQL} AS salary
  FROM graduate_salaries
"""

BUSIEST_REGION_SQL = """
  SELECT object_name FROM graduate_salaries WHERE object_name IS NOT NULL
  GROUP BY object_name ORDER BY count(*) DESC, object_name LIMIT 1
"""

BUSIEST_PAIR_SQL = """
  SELECT university, specialty FROM graduate_salaries
  WHERE university IS NOT NULL AND specialty IS NOT NULL
  GROUP BY university, specialty ORDER BY count(*) DESC, university, specialty LIMIT 1
"""

BUSIEST_SERIES_SQL = """
  SELECT object_name, specialty, university FROM graduate_salaries
  WHERE object_name IS NOT NULL AND specialty IS NOT NULL AND university IS NOT NULL
  GROUP BY object_name, specialty, university
  ORDER BY count(*) DESC, object_name, specialty, university LIMIT 1
"""

BUSIEST_UNIVERSITY_SQL = """
  SELECT university FROM graduate_salaries WHERE university IS NOT NULL
  GROUP BY university ORDER BY count(*) DESC, university LIMIT 1
"""

TOP_SPECIALTIES_ALL_REGIONS_SQL = f"""
WITH usable AS (SELECT * FROM ({SALARY_FACTS_SQL}) WHERE salary IS NOT NULL AND object_name IS NOT NULL),
latest AS (SELECT object_name, max(year) AS l FROM usable GROUP BY object_name),
yearly AS (
  SELECT object_name, specialty, university, year, avg(salary) AS salary FROM usable
  WHERE specialty IS NOT NULL AND university IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT y.object_name, specialty, university,
         row_number() OVER (PARTITION BY y.object_name ORDER BY salary DESC, specialty, university) AS rank
  FROM yearly y JOIN latest l ON y.object_name = l.object_name AND y.year = l.l
  QUALIFY rank <= 5)
SELECT object_name, specialty, university, year, salary, CAST(rank AS INTEGER) AS rank
FROM yearly JOIN ranked USING (object_name, specialty, university)
"""

TOP_SPECIALTIES_BY_YEAR_SQL = f"""
SELECT specialty, university, year, salary, rank FROM ({TOP_SPECIALTIES_ALL_REGIONS_SQL})
WHERE object_name = ({BUSIEST_REGION_SQL})
"""

_MATRIX_COLUMNS_SQL = ", ".join(
    f"max(CASE WHEN year = {y} THEN salary END) AS y{y}" for y in PANEL_YEARS)

TOP_SPECIALTIES_MATRIX_SQL = f"""
SELECT specialty || ' (' || university || ')' AS label, rank, {_MATRIX_COLUMNS_SQL}
FROM ({TOP_SPECIALTIES_BY_YEAR_SQL}) GROUP BY specialty, university, rank
"""

TOP_SPECIALTIES_MATRIX_ALL_REGIONS_SQL = f"""
SELECT object_name, rank, specialty || ' (' || university || ')' AS label, {_MATRIX_COLUMNS_SQL}
FROM ({TOP_SPECIALTIES_ALL_REGIONS_SQL}) GROUP BY object_name, specialty, university, rank
"""

TOP_REGIONS_ALL_SERIES_SQL = f"""
WITH usable AS (SELECT * FROM ({SALARY_FACTS_SQL})
                WHERE salary IS NOT NULL AND university IS NOT NULL AND specialty IS NOT NULL),
latest AS (SELECT university, specialty, max(year) AS l FROM usable GROUP BY ALL),
yearly AS (SELECT university, specialty, object_name, year, avg(salary) AS salary FROM usable
           WHERE object_name IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT y.university, y.specialty, object_name,
         row_number() OVER (PARTITION BY y.university, y.specialty ORDER BY salary DESC, object_name) AS rank
  FROM yearly y JOIN latest l ON y.university = l.university AND y.specialty = l.specialty AND y.year = l.l
  QUALIFY rank <= 5),
years AS (SELECT university, specialty, object_name, count(*) AS n FROM yearly GROUP BY ALL)
SELECT university, specialty, object_name, year, salary, CAST(rank AS INTEGER) AS rank
FROM yearly JOIN ranked USING (university, specialty, object_name)
JOIN years USING (university, specialty, object_name) WHERE n >= 2
"""

TOP_REGIONS_BY_YEAR_SQL = f"""
SELECT object_name, year, salary, rank FROM ({TOP_REGIONS_ALL_SERIES_SQL})
WHERE (university, specialty) = (SELECT (university, specialty) FROM ({BUSIEST_PAIR_SQL}))
"""

TOP_REGIONS_MATRIX_SQL = f"""
SELECT object_name, rank, {_MATRIX_COLUMNS_SQL}
FROM ({TOP_REGIONS_BY_YEAR_SQL}) GROUP BY object_name, rank
"""

_POINTS_SQL = f"""
  SELECT object_name, specialty, university, year, avg(salary) AS salary
  FROM ({SALARY_FACTS_SQL})
  WHERE salary IS NOT NULL AND object_name IS NOT NULL AND specialty IS NOT NULL AND university IS NOT NULL
  GROUP BY ALL
"""

_FITS_SQL = f"""
  SELECT object_name, specialty, university, count(*) AS n_years, avg(year) AS mx, avg(salary) AS my,
         regr_slope(salary, year) AS slope, max(year) AS last_year, arg_max(salary, year) AS last_salary
  FROM ({_POINTS_SQL}) GROUP BY ALL
"""

SALARY_FORECAST_ALL_SERIES_SQL = f"""
WITH p AS ({_POINTS_SQL}), f AS ({_FITS_SQL})
SELECT object_name, specialty, university, CAST(year AS INTEGER) AS year, 'history' AS type, salary,
       CAST(NULL AS DOUBLE) AS confidence_lower, CAST(NULL AS DOUBLE) AS confidence_upper
FROM p JOIN f USING (object_name, specialty, university) WHERE n_years >= 2
UNION ALL
SELECT object_name, specialty, university, CAST(last_year + h AS INTEGER), 'forecast',
       my + slope * (last_year + h - mx), 0.85 * (my + slope * (last_year + h - mx)),
       1.15 * (my + slope * (last_year + h - mx))
FROM f, range(1, 4) t(h) WHERE n_years >= 2
"""

SALARY_FORECAST_SQL = f"""
SELECT year, type, salary, confidence_lower, confidence_upper FROM ({SALARY_FORECAST_ALL_SERIES_SQL})
WHERE (object_name, specialty, university) = (SELECT (object_name, specialty, university) FROM ({BUSIEST_SERIES_SQL}))
"""

FORECAST_EVERY_SERIES_SQL = f"""
WITH p AS ({_POINTS_SQL}), f AS ({_FITS_SQL}),
sse AS (
  SELECT object_name, specialty, university,
         sum(power(salary - (my + slope * (year - mx)), 2)) AS sse, sum(power(salary - my, 2)) AS sst
  FROM p JOIN f USING (object_name, specialty, university) WHERE n_years >= 2 GROUP BY ALL)
SELECT object_name, specialty, university,
       CASE WHEN n_years >= 2 THEN 'ok' ELSE 'too_few_years' END AS status,
       CAST(n_years AS INTEGER) AS n_years,
       CASE WHEN n_years >= 2 THEN last_salary END AS avg_salary_last_year,
       CASE WHEN n_years >= 2 THEN my + slope * (last_year + 3 - mx) END AS avg_salary_forecast,
       CASE WHEN n_years >= 2 AND last_salary <> 0
            THEN round(((my + slope * (last_year + 3 - mx)) / last_salary - 1) * 100, 2) END
         AS growth_rate_percent,
       CASE WHEN n_years >= 2 THEN round(CASE WHEN sst = 0 THEN 1 ELSE 1 - sse / sst END, 3) END AS r2_score
FROM f LEFT JOIN sse USING (object_name, specialty, university)
"""

FORECAST_SUMMARY_SQL = f"""
WITH pick AS ({BUSIEST_SERIES_SQL}),
e AS (SELECT * FROM ({FORECAST_EVERY_SERIES_SQL}) JOIN pick USING (object_name, specialty, university))
SELECT pick.object_name, pick.specialty, pick.university, COALESCE(e.status, 'no_data') AS status,
       e.avg_salary_last_year, e.avg_salary_forecast, e.growth_rate_percent, e.r2_score
FROM pick LEFT JOIN e USING (object_name, specialty, university)
"""

LIST_REGIONS_SQL = """
SELECT DISTINCT object_name AS region FROM graduate_salaries WHERE object_name IS NOT NULL ORDER BY 1
"""

LIST_UNIVERSITIES_SQL = """
SELECT DISTINCT university FROM graduate_salaries WHERE university IS NOT NULL ORDER BY 1
"""

LIST_SPECIALTIES_SQL = f"""
SELECT DISTINCT specialty FROM graduate_salaries
WHERE specialty IS NOT NULL AND university = ({BUSIEST_UNIVERSITY_SQL}) ORDER BY 1
"""

YEAR_RANGE_SQL = f"""
SELECT min({_YEAR_INT_SQL}) AS min_year, max({_YEAR_INT_SQL}) AS max_year FROM graduate_salaries
"""

AVAILABLE_FILTERS_SQL = f"""
SELECT DISTINCT filter, value FROM (
  SELECT 'region' AS filter, object_name AS value FROM graduate_salaries
  UNION ALL SELECT 'specialty', specialty FROM graduate_salaries
  UNION ALL SELECT 'university', university FROM graduate_salaries
  UNION ALL SELECT 'year', CAST({_YEAR_INT_SQL} AS VARCHAR) FROM graduate_salaries
) WHERE value IS NOT NULL ORDER BY filter, value
"""

SALARY_GENDER_GAP_SQL = f"""
WITH f AS (SELECT object_name, gender, {_YEAR_INT_SQL} AS year, {_SALARY_SQL} AS salary
           FROM graduate_salaries WHERE object_name IS NOT NULL AND gender IN ('female', 'male')),
w AS (SELECT object_name, year, avg(CASE WHEN gender = 'female' THEN salary END) AS female_salary,
             avg(CASE WHEN gender = 'male' THEN salary END) AS male_salary
      FROM f WHERE salary IS NOT NULL GROUP BY ALL)
SELECT object_name, year, female_salary, male_salary, male_salary - female_salary AS gap,
       100.0 * (male_salary - female_salary) / nullif(male_salary, 0) AS gap_percent
FROM w
"""

SERIES_COVERAGE_SQL = f"""
WITH p AS (
  SELECT DISTINCT object_name, specialty, university, year FROM ({SALARY_FACTS_SQL})
  WHERE salary IS NOT NULL AND year <> 0
    AND object_name IS NOT NULL AND specialty IS NOT NULL AND university IS NOT NULL),
g AS (SELECT object_name, specialty, university, min(year) AS first_year, max(year) AS last_year,
             CAST(count(*) AS INTEGER) AS n_years, list(year) AS years FROM p GROUP BY ALL)
SELECT object_name, specialty, university, first_year, last_year, n_years,
       list_sort(list_filter(range(first_year, last_year + 1), lambda y: NOT list_contains(years, y)))
         AS missing_years
FROM g
"""

UNIVERSITY_SALARY_TREND_SQL = """
WITH p AS (
  SELECT university, CAST(trunc(year) AS INTEGER) AS year, avg(average_salary_norm_med) AS salary
  FROM graduate_salaries
  WHERE university IS NOT NULL AND CAST(year AS VARCHAR) <> 'nan' AND CAST(average_salary_norm_med AS VARCHAR) <> 'nan'
  GROUP BY 1, 2),
t AS (
  SELECT university, CAST(count(*) AS INTEGER) AS n_years, min(year) AS first_year, max(year) AS last_year,
         regr_slope(salary, year) AS yearly_growth
  FROM p GROUP BY 1 HAVING count(*) >= 2)
SELECT *, CAST(row_number() OVER (ORDER BY yearly_growth DESC, university) AS INTEGER) AS trend_rank FROM t
"""

BACKTEST_SALARY_FORECAST_SQL = f"""
WITH p AS ({_POINTS_SQL}),
f AS (
  SELECT c.object_name, c.specialty, c.university, c.year, c.salary, avg(e.year) AS mx, avg(e.salary) AS my,
         regr_slope(e.salary, e.year) AS slope
  FROM p c JOIN p e ON e.object_name = c.object_name AND e.specialty = c.specialty AND e.university = c.university
                    AND e.year <= c.year GROUP BY ALL HAVING count(*) >= 2),
r AS (
  SELECT a.year - f.year AS h, my + slope * (a.year - mx) AS forecast, a.salary AS actual, f.salary AS last
  FROM f JOIN p a USING (object_name, specialty, university) WHERE a.year - f.year BETWEEN 1 AND 3)
SELECT CAST(h AS INTEGER) AS horizon, count(*) AS n_forecasts, avg(forecast - actual) AS mean_error, avg(abs(forecast - actual)) AS mae,
       avg(abs(last - actual)) AS naive_mae,
       avg(CASE WHEN abs(actual - forecast) <= 0.15 * abs(forecast) + 1e-9 * abs(forecast) THEN 1.0 ELSE 0.0 END) AS within_bounds
FROM r GROUP BY h
"""
