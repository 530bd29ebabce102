"""Checks and like-for-like comparisons of the published salaries."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.columns import null_if_nan
from cohortlens.session import new_run_dir, stage_writer
from cohortlens.sources.tables import SALARY_TABLE, read_table

PUBLISHED_CELL = ("object_level", "object_name", "education_level", "university", "specialty_section", "specialty", "year")
SALARY_COLUMNS = ("average_salary_fact_avg", "average_salary_fact_med", "average_salary_norm_avg", "average_salary_norm_med")
GENDERS = ("total", "female", "male")
# A total may be this share of itself outside the other two, which rounding can cause.
TOLERANCE = 1e-9
EFFECTS = ("university", "object_name", "specialty", "gender", "education_level", "year")


def _positive(name: str):
    """The value if it is a finite number above 0, else NULL."""
    value = null_if_nan(name)
    return F.when((value > 0) & (value < float("inf")), value)


def inconsistent_salary_totals(spark: SparkSession, root: str) -> DataFrame:
    """Salaries published for all graduates of a cell that lie outside those of its women and men.

    Per cell and gender only the rows loaded last count; where there are several, their mean. Rows with a missing
    part of the cell are left out. Output: the cell, measure (name of the salary column), total, female, male.
    """
    rows = read_table(spark, root, SALARY_TABLE).where(F.col("gender").isin(*GENDERS)).withColumn(
        "year", null_if_nan("year")).dropna(subset=list(PUBLISHED_CELL))

    # Sums per loading time shrink repeated cells before the shuffle; the largest time then wins.
    sums = [x for c in SALARY_COLUMNS for x in (F.sum(_positive(c)).alias(f"{c}_sum"), F.count(_positive(c)).alias(f"{c}_n"))]
    loaded = rows.groupBy(*PUBLISHED_CELL, "gender", "loaded_at").agg(*sums)
    means = F.struct("loaded_at", *[(F.col(f"{c}_sum") / F.when(F.col(f"{c}_n") > 0, F.col(f"{c}_n"))).alias(c) for c in SALARY_COLUMNS])
    cells = loaded.groupBy(*PUBLISHED_CELL).agg(*[F.max(F.when(F.col("gender") == g, means)).alias(g) for g in GENDERS])
    measures = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), *[F.col(g)[c].alias(g) for g in GENDERS]) for c in SALARY_COLUMNS]))
    slack = TOLERANCE * F.col("total")
    # A missing value makes a comparison NULL; all three must be there.
    return cells.select(*PUBLISHED_CELL, measures.alias("m")).select(*PUBLISHED_CELL, "m.*").dropna(subset=list(GENDERS)).where(
        (F.col("total") < F.least("female", "male") - slack) | (F.col("total") > F.greatest("female", "male") + slack))


def university_salary_effect(spark: SparkSession, root: str) -> DataFrame:
    """Salary of each university's graduates if they were spread like all graduates over the other columns.

    A ridge regression explains the logarithm of the salary by one number per university, region, specialty, gender,
    education level and year. Output: university, n_rows, plain_salary (geometric mean) and adjusted_salary, in
    which the other five numbers take their mean over all rows.
    """
    stage = stage_writer(spark, new_run_dir(spark, "university_effect"))
    year = null_if_nan("year")
    rows = read_table(spark, root, SALARY_TABLE).withColumn("year", F.when(F.abs(year) < float("inf"), year.cast("long")).cast(
        "string")).withColumn("y", F.log(_positive("average_salary_norm_med"))).select(*EFFECTS, "y").dropna()
    rows = stage(rows, "rows")
    total = rows.agg(F.count("*").alias("n"), F.stddev_samp("y").alias("spread"), F.avg("y").alias("mean")).first()
    own = rows.groupBy("university").agg(F.count("*").alias("n_rows"), F.avg("y").alias("own"))
    if not total.spread:
        # All salaries are equal (or there are none), so there is nothing to explain.
        return own.select("university", "n_rows", F.exp("own").alias("plain_salary"), F.exp("own").alias("adjusted_salary"))
    numbers, vectors = [f"{c}_number" for c in EFFECTS], [f"{c}_vector" for c in EFFECTS]
    encoder = Pipeline(stages=[
        StringIndexer(inputCols=list(EFFECTS), outputCols=numbers, stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=numbers, outputCols=vectors, dropLast=False),
        VectorAssembler(inputCols=vectors, outputCol="features")]).fit(rows)
    # The solver divides the penalty by the spread of y and the errors by their number.
    model = LinearRegression(labelCol="y", regParam=total.spread / total.n, standardization=False, solver="l-bfgs",
                             maxIter=500, tol=1e-10).fit(encoder.transform(rows).select("features", "y"))
    # Universities come first in the features. The mean prediction is the mean of y, so the others' mean follows from it.
    names = encoder.stages[0].labelsArray[0]
    effects = spark.createDataFrame(list(zip(names, model.coefficients.toArray()[:len(names)].tolist())),
                                    "university string, effect double")
    table = own.join(effects, "university")
    mean_effect = table.agg((F.sum(F.col("effect") * F.col("n_rows")) / total.n).alias("m")).first().m
    return table.select("university", "n_rows", F.exp("own").alias("plain_salary"),
                        F.exp(F.col("effect") + (total.mean - mean_effect)).alias("adjusted_salary"))


# ------------------------------------------------------------ reference SQL

_CELL_SQL = ", ".join(PUBLISHED_CELL)


def _latest_mean_sql(column: str) -> str:
    return f"avg({column}) FILTER (WHERE {column} > 0 AND {column} < 'inf'::DOUBLE AND CAST({column} AS VARCHAR) <> 'nan')"


INCONSISTENT_SALARY_TOTALS_SQL = f"""
WITH latest AS (
  SELECT * FROM graduate_salaries
  WHERE gender IN ('total', 'female', 'male') AND CAST(year AS VARCHAR) <> 'nan'
    AND {' AND '.join(f'{c} IS NOT NULL' for c in PUBLISHED_CELL)}
  QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY {_CELL_SQL}, gender)),
v AS (
  {' UNION ALL '.join(f"SELECT {_CELL_SQL}, gender, '{c}' AS measure, {_latest_mean_sql(c)} AS v FROM latest GROUP BY ALL"
                      for c in SALARY_COLUMNS)}),
w AS (
  SELECT {_CELL_SQL}, measure, max(CASE WHEN gender = 'total' THEN v END) AS total,
         max(CASE WHEN gender = 'female' THEN v END) AS female, max(CASE WHEN gender = 'male' THEN v END) AS male
  FROM v GROUP BY ALL)
SELECT * FROM w WHERE total IS NOT NULL AND female IS NOT NULL AND male IS NOT NULL
  AND (total < least(female, male) - {TOLERANCE} * total OR total > greatest(female, male) + {TOLERANCE} * total)
"""
