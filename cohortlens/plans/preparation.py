"""Preparation jobs over the salary table: profiles, cleaning steps, splits.

Each job reads ``<root>/graduate_salaries.parquet`` and returns a lazy
DataFrame; the ``*_SQL`` constants restate the exactly defined results in
plain SQL (DuckDB dialect) for the tests.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.columns import null_if_nan
from cohortlens.operators import cleaning, profiling
from cohortlens.operators.splits import assign_splits, row_key, split_sizes_three_way
from cohortlens.session import new_run_dir, stage_writer
from cohortlens.sources.tables import SALARY_TABLE, read_table

log = logging.getLogger(__name__)

SALARY = "average_salary_norm_med"
SPLIT_SEED = 42


def salaries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SALARY_TABLE)


# ---------------------------------------------------------------- profiles


def coerce_year(spark: SparkSession, root: str) -> DataFrame:
    """Each raw year value, the whole year the analytics read from it, and its row count."""
    return profiling.year_coercion(salaries(spark, root))


def missing_by_column(spark: SparkSession, root: str) -> DataFrame:
    return profiling.missing_by_column(salaries(spark, root))


def missing_totals(spark: SparkSession, root: str) -> DataFrame:
    return profiling.missing_totals(salaries(spark, root))


def missing_by_release(spark: SparkSession, root: str) -> DataFrame:
    return profiling.missing_by_release(salaries(spark, root))


# ---------------------------------------------------------------- cleaning


def dedupe_salary_rows(spark: SparkSession, root: str, report: bool = True) -> DataFrame:
    """Drop territory codes, then whole-row repeats; logs how many rows went."""
    raw = salaries(spark, root)
    deduped = cleaning.dedupe_rows(raw)
    if report:
        log.info("dedupe_salary_rows removed %d repeated rows", cleaning.removed_rows(raw, deduped))
    return deduped


def stored_dedupe(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """The deduplicated table, written once and read back.

    The imputations read it three times (series medians, the join, the
    whole-column median); reading a stored copy avoids rescanning and
    re-deduplicating the source for each.
    """
    stage = stage_writer(spark, work_dir or new_run_dir(spark, "deduped_salaries"))
    return stage(cleaning.dedupe_rows(salaries(spark, root)), "deduped")


def impute_salary_medians(spark: SparkSession, root: str) -> DataFrame:
    folder = new_run_dir(spark, "impute_salary_medians")
    return cleaning.impute_salary_medians(stored_dedupe(spark, root, folder), stage=stage_writer(spark, folder))


def impute_work_study_share(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.impute_work_study_share(stored_dedupe(spark, root))


def trim_three_sigma(spark: SparkSession, root: str) -> DataFrame:
    folder = new_run_dir(spark, "trim_three_sigma")
    imputed = cleaning.impute_salary_medians(stored_dedupe(spark, root, folder), stage=stage_writer(spark, folder))
    return cleaning.trim_three_sigma(imputed, SALARY)


def save_dictionaries(spark: SparkSession, dictionaries: DataFrame, path: str) -> DataFrame:
    """Write the label dictionaries to ``path`` and return the stored copy."""
    dictionaries.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def label_encode_categories(spark: SparkSession, root: str, save_to: str | None = None) -> DataFrame:
    """Fit the seven label dictionaries on the trimmed table and save them."""
    trimmed = trim_three_sigma(spark, root)
    path = save_to or new_run_dir(spark, "label_dictionaries")
    return save_dictionaries(spark, cleaning.fit_label_dictionaries(trimmed), path)


def clean_salary_table(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """The full preparation: dedupe, impute, cohort age, trim, encode.

    The trimmed rows and the label dictionaries are stored under ``work_dir``
    (a new run folder by default) before encoding.
    """
    stage = stage_writer(spark, work_dir or new_run_dir(spark, "clean_salary_table"))
    clean, _ = cleaning.clean_salary_table(salaries(spark, root), SALARY, stage=stage)
    return clean


def unify_name_spellings(spark: SparkSession, root: str, save_to: str | None = None) -> DataFrame:
    """One spelling for every region, university and specialty name.

    Names that differ only in case and white space are the same. Each gets the
    tidied spelling that most rows have, of equally frequent ones the last in
    code-point order. The salary table with unified names is written to
    ``save_to`` (a new run folder by default); the result lists every stored value.
    """
    folder = save_to or new_run_dir(spark, "unified_names")
    table = salaries(spark, root)
    names = ("object_name", "university", "specialty")
    stored = table.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                              for c in names])).alias("n")).select("n.*").dropna()
    counts = stored.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "clean", F.regexp_replace(F.regexp_replace("value", r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")).withColumn(
        "name", F.lower("clean"))
    forms = counts.groupBy("column_name", "name", "clean").agg(F.sum("n_rows").alias("n"))
    best = forms.groupBy("column_name", "name").agg(F.max(F.struct("n", "clean")).alias("best"))
    spellings = stage_writer(spark, folder)(counts.join(best, ["column_name", "name"]).select(
        "column_name", "value", F.col("best.clean").alias("unified"), "n_rows"), "spellings")
    unified = table
    for c in names:
        own = spellings.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("unified").alias("_unified"))
        unified = unified.join(own, c, "left").withColumn(c, F.col("_unified")).select(*table.columns)
    unified.write.mode("errorifexists").parquet(f"{folder}/graduate_salaries")
    return spellings


def select_feature_columns(spark: SparkSession, root: str, target: str = SALARY) -> DataFrame:
    """Model features of the cleaned table: position and name, in table order.

    Only the schema of the cleaned table is needed, so an empty table is cleaned.
    """
    empty = spark.createDataFrame([], salaries(spark, root).schema)
    clean, _ = cleaning.clean_salary_table(empty, SALARY)
    features = cleaning.numeric_features(clean, target)
    return spark.createDataFrame(list(enumerate(features)), "position int, column_name string")


def keyed_clean_table(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """The cleaned table with a content row key, so features and target stay paired.

    It is stored under ``work_dir`` (a new run folder by default): a split
    reads it three times (count, bucket offsets, assignment).
    """
    folder = work_dir or new_run_dir(spark, "keyed_clean_table")
    clean = clean_salary_table(spark, root, work_dir=folder)
    return stage_writer(spark, folder)(clean.withColumn("row_key", row_key(clean.columns)), "keyed")


def split_three_way(spark: SparkSession, root: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Exact 70/15/15 split sizes of the cleaned table by a seeded shuffle."""
    keyed = keyed_clean_table(spark, root)
    n = keyed.count()
    split = assign_splits(keyed, "row_key", split_sizes_three_way(n), seed)
    return split.groupBy("split").agg(F.count(F.lit(1)).alias("row_count"))


def approx_salary_medians(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median salary per series (rank error about 1/accuracy of the count).

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so a series holding a third of the table costs no more memory
    than any other; the answer is always one of the series' own values.
    """
    raw = salaries(spark, root)
    keys = list(cleaning.SERIES_KEY)
    salary = null_if_nan(SALARY)
    return (
        raw.where(F.expr(" AND ".join(f"{k} IS NOT NULL" for k in keys)) & salary.isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"),
             F.percentile_approx(salary, F.lit(0.5), F.lit(accuracy)).alias("approx_median"))
    )


# ------------------------------------------------------------ reference SQL

SALARY_COLUMNS = (
    "object_level", "object_name", "oktmo", "okato", "gender", "education_level", "university",
    "specialty_section", "specialty", "year", "average_salary_fact_avg", "average_salary_fact_med",
    "average_salary_norm_avg", "average_salary_norm_med", "percent_combine_work_and_study", "loaded_at",
)
_DOUBLE_COLUMNS = (
    "year", "average_salary_fact_avg", "average_salary_fact_med", "average_salary_norm_avg",
    "average_salary_norm_med", "percent_combine_work_and_study",
)
_TYPE_NAMES = {c: ("double" if c in _DOUBLE_COLUMNS else "timestamp" if c == "loaded_at" else "string")
               for c in SALARY_COLUMNS}


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR (isnan({c}) OR CAST({c} AS VARCHAR) = 'nan'))" if c in _DOUBLE_COLUMNS else f"{c} IS NULL"


COERCE_YEAR_SQL = """
SELECT year_raw, COALESCE(TRY_CAST(trunc(year_raw) AS INTEGER), 0) AS year_int, count(*) AS n_rows
FROM (SELECT CASE WHEN (isnan(year) OR CAST(year AS VARCHAR) = 'nan') THEN NULL ELSE year END AS year_raw FROM graduate_salaries)
GROUP BY year_raw
"""

MISSING_BY_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({_missing_sql(c)}) AS missing_count, "
    f"100.0 * count_if({_missing_sql(c)}) / count(*) AS missing_percent, '{_TYPE_NAMES[c]}' AS data_type "
    f"FROM graduate_salaries HAVING count_if({_missing_sql(c)}) > 0"
    for c in SALARY_COLUMNS
)

MISSING_TOTALS_SQL = f"""
SELECT CAST(count(*) * {len(SALARY_COLUMNS)} AS BIGINT) AS total_cells,
       CAST({' + '.join(f'count_if({_missing_sql(c)})' for c in SALARY_COLUMNS)} AS BIGINT) AS missing_cells,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE 100.0 * ({' + '.join(f'count_if({_missing_sql(c)})' for c in SALARY_COLUMNS)})
                 / (count(*) * {len(SALARY_COLUMNS)}) END AS missing_percent
FROM graduate_salaries
"""

MISSING_BY_RELEASE_SQL = " UNION ALL ".join(
    f"SELECT CAST(year(loaded_at AT TIME ZONE 'UTC') AS INTEGER) AS release, '{c}' AS column_name, "
    f"count(*) AS n_rows, count_if({_missing_sql(c)}) AS missing_count, "
    f"100.0 * count_if({_missing_sql(c)}) / count(*) AS missing_percent "
    f"FROM graduate_salaries GROUP BY 1"
    for c in SALARY_COLUMNS if c != "loaded_at"
)

DEDUPE_SALARY_ROWS_SQL = "SELECT DISTINCT * EXCLUDE (oktmo, okato) FROM graduate_salaries"

_MEASURES = cleaning.SALARY_MEASURES
_SHARE = cleaning.WORK_STUDY_SHARE
_KEY_SQL = "object_name IS NOT NULL AND university IS NOT NULL AND specialty IS NOT NULL"
_NO_NAN_SQL = ", ".join(f"CASE WHEN (isnan({c}) OR CAST({c} AS VARCHAR) = 'nan') THEN NULL ELSE {c} END AS {c}" for c in (*_MEASURES, _SHARE))

_NORMALISED_SQL = f"SELECT * REPLACE ({_NO_NAN_SQL}) FROM ({DEDUPE_SALARY_ROWS_SQL})"

_GROUP_FILLED_SQL = f"""
SELECT n.* REPLACE ({', '.join(f'COALESCE(n.{c}, g.{c}) AS {c}' for c in _MEASURES)})
FROM ({_NORMALISED_SQL}) n LEFT JOIN (
  SELECT object_name, university, specialty, {', '.join(f'median({c}) AS {c}' for c in _MEASURES)}
  FROM ({_NORMALISED_SQL}) WHERE {_KEY_SQL} GROUP BY ALL
) g ON n.object_name = g.object_name AND n.university = g.university AND n.specialty = g.specialty
"""

IMPUTE_SALARY_MEDIANS_SQL = f"""
WITH f AS ({_GROUP_FILLED_SQL})
SELECT f.* REPLACE ({', '.join(f'COALESCE(f.{c}, (SELECT median({c}) FROM f)) AS {c}' for c in _MEASURES)})
FROM f
"""

IMPUTE_WORK_STUDY_SHARE_SQL = f"""
WITH d AS (SELECT * REPLACE (CASE WHEN (isnan({_SHARE}) OR CAST({_SHARE} AS VARCHAR) = 'nan') THEN NULL ELSE {_SHARE} END AS {_SHARE})
           FROM ({DEDUPE_SALARY_ROWS_SQL})),
g AS (SELECT object_name, university, specialty, median({_SHARE}) AS m FROM d WHERE {_KEY_SQL} GROUP BY ALL)
SELECT d.* REPLACE (COALESCE(d.{_SHARE}, g.m, 0.0) AS {_SHARE})
FROM d LEFT JOIN g ON d.object_name = g.object_name AND d.university = g.university
                  AND d.specialty = g.specialty
"""

TRIM_THREE_SIGMA_SQL = f"""
WITH p AS (SELECT * FROM ({IMPUTE_SALARY_MEDIANS_SQL}) WHERE {SALARY} > 0),
s AS (SELECT avg({SALARY}) AS m, stddev_samp({SALARY}) AS sd FROM p)
SELECT p.* FROM p, s
WHERE s.sd IS NULL OR p.{SALARY} BETWEEN greatest(0, s.m - 3 * s.sd) AND s.m + 3 * s.sd
"""

LABEL_ENCODE_CATEGORIES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code "
    f"FROM (SELECT DISTINCT COALESCE(CAST({c} AS VARCHAR), 'nan') AS value FROM ({TRIM_THREE_SIGMA_SQL}))"
    for c in cleaning.CATEGORIES
)

APPROX_MEDIAN_BOUNDS_SQL = f"""
SELECT object_name, university, specialty, count(*) AS n,
       list_sort(list({SALARY})) AS sorted_salaries
FROM graduate_salaries
WHERE {_KEY_SQL} AND {SALARY} IS NOT NULL AND NOT (isnan({SALARY}) OR CAST({SALARY} AS VARCHAR) = 'nan')
GROUP BY ALL
"""

_CATS = cleaning.CATEGORIES

CLEAN_SALARY_TABLE_SQL = f"""
WITH i AS ({IMPUTE_SALARY_MEDIANS_SQL}),
g AS (SELECT object_name, university, specialty, median({_SHARE}) AS m
      FROM ({_NORMALISED_SQL}) WHERE {_KEY_SQL} GROUP BY ALL),
s AS (SELECT i.* REPLACE (COALESCE(i.{_SHARE}, g.m, 0.0) AS {_SHARE})
      FROM i LEFT JOIN g ON i.object_name = g.object_name AND i.university = g.university
                         AND i.specialty = g.specialty),
a AS (SELECT *, 2024.0 - year AS years_since_graduation FROM s),
p AS (SELECT * FROM a WHERE {SALARY} > 0),
st AS (SELECT avg({SALARY}) AS m, stddev_samp({SALARY}) AS sd FROM p),
t AS (SELECT p.* FROM p, st
      WHERE st.sd IS NULL OR p.{SALARY} BETWEEN greatest(0, st.m - 3 * st.sd) AND st.m + 3 * st.sd),
d AS ({' UNION ALL '.join(
    f"SELECT '{c}' AS column_name, value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code "
    f"FROM (SELECT DISTINCT COALESCE(CAST({c} AS VARCHAR), 'nan') AS value FROM t)" for c in _CATS)})
SELECT {', '.join(f'd_{c}.code AS {c}' for c in _CATS)}, t.year, t.years_since_graduation,
       {', '.join(f't.{c}' for c in (*_MEASURES, _SHARE))}, t.loaded_at
FROM t {' '.join(f"LEFT JOIN d d_{c} ON d_{c}.column_name = '{c}' AND d_{c}.value = COALESCE(t.{c}, 'nan')" for c in _CATS)}
"""

SPLIT_THREE_WAY_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM ({CLEAN_SALARY_TABLE_SQL})),
h AS (SELECT n, CAST(ceil(0.3 * n - 1e-9) AS BIGINT) AS h FROM n)
SELECT 'train' AS split, n - h AS row_count FROM h
UNION ALL SELECT 'validation', h - CAST(ceil(h / 2) AS BIGINT) FROM h
UNION ALL SELECT 'test', CAST(ceil(h / 2) AS BIGINT) FROM h
"""
