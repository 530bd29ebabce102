"""Jobs over the model-service tables: metric log, prediction log, experiments,
requests and stored training rows.

Grouped results use partial aggregation (``max``/``min`` over structs instead
of per-group sorting), so a user, metric or request holding a third of the
rows is combined map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import parse_decimal, utc_day
from cohortlens.operators.arrays import fit_position_stats, position_stats_table, scale_arrays
from cohortlens.operators.metrics import regression_metrics
from cohortlens.session import new_run_dir
from cohortlens.sources.versions import exists
from cohortlens.sources.tables import (
    CLASS_NAMES_TABLE,
    EXPERIMENTS_TABLE,
    METRIC_LOG_TABLE,
    PREDICTION_LOG_TABLE,
    REQUESTS_TABLE,
    TRAINING_ROWS_TABLE,
    read_table,
)

UNKNOWN_CLASS = "unknown"
DEFAULT_MODEL_VERSION = "1.0"


# ----------------------------------------------------------------- metrics


def metric_history(spark: SparkSession, root: str, metric_name: str = "accuracy",
                   limit: int = 100) -> DataFrame:
    """The newest ``limit`` values of one metric (exact name), any model version."""
    log = read_table(spark, root, METRIC_LOG_TABLE)
    return (
        log.where(F.col("metric_name") == F.lit(metric_name))
        .orderBy(F.col("timestamp").desc_nulls_last(), F.col("id").desc())
        .limit(limit)
        .select("id", "metric_value", "timestamp")
    )


def latest_metric_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Per metric name and model version: the latest row (ties by larger id) and the row count."""
    log = read_table(spark, root, METRIC_LOG_TABLE)
    latest = F.max(F.struct(F.col("timestamp").isNotNull().alias("has_ts"), "timestamp", "id", "metric_value"))
    return log.groupBy("metric_name", "model_version").agg(
        latest.alias("_last"), F.count(F.lit(1)).alias("n_rows")
    ).select("metric_name", "model_version", "_last.id", "_last.timestamp", "_last.metric_value", "n_rows")


def metric_stats_row(metrics: DataFrame, names=("mse", "rmse", "mae", "r2")) -> DataFrame:
    """A wide metrics row as ``(metric_name, metric_value)`` rows."""
    return metrics.unpivot([], list(names), "metric_name", "metric_value")


def append_metrics(spark: SparkSession, store: str, metrics: DataFrame,
                   names=("mse", "rmse", "mae", "r2"), model_version: str = DEFAULT_MODEL_VERSION,
                   at: dt.datetime | None = None) -> DataFrame:
    """Append one row per named metric to the metric log stored at ``store``.

    New ids follow the largest stored id; existing rows are never rewritten.
    """
    top = spark.read.parquet(store).agg(F.max("id")).first()[0] or 0
    order = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("metric_name"))
    ts = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    rows = metric_stats_row(metrics, names).select(
        (F.lit(int(top)) + order).cast("long").alias("id"), ts.alias("timestamp"),
        "metric_name", F.col("metric_value").cast("double").alias("metric_value"),
        F.lit(model_version).alias("model_version"))
    rows.write.mode("append").parquet(store)
    return spark.read.parquet(store)


def record_model_metrics(spark: SparkSession, root: str, store: str | None = None,
                         at: dt.datetime | None = None) -> DataFrame:
    """Append the baseline regression metrics of the stored training rows to the metric log.

    The metric log is kept at ``store`` (a copy of the table's rows is made
    there when the store does not exist yet); returns the log after the job.
    """
    store = store or new_run_dir(spark, "metric_log")
    if not exists(spark, store):
        read_table(spark, root, METRIC_LOG_TABLE).write.mode("errorifexists").parquet(store)
    return append_metrics(spark, store, baseline_regression_metrics(spark, root), at=at)


# --------------------------------------------------------- training rows


def baseline_regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Error on 'val' rows of a predictor answering the mean 'train' target."""
    rows = read_table(spark, root, TRAINING_ROWS_TABLE)
    train_mean = rows.where(F.col("dataset_type") == "train").agg(F.avg("target").alias("prediction"))
    val = rows.where(F.col("dataset_type") == "val").select(F.col("target").alias("label"))
    return regression_metrics(val.crossJoin(F.broadcast(train_mean)))


def standardize_features(spark: SparkSession, root: str, save_to: str | None = None) -> DataFrame:
    """Scale stored feature arrays with per-position statistics of the 'train' rows.

    The fitted means and deviations are saved to ``save_to`` (a new run
    folder by default).
    """
    rows = read_table(spark, root, TRAINING_ROWS_TABLE)
    stats = fit_position_stats(rows.where(F.col("dataset_type") == "train"))
    path = save_to or new_run_dir(spark, "feature_scaling")
    position_stats_table(stats).write.mode("errorifexists").parquet(path)
    saved = spark.read.parquet(path).agg(F.map_from_entries(F.collect_list(
        F.struct(F.col("position"), F.struct("mean", "sd")))).alias("stats"))
    return scale_arrays(rows, saved).select("id", "dataset_type", "features", "target")


# --------------------------------------------------------- prediction log


def user_prediction_counts(spark: SparkSession, root: str) -> DataFrame:
    log = read_table(spark, root, PREDICTION_LOG_TABLE)
    return log.groupBy("user_id", "model_version").agg(
        F.count(F.lit(1)).alias("n_predictions"), F.avg("confidence").alias("avg_confidence"),
        F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"))


def with_class_names(df: DataFrame, class_names: DataFrame, id_col: str = "prediction") -> DataFrame:
    """Add ``class_name`` for an integer class column ('unknown' when unmapped).

    The class table holds one row per class; it is broadcast.
    """
    names = class_names.select(F.col("class_id").alias("_cid"), F.col("class_name").alias("_cname"))
    return (df.join(F.broadcast(names), F.col(id_col) == F.col("_cid"), "left")
            .withColumn("class_name", F.coalesce(F.col("_cname"), F.lit(UNKNOWN_CLASS)))
            .drop("_cid", "_cname"))


def prediction_class_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of each predicted class per model version."""
    log = read_table(spark, root, PREDICTION_LOG_TABLE).where(F.col("timestamp").isNotNull())
    counts = log.groupBy(utc_day("timestamp").alias("day"), "model_version", "prediction").agg(
        F.count(F.lit(1)).alias("n_predictions"))
    total = F.sum("n_predictions").over(Window.partitionBy("day", "model_version"))
    shares = counts.withColumn("share", F.col("n_predictions") / total)
    named = with_class_names(shares, read_table(spark, root, CLASS_NAMES_TABLE))
    return named.select("day", "model_version", "prediction", "class_name", "n_predictions", "share")


# ------------------------------------------------------------ experiments


def experiment_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Best recorded experiment per case file (earlier run, then smaller name, on ties)."""
    runs = read_table(spark, root, EXPERIMENTS_TABLE).where(F.col("tests").isNotNull())
    score = parse_decimal("score")
    best = F.min(F.when(score.isNotNull(), F.struct(
        (-score).alias("neg"), F.col("created_at"), F.col("run_name"), F.col("model"))))
    return runs.groupBy("tests").agg(F.count(F.lit(1)).alias("n_runs"), best.alias("_b")).select(
        "tests", "n_runs", (-F.col("_b.neg")).alias("best_score"),
        F.col("_b.run_name").alias("best_run"), F.col("_b.model").alias("best_model"))


def experiment_scores_by_model(spark: SparkSession, root: str) -> DataFrame:
    runs = read_table(spark, root, EXPERIMENTS_TABLE)
    score = parse_decimal("score")
    return runs.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_runs"), F.count(score).alias("n_scored"),
        F.avg(score).alias("mean_score"), F.min(score).alias("min_score"), F.max(score).alias("max_score"),
        F.count_if(score == 1).alias("n_perfect"))


# ---------------------------------------------------------------- requests


def request_problem(features: str = "features"):
    """Why a request cannot be scored (NULL when it can)."""
    f = F.col(features)
    return (F.when(f.isNull(), F.lit("null_features"))
            .when(F.size(f) != 4, F.lit("wrong_length"))
            .when(F.exists(f, lambda x: x.isNull() | F.isnan(x)), F.lit("bad_value")))


REQUEST_COLUMNS = ("request_id", "received_at", "arrived_at", "user_id", "model_version", "features")


def classify_requests(requests: DataFrame) -> DataFrame:
    """Every distinct request row with its reason and how many copies it has.

    Exact copies are collapsed first (a partial aggregation), so a row
    redelivered millions of times is one row with a count. The first row of
    each request_id is the one with the smallest (arrived_at, content); all
    other rows, and all but one copy of the first, are 'repeat'. The first
    row gets 'null_features', 'wrong_length', 'bad_value' or 'ok'.
    Output: the request columns, reason, copies.
    """
    cols = list(REQUEST_COLUMNS)
    distinct = requests.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    order_key = F.struct("arrived_at", "received_at", "user_id", "model_version", "features")
    first = distinct.groupBy("request_id").agg(F.min(order_key).alias("_first"))
    marked = distinct.join(first, "request_id").withColumn("_is_first", order_key == F.col("_first"))
    reason = F.coalesce(request_problem(), F.lit("ok"))
    firsts = marked.where("_is_first").select(*cols, reason.alias("reason"), F.lit(1).cast("long").alias("copies"))
    extra = marked.where(F.col("_is_first") & (F.col("copies") > 1)).select(
        *cols, F.lit("repeat").alias("reason"), (F.col("copies") - 1).alias("copies"))
    later = marked.where(~F.col("_is_first")).select(*cols, F.lit("repeat").alias("reason"), "copies")
    return firsts.unionByName(extra).unionByName(later)


def validate_prediction_requests(spark: SparkSession, root: str, quarantine_to: str | None = None) -> DataFrame:
    """Count stored request rows per outcome; rejected rows go to a quarantine table."""
    classified = classify_requests(read_table(spark, root, REQUESTS_TABLE))
    path = quarantine_to or new_run_dir(spark, "request_quarantine")
    classified.where(F.col("reason") != "ok").write.mode("errorifexists").parquet(path)
    return classified.groupBy("reason").agg(F.sum("copies").cast("long").alias("n_rows"))


# ------------------------------------------------------------ reference SQL

METRIC_HISTORY_SQL = """
SELECT id, metric_value, timestamp FROM metric_log WHERE metric_name = 'accuracy'
ORDER BY timestamp DESC NULLS LAST, id DESC LIMIT 100
"""

LATEST_METRIC_BY_VERSION_SQL = """
SELECT metric_name, model_version, id, timestamp, metric_value, n_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY metric_name, model_version
                               ORDER BY timestamp DESC NULLS LAST, id DESC) AS rn,
         count(*) OVER (PARTITION BY metric_name, model_version) AS n_rows
  FROM metric_log) WHERE rn = 1
"""

BASELINE_REGRESSION_METRICS_SQL = """
WITH m AS (SELECT avg(target) AS p FROM training_rows WHERE dataset_type = 'train'),
v AS (SELECT target AS y FROM training_rows WHERE dataset_type = 'val'),
e AS (SELECT y, p, avg(y) OVER () AS ybar FROM v, m)
SELECT count(*) AS n, avg((y - p) * (y - p)) AS mse, sqrt(avg((y - p) * (y - p))) AS rmse,
       avg(abs(y - p)) AS mae,
       CASE WHEN sum((y - ybar) * (y - ybar)) = 0
            THEN CASE WHEN sum((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((y - p) * (y - p)) / sum((y - ybar) * (y - ybar)) END AS r2
FROM e
"""

STANDARDIZE_FEATURES_SQL = """
WITH e AS (
  SELECT unnest(generate_series(1, len(features))) AS p, unnest(features) AS x
  FROM training_rows WHERE dataset_type = 'train'),
s AS (SELECT p, avg(CASE WHEN (isnan(x) OR CAST(x AS VARCHAR) = 'nan') THEN NULL ELSE x END) AS m,
             stddev_pop(CASE WHEN (isnan(x) OR CAST(x AS VARCHAR) = 'nan') THEN NULL ELSE x END) AS sd FROM e GROUP BY p),
l AS (SELECT list(m ORDER BY p) AS ms, list(sd ORDER BY p) AS sds FROM s)
SELECT id, dataset_type,
       list_transform(features, lambda x, i: CASE WHEN x IS NULL OR (isnan(x) OR CAST(x AS VARCHAR) = 'nan') THEN NULL
                                              WHEN sds[i] = 0 THEN x - ms[i]
                                              ELSE (x - ms[i]) / sds[i] END) AS features,
       target
FROM training_rows, l
"""

USER_PREDICTION_COUNTS_SQL = """
SELECT user_id, model_version, count(*) AS n_predictions, avg(confidence) AS avg_confidence,
       min(timestamp) AS first_at, max(timestamp) AS last_at
FROM prediction_log GROUP BY ALL
"""

PREDICTION_CLASS_MIX_DAILY_SQL = """
WITH c AS (
  SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, model_version, prediction, count(*) AS n
  FROM prediction_log WHERE timestamp IS NOT NULL GROUP BY ALL)
SELECT day, model_version, prediction, COALESCE(class_name, 'unknown') AS class_name, n AS n_predictions,
       n / sum(n) OVER (PARTITION BY day, model_version) AS share
FROM c LEFT JOIN class_names ON prediction = class_id
"""

_SCORE_SQL = (r"CASE WHEN regexp_matches(score, '^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *$') "
              r"THEN CAST(trim(score) AS DOUBLE) END")

EXPERIMENT_LEADERBOARD_SQL = f"""
WITH r AS (SELECT *, {_SCORE_SQL} AS s FROM experiment_runs WHERE tests IS NOT NULL),
b AS (SELECT *, row_number() OVER (PARTITION BY tests ORDER BY s DESC NULLS LAST, created_at, run_name) AS rn,
             count(*) OVER (PARTITION BY tests) AS n_runs FROM r)
SELECT tests, n_runs, s AS best_score, CASE WHEN s IS NOT NULL THEN run_name END AS best_run,
       CASE WHEN s IS NOT NULL THEN model END AS best_model
FROM b WHERE rn = 1
"""

EXPERIMENT_SCORES_BY_MODEL_SQL = f"""
WITH r AS (SELECT model, {_SCORE_SQL} AS s FROM experiment_runs)
SELECT model, count(*) AS n_runs, count(s) AS n_scored, avg(s) AS mean_score, min(s) AS min_score,
       max(s) AS max_score, count_if(s = 1) AS n_perfect
FROM r GROUP BY model
"""

VALIDATE_PREDICTION_REQUESTS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY arrived_at, received_at NULLS FIRST,
                               user_id NULLS FIRST, model_version NULLS FIRST, features NULLS FIRST) AS rn
  FROM prediction_requests)
SELECT reason, count(*) AS n_rows FROM (
  SELECT CASE WHEN rn > 1 THEN 'repeat'
              WHEN features IS NULL THEN 'null_features'
              WHEN len(features) <> 4 THEN 'wrong_length'
              WHEN list_bool_or(list_transform(features, lambda x: x IS NULL OR (isnan(x) OR CAST(x AS VARCHAR) = 'nan'))) THEN 'bad_value'
              ELSE 'ok' END AS reason
  FROM r) GROUP BY reason
"""
