"""Jobs of the flower classifiers: splits, training, case scoring, request scoring.

The specimens table is read by column position: column 0 is the row key
(``idx``), columns 1-4 are the features ``f0``-``f3`` and column 5 is the
label, kept as stored. Features are standardised with the mean and
population deviation of the training rows, and the same statistics are
applied to everything the model scores.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators.classifiers import FEATURES, MODEL_NAMES, fit_model, load_model
from cohortlens.operators.knn import predict_nearby, predict_nearest
from cohortlens.operators.naive_bayes import fit_gaussian_nb, predict_gaussian_nb
from cohortlens.operators.scaling import apply_standardizer, fit_standardizer, load_standardizer, save_standardizer
from cohortlens.operators.splits import assign_splits, split_sizes_two_way
from cohortlens.plans.ingest import READ_CASE_FILES_SQL
from cohortlens.plans.tracking import UNKNOWN_CLASS, request_problem
from cohortlens.session import new_run_dir, stage_writer
from cohortlens.sources.case_files import case_status, read_cases
from cohortlens.sources.log_tables import create_log_tables, log_predictions
from cohortlens.sources.tables import (
    CASE_FILES_TABLE,
    CLASS_NAMES_TABLE,
    PREDICTION_LOG_TABLE,
    REQUESTS_TABLE,
    SPECIMENS_TABLE,
    read_table,
    table_path,
)

log = logging.getLogger(__name__)

SPLIT_SEED = 0
TEST_SHARE = 0.2
DEFAULT_MODEL = "logistic_regression"


def specimens_by_position(spark: SparkSession, root: str) -> DataFrame:
    """``idx, f0, f1, f2, f3, label`` from the first six columns of the specimens table."""
    raw = read_table(spark, root, SPECIMENS_TABLE)
    cols = raw.columns
    return raw.select(F.col(cols[0]).alias("idx"),
                      *[F.col(c).cast("double").alias(f) for c, f in zip(cols[1:5], FEATURES)],
                      F.col(cols[5]).alias("label"))


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with four non-NULL features and a non-NULL label."""
    return df.where(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in (*FEATURES, "label"))))


# ----------------------------------------------------------------- splits


def prepare_specimen_splits(spark: SparkSession, root: str, save_to: str | None = None,
                            seed: int = SPLIT_SEED) -> DataFrame:
    """Every specimen with its split: exactly ceil(0.2 n) 'test' rows by a seeded shuffle of idx.

    The splits are written (partitioned by split, idx kept) to ``save_to``
    or a new run folder; the stored copy is returned.
    """
    rows = specimens_by_position(spark, root)
    n = rows.count()
    split = assign_splits(rows, "idx", split_sizes_two_way(n, TEST_SHARE), seed)
    path = save_to or new_run_dir(spark, "specimen_splits")
    split.select("idx", "split", *FEATURES, "label").write.mode("errorifexists").partitionBy("split").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select("idx", "split", *FEATURES, "label")


def scaled_splits(spark: SparkSession, root: str, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Scaled complete training and test rows and the scaler; splits and scaler are saved in ``folder``."""
    splits = complete_rows(prepare_specimen_splits(spark, root, save_to=f"{folder}/splits"))
    train = splits.where(F.col("split") == "train")
    stats = fit_standardizer(train, FEATURES)
    save_standardizer(stats, f"{folder}/scaler")
    stats = load_standardizer(spark, f"{folder}/scaler")
    return (apply_standardizer(train, stats, FEATURES),
            apply_standardizer(splits.where(F.col("split") == "test"), stats, FEATURES), stats)


# --------------------------------------------------------------- training


def train_specimen_classifiers(spark: SparkSession, root: str, models: tuple = MODEL_NAMES,
                               save_to: str | None = None) -> DataFrame:
    """Train every model on the training split and report its accuracy on the test split.

    Each model is saved under ``<save_to>/models/<name>`` with its effective
    parameters; the scaler statistics under ``<save_to>/scaler``.
    """
    folder = save_to or new_run_dir(spark, "specimen_models")
    train, test, _ = scaled_splits(spark, root, folder)
    train = train.persist()
    test = test.persist()
    results = []
    for name in models:
        model = fit_model(name, train)
        model.save(f"{folder}/models/{name}")
        scored = model.predict(test)
        results.append(scored.agg(
            F.lit(name).alias("model"), F.count(F.lit(1)).alias("n_test"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def holdout_accuracy(spark: SparkSession, root: str, model: str = DEFAULT_MODEL,
                     models_at: str | None = None) -> DataFrame:
    """Accuracy of a saved model, loaded by name, on the scaled test split.

    Without ``models_at`` the model is trained and saved first.
    """
    folder = models_at or new_run_dir(spark, "specimen_models")
    if models_at is None:
        train_specimen_classifiers(spark, root, models=(model,), save_to=folder).collect()
    loaded = load_model(spark, f"{folder}/models/{model}")
    stats = load_standardizer(spark, f"{folder}/scaler")
    test = complete_rows(spark.read.parquet(f"{folder}/splits")).where(F.col("split") == "test")
    scored = loaded.predict(apply_standardizer(test.select("idx", *FEATURES, "label"), stats, FEATURES))
    return scored.agg(F.lit(model).alias("model"), F.count(F.lit(1)).alias("n_test"),
                      (F.count_if(F.col("prediction") == F.col("label")) / F.count(F.lit(1))).alias("accuracy"))


# ------------------------------------------------------------ case files


def _all_rows_scaled(spark: SparkSession, root: str):
    train = complete_rows(specimens_by_position(spark, root))
    stats = fit_standardizer(train, FEATURES)
    return apply_standardizer(train, stats, FEATURES), stats


def cases(spark: SparkSession, root: str) -> DataFrame:
    return read_cases(read_table(spark, root, CASE_FILES_TABLE))


def predict_cases(spark: SparkSession, root: str, model_name: str, save_to: str | None = None) -> DataFrame:
    """Train ``model_name`` on every complete specimen and predict every case.

    The fitted model and scaler statistics are saved under ``save_to`` (a new
    run folder by default). Output: file_name, case_index, label, prediction.
    """
    folder = save_to or new_run_dir(spark, f"case_model_{model_name}")
    train, stats = _all_rows_scaled(spark, root)
    save_standardizer(stats, f"{folder}/scaler")
    model = fit_model(model_name, train)
    model.save(f"{folder}/model")
    scaled_cases = apply_standardizer(cases(spark, root), load_standardizer(spark, f"{folder}/scaler"), FEATURES)
    return model.predict(scaled_cases).select("file_name", "case_index", "label", "prediction")


def logistic_regression_specimens(spark: SparkSession, root: str) -> DataFrame:
    return predict_cases(spark, root, "logistic_regression")


def forest_classifier_specimens(spark: SparkSession, root: str) -> DataFrame:
    return predict_cases(spark, root, "random_forest")


def linear_svm_specimens(spark: SparkSession, root: str) -> DataFrame:
    return predict_cases(spark, root, "linear_svm")


def decision_tree_specimens(spark: SparkSession, root: str) -> DataFrame:
    return predict_cases(spark, root, "decision_tree")


def knn_case_predictions(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Exact k-nearest-neighbour vote for every case (NULL for cases with a NULL feature)."""
    train, stats = _all_rows_scaled(spark, root)
    # Labels are joined back on the scaled features, so these are computed once and stored.
    stage = stage_writer(spark, new_run_dir(spark, "knn"))
    train = stage(train, "train")
    scaled = stage(apply_standardizer(cases(spark, root), stats, FEATURES), "cases")
    return predict_nearest(train, scaled, FEATURES, key="idx", label="label", k=k).select(
        "file_name", "case_index", "label", "prediction")


def approx_knn_case_predictions(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """k-nearest-neighbour vote among the specimens close to the case on sorted curves.

    Every case with all features gets ``k`` neighbours, or all specimens if
    there are fewer; the others get NULL.
    """
    train, stats = _all_rows_scaled(spark, root)
    stage = stage_writer(spark, new_run_dir(spark, "approx_knn"))
    scaled = stage(apply_standardizer(cases(spark, root), stats, FEATURES), "cases")
    return predict_nearby(stage(train, "train"), scaled, FEATURES, key="idx", label="label", k=k).select(
        "file_name", "case_index", "label", "prediction")


def gaussian_nb_case_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian naive Bayes prediction and winning log score for every case."""
    train, stats = _all_rows_scaled(spark, root)
    model = fit_gaussian_nb(train, FEATURES, "label")
    scaled = apply_standardizer(cases(spark, root), stats, FEATURES)
    return predict_gaussian_nb(scaled, model, FEATURES).select(
        "file_name", "case_index", "label", "prediction", "log_score")


def case_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy per case file of the k-nearest-neighbour predictions."""
    predicted = knn_case_predictions(spark, root).where(F.col("prediction").isNotNull())
    return predicted.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n_cases"))


def score_case_files(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL,
                     experiments_to: str | None = None, at: dt.datetime | None = None) -> DataFrame:
    """Accuracy of a saved classifier per case file, each recorded as an experiment.

    Files that are not JSON, malformed or with mismatched X and y are
    skipped and counted in the log. One model copy is stored with the run and
    every experiment record points at it.
    """
    folder = experiments_to or new_run_dir(spark, "experiments")
    files = read_table(spark, root, CASE_FILES_TABLE)
    for row in case_status(files).where("status != 'ok'").groupBy("status").count().collect():
        log.info("score_case_files skipped %d files: %s", row["count"], row["status"])
    model_dir = f"{folder}/model"
    predicted = predict_cases(spark, root, model_name, save_to=model_dir)
    scored = predicted.where(F.col("prediction").isNotNull())
    per_file = scored.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_cases"),
        (F.count_if(F.col("prediction") == F.col("label")) / F.count(F.lit(1))).alias("accuracy"))
    params = load_model(spark, f"{model_dir}/model").params
    stamp = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    base = F.regexp_replace(F.regexp_extract("file_name", r"([^/]*)$", 1), r"\.json$", "")
    records = per_file.select(
        F.concat(F.lit("exp_"), base, F.lit("_"), F.date_format(stamp, "yyyy_MM_dd_HH_mm_ss")).alias("run_name"),
        stamp.alias("created_at"), F.lit(model_name).alias("model"),
        F.create_map(*[x for k, v in params.items() for x in (F.lit(k), F.lit(str(v)))]).alias("params"),
        F.col("file_name").alias("tests"), F.col("accuracy").cast("string").alias("score"),
        # Features and labels of a case file lie in one row of this table, found by the file name in "tests".
        F.lit(table_path(root, CASE_FILES_TABLE)).alias("x_test_path"),
        F.lit(table_path(root, CASE_FILES_TABLE)).alias("y_test_path"),
        F.lit(f"{model_dir}/model").alias("model_path"))
    records.write.mode("append").parquet(f"{folder}/experiment_runs")
    return per_file


def model_save_reload(spark: SparkSession, root: str, save_to: str | None = None) -> DataFrame:
    """Predictions of a fitted forest and of its saved-and-reloaded copy, side by side."""
    folder = save_to or new_run_dir(spark, "saved_forest")
    train, stats = _all_rows_scaled(spark, root)
    model = fit_model("random_forest", train)
    model.save(f"{folder}/model")
    save_standardizer(stats, f"{folder}/scaler")
    complete = cases(spark, root).where(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in FEATURES)))
    before = model.predict(apply_standardizer(complete, stats, FEATURES)).select(
        "file_name", "case_index", F.col("prediction").alias("before"))
    other = spark.newSession()
    reloaded = load_model(other, f"{folder}/model")
    reloaded_stats = load_standardizer(other, f"{folder}/scaler")
    other_cases = read_cases(other.read.parquet(f"{root.rstrip('/')}/{CASE_FILES_TABLE}.parquet")).where(
        F.expr(" AND ".join(f"{c} IS NOT NULL" for c in FEATURES)))
    after = reloaded.predict(apply_standardizer(other_cases, reloaded_stats, FEATURES)).select(
        "file_name", "case_index", F.col("prediction").alias("after"))
    # The reloading session writes its predictions; this session joins them.
    after.write.mode("errorifexists").parquet(f"{folder}/reloaded_predictions")
    return before.join(spark.read.parquet(f"{folder}/reloaded_predictions"), ["file_name", "case_index"])


# --------------------------------------------------------------- requests


def valid_requests(requests: DataFrame) -> DataFrame:
    """Rows whose features hold exactly four values, none NULL or NaN, as f0-f3."""
    return requests.where(request_problem().isNull()).select(
        "*", *[F.col("features")[i].alias(f) for i, f in enumerate(FEATURES)])


def _with_class_ids(df: DataFrame, class_names: DataFrame, label_col: str) -> DataFrame:
    names = class_names.select(F.col("class_id").alias("_cid"), F.col("class_name").alias("_cname"))
    joined = df.join(F.broadcast(names), F.col(label_col) == F.col("_cname"), "left")
    return joined.withColumn("class_name", F.coalesce("_cname", F.lit(UNKNOWN_CLASS))) \
                 .withColumnRenamed("_cid", "prediction_id").drop("_cname")


def score_requests(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL,
                   models_at: str | None = None) -> DataFrame:
    """Score every valid request row with the flower classifier and name the class."""
    folder = models_at or new_run_dir(spark, "specimen_models")
    if models_at is None:
        train_specimen_classifiers(spark, root, models=(model_name,), save_to=folder).collect()
    model = load_model(spark, f"{folder}/models/{model_name}")
    stats = load_standardizer(spark, f"{folder}/scaler")
    rows = valid_requests(read_table(spark, root, REQUESTS_TABLE))
    scored = model.predict(apply_standardizer(rows.select("request_id", "arrived_at", *FEATURES), stats, FEATURES))
    named = _with_class_ids(scored, read_table(spark, root, CLASS_NAMES_TABLE), "prediction")
    return named.select("request_id", "arrived_at", F.col("prediction_id").cast("int").alias("prediction"),
                        "class_name", "confidence")


def _score_with_gnb(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """``rows`` (with f0-f3) with label, prediction_id, class_name and confidence of the Gaussian naive Bayes model."""
    train, stats = _all_rows_scaled(spark, root)
    model = fit_gaussian_nb(train, FEATURES, "label")
    scored = predict_gaussian_nb(apply_standardizer(rows, stats, FEATURES), model, FEATURES).withColumnRenamed("prediction", "label")
    return _with_class_ids(scored, read_table(spark, root, CLASS_NAMES_TABLE), "label")


def score_requests_gnb(spark: SparkSession, root: str) -> DataFrame:
    """Score every valid request with the Gaussian naive Bayes model; posterior as confidence."""
    rows = valid_requests(read_table(spark, root, REQUESTS_TABLE))
    named = _score_with_gnb(spark, root, rows.select("request_id", "arrived_at", *FEATURES))
    return named.select("request_id", "arrived_at", "label", F.col("prediction_id").cast("int").alias("prediction"),
                        "class_name", "confidence")


def log_scored_requests(spark: SparkSession, root: str, log_folder: str | None = None,
                        at: dt.datetime | None = None) -> DataFrame:
    """Score each request once and add it to the prediction log; returns the whole log.

    New rows are appended to the ``predictions`` table in ``log_folder``, which
    is created if absent; with the stored ``prediction_log`` it forms the log. Rows
    are never rewritten, and a request that was logged before is left out, so the job can be repeated. Of a
    request's rows the first to arrive counts, if it holds four finite values.
    """
    path = create_log_tables(spark, log_folder or new_run_dir(spark, "request_log"))["predictions"]
    stored = read_table(spark, root, PREDICTION_LOG_TABLE)
    first = read_table(spark, root, REQUESTS_TABLE).groupBy("request_id").agg(
        F.min(F.struct("arrived_at", "received_at", "user_id", "model_version", "features")).alias("_r")).select("request_id", "_r.*")
    finite = ~F.exists("features", lambda x: F.abs(x) == float("inf"))
    scored = _score_with_gnb(spark, root, valid_requests(first).where(finite)).select(
        "request_id", F.col("features").alias("input_features"), F.col("prediction_id").alias("prediction"), "confidence",
        "user_id", "model_version")
    added = log_predictions(spark, path, scored, at=at, after_id=stored.agg(F.max("id")).first()[0] or 0)
    return stored.unionByName(added.select(*stored.columns))


def rescore_prediction_log(spark: SparkSession, root: str) -> DataFrame:
    """How often the naive Bayes model would answer a logged prediction otherwise.

    Output: model_version, prediction (as logged), new_prediction (NULL if the predicted label names no class), n_predictions,
    share (of the version's rescored rows) and avg_confidence (as logged). Rows without four finite measurements are left out.
    """
    stored = read_table(spark, root, PREDICTION_LOG_TABLE).withColumnRenamed("input_features", "features")
    finite = ~F.exists("features", lambda x: F.abs(x) == float("inf"))
    rows = valid_requests(stored).where(finite).select("model_version", F.col("prediction").alias("logged"),
                                                       F.col("confidence").alias("logged_confidence"), *FEATURES)
    counts = _score_with_gnb(spark, root, rows).groupBy("model_version", "logged", "prediction_id").agg(
        F.count("*").alias("n_predictions"), F.avg("logged_confidence").alias("avg_confidence"))
    of_version = F.sum("n_predictions").over(Window.partitionBy("model_version"))
    return counts.select("model_version", F.col("logged").alias("prediction"), F.col("prediction_id").cast("int").alias("new_prediction"),
                         "n_predictions", (F.col("n_predictions") / of_version).alias("share"), "avg_confidence")


# ------------------------------------------------------------ reference SQL

_SPECIMEN_STATS_SQL = """
t AS (SELECT sepal_length AS f0, sepal_width AS f1, petal_length AS f2, petal_width AS f3, species AS label
      FROM specimens WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL
                       AND petal_width IS NOT NULL AND species IS NOT NULL),
st AS (SELECT avg(f0) AS m0, avg(f1) AS m1, avg(f2) AS m2, avg(f3) AS m3,
              CASE WHEN stddev_pop(f0) = 0 THEN 1 ELSE stddev_pop(f0) END AS s0,
              CASE WHEN stddev_pop(f1) = 0 THEN 1 ELSE stddev_pop(f1) END AS s1,
              CASE WHEN stddev_pop(f2) = 0 THEN 1 ELSE stddev_pop(f2) END AS s2,
              CASE WHEN stddev_pop(f3) = 0 THEN 1 ELSE stddev_pop(f3) END AS s3 FROM t)
"""

_NB_MODEL_SQL = _SPECIMEN_STATS_SQL + """,
ts AS (SELECT label, (f0 - m0) / s0 AS f0, (f1 - m1) / s1 AS f1, (f2 - m2) / s2 AS f2, (f3 - m3) / s3 AS f3
       FROM t, st),
eps AS (SELECT 1e-9 * greatest(var_pop(f0), var_pop(f1), var_pop(f2), var_pop(f3)) AS e, count(*) AS total FROM ts),
cls AS (SELECT label AS cls, count(*) AS n, avg(f0) AS a0, avg(f1) AS a1, avg(f2) AS a2, avg(f3) AS a3,
               var_pop(f0) AS v0, var_pop(f1) AS v1, var_pop(f2) AS v2, var_pop(f3) AS v3 FROM ts GROUP BY label)
"""


def _nb_score_sql(x: str) -> str:
    terms = " + ".join(
        f"-0.5 * ln(2 * pi() * (v{i} + e)) - ({x}{i} - a{i}) * ({x}{i} - a{i}) / (2 * (v{i} + e))" for i in range(4))
    return f"ln(n / total) + {terms}"


GAUSSIAN_NB_CASE_PREDICTIONS_SQL = f"""
WITH {_NB_MODEL_SQL},
cases AS (
  SELECT c.file_name, c.case_index, c.label, (c.f0 - m0) / s0 AS q0, (c.f1 - m1) / s1 AS q1,
         (c.f2 - m2) / s2 AS q2, (c.f3 - m3) / s3 AS q3
  FROM ({READ_CASE_FILES_SQL}) c, st),
scored AS (
  SELECT file_name, case_index, cls, {_nb_score_sql('q')} AS score,
         row_number() OVER (PARTITION BY file_name, case_index ORDER BY {_nb_score_sql('q')} DESC, cls) AS rn
  FROM cases, cls, eps WHERE q0 IS NOT NULL AND q1 IS NOT NULL AND q2 IS NOT NULL AND q3 IS NOT NULL)
SELECT c.file_name, c.case_index, c.label, s.cls AS prediction, s.score AS log_score
FROM cases c LEFT JOIN (SELECT * FROM scored WHERE rn = 1) s USING (file_name, case_index)
"""

SCORE_REQUESTS_GNB_SQL = f"""
WITH {_NB_MODEL_SQL},
req AS (
  SELECT row_number() OVER () AS rid, request_id, arrived_at, (features[1] - m0) / s0 AS q0, (features[2] - m1) / s1 AS q1,
         (features[3] - m2) / s2 AS q2, (features[4] - m3) / s3 AS q3
  FROM prediction_requests, st
  WHERE features IS NOT NULL AND len(features) = 4
    AND NOT list_bool_or(list_transform(features, lambda x: x IS NULL OR isnan(x) OR CAST(x AS VARCHAR) = 'nan'))),
scored AS (
  SELECT rid, request_id, arrived_at, cls, {_nb_score_sql('q')} AS score FROM req, cls, eps),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY rid ORDER BY score DESC, cls) AS rn,
         max(score) OVER (PARTITION BY rid) AS best
  FROM scored),
norm AS (
  SELECT request_id, arrived_at, sum(exp(score - best)) OVER (PARTITION BY rid) AS z, rn, cls, score, best
  FROM ranked)
SELECT request_id, arrived_at, cls AS label, class_id AS prediction, COALESCE(class_name, 'unknown') AS class_name,
       exp(score - best) / z AS confidence
FROM norm LEFT JOIN class_names ON cls = class_name WHERE rn = 1
"""

RESCORE_PREDICTION_LOG_SQL = f"""
WITH {_NB_MODEL_SQL},
req AS (
  SELECT id, model_version, prediction, confidence, (input_features[1] - m0) / s0 AS q0, (input_features[2] - m1) / s1 AS q1,
         (input_features[3] - m2) / s2 AS q2, (input_features[4] - m3) / s3 AS q3
  FROM prediction_log, st
  WHERE len(input_features) = 4 AND NOT list_bool_or(list_transform(
    input_features, lambda x: x IS NULL OR CAST(x AS VARCHAR) IN ('nan', 'inf', '-inf')))),
scored AS (
  SELECT req.*, cls, row_number() OVER (PARTITION BY id ORDER BY {_nb_score_sql('q')} DESC, cls) AS rn FROM req, cls, eps)
SELECT model_version, prediction, class_id AS new_prediction, count(*) AS n_predictions,
       count(*) / sum(count(*)) OVER (PARTITION BY model_version) AS share, avg(confidence) AS avg_confidence
FROM scored LEFT JOIN class_names ON cls = class_name WHERE rn = 1 GROUP BY 1, 2, 3
"""

_KNN_SQL = f"""
WITH {_SPECIMEN_STATS_SQL},
ts_keyed AS (
  SELECT idx, species AS label, (sepal_length - m0) / s0 AS f0, (sepal_width - m1) / s1 AS f1,
         (petal_length - m2) / s2 AS f2, (petal_width - m3) / s3 AS f3
  FROM specimens, st
  WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL
    AND petal_width IS NOT NULL AND species IS NOT NULL),
cases AS (
  SELECT c.file_name, c.case_index, c.label, (c.f0 - m0) / s0 AS q0, (c.f1 - m1) / s1 AS q1,
         (c.f2 - m2) / s2 AS q2, (c.f3 - m3) / s3 AS q3
  FROM ({READ_CASE_FILES_SQL}) c, st),
d AS (
  SELECT file_name, case_index, idx, t.label AS nl,
         (t.f0 - q0) * (t.f0 - q0) + (t.f1 - q1) * (t.f1 - q1) + (t.f2 - q2) * (t.f2 - q2)
           + (t.f3 - q3) * (t.f3 - q3) AS d2
  FROM cases, ts_keyed t WHERE q0 IS NOT NULL AND q1 IS NOT NULL AND q2 IS NOT NULL AND q3 IS NOT NULL),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, case_index ORDER BY d2, idx) AS rn
                       FROM d) WHERE rn <= 5),
votes AS (SELECT file_name, case_index, nl, count(*) AS v FROM top GROUP BY ALL),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, case_index ORDER BY v DESC, nl) AS rn
                        FROM votes) WHERE rn = 1)
SELECT c.file_name, c.case_index, c.label, b.nl AS prediction
FROM cases c LEFT JOIN best b USING (file_name, case_index)
"""

KNN_CASE_PREDICTIONS_SQL = _KNN_SQL

CASE_ACCURACY_SQL = f"""
SELECT file_name, count(*) AS n_cases, count_if(prediction = label) AS n_correct,
       count_if(prediction = label) / count(*) AS accuracy
FROM ({_KNN_SQL}) WHERE prediction IS NOT NULL GROUP BY file_name
"""
