"""Flower classifiers: exact kNN and naive Bayes against brute force, splits, saved models."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators.classifiers import FEATURES, fit_model
from cohortlens.operators.naive_bayes import fit_gaussian_nb, predict_gaussian_nb
from cohortlens.plans import specimens as S


def _brute_knn(train_rows, query, k=5):
    dists = sorted((sum((q - t) ** 2 for q, t in zip(query, row[2:])), row[0], row[1]) for row in train_rows)
    top = dists[:k]
    votes = {}
    for _, _, label in top:
        votes[label] = votes.get(label, 0) + 1
    best = max(votes.values())
    return min(label for label, v in votes.items() if v == best)


def _train_rows(df):
    return [(r.idx, r.label, *[r[f] for f in FEATURES]) for r in df.collect()]


def test_knn_case_predictions_match_brute_force(spark, small_dir):
    train, stats = S._all_rows_scaled(spark, small_dir)
    rows = _train_rows(train)
    from cohortlens.operators.scaling import apply_standardizer
    scaled = apply_standardizer(S.cases(spark, small_dir), stats, FEATURES).collect()
    got = {(r.file_name, r.case_index): r.prediction for r in S.knn_case_predictions(spark, small_dir).collect()}
    assert len(got) == len(scaled)
    for c in scaled:
        vec = [c[f] for f in FEATURES]
        want = None if any(v is None for v in vec) else _brute_knn(rows, vec)
        assert got[(c.file_name, c.case_index)] == want


def test_gaussian_nb_matches_numpy(spark):
    rng = np.random.default_rng(5)
    # Made-up training rows: three classes with different means.
    train = [(i, f"k{i % 3}", *[float(rng.normal(i % 3, 1 + (i % 3) * 0.5)) for _ in range(4)]) for i in range(90)]
    tdf = spark.createDataFrame(train, "idx long, label string, f0 double, f1 double, f2 double, f3 double")
    queries = [(j, *[float(v) for v in rng.normal(1, 2, size=4)]) for j in range(30)]
    qdf = spark.createDataFrame(queries, "q int, f0 double, f1 double, f2 double, f3 double")
    model = fit_gaussian_nb(tdf, FEATURES, "label")
    got = {r.q: (r.prediction, r.log_score, r.confidence) for r in predict_gaussian_nb(qdf, model, FEATURES).collect()}
    X = np.array([t[2:] for t in train])
    y = np.array([t[1] for t in train])
    eps = 1e-9 * X.var(axis=0).max()
    classes = sorted(set(y))
    for q, *vec in queries:
        x = np.array(vec)
        scores = []
        for c in classes:
            Xc = X[y == c]
            var = Xc.var(axis=0) + eps
            scores.append(math.log(len(Xc) / len(X)) - 0.5 * np.sum(np.log(2 * np.pi * var))
                          - 0.5 * np.sum((x - Xc.mean(axis=0)) ** 2 / var))
        best = int(np.argmax(scores))
        pred, score, conf = got[q]
        assert pred == classes[best]
        assert score == pytest.approx(scores[best], rel=1e-9)
        assert conf == pytest.approx(1.0 / np.sum(np.exp(np.array(scores) - scores[best])), rel=1e-9)


def test_specimen_split_sizes_and_stability(spark, odd_dir, tmp_path):
    a = S.prepare_specimen_splits(spark, odd_dir, save_to=str(tmp_path / "a"))
    n = a.count()
    assert a.where("split = 'test'").count() == math.ceil(0.2 * n)
    assert a.select("idx").distinct().count() == n
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = S.prepare_specimen_splits(spark, odd_dir, save_to=str(tmp_path / "b"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a.select("idx", "split").exceptAll(b.select("idx", "split")).count() == 0


def test_classifiers_beat_chance_and_reload(spark, medium_dir, tmp_path):
    folder = str(tmp_path / "models")
    result = {r.model: (r.n_test, r.accuracy) for r in
              S.train_specimen_classifiers(spark, medium_dir, save_to=folder).collect()}
    assert set(result) == {"logistic_regression", "random_forest", "knn", "linear_svm", "gaussian_nb",
                           "decision_tree"}
    for name, (n_test, acc) in result.items():
        assert n_test > 0 and acc > 0.8, (name, acc)
    again = S.holdout_accuracy(spark, medium_dir, model="gaussian_nb", models_at=folder).first()
    assert again.accuracy == pytest.approx(result["gaussian_nb"][1])


def test_model_save_reload_predicts_the_same(spark, small_dir, tmp_path):
    rows = S.model_save_reload(spark, small_dir, save_to=str(tmp_path / "m")).collect()
    assert rows and all(r.before == r.after for r in rows)


def test_score_requests_names_classes(spark, small_dir):
    rows = S.score_requests_gnb(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert (r.prediction is None) == (r.class_name == "unknown")
        assert 0.0 < r.confidence <= 1.0
    valid = spark.read.parquet(f"{small_dir}/prediction_requests.parquet").where(
        "size(features) = 4 AND NOT exists(features, x -> x IS NULL OR isnan(x))").count()
    assert len(rows) == valid


@pytest.mark.parametrize("job,sql", [
    (S.gaussian_nb_case_predictions, S.GAUSSIAN_NB_CASE_PREDICTIONS_SQL),
    (S.score_requests_gnb, S.SCORE_REQUESTS_GNB_SQL),
    (S.knn_case_predictions, S.KNN_CASE_PREDICTIONS_SQL),
    (S.case_accuracy, S.CASE_ACCURACY_SQL),
    (S.rescore_prediction_log, S.RESCORE_PREDICTION_LOG_SQL),
], ids=["gaussian_nb_case_predictions", "score_requests_gnb", "knn_case_predictions", "case_accuracy", "rescore_prediction_log"])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    from tests.compare import assert_same_rows, duck

    root = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, root).toPandas(), duck(root).execute(sql).df(), rel=1e-9, abs_tol=1e-9)


def test_approx_knn_answers_every_case(spark, medium_dir):
    rows = S.approx_knn_case_predictions(spark, medium_dir).collect()
    exact = {(r.file_name, r.case_index): r.prediction for r in S.knn_case_predictions(spark, medium_dir).collect()}
    assert {(r.file_name, r.case_index): r.prediction is None for r in rows} == {k: v is None for k, v in exact.items()}
    scored = [r for r in rows if r.prediction is not None and r.label is not None]
    assert sum(r.prediction == r.label for r in scored) >= 0.9 * len(scored)


@pytest.mark.parametrize("job", [S.logistic_regression_specimens, S.decision_tree_specimens,
                                 S.forest_classifier_specimens, S.linear_svm_specimens], ids=lambda j: j.__name__)
def test_classifiers_match_most_labels(spark, medium_dir, job):
    rows = [r for r in job(spark, medium_dir).collect() if r.prediction is not None and r.label is not None]
    assert rows and sum(r.prediction == r.label for r in rows) > 0.9 * len(rows)


def test_case_files_accept_only_one_object_with_two_arrays(spark):
    # Bodies made up for this test.
    bodies = {"a.json": '{"X": [{"0": 1, "1": 2, "2": 3, "3": 4}], "y": [{"0": "Floria minor"}]}',
              "b.json": '{"X": [], "y": []} and more', "c.json": '{"X": [], "y": []}, {"X": [], "y": []}',
              "d.json": '{"X": [1, 2], "y": ["p", "q"]}', "e.json": '{"X": [1]}', "f.py": "x = 1",
              "g.json": "{'X': [], 'y': []}", "h.json": '{"X": [NaN], "y": ["p"]}', "i.json": '{"X": [{"0": NaN}], "y": ["p"]}'}
    table = spark.createDataFrame(list(bodies.items()), "file_name string, body string")
    status = {r.file_name: (r.status, r.n_cases) for r in S.case_status(table).collect()}
    assert status == {"a.json": ("ok", 1), "b.json": ("malformed", 0), "c.json": ("malformed", 0), "d.json": ("ok", 2),
                      "e.json": ("malformed", 0), "f.py": ("not_json", 0), "g.json": ("malformed", 0), "h.json": ("malformed", 0),
                      "i.json": ("malformed", 0)}
    case = S.read_cases(table).where("file_name = 'a.json'").first()
    assert (case.f0, case.f3, case.label) == (1.0, 4.0, "Floria minor")


def test_score_case_files_records_experiments(spark, small_dir, tmp_path):
    import datetime as dt

    folder = str(tmp_path / "exp")
    per_file = {r.file_name: (r.n_cases, r.accuracy) for r in
                S.score_case_files(spark, small_dir, experiments_to=folder, at=dt.datetime(2026, 1, 2, 3, 4, 5)).collect()}
    assert per_file and all(0.0 <= acc <= 1.0 and n > 0 for n, acc in per_file.values())
    runs = spark.read.parquet(f"{folder}/experiment_runs").collect()
    assert sorted(r.tests for r in runs) == sorted(per_file)
    assert all(r.run_name.endswith("2026_01_02_03_04_05") and r.model == "logistic_regression" for r in runs)
    assert all(abs(float(r.score) - per_file[r.tests][1]) < 1e-12 for r in runs)
    status = {r.file_name: r.status for r in S.case_status(spark.read.parquet(f"{small_dir}/case_files.parquet")).collect()}
    assert all(status[f] == "ok" for f in per_file)


def test_requests_are_logged_once(spark, odd_dir, tmp_path):
    before = {r.id: r for r in spark.read.parquet(f"{odd_dir}/prediction_log.parquet").collect()}
    requests = spark.read.parquet(f"{odd_dir}/prediction_requests.parquet").collect()
    arrived = {}
    for r in requests:
        arrived[r.request_id] = min(arrived.get(r.request_id, r.arrived_at), r.arrived_at)
    first = {}
    for r in requests:
        if r.arrived_at == arrived[r.request_id]:
            first.setdefault(r.request_id, []).append(r)

    def valid(r):
        return r.features is not None and len(r.features) == 4 and all(x is not None and math.isfinite(x) for x in r.features)

    least = sum(all(map(valid, rows)) for rows in first.values())
    most = sum(any(map(valid, rows)) for rows in first.values())
    log = S.log_scored_requests(spark, odd_dir, log_folder=str(tmp_path / "log"))
    rows = {r.id: r for r in log.collect()}
    assert len(rows) == log.count() and least <= len(rows) - len(before) <= most
    assert all(str(rows[i]) == str(r) for i, r in before.items())
    added = [r for i, r in rows.items() if i not in before]
    assert all(r.model_version and 0 < r.confidence <= 1 and len(r.input_features) == 4 for r in added)
    again = S.log_scored_requests(spark, odd_dir, log_folder=str(tmp_path / "log"))
    assert sorted(r.id for r in again.select("id").collect()) == sorted(rows)


def test_reloaded_forest_is_a_stored_table_and_predicts_the_same(spark, small_dir, tmp_path):
    rows = S.model_save_reload(spark, small_dir, save_to=str(tmp_path)).collect()
    assert rows and all(r.before == r.after is not None for r in rows)
    assert spark.read.parquet(f"{tmp_path}/model/model/parts").select("tree").distinct().count() == 100


def test_solver_passes_run_in_few_tasks(spark):
    # Made-up points of two classes, dealt over many partitions.
    rows = [(i, "ab"[i % 2], float(i % 2) + i % 7 / 10, i % 5 / 10, i % 3 / 10, i % 11 / 10) for i in range(400)]
    train = spark.createDataFrame(spark.sparkContext.parallelize(rows, 16),
                                  "idx long, label string, f0 double, f1 double, f2 double, f3 double")
    spark.sparkContext.setJobGroup("solver", "fit a logistic regression")
    try:
        model = fit_model("logistic_regression", train)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [status.getJobInfo(job).stageIds for job in status.getJobIdsForGroup("solver")]
    tasks = sorted(sum(status.getStageInfo(stage).numTasks for stage in job) for job in stages)
    assert len(tasks) > 8 and tasks[len(tasks) // 2] == 1
    assert model.predict(train).where("prediction = label").count() == 400
