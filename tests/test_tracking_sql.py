"""Service-table jobs against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import drift as D
from cohortlens.plans import tracking as T
from tests.compare import assert_same_rows, duck

CASES = [
    (T.metric_history, T.METRIC_HISTORY_SQL),
    (T.latest_metric_by_version, T.LATEST_METRIC_BY_VERSION_SQL),
    (T.baseline_regression_metrics, T.BASELINE_REGRESSION_METRICS_SQL),
    (T.standardize_features, T.STANDARDIZE_FEATURES_SQL),
    (T.user_prediction_counts, T.USER_PREDICTION_COUNTS_SQL),
    (T.prediction_class_mix_daily, T.PREDICTION_CLASS_MIX_DAILY_SQL),
    (T.experiment_leaderboard, T.EXPERIMENT_LEADERBOARD_SQL),
    (T.experiment_scores_by_model, T.EXPERIMENT_SCORES_BY_MODEL_SQL),
    (D.feature_drift_monthly, D.FEATURE_DRIFT_MONTHLY_SQL),
    (T.validate_prediction_requests, T.VALIDATE_PREDICTION_REQUESTS_SQL),
]


def _lists_to_tuples(df):
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(lambda v: tuple(None if x != x else x for x in v) if hasattr(v, "__len__") and not isinstance(v, str) else v)
    return df


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    root = small_dir if which == "small" else odd_dir
    actual = _lists_to_tuples(job(spark, root).toPandas())
    expected = _lists_to_tuples(duck(root).execute(sql).df())
    assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-9)


def test_record_model_metrics_appends_four(spark, small_dir, tmp_path):
    store = str(tmp_path / "metric_log")
    at = dt.datetime(2026, 1, 1, 12, 0, 0)
    before = spark.read.parquet(f"{small_dir}/metric_log.parquet")
    after = T.record_model_metrics(spark, small_dir, store=store, at=at)
    assert after.count() == before.count() + 4
    new = after.join(before.select("id"), "id", "left_anti").orderBy("id").collect()
    assert [r.metric_name for r in new] == ["mse", "rmse", "mae", "r2"]
    assert all(r.model_version == "1.0" for r in new)
    top = before.agg(F.max("id")).first()[0]
    assert [r.id for r in new] == [top + 1, top + 2, top + 3, top + 4]
    assert before.exceptAll(after.select(*before.columns)).count() == 0
    metrics = T.baseline_regression_metrics(spark, small_dir).first()
    assert new[1].metric_value == pytest.approx(metrics.rmse)
