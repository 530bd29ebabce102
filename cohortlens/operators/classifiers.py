"""The six flower classifiers behind one interface, with saving by name.

Two are MLlib pipelines (features assembled into a vector, labels indexed
in code-point order, predictions mapped back to label text). The others are
models of this library: k-nearest neighbours
(:mod:`cohortlens.operators.knn`), Gaussian naive Bayes
(:mod:`cohortlens.operators.naive_bayes`), and the random forest and the decision
tree, whose size grows with the rows (:mod:`cohortlens.operators.forest`).

Parameters mirror the usual single-machine defaults: L2 with C = 1 becomes
``regParam = 1 / n`` (the loss is averaged rather than summed); "no depth
limit" becomes depth 30. ``LinearSVC`` is binary, so the
multiclass SVM is one-vs-rest and gives no probabilities.

Every model scores a DataFrame holding ``f0``-``f3`` (already scaled) into
``prediction`` (label text) and ``confidence`` (probability of the
predicted class, NULL when the model has none or a feature is NULL).
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, OneVsRest
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.forest import Forest, fit_forest, load_forest
from cohortlens.operators.knn import predict_nearest
from cohortlens.operators.naive_bayes import fit_gaussian_nb, predict_gaussian_nb
from cohortlens.session import new_run_dir

FEATURES = ("f0", "f1", "f2", "f3")
MODEL_NAMES = ("logistic_regression", "random_forest", "knn", "linear_svm", "gaussian_nb", "decision_tree")
FORESTS = ("random_forest", "decision_tree")
# Deepest allowed tree, standing in for "no depth limit".
MAX_DEPTH = 30
# Rows per task of the iterative solvers. A pass over fewer takes less time than starting a task.
SOLVER_ROWS = 1 << 18


def default_params(name: str) -> dict:
    """The parameters each model is built with, as recorded with saved models."""
    return {
        "logistic_regression": {"penalty": "l2", "C": 1.0, "max_iter": 100},
        "random_forest": {"n_estimators": 100, "criterion": "entropy", "max_depth": MAX_DEPTH, "seed": 0},
        "knn": {"n_neighbors": 5, "metric": "minkowski", "p": 2},
        "linear_svm": {"kernel": "linear", "C": 1.0, "multiclass": "one_vs_rest", "max_iter": 100, "tol": 1e-4},
        "gaussian_nb": {"var_smoothing": 1e-9},
        "decision_tree": {"criterion": "entropy", "max_depth": MAX_DEPTH, "seed": 0},
    }[name]


def _estimator(name: str, params: dict, n_train: int):
    reg = 1.0 / (params.get("C", 1.0) * max(n_train, 1))
    if name == "logistic_regression":
        return LogisticRegression(featuresCol="_vec", labelCol="_y", family="multinomial", regParam=reg,
                                  elasticNetParam=0.0, standardization=False, maxIter=params["max_iter"])
    if name == "linear_svm":
        svc = LinearSVC(regParam=reg, standardization=False, maxIter=params["max_iter"], tol=params["tol"])
        # The binary problems are independent: fit them side by side.
        return OneVsRest(classifier=svc, featuresCol="_vec", labelCol="_y", parallelism=4)
    raise ValueError(f"not an MLlib model: {name}")


@dataclass
class FlowerModel:
    """A fitted classifier; ``state`` is an MLlib PipelineModel, a Forest or a DataFrame."""

    name: str
    params: dict
    state: object
    features: tuple = FEATURES
    extra: dict = field(default_factory=dict)

    def predict(self, df: DataFrame) -> DataFrame:
        """``df`` plus ``prediction`` and ``confidence``."""
        feats = list(self.features)
        complete = F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in feats))
        if self.name == "knn":
            out = predict_nearest(self.state, df, feats, key="idx", label="label",
                                  k=self.params["n_neighbors"])
            return out.withColumn("confidence", F.lit(None).cast("double"))
        if self.name == "gaussian_nb":
            return predict_gaussian_nb(df, self.state, feats).drop("log_score")
        if isinstance(self.state, Forest):
            return self.state.predict(df)
        scored = self.state.transform(df.where(complete))
        conf = (F.array_max(vector_to_array(F.col("probability")))
                if "probability" in scored.columns else F.lit(None).cast("double"))
        scored = scored.select(*df.columns, F.col("_pred_label").alias("prediction"), conf.alias("confidence"))
        missing = df.where(~complete).select(*df.columns, F.lit(None).cast("string").alias("prediction"),
                                             F.lit(None).cast("double").alias("confidence"))
        return scored.unionByName(missing)

    def save(self, path: str) -> None:
        """Model state plus a ``meta`` record of name, parameters and feature list."""
        spark = SparkSession.getActiveSession()
        if isinstance(self.state, PipelineModel):
            self.state.write().save(f"{path}/model")
        elif isinstance(self.state, Forest):
            self.state.save(f"{path}/model")
        else:
            self.state.write.mode("errorifexists").parquet(f"{path}/model")
        meta = {"name": self.name, "params": json.dumps(self.params), "features": list(self.features)}
        spark.createDataFrame([meta], "name string, params string, features array<string>") \
            .coalesce(1).write.mode("errorifexists").json(f"{path}/meta")


def load_model(spark: SparkSession, path: str) -> FlowerModel:
    meta = spark.read.json(f"{path}/meta").first()
    name, params = meta["name"], json.loads(meta["params"])
    if name in ("knn", "gaussian_nb"):
        state = spark.read.parquet(f"{path}/model")
    elif name in FORESTS:
        state = load_forest(spark, f"{path}/model")
    else:
        state = PipelineModel.load(f"{path}/model")
    return FlowerModel(name, params, state, tuple(meta["features"]))


def fit_model(name: str, train: DataFrame, features: Sequence[str] = FEATURES, label: str = "label",
              params: dict | None = None) -> FlowerModel:
    """Fit one of :data:`MODEL_NAMES` on ``train`` (scaled features, non-NULL label)."""
    params = params or default_params(name)
    feats = tuple(features)
    if name == "knn":
        return FlowerModel(name, params, train.select("idx", F.col(label).alias("label"), *feats), feats)
    if name == "gaussian_nb":
        return FlowerModel(name, params, fit_gaussian_nb(train, feats, label, params["var_smoothing"]), feats)
    # Labels are indexed for training only, so the saved pipeline scores rows without labels.
    index_model = StringIndexer(inputCol=label, outputCol="_y", stringOrderType="alphabetAsc").fit(train)
    if name in FORESTS:
        many = name == "random_forest"
        forest = fit_forest(
            index_model.transform(train.select(*feats, label)), feats, "_y", new_run_dir(train.sparkSession, name),
            classes=index_model.labels, trees=params["n_estimators"] if many else 1, depth=params["max_depth"], seed=params["seed"],
            impurity=params["criterion"], per_split=math.ceil(math.sqrt(len(feats))) if many else None, bootstrap=many)
        return FlowerModel(name, params, forest, feats)
    # Iterative solvers pass over the rows many times: keep them cached for the fit.
    n_train = train.count()
    indexed = index_model.transform(train.select(*feats, label)).coalesce(math.ceil(n_train / SOLVER_ROWS) or 1).persist()
    try:
        assembler = VectorAssembler(inputCols=list(feats), outputCol="_vec")
        back = IndexToString(inputCol="prediction", outputCol="_pred_label", labels=index_model.labels)
        pipeline = Pipeline(stages=[assembler, _estimator(name, params, n_train), back])
        fitted = pipeline.fit(indexed)
    finally:
        indexed.unpersist()
    return FlowerModel(name, params, fitted, feats)
