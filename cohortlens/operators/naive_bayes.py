"""Gaussian naive Bayes fitted with Spark aggregates.

Per class: prior = its share of training rows, and per feature the mean and
population variance of its rows. Every variance gets ``var_smoothing`` times
the largest per-feature variance over all training rows added. The model is
one row of arrays (classes sorted by code point), so scoring is a broadcast
of a single row and higher-order functions over the classes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VAR_SMOOTHING = 1e-9


def fit_gaussian_nb(train: DataFrame, features: Sequence[str], label: str = "label",
                    var_smoothing: float = VAR_SMOOTHING) -> DataFrame:
    """One row: ``classes``, ``log_priors``, ``means`` and ``variances`` (class-major arrays)."""
    features = list(features)
    overall = train.agg(F.count(F.lit(1)).alias("_total"),
                        *[F.var_pop(c).alias(f"_v{i}") for i, c in enumerate(features)])
    epsilon = overall.select("_total", (F.lit(var_smoothing) * F.greatest(
        *[F.col(f"_v{i}") for i in range(len(features))], F.lit(0.0))).alias("_eps"))
    per_class = train.groupBy(label).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(features)],
        *[F.var_pop(c).alias(f"_s{i}") for i, c in enumerate(features)],
    )
    entries = per_class.crossJoin(F.broadcast(epsilon)).select(
        F.struct(
            F.col(label).alias("cls"),
            F.log(F.col("_n") / F.col("_total")).alias("log_prior"),
            F.array(*[F.col(f"_m{i}") for i in range(len(features))]).alias("means"),
            F.array(*[F.col(f"_s{i}") + F.col("_eps") for i in range(len(features))]).alias("variances"),
        ).alias("e"))
    model = entries.agg(F.array_sort(F.collect_list("e")).alias("_classes"))
    return model.select(
        F.transform("_classes", lambda e: e["cls"]).alias("classes"),
        F.transform("_classes", lambda e: e["log_prior"]).alias("log_priors"),
        F.transform("_classes", lambda e: e["means"]).alias("means"),
        F.transform("_classes", lambda e: e["variances"]).alias("variances"),
    )


def _class_scores(features: Sequence[str]) -> Column:
    xs = F.array(*[F.col(c).cast("double") for c in features])
    two_pi = F.lit(2.0 * math.pi)

    def score(prior, i):
        mu = F.col("means")[i]
        var = F.col("variances")[i]
        terms = F.zip_with(F.zip_with(xs, mu, lambda x, m: x - m), var,
                           lambda diff, v: -F.lit(0.5) * F.log(two_pi * v) - diff * diff / (F.lit(2.0) * v))
        return prior + F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)

    return F.transform(F.col("log_priors"), score)


def predict_gaussian_nb(df: DataFrame, model: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``prediction`` (arg-max class, ties to the smallest), ``log_score`` and ``confidence``.

    Rows with a NULL feature get NULLs. ``confidence`` is the posterior of the
    predicted class: exp(score) over the sum of exp of all class scores.
    """
    features = list(features)
    complete = F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in features))
    scored = df.crossJoin(F.broadcast(model)).withColumn("_scores", F.when(complete, _class_scores(features)))
    best = F.array_max("_scores")
    position = F.array_position("_scores", best)
    log_norm = best + F.log(F.aggregate("_scores", F.lit(0.0), lambda acc, s: acc + F.exp(s - best)))
    return scored.select(
        *df.columns,
        F.when(complete, F.element_at("classes", position.cast("int"))).alias("prediction"),
        F.when(complete, best).alias("log_score"),
        F.when(complete, F.exp(best - log_norm)).alias("confidence"),
    )
