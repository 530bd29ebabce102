"""Quality rules: fixed limits on repetition and length, then robust multivariate outliers.

Each text gets four counts. They are turned into a vector of four statistics;
per group of documents (language and source) the minimum-covariance-determinant
estimate gives the centre and spread of the ordinary documents, and texts far
from it by Mahalanobis distance are rejected. The fewer texts a group has, the
more its estimate leans towards that of its language. Everything is built from
DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.rows import drop_documents, text_hash
from cohortlens.llm.text import let, shingle_hashes, split_words
from cohortlens.session import new_run_dir, stage_writer

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Statistics are kept as whole multiples of 1 / SCALE, so that sums do not depend on row order.
SCALE = 200
STATISTICS = ("word_length", "symbols", "dup_lines", "repeats")
# Smallest spread of each statistic. Most groups have no symbols or repeats at
# all; without a floor a single one would make a document an outlier.
SPREAD_FLOOR = (0.06, 0.05, 0.06, 0.06)
CORE_SHARE = 0.75
# A step that shrinks no determinant by more than this (in logarithms) ends the search.
SETTLED = 1e-6
# A group of so many texts counts as much as its language does.
LEAN = 50
TAIL = 1e-6


def _chi2(x: float, dof: int) -> float:
    """Chi-square distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(dof // 2))


def _chi2_quantile(p: float, dof: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (mid, high) if _chi2(mid, dof) < p else (low, mid)
    return low


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Number of words inside runs of ``window`` words that occur at least twice."""
    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, k: F.least(F.lit(window), F.coalesce(F.get(places, k + 1) - p,
                                                                                  F.lit(window))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def twins(ordered: Column) -> Column:
        def place(entry: Column, k: Column) -> Column:
            same = F.coalesce(F.get(ordered, k - 1)["h"] == entry["h"], F.lit(False)) | F.coalesce(
                F.get(ordered, k + 1)["h"] == entry["h"], F.lit(False))
            return F.when(same, entry["at"])
        return F.sort_array(F.filter(F.transform(ordered, place), lambda p: p.isNotNull()))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(let(ordered, twins), covered))

    return let(shingle_hashes(words, window), count)


def text_counts(text: Column) -> Column:
    """Struct of the counts the rules use; a NULL text counts as empty.

    n_words; word_chars: code points in words; n_symbols; n_lines: lines with a
    word; n_dup_lines: such lines equal to an earlier one; n_repeat_words.
    """
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = let(split_words(whole), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.aggregate(words, F.lit(0).cast("long"), lambda total, w: total + F.length(w)).alias("word_chars"),
        repeated_words(words).alias("n_repeat_words")))
    of_lines = let(lines, lambda kept: F.struct(
        F.size(kept).cast("long").alias("n_lines"),
        (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines")))
    symbols = (F.octet_length(whole) - F.octet_length(F.regexp_replace(whole, SYMBOLS, ""))).cast("long")
    return F.struct(of_words.alias("words"), of_lines.alias("lines"), symbols.alias("n_symbols"))


def _statistics() -> list[Column]:
    """The four statistics; small texts are drawn towards ordinary values, since they vary more."""
    n = F.col("n_words")
    values = (
        F.log((F.col("word_chars") + 600) / (n + 100)),
        F.sqrt(F.col("n_symbols") / (n + 20)),
        F.col("n_dup_lines") / (F.col("n_lines") + 5),
        F.col("n_repeat_words") / (n + 50),
    )
    return [F.round(value * SCALE).cast("long").alias(name) for value, name in zip(values, STATISTICS)]


def _blend(own: DataFrame, other: DataFrame, names: list[str]) -> DataFrame:
    """``own`` with the named columns drawn towards those of ``other``, the more the fewer texts a group has."""
    weight = F.col("n") / (F.col("n") + LEAN)
    joined = own.join(other.select("grp", *[F.col(c).alias(f"other_{c}") for c in names]), "grp")
    return joined.withColumns({c: weight * F.col(c) + (1 - weight) * F.col(f"other_{c}") for c in names}).select(
        *own.columns)


def _moments(cells: DataFrame) -> DataFrame:
    """Number of texts, mean and covariance per group, from cells with a count."""
    p = range(len(STATISTICS))
    sums = [F.sum(F.col("cell_n") * F.col(STATISTICS[i])).alias(f"s{i}") for i in p]
    products = [F.sum(F.col("cell_n") * F.col(STATISTICS[i]) * F.col(STATISTICS[j])).alias(f"s{i}{j}")
                for i in p for j in range(i + 1)]
    # The core of a normal distribution is narrower than the whole; widen it back.
    core = _chi2_quantile(CORE_SHARE, len(STATISTICS))
    widen = CORE_SHARE / _chi2(core, len(STATISTICS) + 2)
    mean = [F.col(f"s{i}") / F.col("n") for i in p]
    return cells.groupBy("grp").agg(F.sum("cell_n").alias("n"), *sums, *products).select(
        "grp", "n", *[mean[i].alias(f"m{i}") for i in p],
        *[((F.col(f"s{i}{j}") / F.col("n") - mean[i] * mean[j]) * widen).alias(f"c{i}{j}") for i in p for j in range(i + 1)])


def _factor(moments: DataFrame) -> DataFrame:
    """``moments`` with the Cholesky factor of the covariance."""
    p, out = range(len(STATISTICS)), moments
    for i in p:
        for j in range(i + 1):
            value = F.col(f"c{i}{j}")
            if i == j:
                value = F.greatest(value, F.lit(0.0)) + (SPREAD_FLOOR[i] * SCALE) ** 2
            for k in range(j):
                value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            value = F.sqrt(F.greatest(value, F.lit(1e-3))) if i == j else value / F.col(f"l{j}{j}")
            out = out.withColumn(f"l{i}{j}", value)
    return out


def _starts(cells: DataFrame) -> DataFrame:
    """First estimates of each group, told apart by ``start``.

    Two have the quartile distances as spreads and no correlations; their centres are the medians and the most frequent
    combination of statistics. The third is the mean and covariance of all texts of the group.
    """
    p = range(len(STATISTICS))
    at = cells.groupBy("grp").agg(F.max_by(F.struct(*STATISTICS), F.struct("cell_n", *STATISTICS)).alias("mode"), *[F.percentile(F.col(name), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)),
                                                 F.col("cell_n")).alias(f"q{i}")
                                    for i, name in enumerate(STATISTICS)])
    spread = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(SPREAD_FLOOR[i] * SCALE)) for i in p]
    factors = [(spread[i] if i == j else F.lit(0.0)).alias(f"l{i}{j}") for i in p for j in range(i + 1)]
    medians = at.select("grp", *[F.col(f"q{i}")[1].cast("double").alias(f"m{i}") for i in p], *factors)
    modes = at.select("grp", *[F.col(f"mode.{name}").cast("double").alias(f"m{i}") for i, name in enumerate(STATISTICS)], *factors)
    starts = [medians, modes, _factor(_moments(cells)).select(medians.columns)]
    return reduce(DataFrame.unionByName, [table.withColumn("start", F.lit(k)) for k, table in enumerate(starts)])


def _with_distance(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Add ``distance``: the squared Mahalanobis distance to the centre of the row's group."""
    out = rows.join(estimate, "grp")
    for i, name in enumerate(STATISTICS):
        value = F.col(name) - F.col(f"m{i}")
        for k in range(i):
            value = value - F.col(f"l{i}{k}") * F.col(f"z{k}")
        out = out.withColumn(f"z{i}", value / F.col(f"l{i}{i}"))
    distance = sum((F.col(f"z{i}") * F.col(f"z{i}") for i in range(1, len(STATISTICS))), F.col("z0") * F.col("z0"))
    return out.select(*rows.columns, distance.alias("distance"))


def _core(cells: DataFrame, stage: Callable[[DataFrame, str], DataFrame], name: str) -> DataFrame:
    """Moments of the core of each group: the three quarters of its texts whose covariance has the smallest determinant.

    From every start, the texts nearest to the centre give the next estimate, until no determinant shrinks any
    more; the smallest one found counts.
    """
    def keyed(table: DataFrame) -> DataFrame:
        return table.withColumn("grp", F.struct("grp", "start")).drop("start")

    nearest = Window.partitionBy("grp").orderBy("distance", *STATISTICS).rowsBetween(Window.unboundedPreceding, -1)
    estimate = stage(keyed(_starts(cells)).withColumn("least", F.lit(math.inf)), f"{name}0")
    every = keyed(cells.withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(2)))))
    determinant = sum((F.log(F.col(f"l{i}{i}")) for i in range(1, len(STATISTICS))), F.log("l00"))
    steps = []
    while not steps or not estimate.filter("shrinks").isEmpty():
        ranked = _with_distance(every, estimate).withColumns({
            "before": F.coalesce(F.sum("cell_n").over(nearest), F.lit(0)),
            "of": F.sum("cell_n").over(Window.partitionBy("grp"))})
        core = _factor(_moments(ranked.filter(F.col("before") < CORE_SHARE * F.col("of")))).withColumn("size", determinant)
        core = core.join(estimate.select("grp", "least"), "grp").withColumn("shrinks", F.col("size") < F.col("least") - SETTLED)
        estimate = stage(core.withColumn("least", F.least("size", "least")), f"{name}{len(steps) + 1}")
        steps.append(estimate)
    columns = [c for c in estimate.columns if c == "n" or c[0] in "mc"]
    return reduce(DataFrame.unionByName, steps).groupBy(F.col("grp.grp").alias("grp")).agg(
        F.min_by(F.struct(*columns), F.struct("size", "grp.start")).alias("core")).select("grp", "core.*")


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  group_cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Counts and verdict of every document, one row per input row.

    Returns ``id_col``, text_hash, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, distance and kept. A text fails the base
    rules with fewer than 20 words, or if over 30% of its words lie in
    repeated 8-word runs; the others are kept unless their distance exceeds
    the 1 - 1e-6 quantile of ordinary documents.

    The first of ``group_cols`` is the language. Each group has its own estimate, which leans
    towards that of its language the more the fewer texts it has; a language with few texts keeps its own centre
    and leans towards the usual spread within a language.

    NULL and empty texts have no words and fail. NULL group values form groups of their own.
    An empty table gives an empty result. Repeated rows count each time.
    """
    spark = docs.sparkSession
    stage = stage_writer(spark, new_run_dir(spark, "quality"))

    def named(columns: tuple[str, ...]) -> Column:
        return F.to_json(F.struct(*[F.col(c).cast("string").alias(f"k{i}") for i, c in enumerate(columns)]))

    counted = docs.select(
        F.col(id_col), named(group_cols[:1]).alias("language"), named(group_cols).alias("grp"),
        text_hash(F.col(text_col)).alias("text_hash"), text_counts(F.col(text_col)).alias("c"))
    counted = counted.select(id_col, "language", "grp", "text_hash", "c.words.*", "c.lines.*", "c.n_symbols")
    counted = counted.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    stats = stage(counted.select("*", *_statistics()), "counts")

    passed = stats.filter(~F.col("base_failed"))
    # A cell is one combination of rounded statistics, so a group has a bounded number of them.
    cells = stage(passed.groupBy("language", "grp", *STATISTICS).agg(F.count("*").alias("cell_n")), "cells")
    of_languages = _core(cells.groupBy(F.col("language").alias("grp"), *STATISTICS).agg(
        F.sum("cell_n").alias("cell_n")), stage, "language")
    means = [f"m{i}" for i in range(len(STATISTICS))]
    spreads = [c for c in of_languages.columns if c.startswith("c")]
    usual = of_languages.agg(*[(F.sum(F.col("n") * F.col(c)) / F.sum("n")).alias(c) for c in spreads])
    of_languages = _blend(of_languages, of_languages.select("grp").crossJoin(F.broadcast(usual)), spreads)
    around = cells.select("grp", "language").distinct().join(
        of_languages.withColumnRenamed("grp", "language"), "language")
    estimate = stage(_factor(_blend(_core(cells.drop("language"), stage, "group"), around, means + spreads)), "estimate")

    limit = _chi2_quantile(1 - TAIL, len(STATISTICS))
    judged = _with_distance(cells.drop("language", "cell_n"), estimate)
    return stats.join(judged, ["grp", *STATISTICS], "left").select(
        id_col, "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(~F.col("base_failed"), F.col("distance")).alias("distance"),
        (~F.col("base_failed") & (F.col("distance") <= limit)).alias("kept"))


def drop_rejected(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  group_cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The documents that :func:`judge_quality` keeps, with all their columns."""
    stage = stage_writer(docs.sparkSession, new_run_dir(docs.sparkSession, "quality"))
    rejected = judge_quality(docs, id_col, text_col, group_cols).filter(~F.col("kept"))
    return drop_documents(docs, stage(rejected.select(id_col, "text_hash"), "rejected"), id_col, text_col)
