"""Mix document sources to target weights by Pareto order sampling.

Each source gets a target number of words, and each document an expected number
of copies. Long documents are expected more often than short ones of the same
source, since they are rare and carry the distant references a model has to
learn. The whole copies are taken for certain; what is left of the expectation
is the document's inclusion probability p. With a random number u, the
documents of smallest odds ratio ``(u / (1 - u)) / (p / (1 - p))`` fill the rest
of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.rows import text_hash
from cohortlens.llm.text import split_words
from cohortlens.session import new_run_dir, stage_writer

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SEED = 7
# Expected copies grow with this power of a document's length; 0 treats all documents of a source alike.
LENGTH_POWER = 0.25
# The cut is found among this many ranges of the rank first, so only one of them has to be sorted.
RANGES = 65536


def _source_key(column: Column) -> Column:
    """A string that is never NULL and differs for every source, NULL included."""
    return F.to_json(F.struct(column.cast("string").alias("s")))


def _random(id_column: Column, hash_column: Column, seed: int) -> Column:
    """The document's number in (0, 1), the same in every run."""
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.coalesce(id_column.cast("string"), F.lit("")), hash_column),
                                 12)
    return (drawn + 0.5) / 2.0 ** 52


def _rank(u: Column, p: Column) -> Column:
    """The odds ratio r as r / (1 + r), which has the same order and lies in [0, 1]."""
    return u * (1 - p) / (u * (1 - p) + p * (1 - u))


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Target words per source, from rows with source, source_key and size.

    Sources in ascending order, NULL last, have the given weights, repeating,
    and share all words. No target exceeds ``most`` times the words of its
    source; the excess goes to the others by weight. The windows run over one
    row per source.
    """
    sources = sized.groupBy("source_key").agg(F.min("source").alias("source"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()))
    weighted = sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]),
                                                  (place - 1) % len(weights)))
    weighted = weighted.withColumn("most", most * F.col("source_size").cast("double"))
    every = Window.partitionBy(F.lit(0))
    # The sources that reach their limit first; before them, all others share what is left.
    before = every.orderBy(F.col("most") / F.col("weight"), "source_key").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levelled = weighted.withColumn("level", level).withColumn(
        "full", F.col("level") * F.col("weight") >= F.col("most"))
    share = F.max(F.when(~F.col("full"), F.col("level"))).over(every)
    return levelled.withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(share * F.col("weight"))).select(
        "source_key", "source_size", "target")


def expected_copies(sized: DataFrame, targets: DataFrame, most: float = MOST_COPIES,
                    length_power: float = LENGTH_POWER) -> DataFrame:
    """Expected copies per source and length class, so that the expected words of a source are its target.

    A class holds lengths up to twice its shortest one, so a source has a few dozen at most. Copies are in proportion
    to the class's length to the power of ``length_power``, but ``most`` at most; what a full class can't take
    goes to the others.
    """
    classes = sized.groupBy("source_key", "length_class").agg(F.sum("size").alias("words")).join(targets, "source_key")
    weighted = classes.withColumn("weight", F.pow(F.lit(2.0), length_power * F.col("length_class")))
    longest = Window.partitionBy("source_key").orderBy(F.col("length_class").desc())
    longer = longest.rowsBetween(Window.unboundedPreceding, -1)
    others = longest.rowsBetween(0, Window.unboundedFollowing)
    load = F.sum(F.col("words") * F.col("weight")).over(others)
    left = F.col("target") - most * F.coalesce(F.sum("words").over(longer), F.lit(0))
    levelled = weighted.withColumn("level", F.when(load > 0, left / load).otherwise(0.0)).withColumn(
        "full", F.col("level") * F.col("weight") >= most)
    share = F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy("source_key"))
    return levelled.withColumn("expected", F.when(F.col("full"), F.lit(float(most))).otherwise(
        share * F.col("weight"))).select("source_key", "length_class", "words", "source_size", "target", "expected")


def sampling_plan(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = MOST_COPIES,
                  length_power: float = LENGTH_POWER) -> DataFrame:
    """Per source and length class: certain copies, inclusion probability p, and the rank of the source's last extra document.

    ``sized`` is a stored table with source, source_key, length_class, size, u and text_hash.
    """
    plan = expected_copies(sized, source_targets(sized, weights, most), most, length_power)
    plan = plan.withColumn("copies", F.floor(F.col("expected") + 1e-9)).withColumn(
        "p", F.when(F.col("expected") - F.col("copies") > 1e-9, F.col("expected") - F.col("copies")).otherwise(0.0))
    plan = plan.withColumn("rest", F.sum(F.col("p") * F.col("words")).over(Window.partitionBy("source_key")))
    drawn = sized.join(plan.filter("p > 0").select("source_key", "length_class", "p", "rest"), [
        "source_key", "length_class"]).withColumn("rank", _rank(F.col("u"), F.col("p"))).withColumn(
        "range", F.least(F.floor(F.col("rank") * RANGES), F.lit(RANGES - 1)))
    words = drawn.groupBy("source_key", "range").agg(F.sum("size").alias("words"), F.max("rest").alias("rest"))
    upto = F.sum("words").over(Window.partitionBy("source_key").orderBy("range"))
    border = words.withColumn("upto", upto).filter((F.col("upto") > F.col("rest")) & (
        F.col("upto") - F.col("words") <= F.col("rest"))).select(
        "source_key", "range", (F.col("upto") - F.col("words")).alias("before"))
    inside = drawn.join(border, ["source_key", "range"]).withColumn("upto", F.col("before") + F.sum("size").over(
        Window.partitionBy("source_key").orderBy("rank", "text_hash").rowsBetween(Window.unboundedPreceding, 0)))
    last = F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("rest"), F.struct("rank", "text_hash")))
    start = F.struct((F.first("range") / RANGES).alias("rank"), F.lit(-(2 ** 63)).alias("text_hash"))
    cuts = inside.groupBy("source_key").agg(F.coalesce(last, start).alias("cut"))
    return plan.join(cuts, "source_key", "left").select(
        "source_key", "length_class", "source_size", "target", "copies", "p", "cut")


def _with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add how often the mix takes each row; without a cut every document fits."""
    extra = (F.col("p") > 0) & (F.col("cut").isNull() | (
        F.struct(_rank(F.col("u"), F.col("p")).alias("rank"), F.col("text_hash")) <= F.col("cut")))
    return rows.join(plan, ["source_key", "length_class"]).withColumn("copies", F.col("copies") + F.when(extra, 1).otherwise(0))


def _prepared(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> dict[str, Column]:
    hashed = text_hash(docs[text_col])
    # Binary digits of the number of bytes: lengths of one class differ by less than a factor of two.
    length_class = F.length(F.bin(F.coalesce(F.octet_length(docs[text_col]), F.lit(0)).cast("long")))
    return {"source_key": _source_key(docs[source_col]), "length_class": length_class, "text_hash": hashed,
            "u": _random(docs[id_col], hashed, seed)}


def _plan_for(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: tuple[int, ...], most: float,
              seed: int, length_power: float) -> tuple[DataFrame, DataFrame]:
    stage = stage_writer(docs.sparkSession, new_run_dir(docs.sparkSession, "mixing"))
    prepared = _prepared(docs, id_col, text_col, source_col, seed)
    sized = stage(docs.select(
        docs[id_col].alias("id"), docs[source_col].cast("string").alias("source"),
        F.size(split_words(docs[text_col])).cast("long").alias("size"),
        *[column.alias(name) for name, column in prepared.items()]), "sizes")
    return sized, stage(sampling_plan(sized, weights, most, length_power), "plan")


def measure_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS, most: float = MOST_COPIES, seed: int = SEED,
                length_power: float = LENGTH_POWER) -> DataFrame:
    """What the mix takes of each document, one row per input row.

    Returns ``id_col``, size (words), source_size, target (words of its
    source), copies and taken (size times copies). NULL texts have size 0,
    NULL is a source of its own and comes last. Rows that repeat id and text
    are taken equally often. An empty table gives an empty result. Other columns may have any name.
    """
    sized, plan = _plan_for(docs, id_col, text_col, source_col, weights, most, seed, length_power)
    return _with_copies(sized, plan).select(
        F.col("id").alias(id_col), "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
        "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS, most: float = MOST_COPIES, seed: int = SEED,
                length_power: float = LENGTH_POWER) -> DataFrame:
    """The mixed documents, with all their columns; one taken several times is repeated.

    NULL, empty and repeated rows are treated as in :func:`measure_mix`; a source without any word gives no rows.
    """
    _, plan = _plan_for(docs, id_col, text_col, source_col, weights, most, seed, length_power)
    prepared = _prepared(docs, id_col, text_col, source_col, seed)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       *[column.alias(name) for name, column in prepared.items()])
    taken = _with_copies(rows, plan).filter(F.col("copies") > 0)
    return taken.select("row", F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))).select("row.*")
