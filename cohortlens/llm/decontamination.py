"""Find benchmark passages in documents by a prefix-filtered join.

A window of an item can only occur where all its word shingles occur. So each
window is looked up by one of them, the one that is rarest in the documents;
the place it is found at fixes where the whole item would lie, and the words
are compared there. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.rows import drop_documents, small_side, text_hash
from cohortlens.llm.text import let, lower_ascii, shingle_hashes, split_words
from cohortlens.session import new_run_dir, stage_writer

# Everything in ASCII but digits and letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13
SHINGLE_WORDS = 5
CONTAMINATED_PERCENT = 5

# Joins like a shingle and brings one row per document, with its number of words as position.
_EVERY_DOCUMENT = -(2 ** 63)


def _shingles(words: Column, lengths: list[int]) -> Column:
    """(at, h) of every shingle of the given lengths; full lower-casing only makes more of them equal."""
    lowered = F.transform(words, F.lower)
    return let(lowered, lambda w: F.concat(*[
        F.transform(shingle_hashes(w, n), lambda h, i: F.struct(i.alias("at"), h.alias("h"))) for n in lengths]))


def _occurrences(words: Column, found: Column, window: int) -> Column:
    """Per candidate place of an item: the item's id and the starts of its windows that occur there."""
    def check(c: Column) -> Column:
        size = F.least(F.lit(window), F.size(c["words"]))
        first = F.greatest(F.lit(0), -c["shift"])
        last = F.least(F.size(c["words"]), F.size(words) - c["shift"]) - size
        starts = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
        equal = F.filter(starts, lambda o: F.slice(words, c["shift"] + o + 1, size) == F.slice(c["words"], o + 1, size))
        return F.struct(c["item"].alias("item"), F.flatten(F.transform(equal, lambda o: F.sequence(
            c["shift"] + o, c["shift"] + o + size - 1))).alias("hit"))

    return F.filter(F.transform(found, check), lambda c: F.size(c["hit"]) > 0)


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text",
                         window: int = WINDOW_WORDS, min_percent: int = CONTAMINATED_PERCENT) -> DataFrame:
    """Count the words of each document that lie in passages of benchmark items.

    A passage is ``window`` consecutive words of an item, or the whole of a
    shorter item; A-Z count as a-z. Returns one row per input row: ``id_col``,
    text_hash, n_words, n_hit, n_items, items_sha256 (of the sorted ids of the
    items found, joined by commas) and contaminated (at least ``min_percent``
    percent of the words are hit, and any is).

    NULL and empty texts and items have no words. Items with a NULL id are
    found under an empty name. Repeated rows are judged alike; repeated items
    count once. Empty tables give an empty result or documents without hits.
    """
    spark = docs.sparkSession
    stage = stage_writer(spark, new_run_dir(spark, "benchmark"))
    items = stage(benchmark.select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
        split_words(lower_ascii(F.coalesce(F.col(item_text_col), F.lit(""))), SEPARATORS).alias("words"))
        .filter(F.size("words") > 0).distinct().withColumn("item_no", F.monotonically_increasing_id()), "items")
    sizes = items.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("n")).distinct().collect()
    lengths = sorted(row["n"] for row in sizes) or [SHINGLE_WORDS]

    own_length = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    of_items = F.concat(*[F.when(own_length == n, _shingles(F.col("words"), [n])).otherwise(
        F.array().cast("array<struct<at:int,h:bigint>>")) for n in lengths])
    item_shingles = items.select("item_no", F.explode(of_items).alias("s")).select("item_no", "s.*")
    wanted = stage(item_shingles.select("h").distinct().unionByName(
        spark.range(1).select(F.lit(_EVERY_DOCUMENT).alias("h"))).distinct(), "shingles")

    def with_length(words: Column) -> Column:
        own = F.struct(F.size(words).alias("at"), F.lit(_EVERY_DOCUMENT).alias("h"))
        return F.concat(F.array(own), _shingles(words, lengths))

    whole = F.coalesce(F.col(text_col), F.lit(""))
    seen = docs.select(F.col(id_col).alias("id"), text_hash(F.col(text_col)).alias("text_hash"),
                       F.explode(let(split_words(whole, SEPARATORS), with_length)).alias("s"))
    seen = stage(seen.select("id", "text_hash", "s.*").join(small_side(wanted), "h"), "seen")
    every = seen.filter(F.col("h") == _EVERY_DOCUMENT).select("id", "text_hash", F.col("at").cast("long").alias("n_words"))
    places = seen.filter(F.col("h") != _EVERY_DOCUMENT)

    # The rarest shingle of every window; windows with one that no document has cannot occur.
    counts = places.groupBy("h").agg(F.count("*").alias("n"))
    ranked = item_shingles.join(counts, "h", "left").groupBy("item_no").agg(F.sort_array(F.collect_list(F.struct(
        "at", F.coalesce("n", F.lit(0)).alias("n"), "h"))).alias("all")).join(items, "item_no")
    per_window = F.least(F.lit(window), F.size("words")) - own_length + 1
    rarest = F.transform(F.sequence(F.lit(1), F.size("all") - per_window + 1), lambda w: F.array_min(F.transform(
        F.slice("all", w, per_window), lambda s: F.struct(s["n"].alias("n"), s["h"].alias("h"), s["at"].alias("at")))))
    lookups = ranked.select("item_no", F.explode(F.array_distinct(rarest)).alias("s")).filter("s.n > 0").select(
        "item_no", "s.h", F.col("s.at").alias("item_at"))
    candidates = places.join(lookups, "h").select(
        "id", "text_hash", "item_no", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    found = stage(candidates.join(items, "item_no").groupBy("id", "text_hash").agg(
        F.collect_list(F.struct("item", "words", "shift")).alias("found")), "candidates")

    ids = small_side(found.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash")))
    some = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter(F.col("text").isNotNull())
    some = some.withColumn("text_hash", text_hash(F.col("text"))).join(
        ids, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left_semi")
    some = some.dropDuplicates(["id", "text_hash"]).alias("d").join(found.alias("f"), F.expr(
        "d.id <=> f.id and d.text_hash = f.text_hash")).select("d.*", "f.found")
    hits = some.select("id", "text_hash", let(split_words(lower_ascii(F.col("text")), SEPARATORS), lambda w: _occurrences(
        w, F.col("found"), window)).alias("hits")).select(
        F.col("id").alias("hit_id"), F.col("text_hash").alias("hit_hash"),
        F.size(F.array_distinct(F.flatten("hits.hit"))).cast("long").alias("n_hit"),
        F.sort_array(F.array_distinct("hits.item")).alias("items"))

    n_hit, names = F.coalesce("n_hit", F.lit(0).cast("long")), F.coalesce("items", F.array().cast("array<string>"))
    return every.join(hits, F.expr("id <=> hit_id and text_hash = hit_hash"), "left").select(
        F.col("id").alias(id_col), "text_hash", "n_words", n_hit.alias("n_hit"),
        F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **options) -> DataFrame:
    """The documents that :func:`find_benchmark_words` does not call contaminated, with all their columns."""
    stage = stage_writer(docs.sparkSession, new_run_dir(docs.sparkSession, "benchmark"))
    found = find_benchmark_words(docs, benchmark, id_col, text_col, **options).filter("contaminated")
    return drop_documents(docs, stage(found.select(id_col, "text_hash"), "contaminated"), id_col, text_col)
