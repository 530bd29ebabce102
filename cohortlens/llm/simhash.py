"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most ``max_bits`` bits are cut into
``max_bits + 2`` blocks; by the pigeonhole principle two of the blocks agree,
so only fingerprints that share a pair of blocks are compared. Linked
fingerprints form groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.rows import drop_documents, text_hash
from cohortlens.session import new_run_dir, stage_writer

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42

# Blocks shared by more fingerprints than this are compared in pieces, by array operations.
JOINED_BLOCK = 100
PIECE = 2000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of the word shingles of a text; zero without a word.

    A-Z count as a-z. Each shingle votes with the bits of its XXH64 hash; a bit
    is set if over half the shingles set it. Shorter texts are one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate(([0], gaps + 1))[:n].tolist()
    ends = np.concatenate((gaps, [len(joined)]))[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 65536):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[at:at + 65536], ends[at:at + 65536])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """:func:`fingerprint` as a column."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return F.pandas_udf(run, "long")(text)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _block_masks(max_bits: int) -> list[int]:
    """Bit masks of all pairs of blocks; fingerprints within ``max_bits`` agree under at least one."""
    blocks = max_bits + 2
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [_signed(a | b) for a, b in combinations(parts, 2)]


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within ``max_bits`` that connect all values which such links connect."""
    unseen, links = values, []
    while len(unseen):
        queue, unseen = [unseen[0]], unseen[1:]
        while queue and len(unseen):
            value = queue.pop()
            near = np.bitwise_count(unseen ^ value) <= max_bits
            found = unseen[near]
            links += [(int(value), int(x)) for x in found]
            queue.extend(found)
            unseen = unseen[~near]
    return links


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect exactly what differs in few bits.

    ``prints`` is a stored table with a distinct long column ``fingerprint``.
    Blocks shared by few fingerprints are joined. A block shared by many is
    cut into pieces; every pair of pieces is one group, of which only the links
    needed to connect it are returned.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("block"))
                     for i, m in enumerate(_block_masks(max_bits))])
    keyed = prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    sizes = keyed.groupBy("part", "block").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    shared = stage_writer(prints.sparkSession, new_run_dir(prints.sparkSession, "simhash"))(
        keyed.join(sizes, ["part", "block"]), "blocks")

    few = shared.filter(F.col("n") <= JOINED_BLOCK)
    a, b = few.alias("a"), few.alias("b")
    close = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits
    joined = a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.block") == F.col("b.block")) & (
        F.col("a.fingerprint") < F.col("b.fingerprint")) & close).select(
        F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))

    pieces = F.ceil(F.col("n") / PIECE)
    own = F.pmod(F.xxhash64("fingerprint"), pieces)
    many = shared.filter(F.col("n") > JOINED_BLOCK).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(spanning_links(group["fingerprint"].to_numpy(), max_bits), columns=["a", "b"],
                            dtype="int64")

    compared = many.select("part", "block", F.least("own", "other").alias("low"),
                           F.greatest("own", "other").alias("high"), "fingerprint").groupBy(
        "part", "block", "low", "high").applyInPandas(compare, "a long, b long")
    return joined.unionByName(compared).distinct()


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per input row: ``id_col``, fingerprint (16 hex digits),
    component_id (the smallest id of the group), text_hash and root (a fingerprint that names the group). NULL, empty and
    blank texts have fingerprint zero and are linked like any other. Rows with
    a NULL id belong to groups but never name one, so a group of such rows only
    has a NULL component_id. An empty table gives an empty result.
    """
    stage = stage_writer(docs.sparkSession, new_run_dir(docs.sparkSession, "simhash"))
    marked = stage(docs.select(F.col(id_col), text_hash(F.col(text_col)).alias("text_hash"),
                               fingerprints(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    prints = stage(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct")
    roots = connected_components(near_links(prints.select("fingerprint"), max_bits), "a", "b")
    rooted = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id", "root")
    return marked.join(named, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "text_hash", "root")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest id of every group, with all its columns.

    Rows with a NULL id stay. A group is known by its fingerprints, so rows that share an id but not a group are
    kept apart; of repeated rows one stays.
    """
    stage = stage_writer(docs.sparkSession, new_run_dir(docs.sparkSession, "simhash"))
    grouped = stage(group_near_duplicates(docs, id_col, text_col, shingle_words, max_bits).filter(F.col(id_col).isNotNull()), "groups")
    own = F.struct(F.col(id_col), F.col("text_hash"))
    first = grouped.groupBy("root").agg(F.min(own).alias("first"))
    others = grouped.join(first, "root").filter(own != F.col("first")).select(id_col, "text_hash").distinct()
    kept = drop_documents(docs, stage(others, "others"), id_col, text_col)
    if grouped.groupBy(id_col, "text_hash").count().filter(F.col("count") > 1).isEmpty():
        return kept
    return kept.filter(F.col(id_col).isNotNull()).dropDuplicates([id_col, text_col]).unionByName(kept.filter(F.col(id_col).isNull()))
