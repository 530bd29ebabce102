"""Remove long passages that occur more than once, anywhere in the documents.

A repeated string of ``length`` bytes holds the same smallest run of bytes (its
anchor) at every place. So texts are cut into the surroundings of their anchors,
and only surroundings of the same anchor are compared. They are laid
side by side and put in suffix order; a breadth-first backward extension over
the Burrows-Wheeler transform finds the common prefixes of neighbours by
increasing length and stops at ``length``. What it has not separated by then is repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.rows import small_side, text_hash
from cohortlens.session import new_run_dir, stage_writer

LENGTH = 200
ANCHOR_BYTES = 32
PIECE = 1 << 23
# Surroundings compared in one task; an anchor with more of them is handled by counting windows.
GROUP = 6000


def _numbers(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number in the order of the bytes; zeros follow the end."""
    padded = np.concatenate((data, np.zeros(16, np.uint8)))
    out = np.empty(len(data) + 8 - len(data) % 8, np.uint64)
    for shift in range(8):
        out[shift::8] = np.frombuffer(padded[shift:shift + len(out)].tobytes(), ">u8")
    return out[:len(data)]


def find_anchors(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the strings of ``length`` bytes by anchor: (first start, number of starts, hash of the anchor).

    The anchor is the smallest run of 32 bytes by hash, the leftmost of equals. Every start is in one group.
    """
    firsts, counts, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    width = length - ANCHOR_BYTES + 1
    for at in range(0, max(len(data) - length + 1, 0), PIECE):
        words = _numbers(data[at:at + PIECE + length - 1])
        n = len(words) - ANCHOR_BYTES + 1
        mixed = np.zeros(n, np.uint64)
        for k in range(0, ANCHOR_BYTES, 8):
            mixed = (mixed ^ words[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        low = np.uint64((1 << 24) - 1)
        ranked = np.full(n + width - n % width, ~np.uint64(0))
        ranked[:n] = (mixed & ~low) | np.arange(n, dtype=np.uint64)
        blocks = ranked.reshape(-1, width)
        left = np.minimum.accumulate(blocks, axis=1).ravel()
        right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        chosen = (np.minimum(right[:n - width + 1], left[width - 1:n]) & low).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
        firsts.append(first + at)
        counts.append(np.diff(np.append(first, len(chosen))))
        values.append(mixed[chosen[first]].view(np.int64))
    return np.concatenate(firsts), np.concatenate(counts), np.concatenate(values)


def same_prefix_groups(text: np.ndarray, length: int) -> np.ndarray:
    """A number per position; two positions have the same number if the next ``length`` bytes are equal.

    The text ends with a separator byte, and this holds for positions without one in the next bytes.
    """
    n = len(text)
    rank = np.unique(_numbers(text), return_inverse=True)[1].astype(np.int64)
    known = 8
    while known < length:
        later = np.zeros(n, np.int64)
        later[:max(n - known, 0)] = rank[known:] + 1
        rank = np.unique(rank * (n + 2) + later, return_inverse=True)[1].astype(np.int64)
        known *= 2
    order = np.argsort(rank, kind="stable")
    row = np.empty(n, np.int64)
    row[order] = np.arange(n)
    before = text[order - 1].astype(np.int64)  # the Burrows-Wheeler transform
    before[row[0]] = 256                       # nothing precedes the text
    back = row[order - 1]                      # the row of the suffix that starts one byte earlier
    parted = np.zeros(n + 1, bool)
    parted[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        if not len(low):
            break
        # One row has one preceding byte; the rows of wider intervals are sorted by interval and preceding byte.
        single = low[(high - low == 1) & (before[low] < 256)]
        wide = high - low > 1
        low, sizes = low[wide], (high - low)[wide]
        rows = np.arange(sizes.sum()) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)
        key = np.repeat(np.arange(len(low)) * 257, sizes) + before[rows]
        by = np.argsort(key)
        key = key[by]
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        first = np.minimum.reduceat(back[rows[by]], starts) if len(starts) else starts
        inside = key[starts] % 257 < 256
        low = np.concatenate((back[single], first[inside]))
        high = np.concatenate((back[single] + 1, (first + np.diff(np.append(starts, len(key))))[inside]))
        new = ~parted[high]
        low, high = low[new], high[new]
        parted[high] = True
    group = np.empty(n, np.int64)
    group[order] = np.cumsum(parted[:n])
    return group


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that ranges cover."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    first = np.concatenate(([True], starts[1:] > ends[:-1])) if len(starts) else np.zeros(0, bool)
    return starts[first], ends[np.append(np.flatnonzero(first)[1:] - 1, len(ends) - 1)] if len(starts) else ends


def _covered(found: np.ndarray, length: int) -> list[int]:
    starts, ends = merged(found, found + length)
    return np.stack((starts, ends), axis=1).ravel().tolist()


def compare_surroundings(group: pd.DataFrame, length: int) -> pd.DataFrame:
    """Per surrounding, the ranges of its bytes that are repeated."""
    sizes = group["piece"].map(len).to_numpy(np.int64)
    text = np.frombuffer(b"\xff".join(group["piece"]) + b"\xff", np.uint8)
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    offset = np.arange(len(text)) - (np.cumsum(sizes + 1) - sizes - 1)[owner]
    whole = offset + length <= sizes[owner]
    groups, owner, offset = same_prefix_groups(text, length)[whole], owner[whole], offset[whole]
    # Every start of a string lies in one surrounding, so any two equal strings are at different places.
    times = np.bincount(groups, group["n"].to_numpy()[owner])
    at = np.flatnonzero(times[groups] > 1)
    ends = np.searchsorted(owner[at], np.arange(len(sizes) + 1))
    ranges = [_covered(offset[at[a:b]], length) for a, b in zip(ends, ends[1:])]
    return pd.DataFrame({"anchor": group["anchor"], "around": group["around"], "ranges": ranges})


def find_repeats(docs: DataFrame, text_col: str, key: Column, length: int = LENGTH) -> DataFrame:
    """(key, ranges) of documents with repeated strings of ``length`` bytes; ranges are flat (start, end) pairs."""
    spark = docs.sparkSession
    stage = stage_writer(spark, new_run_dir(spark, "repeats"))
    texts = docs.select(key.alias("key"), F.col(text_col).cast("binary").alias("text")).filter(
        F.octet_length("text") >= length)

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            found = []
            for own, text in zip(batch["key"], batch["text"]):
                starts, counts, values = find_anchors(np.frombuffer(text, np.uint8), length)
                sizes = counts + length - 1
                around = [digest(text[a:a + n]) for a, n in zip(starts.tolist(), sizes.tolist())]
                found.append((values, np.array(around, np.uint64).view(np.int64), np.full(len(values), own), starts, sizes))
            yield pd.DataFrame(dict(zip(["anchor", "around", "key", "start", "size"], map(np.concatenate, zip(*found)))))

    places = stage(texts.mapInPandas(anchors, "anchor long, around long, key long, start long, size long"), "places")
    kinds = places.groupBy("anchor", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "start", "size")).alias("one"))
    anchors_n = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("all"))
    shared = stage(kinds.join(anchors_n.filter(F.col("all") > 1), "anchor").select(
        "anchor", "around", "n", "kinds", "one.*"), "shared")

    # One example of each surrounding, for anchors with several different ones.
    wanted = stage(shared.filter(F.col("kinds") > 1).groupBy("key").agg(F.collect_list(F.struct(
        "anchor", "around", "n", "kinds", "start", "size")).alias("parts")), "wanted")
    some = texts.join(small_side(wanted.select("key")), "key", "left_semi").dropDuplicates(["key"]).join(wanted, "key")
    cut = some.select("key", "text", F.explode("parts").alias("p")).select(
        "key", "p.*", F.substring("text", F.col("p.start").cast("int") + 1, F.col("p.size").cast("int")).alias("piece"))
    cut = stage(cut, "surroundings")
    groups = max(1, 2 * cut.count() // GROUP)
    few = cut.filter(F.col("kinds") <= GROUP).groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups))).applyInPandas(
        lambda group: compare_surroundings(group, length), "anchor long, around long, ranges array<long>")

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                offsets = np.arange(len(row.piece) - length + 1)
                found = [xxhash.xxh3_64_intdigest(row.piece[a:a + length]) for a in offsets]
                yield pd.DataFrame({"anchor": row.anchor, "around": row.around, "n": row.n, "at": offsets,
                                    "h": np.array(found, np.uint64).view(np.int64)})

    every = cut.filter(F.col("kinds") > GROUP).mapInPandas(windows, "anchor long, around long, n long, at long, h long")
    twice = every.groupBy("h").agg(F.sum("n").alias("n")).filter(F.col("n") > 1)
    many = every.join(twice.select("h"), "h").groupBy("anchor", "around").agg(F.flatten(F.sort_array(F.collect_list(
        F.array(F.col("at"), F.col("at") + length)))).alias("ranges"))

    # Where the same surrounding occurs twice, all of it is repeated.
    copies = shared.filter(F.col("n") > 1).select(
        "anchor", "around", F.array(F.lit(0).cast("long"), F.col("size")).alias("ranges"))
    ranges = stage(copies.unionByName(few.unionByName(many).filter(F.size("ranges") > 0)), "ranges")
    return places.join(ranges, ["anchor", "around"]).select("key", F.transform(
        "ranges", lambda r: r + F.col("start")).alias("ranges")).groupBy("key").agg(
        F.flatten(F.collect_list("ranges")).alias("ranges"))


def remove_ranges(text: bytes, ranges: np.ndarray) -> tuple[bytes, int, int]:
    """(remaining bytes, bytes removed, runs removed)."""
    starts, ends = merged(ranges[::2], ranges[1::2])
    cuts = [0, *np.stack((starts, ends), axis=1).ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])), int((ends - starts).sum()), len(starts)


def measure_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """What is left of each document without repeated strings of ``length`` bytes.

    Every byte covered by a string that also starts anywhere else, in the same document too, is removed;
    strings may overlap and are judged on the input. Returns one row per input row: ``id_col``, n_bytes, n_removed, n_spans
    (maximal removed runs) and kept_sha256 (of the remaining bytes).

    NULL texts are empty. Texts shorter than ``length`` are left alone. Rows that repeat both id and text are repeats
    of each other. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    stage = stage_writer(spark, new_run_dir(spark, "repeats"))
    key = F.xxhash64(F.coalesce(F.col(id_col).cast("string"), F.lit("")), text_hash(F.col(text_col)))
    rows = docs.select(F.col(id_col).alias("id"), key.alias("key"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    found = stage(find_repeats(docs, text_col, key, length), "found")
    hit = small_side(stage(found.select("key"), "keys"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for own, text, ranges in zip(batch["id"], batch["text"], batch["ranges"]):
                kept, removed, spans = remove_ranges(text, np.asarray(ranges, np.int64))
                out.append((own, len(text), removed, spans, hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(out, columns=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]).astype(
                {"id": batch["id"].dtype})

    id_type = rows.schema["id"].dataType.simpleString()
    changed = rows.join(hit, "key", "left_semi").join(found, "key").select("id", "text", "ranges").mapInPandas(
        cut, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    none = F.lit(0).cast("long")
    same = rows.join(hit, "key", "left_anti").select(
        "id", F.octet_length("text").cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"))
    return same.unionByName(changed).withColumnRenamed("id", id_col)
