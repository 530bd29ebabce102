"""Write documents as token ids, compressed by Re-Pair, and read them back.

The files form a Parquet table with one row per shard, in document order. A
shard holds the ids of whole documents as symbols: a symbol is an id of the
vocabulary or a rule that stands for two symbols. Rules come from repeatedly
replacing frequent neighbours. Each rule's expansion length is stored, so
the symbols of any id position can be found without decoding what is before it.
No rule contains the end id, so every document starts at a symbol.

Columns: part, shard (order of the shards), n_ids, width (bytes per symbol),
first_rule (smallest rule number), symbols, rules (two 32-bit symbols each),
rule_lengths (32-bit), doc_ids, doc_symbols and doc_lengths (symbols and ids of
each document).
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from string import ascii_letters, ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.rows import small_side

END_ID = 1
SHARD_IDS = 1 << 19
# A rule takes 12 bytes and saves one symbol of at least two bytes per use.
PAYING_USES = 7
CACHED_WORDS = 1_000_000
PIECE_BYTES = 16 << 20

SHARD_SCHEMA = ("part int, shard int, n_ids long, width int, first_rule int, symbols binary, rules binary, "
                "rule_lengths binary, doc_ids array<long>, doc_symbols array<int>, doc_lengths array<long>")


def _by_pair(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(a number for each pair, its place), ordered by pair and place."""
    bits, low = int(max(left.max(), right.max())).bit_length(), int(at[-1]).bit_length()
    if 2 * bits + low > 63:
        pairs = left << 32 | right
        order = np.argsort(pairs, kind="stable")
        return pairs[order], at[order]
    # Sorting numbers that hold pair and place is much faster than sorting places by pair.
    keys = np.sort((left << bits | right) << low | at)
    return keys >> low, keys & (1 << low) - 1


def compress(ids: np.ndarray, first_rule: int, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
    """(symbols, rules): the most frequent neighbours become rules, until no pair would pay for its rule."""
    n = len(ids)
    symbols, rules, n_rules = ids.astype(np.int64), [np.zeros((0, 2), np.int64)], 0
    # Symbols stay in place; these lead to the neighbours that are left.
    after, before, kept = np.arange(1, n + 1), np.arange(-1, n), np.ones(n, bool)
    at = np.arange(n - 1)
    while True:
        at = at[(symbols[at] != end_id) & (symbols[after[at]] != end_id)]
        if not len(at):
            break
        pairs, places = _by_pair(symbols[at], symbols[after[at]], at)
        first = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1])))
        counts = np.diff(first, append=len(pairs))
        if counts.max() < PAYING_USES:
            break
        # Rarer pairs wait until the symbols of this round's rules can be part of them.
        chosen = counts >= max(PAYING_USES, counts.max() // 64)
        uses, example = np.repeat(chosen, counts), places[first[chosen]]
        rules.append(np.stack((symbols[example], symbols[after[example]]), axis=1))
        ordered = np.sort(places[uses] << 32 | np.repeat(np.arange(chosen.sum()), counts[chosen]))
        heads, rule = ordered >> 32, ordered & 0xFFFFFFFF
        # Of overlapping pairs, every second one counts from the left.
        runs = np.flatnonzero(np.concatenate(([True], after[heads[:-1]] != heads[1:])))
        single = (np.arange(len(heads)) - np.repeat(runs, np.diff(runs, append=len(heads)))) % 2 == 0
        heads, rule = heads[single], rule[single]
        tails = after[heads]
        symbols[heads] = first_rule + n_rules + rule
        kept[tails] = False
        after[heads] = after[tails]
        before[after[tails]] = heads
        n_rules += len(example)
        # A pair that is too rare now stays so: only the others, and those with a new symbol, are counted again.
        again = np.zeros(n + 1, bool)
        again[places[np.repeat(counts >= PAYING_USES, counts)]] = again[heads] = again[before[heads]] = True
        at = np.flatnonzero(again[:n] & kept & (after < n))
    return symbols[kept], np.concatenate(rules)


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """Number of ids each rule stands for."""
    lengths: list[int] = []
    for left, right in rules.tolist():
        lengths.append((lengths[left - first_rule] if left >= first_rule else 1)
                       + (lengths[right - first_rule] if right >= first_rule else 1))
    return np.array(lengths, np.int64)


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that symbols stand for."""
    symbols = symbols.astype(np.int64)
    while len(at := np.flatnonzero(symbols >= first_rule)):
        sizes = np.ones(len(symbols), np.int64)
        sizes[at] = 2
        pair = rules[symbols[at] - first_rule]
        starts = at + np.arange(len(at))
        symbols = np.repeat(symbols, sizes)
        symbols[starts], symbols[starts + 1] = pair[:, 0], pair[:, 1]
    return symbols


def ids_between(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int, start: int,
                stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a shard, decoding only the symbols that cover them."""
    sizes = np.ones(len(symbols), np.int64)
    at = symbols >= first_rule
    sizes[at] = lengths[symbols[at] - first_rule]
    ends = np.cumsum(sizes)
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = start - (ends[low - 1] if low else 0)
    return expand(symbols[low:high], rules, first_rule)[skipped:skipped + stop - start]


class _Encoder:
    """Token ids of texts, for tokenizers that drop white space: every word is encoded once and remembered."""

    def __init__(self, definition: str, end_id: int):
        from tokenizers import Tokenizer, normalizers

        self.tokenizer, self.normalized = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        self.normalized.normalizer = normalizers.Sequence([])
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        # Where tokens are made of bytes, their lengths tell which word they belong to.
        self.n_bytes = np.zeros(self.size, np.int64)
        if "ByteLevel" in str(json.loads(definition)["pre_tokenizer"]):
            suffix = json.loads(definition)["model"].get("end_of_word_suffix") or ""
            for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
                self.n_bytes[number] = len(token.removesuffix(suffix))
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.lowers = normalizer is not None and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        plain = "".join(map(chr, range(32, 127))).lower()
        self.keeps_plain = self.lowers and normalizer.normalize_str(plain) == plain
        # Marks that are always tokens apart from the letter before them.
        self.marks = [m for m in ".," if splitter is not None and all(
            [part for part, _ in splitter.pre_tokenize_str(f"b{c}{m}")] == [f"b{c}", m] for c in ascii_letters)]
        # Known words, the number of ids of each, the ids of all, and when each was last used. No word has a space.
        self.words = pa.array([" ", *(f" {mark}" for mark in self.marks)])
        self.ids = np.array([end_id], "<u4")
        self.sizes, self.used, self.turn = np.ones(1, np.int64), np.zeros(len(self.words), np.int64), 0
        self._learn(self.marks)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in order, each with the end id; number of ids per text)."""
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        coded = pc.dictionary_encode(lists.flatten())
        words, marks = self._stems(coded.dictionary)
        order = coded.indices.to_numpy()
        marks = marks[order]
        order = self._places(words)[order]
        # A mark is one more word behind its word, the end id one more behind each text.
        marked = np.flatnonzero(marks)
        order = np.insert(order, np.concatenate((marked + 1, offsets[1:])),
                          np.concatenate((marks[marked], np.zeros(len(texts), np.int64))))
        last = offsets[1:] + np.searchsorted(marked, offsets[1:]) + np.arange(len(texts))
        sizes = self.sizes[order]
        ends, starts = np.cumsum(sizes), np.cumsum(self.sizes) - self.sizes
        at = np.repeat(starts[order] - (ends - sizes), sizes)
        lengths = np.diff(ends[last], prepend=0)
        del order, sizes, ends, lists, coded
        at += np.arange(len(at))
        ids = self.ids[at]
        self._forget()
        return ids, lengths

    def _stems(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Words in the form they are remembered in, and the number of the mark taken off each, or 0."""
        if self.lowers:
            words = pc.if_else(pc.string_is_ascii(words), pc.ascii_lower(words), words)
        marks = np.zeros(len(words), np.int64)
        if self.marks:
            apart = pc.match_substring_regex(words, f"[A-Za-z][{''.join(self.marks)}]$")
            for number, mark in enumerate(self.marks, 1):
                marks[pc.and_(apart, pc.ends_with(words, mark)).to_numpy(zero_copy_only=False)] = number
        return pc.if_else(pa.array(marks > 0), pc.ascii_rtrim(words, "".join(self.marks) or " "), words), marks

    def _places(self, words: pa.Array) -> np.ndarray:
        """The place of each word among the known ones; new words are encoded."""
        found = pc.index_in(words, value_set=self.words)
        places, missing = pc.fill_null(found, -1).to_numpy().astype(np.int64), words.filter(pc.is_null(found))
        new = missing.unique()
        places[places < 0] = len(self.words) + pc.index_in(missing, value_set=new).to_numpy()
        self.words = pa.concat_arrays([self.words, new])
        self._learn(new.to_pylist())
        self.turn += 1
        self.used = np.concatenate((self.used, np.zeros(len(new), np.int64)))
        self.used[places] = self.turn
        return places

    def _learn(self, words: list[str]) -> None:
        coded = [self._encode_words(words[at:at + 2000]) for at in range(0, len(words), 2000)]
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in coded)])
        self.sizes = np.concatenate([self.sizes, *(sizes for _, sizes in coded)])

    def _forget(self) -> None:
        """Once there are too many words, keep the half that was used last."""
        if len(self.words) > CACHED_WORDS:
            keep = np.zeros(len(self.words), bool)
            keep[np.argsort(-self.used, kind="stable")[:CACHED_WORDS // 2]] = True
            keep[:1 + len(self.marks)] = True
            self.ids = self.ids[np.repeat(keep, self.sizes)]
            self.words, self.sizes, self.used = self.words.filter(pa.array(keep)), self.sizes[keep], self.used[keep]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids per word) of words encoded side by side."""
        text, tokenizer = " ".join(words), self.tokenizer
        if tokenizer.normalizer is not None:
            # Normalizing apart is faster, unless that makes other words or special tokens.
            plain = self.keeps_plain and text.isascii() and text.isprintable() and text.islower()
            normal = text if plain else tokenizer.normalizer.normalize_str(text)
            parts = normal.split(" ")
            if len(parts) == len(words) and not any(token in normal for token in self.special):
                text, words, tokenizer = normal, parts, self.normalized
        if tokenizer is self.normalized:
            ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            spaces = np.flatnonzero(np.frombuffer(f"{text} ".encode(), np.uint8) == 32)
            ends, covered = spaces - np.arange(len(spaces)), np.cumsum(self.n_bytes[ids])
            if len(ids) and covered[-1] == ends[-1] and np.isin(ends, covered).all():
                return ids, np.diff(np.searchsorted(covered, ends) + 1, prepend=0)
        # Each id belongs to the word that its text starts in.
        encoding = tokenizer.encode(text, add_special_tokens=False)
        starts = np.array([start for start, _ in encoding.offsets], np.int64)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        return np.array(encoding.ids, "<u4"), np.diff(np.searchsorted(starts, ends), prepend=0)


_encoders: dict[tuple[int, int], _Encoder] = {}


def _encoder(definition: str, end_id: int) -> _Encoder:
    """The worker process keeps its encoder, and the words it knows, from task to task."""
    key = (hash(definition), end_id)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = _Encoder(definition, end_id)
    return _encoders[key]


def _runs(sizes: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Bounds of consecutive runs that add up to about ``most``, or hold one larger size."""
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1).tolist(), len(sizes)]
    return [(a, b) for a, b in zip(cuts, cuts[1:]) if b > a]


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with a bounded amount of text, or one long text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    for a, b in _runs(sizes.astype(np.int64), PIECE_BYTES):
        yield batch.slice(a, b - a)


def _shard(part: int, shard: int, doc_ids: list, ids: np.ndarray, lengths: np.ndarray, first_rule: int,
           end_id: int) -> pa.RecordBatch:
    symbols, rules = compress(ids, first_rule, end_id)
    width = 2 if first_rule + len(rules) <= 1 << 16 else 4
    sizes = np.ones(len(symbols), np.int64)
    of_rules = rule_lengths(rules, first_rule)
    at = symbols >= first_rule
    sizes[at] = of_rules[symbols[at] - first_rule]
    stops = np.searchsorted(np.cumsum(sizes), np.cumsum(lengths)) + 1
    row = {"part": part, "shard": shard, "n_ids": len(ids), "width": width, "first_rule": first_rule,
           "symbols": symbols.astype(f"<u{width}").tobytes(), "rules": rules.astype("<u4").tobytes(),
           "rule_lengths": of_rules.astype("<u4").tobytes(), "doc_ids": doc_ids,
           "doc_symbols": np.diff(stops, prepend=0).tolist(), "doc_lengths": lengths.tolist()}
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
             "array<int>": pa.list_(pa.int32())}
    schema = pa.schema([(name, types[kind]) for name, kind in (c.split() for c in SHARD_SCHEMA.split(", "))])
    return pa.RecordBatch.from_pylist([row], schema=schema)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID) -> None:
    """Encode every whole text and write the ids to a new folder ``path``, in ascending order of the ids.

    ``tokenizer_file`` is a definition of the tokenizers library whose
    tokenizer drops white space. Every document ends with ``end_id``; NULL and
    empty texts have only that. Rows with a NULL id come first, repeated ids lie
    side by side, and an empty table gives files without a shard.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = docs.sparkSession.sparkContext.broadcast(source.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoder(definition.value, end_id)
        part, shard = TaskContext.get().partitionId(), 0
        doc_ids: list = []
        ids: list[np.ndarray] = []
        lengths: list[np.ndarray] = []
        for batch in batches:
            for piece in _pieces(batch):
                found, sizes = encoder.encode(piece.column(1))
                ends = np.cumsum(sizes)
                for a, b in _runs(sizes, SHARD_IDS):
                    doc_ids += piece.column(0)[a:b].to_pylist()
                    ids.append(found[ends[a] - sizes[a]:ends[b - 1]])
                    lengths.append(sizes[a:b])
                    if sum(map(len, ids)) >= SHARD_IDS // 2:
                        yield _shard(part, shard, doc_ids, np.concatenate(ids), np.concatenate(lengths), encoder.size, end_id)
                        doc_ids, ids, lengths, shard = [], [], [], shard + 1
        if doc_ids:
            yield _shard(part, shard, doc_ids, np.concatenate(ids), np.concatenate(lengths), encoder.size, end_id)

    order = [F.col("id"), F.xxhash64("text")]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, SHARD_SCHEMA).write.mode(
        "errorifexists").parquet(path)


def read_token_files(shards: DataFrame) -> DataFrame:
    """Decode token files: (doc_id, start, n_tokens, ids) per document, start counting all ids before it."""
    return _per_document(shards, with_ids=True)


def measure_token_files(shards: DataFrame) -> DataFrame:
    """Decode token files to (doc_id, start, n_tokens, ids_crc32); the checksum is over little-endian 32-bit ids."""
    return _per_document(shards, with_ids=False)


def _per_document(shards: DataFrame, with_ids: bool) -> DataFrame:
    sizes = shards.select("part", "shard", "n_ids")
    # One row per written partition, then one per shard of a partition.
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).withColumn(
        "before", F.sum("n").over(Window.partitionBy(F.lit(0)).orderBy("part")) - F.col("n"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_ids")
    starts = sizes.withColumn("within", within).join(parts, "part").select(
        "part", "shard", (F.col("before") + F.col("within")).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2).astype(np.int64)
                ids = expand(np.frombuffer(row["symbols"], f"<u{row['width']}"), rules, row["first_rule"]).astype("<u4")
                lengths = np.array(row["doc_lengths"], np.int64)
                ends = np.cumsum(lengths)
                own = [ids[a:b] for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                last = (pa.array([x.astype(np.int64) for x in own], pa.list_(pa.int64())) if with_ids else
                        pa.array([zlib.crc32(x.tobytes()) for x in own], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths), last],
                    names=["doc_id", "start", "n_tokens", "ids" if with_ids else "ids_crc32"])

    last = "ids array<long>" if with_ids else "ids_crc32 long"
    return shards.join(small_side(starts), ["part", "shard"]).select(
        "start", "width", "first_rule", "symbols", "rules", "doc_ids", "doc_lengths").mapInArrow(
        decode, f"doc_id long, start long, n_tokens long, {last}")
