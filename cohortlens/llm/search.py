"""Rank documents for many text queries at once.

The search is reversed: the queries' terms are indexed and sent to the
documents, not the other way round. Every task counts the terms of its
documents, looks them up in the index and keeps the best documents of each query in
a bounded heap. The heaps of all tasks are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from heapq import heappush, heappushpop
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.decontamination import SEPARATORS
from cohortlens.llm.text import lower_ascii, split_words
from cohortlens.session import new_run_dir, stage_writer

BEST = 10
# Terms of queries, repeats in other queries included, that one index holds; more are searched in several passes.
INDEX_TERMS = 1_000_000
# Scores held at a time, and bytes of a text whose terms are held at a time.
CELLS = 1 << 18
PIECE = 1 << 23

# Letters and digits of ASCII, lower-cased, and all bytes beyond it belong to terms; the rest becomes a space.
TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


class Index(NamedTuple):
    """Queries by term: those of term ``t`` are ``queries[starts[t]:starts[t + 1]]``."""

    terms: dict[bytes, int]
    starts: np.ndarray
    queries: np.ndarray
    n_queries: int


def build_index(postings: list[tuple[str, int]]) -> Index:
    """Index (term, query number) pairs."""
    postings = sorted(postings)
    terms = {term: n for n, term in enumerate(dict.fromkeys(term.encode() for term, _ in postings))}
    sizes = Counter(term for term, _ in postings)
    starts = np.cumsum([0, *[sizes[term.decode()] for term in terms]])
    queries = np.array([query for _, query in postings], np.int64)
    return Index(terms, starts, queries, int(queries.max()) + 1 if len(queries) else 0)


def count_terms(text: bytes, known: dict[bytes, int]) -> tuple[int, Counter]:
    """(number of terms of a UTF-8 text, occurrences of each known term)."""
    text, at, n, found = text.translate(TERM_BYTES), 0, 0, Counter()
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        terms = text[at:end if end >= 0 else len(text)].split()
        n += len(terms)
        found.update(number for number in map(known.get, terms) if number is not None)
        at = end if end >= 0 else len(text)
    return n, found


def term_weight(documents: int, having: int) -> int:
    """Rare terms weigh more: 1000 times the logarithm of the inverse share of documents that have the term."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * having + 1)))


def score_rows(rows: np.ndarray, terms: np.ndarray, times: np.ndarray, norms: np.ndarray, weights: np.ndarray,
               index: Index) -> np.ndarray:
    """Scores (documents x queries) from (document row, term, occurrences) triples; ``norms`` grows with a text's length."""
    values = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * norms[rows]))
    first, sizes = index.starts[terms], np.diff(index.starts)[terms]
    at = np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
    scores = np.zeros(len(norms) * index.n_queries, np.int64)
    np.add.at(scores, np.repeat(rows * index.n_queries, sizes) + index.queries[at], np.repeat(values, sizes))
    return scores.reshape(len(norms), index.n_queries)


def _best(found: DataFrame, keys: list[str], best: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)


def _search(docs: DataFrame, postings: DataFrame, stage, name: str, best: int) -> DataFrame:
    """(query, id, score, rank) for the queries of one index; ``docs`` has id and text (binary)."""
    context = docs.sparkSession.sparkContext
    index = build_index([tuple(row) for row in postings.select("term", "query").collect()])
    shared = context.broadcast(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.terms
        for batch in batches:
            ids, sizes, terms, times = [], [], [], []
            for own, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n, found = count_terms(text.as_py(), known)
                if n:
                    ids.append(own)
                    sizes.append(n)
                    terms.append(list(found))
                    times.append(list(found.values()))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(
                terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))], names=["id", "n", "terms", "times"])

    counts = stage(docs.mapInArrow(count, "id long, n long, terms array<int>, times array<long>"), name)
    documents, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    having = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = context.broadcast(np.array([term_weight(documents, having.get(t, 0)) for t in range(len(index.terms))], np.int64))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weight = shared.value, weights.value
        heaps: list[list] = [[] for _ in range(index.n_queries)]
        floors = np.ones(index.n_queries, np.int64)
        step = max(1, CELLS // max(1, index.n_queries))
        for batch in batches:
            for at in range(0, len(batch), step):
                ids, sizes, terms, times = batch.slice(at, step).columns
                norms = np.array([10 + 90 * n * documents // total for n in sizes.to_pylist()], np.int64)
                rows = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
                scores = score_rows(rows, terms.flatten().to_numpy(), times.flatten().to_numpy(), norms, weight, index)
                names = ids.to_pylist()
                for row, query in zip(*map(np.ndarray.tolist, np.nonzero(scores >= floors))):
                    own, heap = names[row], heaps[query]
                    # Of equal scores, the smaller id is better, and a missing one is the worst.
                    entry = (int(scores[row, query]), own is not None, -(own or 0))
                    if len(heap) < best:
                        heappush(heap, entry)
                    else:
                        heappushpop(heap, entry)
                    if len(heap) == best:
                        floors[query] = heap[0][0]
        found = [(query, -own if known else None, score) for query, heap in enumerate(heaps) for score, known, own in heap]
        columns = list(zip(*found)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "id", "score"])

    found = counts.mapInArrow(rank, "query long, id long, score long")
    # Merge in two steps, so that no task gets the heaps of all others.
    some = _best(found.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64))), ["query", "part"], best)
    return _best(some.drop("part", "rank"), ["query"], best)


def search_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     query_col: str = "item_id", query_text_col: str = "text", best: int = BEST,
                     index_terms: int = INDEX_TERMS) -> DataFrame:
    """The ``best`` documents for each query, by the terms that both have.

    Terms are runs of letters and digits, A-Z taken as a-z. A term counts more the fewer documents have it, and the more
    often it occurs for the length of the text. Returns ``query_col``, rank (from 1), ``id_col`` (a whole number) and
    score, without documents that share no term with the query.

    Equal scores are ranked by id, those with a NULL id last. Repeated rows rank each by itself. Rows of queries that
    share an id are one query, and those without a term have no result, as NULL and empty texts do. Empty tables
    give an empty result. ``index_terms`` bounds the terms searched in one pass over the documents.
    """
    stage = stage_writer(docs.sparkSession, new_run_dir(docs.sparkSession, "search"))
    asked = stage(queries.select(F.col(query_col).alias("name"), F.explode(F.array_distinct(split_words(
        lower_ascii(F.col(query_text_col)), SEPARATORS))).alias("term")).distinct(), "terms")
    passes = asked.count() // index_terms + 1
    names = asked.select("name").distinct().withColumn("part", F.pmod(F.xxhash64("name"), F.lit(passes)))
    names = stage(names.withColumn("query", F.row_number().over(Window.partitionBy("part").orderBy("name")) - 1), "queries")
    postings = asked.join(names, asked["name"].eqNullSafe(names["name"])).select("part", "query", "term")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    found = None
    for part in range(passes):
        ranked = _search(texts, postings.filter(F.col("part") == part), stage, f"counts{part}", best).withColumn("part", F.lit(part))
        found = ranked if found is None else found.unionByName(ranked)
    return found.join(names, ["part", "query"]).select(
        F.col("name").alias(query_col), "rank", F.col("id").alias(id_col), "score")
