"""Search, manifests and fingerprints on small tables made up for the tests, compared with plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm.fingerprints import fingerprint, likeness
from cohortlens.llm.manifests import FIELDS, build_manifest, fold_proof, row_digest
from cohortlens.llm.search import build_index, count_terms, search_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# The last columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, rank int, digest string, score long, id int"


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcé"), rng.integers(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """(id, text, source): ordinary, missing, empty, repeated, tied and long texts."""
    rows = [(i, prose(i, 30 + i), f"s{i % 3}") for i in range(1, 41)]
    return rows + [(50, None, "s1"), (51, "", None), (52, " \n", None), (53, "One", "only"), (54, prose(9, 39), "s0"), (55, prose(9, 39), "s0"),
                   (56, prose(7, 37), "s2"), (56, prose(7, 37), "s2"), (None, prose(3, 33), "s2"), (57, prose(8, 20000), "é"), (58, "A-b_C9 ÀÉ", "")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", s, 0, "t", 1, "d", 2, 3) for i, t, s in texts], SCHEMA).repartition(3)


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


@pytest.mark.parametrize("index_terms", [1_000_000, 4])
def test_search_matches_scores_of_all_documents(spark, docs, texts, index_terms):
    queries = [(1, "AB ab, cé!"), (2, "a"), (3, None), (4, "..."), (5, "nowhere"), (6, "one"), (None, prose(3, 33)), (7, "c"), (7, "b c")]
    counted = [(i, Counter(terms(t))) for i, t, _ in texts if terms(t)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    asked = defaultdict(set)
    for name, text in queries:
        asked[name] |= set(terms(text))
    want = []
    for name, wanted in asked.items():
        scores = []
        for i, c in counted:
            norm = 10 + 90 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in d for _, d in counted) + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * norm)) for t in wanted if t in c)
            scores += [(-score, i is None, i)] if score else []
        want += [(name, rank + 1, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:10])]
    table = spark.createDataFrame(queries, "item_id long, text string")
    found = search_documents(docs, table, index_terms=index_terms)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == Counter(want)
    assert search_documents(docs, table.limit(0)).count() == 0 and search_documents(docs.limit(0), table).count() == 0


def test_terms_of_long_texts_are_counted_in_pieces(monkeypatch):
    monkeypatch.setattr("cohortlens.llm.search.PIECE", 7)
    text = prose(1, 500)
    index = build_index([("ab", 0), ("c", 0), ("c", 1)])
    n, found = count_terms(text.encode(), index.terms)
    assert n == 500 and {t: found[k] for t, k in index.terms.items()} == {b"ab": text.split().count("ab"), b"c": text.split().count("c")}


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """(root, per leaf the digests left and right of its own on the way up)."""
    proofs, covered = [[] for _ in nodes], [[n] for n in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 3, len(nodes))) for a in range(0, len(nodes), 3)]
        for run in runs:
            for own in run:
                for leaf in covered[own]:
                    proofs[leaf].append(("".join(nodes[run.start:own]), "".join(nodes[own + 1:run.stop])))
        covered = [[leaf for own in run for leaf in covered[own]] for run in runs]
        nodes = [digest(*nodes[run.start:run.stop]) for run in runs]
    return nodes[0], proofs


def test_manifest_matches_a_plain_tree(docs, texts):
    def leaf(i, t, s):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, s, "en", 0, t)])

    by_source = defaultdict(list)
    for i, t, s in texts:
        by_source[s].append((i is not None, i or 0, leaf(i, t, s)))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [(sorted(by_source[s]), *plain_tree([d for *_, d in sorted(by_source[s])])) for s in names]
    root, upper = plain_tree([subroot for _, subroot, _ in trees])
    want = Counter((i if known else None, d, subroot, root, tuple(own + above))
                   for (leaves, subroot, proofs), above in zip(trees, upper) for (known, i, d), own in zip(leaves, proofs))
    rows = build_manifest(docs, keep=("lang",)).withColumn("folded", fold_proof(F.col("leaf"), F.col("proof"))).withColumn(
        "wrong", fold_proof(F.sha2("leaf", 256), F.col("proof"))).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in rows) == want
    assert all(r.folded == root != r.wrong and r.lang == "en" for r in rows)


def test_manifest_of_one_row_and_of_none(docs):
    one = docs.filter("doc_id = 57")
    row = build_manifest(one).first()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert one.select(row_digest(*map(F.col, FIELDS))).first()[0] == row.leaf
    assert build_manifest(docs.limit(0)).count() == 0


def test_fingerprints_estimate_common_shingles(spark):
    def shingles(text):
        words = (text or "").translate(LOWER).encode().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    long = [prose(seed, n) for seed in range(25) for n in (12, 60, 400)]
    pairs = [(t, " ".join(t.split()[:int(len(t.split()) * share)]) + " " + prose(99, 20)) for t in long for share in (0.3, 0.6, 0.95)]
    odd = [(None, ""), ("", " \n"), (None, "a"), ("a", "b"), ("A b", "a  b"), (long[0], long[0]), (long[0], None)]
    rows = spark.createDataFrame(pairs + odd, "a string, b string").select(
        "a", "b", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("likeness")).collect()
    errors = []
    for r in rows[:len(pairs)]:
        a, b = shingles(r.a), shingles(r.b)
        errors.append(r.likeness - len(a & b) / len(a | b))
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.06 and all(0 <= r.likeness <= 1 for r in rows)
    assert [round(r.likeness, 1) for r in rows[len(pairs):]] == [1, 1, 0, 0, 1, 1, 0]
    assert {r[0] for r in spark.createDataFrame(odd[:2], "a string, b string").select(fingerprint(F.col("b"))).collect()} == {""}
