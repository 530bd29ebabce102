"""Corpus operators on small tables made up for the tests, compared with plain Python."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cohortlens.llm import chats, hidden_markov, language, licenses, mixing, quality, repeats, simhash, token_files
from cohortlens.llm.decontamination import drop_contaminated, find_benchmark_words
from cohortlens.llm.text import lower_ascii
from cohortlens.session import stage_writer

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, h long, key string, rank int, id int"


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdeéü"), rng.integers(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None, str | None]]:
    """(id, text, source): ordinary, missing, empty, repeated and long texts."""
    base = prose(1, 120)
    rows = [(1, base, "a"), (2, base.replace("a", "A"), "a"), (3, base + " xyz", None), (4, None, "a"), (5, "", "b"), (6, " \n\t", "b"),
            (7, "one", "b"), (8, prose(2, 60), "c"), (8, prose(2, 60), "c"), (9, prose(3, 30), None), (9, prose(4, 30), "c"),
            (None, prose(5, 40), "a"), (10, "ÀÉ Éa\x00b   ### </turn> \\", "a"), (11, prose(6, 20000), "b"),
            (12, "x " * 500, "b"), (13, prose(7, 50) + " " + base[:300] + " " + prose(8, 50), "c")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", s, 0, "w", 0, "k", 1, 2) for i, t, s in texts], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_lower_ascii_changes_only_ascii_capitals(spark):
    every = "".join(map(chr, [*range(1, 0xD800), *range(0xE000, 0x1F200)]))
    rows = [(every,), ("ABC xyz",), ("ÀBC",), ("éBC",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(lower_ascii(F.col("t"))).collect()]
    assert got == [t.translate(LOWER) if t is not None else None for t, in rows]


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").translate(LOWER).encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(docs, none, texts):
    rows = simhash.group_near_duplicates(docs).collect()
    prints = [(i, plain_fingerprint(t)) for i, t, _ in texts]
    assert Counter((r.doc_id, int(r.fingerprint, 16)) for r in rows) == Counter(prints)
    group = {p: {p} for _, p in prints}
    for a in group:
        for b in group:
            if (a ^ b).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[a]:
                    group[p] = group[a]
    for r in rows:
        ids = [i for i, p in prints if p in group[int(r.fingerprint, 16)] and i is not None]
        assert r.component_id == min(ids, default=None)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {1, 4, 7, 8, 11, None} <= set(ids) and not {2, 5, 6} & set(ids) and ids.count(8) == 1 and ids.count(9) == 2
    assert simhash.group_near_duplicates(none).count() == 0


def test_rows_that_share_an_id_are_kept_apart(spark):
    a, b = prose(31, 90), prose(32, 90)
    rows = [(9, a), (20, a), (9, b), (30, b), (9, a)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == sorted([(9, a), (9, b)])


def test_shared_blocks_beyond_the_join_limit(spark, monkeypatch):
    monkeypatch.setattr(simhash, "JOINED_BLOCK", 3)
    monkeypatch.setattr(simhash, "PIECE", 4)
    rng = np.random.default_rng(3)
    values = sorted({int(x) for x in rng.integers(0, 1 << 12, 60)})
    folder = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = [(r.a, r.b) for r in simhash.near_links(folder).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)

    def groups(pairs):
        root = {v: v for v in values}
        for _ in values:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    assert groups(links) == groups([(a, b) for a in values for b in values if (a ^ b).bit_count() <= 2])


def test_mix_reaches_targets(spark, docs, none, texts):
    rows = mixing.measure_mix(docs).collect()
    assert Counter((r.doc_id, r["size"]) for r in rows) == Counter((i, len((t or "").encode().split())) for i, t, _ in texts)
    assert all(r.taken <= 3 * r["size"] and r.taken == r.copies * r["size"] for r in rows)
    assert sum({r.source_size: r.target for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert all(r.target <= 3 * r.source_size + 1e-6 for r in rows)
    assert mixing.mix_sources(docs).count() == sum(r.copies for r in rows)
    assert mixing.measure_mix(none).count() == 0
    many = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 9).cast("int")).alias(
        "text"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 5)).alias("source"))
    taken = mixing.measure_mix(many).groupBy("source_size", "target").agg(F.sum("taken").alias("n")).collect()
    assert all(abs(r.n - r.target) <= 9 for r in taken)


def test_mix_prefers_long_texts_and_keeps_targets(spark):
    # Source b has a hundredth of the words of a, so it is full at three copies and a takes the rest.
    rows = [(i, "a", "word " * (10 if i % 2 else 160)) for i in range(3000)] + [(5000 + i, "b", "word " * 85) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    taken = mixing.measure_mix(docs).collect()
    of_a = [r for r in taken if r.doc_id < 5000]
    words = {"a": 1500 * 170, "b": 30 * 85}
    assert {r.target for r in taken if r.doc_id >= 5000} == {3.0 * words["b"]} and all(r.copies == 3 for r in taken if r.doc_id >= 5000)
    target = words["a"] - 2 * words["b"]
    assert all(abs(r.target - target) < 1e-6 for r in of_a) and abs(sum(r.taken for r in of_a) - target) <= 160
    # Expected copies by hand: proportional to 2 ** (length class / 4), classes 6 (50 bytes) and 10 (800 bytes).
    share = target / (1500 * 160 * 2 ** 2.5 + 1500 * 10 * 2 ** 1.5)
    for size, expected in ((160, share * 2 ** 2.5), (10, share * 2 ** 1.5)):
        assert abs(sum(r.copies for r in of_a if r.size == size) / 1500 - expected) < 0.05
    alike = mixing.measure_mix(docs, length_power=0.0).where("doc_id < 5000").groupBy("size").agg(F.avg("copies")).collect()
    assert abs(alike[0][1] - alike[1][1]) < 0.05


def test_language_model_matches_plain_counts(docs, none, texts):
    counts = Counter()
    for i, t, _ in texts:
        if i is not None and zlib.crc32(str(i).encode()) % 7 != 2:
            counts.update([*(t or "").translate(LOWER).encode().split(), None])
    total, size = sum(counts.values()), len(counts)
    want = Counter()
    for i, t, _ in texts:
        words = [*(t or "").translate(LOWER).encode().split(), None]
        want[i, len(words), sum(w in counts for w in words),
             round(sum(math.log10((counts[w] + 1) / (total + size + 1)) for w in words), 4)] += 1
    rows = hidden_markov.score_texts(docs).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in rows) == want
    assert all(r.train_tokens == total and r.score < 0 for r in rows)
    assert hidden_markov.score_texts(none).count() == 0


def test_forward_recursion_sums_all_state_paths():
    rng = np.random.default_rng(5)
    model = hidden_markov.HiddenMarkovModel(rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T)
    seen = [np.array([0, 3, 1, 1]), np.array([2])]
    got = hidden_markov.log_likelihoods(seen, model)
    for sequence, value in zip(seen, got):
        total = 0.0
        for path in np.ndindex(*[3] * len(sequence)):
            p = model.start[path[0]] * model.emit[sequence[0], path[0]]
            for a, b, s in zip(path, path[1:], sequence[1:]):
                p *= model.move[a, b] * model.emit[s, b]
            total += p
        assert value == pytest.approx(math.log10(total))


def test_repeated_strings_are_removed(docs, none, texts):
    data = [(t or "").encode() for _, t, _ in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    want = Counter()
    for (i, _, _), d in zip(texts, data):
        hit = np.zeros(len(d) + 1, np.int8)
        for a in range(len(d) - 199):
            if seen[d[a:a + 200]] > 1:
                hit[a:a + 200] = 1
        kept = bytes(np.frombuffer(d, np.uint8)[hit[:-1] == 0])
        want[i, len(d), int(hit.sum()), int((np.diff(hit, prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, repeats.measure_repeats(docs).collect())) == want
    assert repeats.measure_repeats(none).count() == 0


def test_repeats_of_common_anchors_by_windows(docs, monkeypatch):
    want = Counter(map(tuple, repeats.measure_repeats(docs).collect()))
    monkeypatch.setattr(repeats, "GROUP", 1)
    assert Counter(map(tuple, repeats.measure_repeats(docs).collect())) == want


def test_benchmark_words(spark, docs, none, texts):
    words = (texts[0][1] or "").split()
    items = [(1, " ".join(words[5:40])), (2, " ".join(words[60:64])), (3, None), (4, ""), (2, " ".join(words[60:64])), (5, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = {(r.doc_id, r.n_words): r for r in find_benchmark_words(docs, benchmark).collect()}
    first = rows[1, 120]
    assert (first.n_hit, first.n_items, first.contaminated) == (39, 2, True)
    assert first.items_sha256 == hashlib.sha256(b"1,2").hexdigest()
    assert (rows[7, 1].n_hit, rows[7, 1].n_items) == (1, 1) and rows[4, 0].n_hit == 0 and not rows[4, 0].contaminated
    assert sum(1 for _ in find_benchmark_words(docs, benchmark).collect()) == len(texts)
    assert find_benchmark_words(none, benchmark).count() == 0
    assert find_benchmark_words(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and not {1, 3, 7} & {r.doc_id for r in kept.collect()}


def test_languages_of_held_out_texts(spark, none):
    rng = np.random.default_rng(2)
    letters = {"aa": "abcdeo", "bb": "xyzuvo", "cc": "äöüßeo"}
    rows = [(i, " ".join("".join(rng.choice(list(chars), 5)) for _ in range(20)), lang)
            for i, (lang, chars) in enumerate(list(letters.items()) * 60)]
    odd = [(1000, None, "aa"), (1001, "12 ?!", "aa"), (1002, "abcde", None), (None, "xyzuv", "bb")]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify_languages(table).collect()}
    truth = {i: lang for i, _, lang in rows}
    assert sum(got[i].lang_pred == lang for i, lang in truth.items()) >= 0.98 * len(truth)
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i in truth)
    assert got[1000].lang_pred == got[1001].lang_pred == "und" and all(0 <= r.score <= 1 for r in got.values())
    assert language.identify_languages(none).count() == 0


def test_token_files_round_trip(spark, docs, none, texts, tmp_path):
    from tokenizers import Tokenizer

    name = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(name)
    token_files.write_token_files(docs, str(tmp_path / "ids"), name)
    rows = sorted(token_files.read_token_files(spark.read.parquet(str(tmp_path / "ids"))).collect(), key=lambda r: r.start)
    want = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for i, t, _ in texts]
    assert Counter((r.doc_id, tuple(r.ids)) for r in rows) == Counter((i, tuple(ids)) for i, ids in want)
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows]])[:-1].tolist()
    assert [r.doc_id for r in rows[1:]] == sorted(i for i, _, _ in texts if i is not None)
    token_files.write_token_files(none, str(tmp_path / "none"), name)
    assert token_files.measure_token_files(spark.read.parquet(str(tmp_path / "none"))).count() == 0


def test_ids_are_read_from_the_middle_of_a_shard():
    ids = np.random.default_rng(1).integers(0, 6, 5000)
    symbols, rules = token_files.compress(ids, 100)
    lengths = token_files.rule_lengths(rules, 100)
    assert len(symbols) < 0.7 * len(ids) and (token_files.expand(symbols, rules, 100) == ids).all()
    for start, stop in ((0, 1), (17, 403), (4990, 5000), (0, 5000)):
        assert (token_files.ids_between(symbols, rules, lengths, 100, start, stop) == ids[start:stop]).all()


def test_words_are_encoded_once_whatever_mark_or_case_they_have(monkeypatch):
    import pyarrow as pa
    from tokenizers import Tokenizer

    name = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(name, encoding="utf-8") as source:
        encoder = token_files._Encoder(source.read(), 1)
    asked = []
    encode_words = encoder._encode_words
    monkeypatch.setattr(encoder, "_encode_words", lambda words: asked.extend(words) or encode_words(words))
    # Made up for this test: marks, letters that change when composed, odd spaces and a special token.
    texts = ["Lorem ipsum, lorem. Ipsum", "LOREM, ipsum.", None, "a,, a., .a 'S, \"a\".", "J\u030c j\u030c, \u0130. \u00a0x, y\u3000z",
             "<|endoftext|> lorem", "1, \u0663. \x1c\x00, </w>,"]
    monkeypatch.setattr(token_files, "CACHED_WORDS", 8)
    for _ in range(2):
        ids, sizes = encoder.encode(pa.array(texts))
        want = [[*Tokenizer.from_file(name).encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
        assert sizes.tolist() == [len(x) for x in want] and ids.tolist() == sum(want, [])
        assert encoder.encode(pa.array(texts[:2]))[0].tolist() == sum(want[:2], [])
    assert asked[:2] == ["lorem", "ipsum"] and len(encoder.words) <= 8 + len(asked)


def test_symbols_of_large_vocabularies_are_compressed_too():
    ids = np.tile(np.random.default_rng(3).integers(2, 1 << 30, 50), 40)
    symbols, rules = token_files.compress(ids, 1 << 30)
    assert len(symbols) < 0.1 * len(ids) and (token_files.expand(symbols, rules, 1 << 30) == ids).all()


def test_chat_layouts_become_the_same_turns(spark):
    # Records made up for this test.
    records = ['{"messages": [{"role": "user", "content": "hi ### </turn> \\\\"}, {"role": "assistant", "content": "yo"}]}',
               '{"conversations": [{"from": "human", "value": "hi ### </turn> \\\\"}, {"from": "gpt", "value": "yo"}]}',
               '{"prompt": "hi ### </turn> \\\\", "response": "yo"}', '{"instruction": "hi ### </turn> \\\\", "output": "yo"}',
               '{"other": 1}', "not json", None]
    table = spark.createDataFrame([(i, 0, r) for i, r in enumerate(records)], "c long, o long, r string")
    turns = chats.canonical_turns(table, "c", "o", "r")
    found = defaultdict(list)
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.step)):
        found[r.conv_id].append((r.role, r.text))
    assert all(found[i] == [("user", "hi ### </turn> \\"), ("assistant", "yo")] for i in range(4))
    assert all(found[i] == [(None, None)] for i in (4, 5, 6))
    written = chats.format_turns(turns.filter("layout is not null"))
    rows = chats.measure_conversations(written).collect()
    digest = hashlib.sha256("user\nhi ### </turn> \\\nassistant\nyo\n".encode()).hexdigest()
    assert len(rows) == 4 and all((r.n_turns, r.turns_sha256, r.loss_chars) == (2, digest, 2) for r in rows)
    assert chats.measure_conversations(written.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["", "###", "#####", "\\", "\\\\#", "</turn>", "<\\/turn>", "### a: b</turn>\n", "#\\##"])
def test_escaping_is_reversible(text):
    escaped = chats.escape(text)
    assert "###" not in escaped and "</turn>" not in escaped and chats.unescape(escaped) == text


def test_license_notices(spark, docs, none):
    rows = [(1, f"{prose(1, 300)} RELEASED under\nthe 'MIT' license! {prose(2, 300)}"), (2, "released under the license"),
            (3, "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0."), (4, None), (4, None)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (3, "CC-BY-NC-4.0"), (3, "Apache-2.0")}
    assert {r.first_word for r in found if r.doc_id == 1} == {300}
    assert licenses.find_licenses(docs).count() == 0 and licenses.find_licenses(none).count() == 0


def test_every_notice_is_retrieved_where_brute_force_finds_it(spark, none):
    def shingles(text):
        words = re.findall("[a-z0-9]+", text.lower())
        return [tuple(words[a:a + 5]) for a in range(len(words) - 4)]

    rows, want = [], set()
    for i, (_, notice) in enumerate(licenses.NOTICES):
        words = notice.split()
        changed = " ".join(words[:-3] + ["qqq"] + words[-2:])
        for key, text in ((2 * i, notice), (2 * i + 1, changed)):
            rows.append((key, f"{prose(i, 7 * i)} {text} {prose(i + 50, 90)}"))
            shares = {n: len(set(shingles(x)) & set(shingles(text))) / len(set(shingles(x))) for n, (_, x) in enumerate(licenses.NOTICES)}
            best = max(shares.values())
            want |= {(key, licenses.NOTICES[n][0], round(x, 9)) for n, x in shares.items() if x == best >= 0.8}
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.license, round(r.containment, 9)) for r in found.collect()} == want
    assert {"GPL", "LGPL", "AGPL"} <= {name for _, name, _ in want}


def test_language_model_counts_do_not_depend_on_run_length():
    rng = np.random.default_rng(2)
    model = hidden_markov.HiddenMarkovModel(rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * (hidden_markov.CLASSES + 1), 3).T)
    seen = [rng.integers(0, 50, n) for n in (1, 7, 8, 20, 41, 3)]
    whole = hidden_markov.expected_counts(seen, model, 1000)
    assert np.isclose(whole[:3].sum(), 6) and np.isclose(whole[3:12].sum(), 80 - 6)
    for run in (1, 4, 7):
        assert np.allclose(hidden_markov.expected_counts(seen, model, run), whole, atol=1e-3)


def test_quality_counts_and_verdicts(spark, docs, none, texts):
    rows = quality.judge_quality(docs).collect()
    want = Counter()
    for i, t, _ in texts:
        words, lines = (t or "").encode().split(), [x for x in (t or "").split("\n") if x.encode().split()]
        windows = Counter(tuple(words[a:a + 8]) for a in range(len(words) - 7))
        repeated = {b for a in range(len(words) - 7) if windows[tuple(words[a:a + 8])] > 1 for b in range(a, a + 8)}
        want[i, len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in t or ""),
             len(lines) - len(set(lines)), len(repeated)] += 1
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows) == want
    assert quality.judge_quality(none).count() == 0
    assert quality.drop_rejected(docs).columns == docs.columns
    good = [(i, prose(i, 80), "en", "s") for i in range(400)]
    junk = [(1000 + i, prose(i, 80).replace(" ", "$$ "), "en", "s") for i in range(20)]
    table = spark.createDataFrame(good + junk, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality.judge_quality(table).collect() if r.kept}
    assert len(kept & set(range(400))) >= 398 and not kept & set(range(1000, 1020))


def test_core_has_the_smallest_determinant_of_all_subsets(spark, tmp_path):
    # Nine ordinary texts and three alike far off; every set of nine of the twelve is tried.
    ordinary = [(300 + 7 * i, (i * 5) % 9 * 4, (i * 7) % 9 * 3, (i * 4) % 9 * 5) for i in range(9)]
    points = ordinary + [(900, 200 + i, 150, 190 - i) for i in range(3)]
    cells = spark.createDataFrame([("g", *p, 1) for p in points], ["grp", *quality.STATISTICS, "cell_n"])
    found = quality._core(cells, stage_writer(spark, str(tmp_path)), "core").collect()
    floor = np.diag([(f * quality.SCALE) ** 2 for f in quality.SPREAD_FLOOR])
    core = quality._chi2_quantile(0.75, 4)
    widen = 0.75 / quality._chi2(core, 6)
    best = min(itertools.combinations(points, 9), key=lambda chosen: np.linalg.det(
        np.cov(np.array(chosen, float).T, bias=True) * widen + floor))
    assert len(found) == 1 and found[0].n == 9
    assert np.allclose([found[0][f"m{i}"] for i in range(4)], np.mean(best, axis=0))


def test_quality_judges_small_groups_by_their_own_language(spark):
    # Made-up texts: a common language, and a rare one that has few spaces.
    def spaceless(seed: int) -> str:
        return " ".join(chr(0x4E00 + 30 * seed + j) * (25 + (seed + j) % 17) for j in range(30))

    common = [(i, prose(i, 80), "en", f"s{i % 4}") for i in range(400)]
    rare = [(1000 + i, spaceless(i), "zh", f"s{i % 3}") for i in range(60)]
    alone = [(2000, spaceless(99), "ja", None)]
    junk = [(3000 + i, prose(i, 80).replace(" ", "$$ "), "en", "tiny") for i in range(2)]
    table = spark.createDataFrame(common + rare + alone + junk, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality.judge_quality(table).collect() if r.kept}
    assert len([i for i in kept if i < 1000]) >= 398
    assert {i for i, *_ in rare + alone if i not in kept} == set() and not kept & {3000, 3001}


def test_chat_records_with_other_fields(spark):
    # Made-up chat records; the last three hold text in fields that no layout has.
    records = ['{"id": "x", "conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]}',
               '{"id": 3, "prompt": "a", "response": "b"}', '{"prompt": "a", "completion": "b"}',
               '{"role": "user", "content": "a"}', '{"body": "a"}']
    table = spark.createDataFrame(list(enumerate(records)), "id long, record string")
    written = chats.format_turns(chats.canonical_turns(table, "id", "id", "record")).collect()
    assert sorted((r.conv_id, *chats.read_turns(r.formatted)[0]) for r in written) == [
        (0, "assistant", "yo"), (0, "user", "hi"), (1, "assistant", "b"), (1, "user", "a")]
    assert {r.id for r in chats.unmatched_records(table, "record").collect()} == {2, 3, 4}


def test_language_model_starts_from_different_texts(spark, monkeypatch):
    # Made-up word hashes: one text with many copies comes first.
    rows = [(i, 0, [1, 2, 3]) for i in range(450)] + [(500 + i, i, [10 * i, 10 * i + 1]) for i in range(1, 9)]
    bags = []
    first = hidden_markov.first_model
    monkeypatch.setattr(hidden_markov, "first_model", lambda b, *rest: bags.append(b) or first(b, *rest))
    size = np.ones(hidden_markov.CLASSES + 1)
    hidden_markov.train(spark.createDataFrame(rows, "id long, text_hash long, h array<long>"), size / size.sum())
    assert len(bags[0]) == len(np.unique(bags[0], axis=0)) == 9
