"""Score texts with a hidden Markov language model.

Words fall into a fixed number of classes by their hash. Latent states emit
classes; inside a class a word has its share of the training counts. So the
states stay small and are trained by Baum-Welch over all texts, while word
counts, which grow with the corpus, stay in tables. The score is the exact
likelihood of the whole token sequence by the scaled forward recursion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.rows import text_hash
from cohortlens.llm.text import lower_ascii, split_words
from cohortlens.session import new_run_dir, stage_writer

STATES = 6
CLASSES = 1 << 14
END = CLASSES  # the end of a text is a class of its own
PASSES = 3
# The states start from a clustering of this many texts; Baum-Welch then runs over all of them.
START_TEXTS = 400
PRIOR = 2000.0
# Training goes through longer texts in runs of this many tokens, side by side; the states carry over.
RUN_TOKENS = 4096
BATCH_TOKENS = 1 << 19
# Words with more than this share of all tokens are looked up by broadcast: there are at most 50,000.
COMMON_SHARE = 1 / 50_000


@dataclass
class HiddenMarkovModel:
    start: np.ndarray     # (states,)
    move: np.ndarray      # (states, states)
    emit: np.ndarray      # (classes + 1, states): probability of the class in each state


def _by_step(sequences: list[np.ndarray]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Batches of sequences, longest first: their numbers and the classes seen at each step."""
    order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
    at = 0
    while at < len(order):
        stop, total = at, 0
        while stop < len(order) and (stop == at or total + len(sequences[order[stop]]) <= BATCH_TOKENS):
            total += len(sequences[order[stop]])
            stop += 1
        chosen = order[at:stop]
        lengths = np.array([len(sequences[i]) for i in chosen])
        flat = np.concatenate([sequences[i] for i in chosen])
        starts = np.cumsum(lengths) - lengths
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
        yield np.array(chosen), [flat[starts[:n] + t] for t, n in enumerate(active)]
        at = stop


def log_likelihoods(sequences: list[np.ndarray], model: HiddenMarkovModel) -> np.ndarray:
    """log10 probability of each class sequence; only the current step is kept."""
    out = np.zeros(len(sequences))
    for chosen, steps in _by_step(sequences):
        total = np.zeros(len(chosen))
        forward = np.broadcast_to(model.start, (len(chosen), len(model.start)))
        for t, seen in enumerate(steps):
            forward = forward[:len(seen)] if t == 0 else forward[:len(seen)] @ model.move
            forward = forward * model.emit[seen]
            scale = forward.sum(axis=1)
            total[:len(seen)] += np.log10(scale)
            forward = forward / scale[:, None]
        out[chosen] = total
    return out


def _borders(runs: list[np.ndarray], opens: np.ndarray, model: HiddenMarkovModel) -> tuple[np.ndarray, np.ndarray]:
    """What the text before each run says about the state before it, and the text behind it about its last state.

    How states pass through a run is worked out for all runs side by side, then chained along each text.
    """
    k = len(model.start)
    before, behind = np.tile(model.start, (len(runs), 1)), np.ones((len(runs), k))
    parts = np.flatnonzero(~opens | ~np.append(opens[1:], True))  # runs of texts with several runs
    through = {}
    for chosen, steps in _by_step([runs[i] for i in parts]):
        passed = np.where(opens[parts[chosen]][:, None, None], np.eye(k), model.move)
        for t, seen in enumerate(steps):
            now = (passed[:len(seen)] if t == 0 else passed[:len(seen)] @ model.move) * model.emit[seen][:, None, :]
            passed[:len(seen)] = now / now.sum(axis=(1, 2))[:, None, None]
        through.update(zip(parts[chosen].tolist(), passed))
    for i in parts[~opens[parts]].tolist():
        now = before[i - 1] @ through[i - 1]
        before[i] = now / now.sum()
    for i in parts[~opens[parts]][::-1].tolist():
        now = through[i] @ behind[i]
        behind[i - 1] = now / now.sum()
    return before, behind


def expected_counts(sequences: list[np.ndarray], model: HiddenMarkovModel, run_tokens: int = RUN_TOKENS) -> np.ndarray:
    """Baum-Welch counts of whole sequences, flat: starts, then moves, then classes by state.

    Memory is bounded by ``run_tokens``, which does not change the counts.
    """
    k = len(model.start)
    runs = [s[a:a + run_tokens] for s in sequences for a in range(0, len(s), run_tokens)]
    opens = np.array([a == 0 for s in sequences for a in range(0, len(s), run_tokens)], bool)
    before_runs, behind_runs = (x.astype(np.float32) for x in _borders(runs, opens, model))
    move, emit = model.move.astype(np.float32), model.emit.astype(np.float32)
    starts, moves, classes = np.zeros(k), np.zeros((k, k)), np.zeros((CLASSES + 1, k))
    for chosen, steps in _by_step(runs):
        entry, first = before_runs[chosen], opens[chosen]
        forward = []
        for t, seen in enumerate(steps):
            now = np.where(first[:, None], entry, entry @ move) if t == 0 else forward[-1][:len(seen)] @ move
            now = now * emit[seen]
            forward.append(now / now.sum(axis=1)[:, None])
        later = np.zeros((0, k), np.float32)
        shares = []
        for t in range(len(steps) - 1, -1, -1):
            # What follows each run; of one that ends here, the rest of its text.
            backward = behind_runs[chosen[:len(steps[t])]]
            if len(later):
                backward[:len(later)] = later @ move.T
                before = forward[t][:len(later)]
                norm = ((before @ move) * later).sum(axis=1)
                moves += move * (before.T @ (later / norm[:, None]))
            share = forward[t] * backward
            share /= share.sum(axis=1)[:, None]
            shares.append(share)
            later = backward * emit[steps[t]]
            later /= later.sum(axis=1)[:, None]
        starts += shares[-1][first].sum(axis=0)
        before, later = entry[~first], later[~first]
        moves += move * (before.T @ (later / ((before @ move) * later).sum(axis=1)[:, None]))
        seen, share = np.concatenate(steps), np.concatenate(shares[::-1])
        for state in range(k):
            classes[:, state] += np.bincount(seen, share[:, state], CLASSES + 1)
    return np.concatenate((starts, moves.ravel(), classes.ravel()))


def estimate(counts: np.ndarray, overall: np.ndarray, states: int = STATES) -> HiddenMarkovModel:
    """The model of given counts; states lean towards the overall share of each class."""
    starts, moves = counts[:states] + 1, counts[states:states * (states + 1)].reshape(states, states) + 1
    classes = counts[states * (states + 1):].reshape(CLASSES + 1, states) + PRIOR * overall[:, None]
    return HiddenMarkovModel(starts / starts.sum(), moves / moves.sum(axis=1)[:, None], classes / classes.sum(axis=0))


def first_model(bags: np.ndarray, overall: np.ndarray, states: int = STATES) -> HiddenMarkovModel:
    """States from texts (class counts) that differ most, refined as a mixture of whole texts."""
    if len(bags) == 0:
        return estimate(np.zeros(states * (states + 1) + (CLASSES + 1) * states), overall, states)
    scaled = np.sqrt(bags / np.maximum(bags.sum(axis=1), 1)[:, None])
    picked = [int(bags.sum(axis=1).argmax())]
    while len(picked) < states:
        picked.append(int((scaled @ scaled[picked].T).max(axis=1).argmin()))
    member = np.eye(states)[(scaled @ scaled[picked].T).argmax(axis=1)]
    for _ in range(10):
        emit = bags.T @ member + 50 * overall[:, None]
        emit /= emit.sum(axis=0)
        fit = bags @ np.log(emit) + np.log(member.mean(axis=0) + 1e-6)
        member = np.exp(fit - fit.max(axis=1)[:, None])
        member /= member.sum(axis=1)[:, None]
    weight = bags.sum()
    stay = np.full((states, states), 0.02 / states) + np.eye(states) * 0.98
    return estimate(np.concatenate((member.sum(axis=0), (stay * weight / states).ravel(), (bags.T @ member).ravel())),
                    overall, states)


def _sequences(column: pa.Array) -> list[np.ndarray]:
    """The class sequence of each text, with its end, from the hashes of its words."""
    offsets = column.offsets.to_numpy().astype(np.int64) - column.offsets[0].as_py()
    classes = (column.flatten().to_numpy(zero_copy_only=False) & (CLASSES - 1)).astype(np.int64)
    flat, ends = np.insert(classes, offsets[1:], END), offsets + np.arange(len(offsets))
    return [flat[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def train(texts: DataFrame, overall: np.ndarray) -> HiddenMarkovModel:
    """Baum-Welch over a stored table with the word hashes ``h``: every pass sums counts of all partitions."""
    spark = texts.sparkSession
    # Copies of one text would give several states the same start.
    chosen = texts.select("text_hash").distinct().orderBy("text_hash").limit(START_TEXTS)
    few = texts.join(F.broadcast(chosen), "text_hash").groupBy(F.col("text_hash").alias("text")).agg(
        F.first("h").alias("h")).select("text", F.explode("h").alias("h")).groupBy(
        "text", F.pmod("h", F.lit(CLASSES)).cast("int").alias("class")).agg(
        F.count("*").alias("n")).toPandas().sort_values(["text", "class"])
    bags = np.zeros((few["text"].nunique(), CLASSES + 1), np.float32)
    bags[pd.factorize(few["text"])[0], few["class"]] = few["n"]
    model = first_model(bags, overall)
    for _ in range(PASSES):
        shared = spark.sparkContext.broadcast(model)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: np.ndarray | float = 0.0
            for batch in batches:
                total = total + expected_counts(_sequences(batch.column(0)), shared.value)
            if isinstance(total, np.ndarray):
                at = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["cell", "n"])

        sums = texts.select("h").mapInArrow(count, "cell long, n double").groupBy("cell").agg(
            F.sum("n").alias("n")).toPandas()
        counts = np.zeros(STATES * (STATES + 1) + (CLASSES + 1) * STATES)
        counts[sums["cell"].to_numpy(np.int64)] = sums["n"]
        model = estimate(counts, overall)
    return model


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 7,
                held_out_fold: int = 2) -> DataFrame:
    """log10 probability of every whole text, with a model of the texts outside one fold.

    A text's fold is the CRC-32 of its id modulo ``folds``; rows with a NULL id are held out. Tokens are
    the words, with A-Z as a-z, and one end. Returns one row per input row: ``id_col``, held_out, n_tokens, n_known (in
    the training texts), train_tokens, base_score (independent words with add-one counts) and score. NULL
    and empty texts are just an end. Without training texts all words are unknown. Repeated rows get equal results.
    """
    spark = docs.sparkSession
    stage = stage_writer(spark, new_run_dir(spark, "language_model"))
    fold = F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
    texts = docs.select(F.col(id_col).alias("id"), text_hash(F.col(text_col)).alias("text_hash"),
                        F.coalesce(fold == held_out_fold, F.lit(True)).alias("held_out"),
                        F.transform(split_words(lower_ascii(F.coalesce(F.col(text_col), F.lit("")))), lambda w: F.xxhash64(w)).alias("h"))
    texts = stage(texts, "texts", compression="zstd")

    known = stage(texts.filter(~F.col("held_out")).select(F.explode("h").alias("h")).groupBy("h").agg(
        F.count("*").alias("c")), "words")
    of_class = F.pmod("h", F.lit(CLASSES))
    table = known.groupBy(of_class.cast("int").alias("class")).agg(F.sum("c").alias("n"), F.count("*").alias("v")).toPandas()

    trained = texts.filter(~F.col("held_out"))
    ends = trained.count()
    # The end is one more known token, unless nothing is.
    n_train, vocabulary = int(table["n"].sum()) + ends, int(table["v"].sum()) + (ends > 0)
    size = np.ones(CLASSES + 1)
    size[table["class"].to_numpy(np.int64)] += table["n"] + table["v"]
    size[END] = ends + 1
    model = train(trained, size / size.sum())

    # Inside its class a word has probability (c + 1) / (n + v + 1); the end is alone in its class.
    inside = np.log10(size)
    inside[END] = 0.0
    shared = spark.sparkContext.broadcast((model, inside))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, inside = shared.value
        for batch in batches:
            sequences = _sequences(batch.column("h"))
            found = log_likelihoods(sequences, model) - np.array([inside[s].sum() for s in sequences])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_hash"), batch.column("held_out"),
                 pa.array([len(s) for s in sequences], pa.int64()), pa.array(found, pa.float64())],
                names=["id", "text_hash", "held_out", "n_tokens", "of_classes"])

    id_type = texts.schema["id"].dataType.simpleString()
    scored = texts.mapInArrow(score, f"id {id_type}, text_hash long, held_out boolean, n_tokens long, of_classes double")

    # log10(c + 1) of every word: common words by broadcast, the others by a join on the word.
    common = known.filter(F.col("c") > COMMON_SHARE * n_train).withColumnRenamed("c", "common_c")
    key = F.xxhash64(F.coalesce(F.col("id").cast("string"), F.lit("")), "text_hash").alias("key")
    words = texts.select(key, F.explode(F.concat("h", F.array(F.lit(None).cast("long")))).alias("h")).join(
        F.broadcast(common), "h", "left")
    # Every row of a document brings one end; repeated rows bring several.
    is_end = F.col("h").isNull()
    rare = words.filter(F.col("common_c").isNull() & ~is_end).join(
        known.filter(F.col("c") <= COMMON_SHARE * n_train), "h").select("key", "c", F.lit(False).alias("end"))
    often = words.filter(F.col("common_c").isNotNull() | is_end).select("key", F.col("common_c").alias("c"), is_end.alias("end"))

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key").agg(F.sum(F.coalesce(F.log10(F.col("c") + 1), F.lit(0.0))).alias("logs"),
                                       F.count("c").alias("known"), F.count_if("end").alias("rows"))

    sums = summed(often).unionByName(summed(rare)).groupBy("key").agg(
        (F.sum("logs") / F.sum("rows")).alias("logs"), (F.sum("known") / F.sum("rows")).cast("long").alias("known"))
    joined = stage(scored, "scored").withColumn("key", key).join(sums, "key")
    unknown = float(np.log10(n_train + vocabulary + 1))
    return joined.select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("known") + int(ends > 0)).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("logs") + float(np.log10(ends + 1)) - F.col("n_tokens") * unknown).alias("base_score"),
        (F.col("logs") + F.col("of_classes")).alias("score"))
