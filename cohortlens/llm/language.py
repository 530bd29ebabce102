"""Language identification by sparse logistic regression on character n-grams.

The features of a text are TF-IDF weights of its character 1- to 3-grams,
hashed into a fixed number of columns. Weights are trained with the
follow-the-regularised-leader rule under an elastic-net penalty, and the scores
are calibrated with a temperature on texts left out of the training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COLUMNS = 1 << 16
ORDERS = 3
PIECE = 1 << 20
# Texts per language that train the classifier; document frequencies come from all labelled texts.
TEXTS_PER_LANGUAGE = 1000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.002, 0.001
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Languages, one weight per column and language (IDF included), biases and temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def ngram_columns(text: str) -> Iterator[np.ndarray]:
    """Column numbers of all n-grams of a lower-cased text, in pieces."""
    lowered = text.lower()
    for at in range(0, len(lowered), PIECE):
        codes = np.frombuffer(lowered[at:at + PIECE + ORDERS - 1].encode("utf-32-le", "surrogatepass"), "<u4")
        own = min(PIECE, len(lowered) - at)
        mixed = np.zeros(len(codes), np.uint32)
        for order in range(min(ORDERS, len(codes))):
            mixed = mixed[:len(codes) - order] * np.uint32(0x01000193) ^ codes[order:]
            yield ((mixed[:own] + np.uint32(order)) * np.uint32(0x9E3779B1)) >> np.uint32(16)


def ngram_counts(text: str) -> np.ndarray:
    counts = np.zeros(COLUMNS, np.int64)
    for columns in ngram_columns(text):
        counts += np.bincount(columns, minlength=COLUMNS)
    return counts


def train(examples: list[tuple[str, np.ndarray, np.ndarray]], idf: np.ndarray) -> LanguageModel:
    """Fit on (language, columns, counts); every fifth example only sets the temperature."""
    languages = sorted({language for language, _, _ in examples})
    size = len(languages)
    z, n = np.zeros((COLUMNS + 1, size)), np.zeros((COLUMNS + 1, size))
    weights = np.zeros((COLUMNS + 1, size))
    vectors = []
    for language, columns, counts in examples:
        # The last column is the bias.
        values = np.append(counts / counts.sum() * idf[columns] * 10, 1.0)
        vectors.append((languages.index(language), np.append(columns, COLUMNS), values))
    order = np.random.default_rng(1)
    fitted = [i for i in range(len(vectors)) if i % 5 or len(vectors) < 5]
    for _ in range(EPOCHS):
        for i in order.permutation(fitted):
            label, at, values = vectors[i]
            logits = values @ weights[at]
            chance = np.exp(logits - logits.max())
            chance /= chance.sum()
            chance[label] -= 1
            gradient = values[:, None] * chance
            squares = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / ALPHA * weights[at]
            n[at] = squares
            weights[at] = np.where(np.abs(z[at]) > L1, -(z[at] - np.sign(z[at]) * L1) / (
                (BETA + np.sqrt(squares)) / ALPHA + L2), 0.0)
    left_out = [v for i, v in enumerate(vectors) if i % 5 == 0]
    logits = np.array([values @ weights[at] for _, at, values in left_out]).reshape(-1, max(size, 1))
    labels = np.array([label for label, _, _ in left_out], np.int64)

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        top = scaled.max(axis=1)
        total = np.log(np.exp(scaled - top[:, None]).sum(axis=1)) + top
        return float((total - scaled[np.arange(len(labels)), labels]).mean()) if len(labels) else 0.0

    temperature = min(np.geomspace(0.02, 20, 60), key=loss)
    return LanguageModel(languages, (weights[:-1] * idf[:, None] * 10).astype(np.float32), weights[-1], float(temperature))


def predict(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """(language, probability); ``und`` with probability 0 for a text without a letter."""
    if not text or not model.languages or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    total, seen = np.zeros(len(model.languages)), 0
    for columns in ngram_columns(text):
        total += np.bincount(columns, minlength=COLUMNS) @ model.weights
        seen += len(columns)
    logits = (total / seen + model.bias) / model.temperature
    chance = np.exp(logits - logits.max())
    best = int(chance.argmax())
    return model.languages[best], float(chance[best] / chance.sum())


def train_on(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang") -> LanguageModel:
    """Train on labelled documents.

    Document frequencies count every labelled text. The weights are fitted on at most 1000 texts per
    language, those with the smallest hash of their id. Rows with a NULL text or language are left out.
    """
    spark = docs.sparkSession
    labelled = docs.filter(F.col(text_col).isNotNull() & F.col(language_col).isNotNull())

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, texts = np.zeros(COLUMNS + 1, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                found[:-1] += ngram_counts(text) > 0
                texts += 1
        found[-1] = texts
        at = np.flatnonzero(found)
        yield pd.DataFrame({"column": at, "n": found[at]})

    totals = labelled.select(F.col(text_col).alias("text")).mapInPandas(frequencies, "column long, n long").groupBy(
        "column").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(COLUMNS + 1)
    frequency[totals["column"].to_numpy(np.int64)] = totals["n"]
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1

    # The choice reads only ids and languages; the texts of the chosen few are joined to it. Only hashes that
    # are small enough for four times the texts wanted are ranked, however many a language has. The table of sizes
    # has a row per language, like the model.
    drawn = labelled.select(F.col(id_col).alias("id"), F.col(language_col).alias("language"),
                            F.xxhash64(F.col(id_col).cast("string")).alias("drawn"))
    sizes = drawn.groupBy("language").agg(F.count("*").alias("n"))
    order = F.row_number().over(Window.partitionBy("language").orderBy("drawn", "id"))
    chosen = drawn.join(F.broadcast(sizes), "language").filter(
        F.col("drawn") <= 2.0 ** 64 * 4 * TEXTS_PER_LANGUAGE / F.col("n") - 2.0 ** 63).withColumn("place", order).filter(
        F.col("place") <= TEXTS_PER_LANGUAGE)
    texts = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen.select("id", "language")), "id")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, language, text in zip(batch["id"], batch["language"], batch["text"]):
                counts = ngram_counts(text)
                at = np.flatnonzero(counts)
                if len(at):
                    yield pd.DataFrame({"id": [str(key)], "language": [language], "columns": [at.astype("<u4").tobytes()],
                                        "counts": [counts[at].astype("<u4").tobytes()]})

    rows = texts.mapInPandas(counted, "id string, language string, columns binary, counts binary").collect()
    rows.sort(key=lambda row: (row["id"], row["language"], row["columns"]))
    return train([(row["language"], np.frombuffer(row["columns"], "<u4"), np.frombuffer(row["counts"], "<u4"))
                  for row in rows], idf)


def predicted_language(text: Column, model: LanguageModel, docs: DataFrame) -> Column:
    """Struct (lang_pred, score) of a text column of ``docs``; uses the whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([predict(t, shared.value) for t in texts], columns=["lang_pred", "score"])

    return F.pandas_udf(run, "lang_pred string, score double")(text)


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang",
                       folds: int = 4, held_out_fold: int = 2) -> DataFrame:
    """Predict the language of every document with a model of those outside one fold.

    A document's fold is the CRC-32 of its id modulo ``folds``. Returns one row
    per input row: ``id_col``, held_out, lang_pred and score. Texts that are
    NULL or have no letter are ``und`` with score 0, and so is everything if no
    labelled text exists. Rows with a NULL id are held out. Repeated rows get equal results.
    """
    fold = F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
    held_out = F.coalesce(fold == held_out_fold, F.lit(True))
    model = train_on(docs.filter(~held_out), id_col, text_col, language_col)
    return docs.select(F.col(id_col), held_out.alias("held_out"),
                       predicted_language(F.col(text_col), model, docs).alias("p")).select(id_col, "held_out", "p.*")
