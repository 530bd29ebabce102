"""Jobs over the tables of a data folder, each with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.decontamination import find_benchmark_words
from cohortlens.llm.hidden_markov import score_texts
from cohortlens.llm.language import identify_languages
from cohortlens.llm.licenses import find_licenses
from cohortlens.llm.mixing import measure_mix
from cohortlens.llm.quality import judge_quality
from cohortlens.llm.repeats import measure_repeats
from cohortlens.llm.search import search_documents
from cohortlens.llm.simhash import group_near_duplicates
from cohortlens.llm.token_files import measure_token_files, write_token_files
from cohortlens.session import new_run_dir
from cohortlens.sources.tables import read_table


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with almost the same word shingles."""
    return group_near_duplicates(read_table(spark, root, "documents")).drop("text_hash", "root")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into the training mix."""
    return measure_mix(read_table(spark, root, "documents"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that repeat passages of the benchmark items."""
    return find_benchmark_words(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).drop(
        "text_hash")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and quality verdict of each document."""
    return judge_quality(read_table(spark, root, "documents")).drop("text_hash")


def default_tokenizer() -> str:
    """The word-level BPE definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write documents as token files and report position, length and checksum of each, as read back."""
    spark = docs.sparkSession
    path = os.path.join(new_run_dir(spark, "tokens"), "ids")
    write_token_files(docs, path, tokenizer_file or default_tokenizer())
    return measure_token_files(spark.read.parquet(path))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token ids: where each starts, its length and checksum."""
    return encode_documents(read_table(spark, root, "documents"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices found in the documents."""
    return find_licenses(read_table(spark, root, "documents")).drop("text_hash")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of each document under a hidden Markov language model."""
    return score_texts(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document."""
    return identify_languages(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each document that lie in passages which occur elsewhere too."""
    return measure_repeats(read_table(spark, root, "documents"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents closest to each benchmark item by their terms."""
    return search_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
