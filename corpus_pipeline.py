"""From crawled documents to training tokens.

Quality rules drop junk, one document of each near-duplicate group stays,
documents with benchmark passages go, the sources are mixed to their target
weights, and the result is written as token ids. Each stage reads what the one
before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.decontamination import drop_contaminated
from cohortlens.llm.jobs import encode_documents
from cohortlens.llm.mixing import mix_sources
from cohortlens.llm.quality import drop_rejected
from cohortlens.llm.simhash import keep_one_per_group
from cohortlens.session import new_run_dir, stage_writer
from cohortlens.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_rejected(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_sources(docs)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encode_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mixing", source_mixing),
    ("token output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each returns."""
    stage = stage_writer(spark, new_run_dir(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, apply) in enumerate(STAGES):
        docs = stage(apply(spark, docs, sf_dir), f"stage{number}")
    return docs
