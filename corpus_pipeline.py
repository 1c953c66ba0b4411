"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, as a table, and returns the table for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruletag.llm.decontamination import find_leaks
from ruletag.llm.near_duplicates import near_duplicate_components
from ruletag.llm.packing import pack_documents
from ruletag.llm.perplexity_filter import judge_quality
from ruletag.llm.personal_data import find_personal_data
from ruletag.llm.tables import few_ids, read_table, stored


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like trusted text of their language."""
    rejected = judge_quality(docs, read_table(spark, sf_dir, "labels")).where("NOT kept")
    return docs.join(few_ids(rejected.select("doc_id"), "rejected-ids"), "doc_id", "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    others = near_duplicate_components(docs).where("doc_id != component_id")
    return docs.join(few_ids(others.select("doc_id"), "duplicate-ids"), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(few_ids(leaks, "leaked-ids"), "doc_id", "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return find_personal_data(docs, redact=True, keep=["lang", "source"]).select(
        "doc_id", "text", "lang", "source", F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
