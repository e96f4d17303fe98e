"""Prepare a text corpus for training: filter, deduplicate, redact, pack.

Each stage takes the documents that the stage before it wrote.  ``run`` applies
them all to ``<data_dir>/documents.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import packing, passages, pii, quality, simhash
from starloom.session import stage_table


def _with_length(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, their text length brought up to date."""
    return changed.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, whose cutoffs come from the labelled documents."""
    return quality.drop_low_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the long passages that an earlier document holds too."""
    return _with_length(docs, passages.drop_repeated_passages(docs))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose personal data is replaced by its kind."""
    return _with_length(docs, pii.redact_personal_data(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("personal data", personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages; each result is written to the shared folder and read by the next stage."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stage_table(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)
