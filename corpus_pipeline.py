"""Cleaning a document table for training: toxic documents go, one document of each
near-duplicate group stays, benchmark passages' documents go, and the rest is tokenized.

Each stage gets the previous stage's written result, so a stopped run costs one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from keeltrail.llm.byte_bpe import encode, read_ranks
from keeltrail.llm.decontaminate import drop_contaminated
from keeltrail.llm.near_duplicates import drop_near_duplicates
from keeltrail.llm.toxicity import score_toxicity, train_toxicity
from keeltrail.session import fresh_dir, read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with ``token_ids``, by the rank file in the folder ``TOKENIZER_DIR``."""
    return encode(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_copies),
    ("benchmark decontamination", without_benchmarks),
    ("tokenization", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages applied to ``documents``; returns the last one's result."""
    place, docs = fresh_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{place}/{i}")
        docs = spark.read.parquet(f"{place}/{i}")
    return docs
