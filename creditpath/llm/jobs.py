"""The corpus operators on a folder of Parquet tables; each job takes (spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpath.llm import byte_dedup, decontaminate, hmm, language, packing, passage_dedup, pii, quality, secret_scan, simhash


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer that packing counts with, in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def remove_repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without 50-byte strings that an earlier one holds."""
    return byte_dedup.remove_repeated_bytes(read(spark, base_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontaminate.benchmark_overlaps(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def score_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability of each document under a hidden Markov model and under word counts."""
    return hmm.score_texts(read(spark, base_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without 50-word passages that an earlier one holds."""
    return passage_dedup.remove_repeated_passages(read(spark, base_dir, "documents"))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of each document and whether it is worth keeping."""
    return quality.quality_rules(read(spark, base_dir, "documents"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    return pii.span_digest(read(spark, base_dir, "documents"))


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document in sequences of 4,096 tokens."""
    return packing.pack(read(spark, base_dir, "documents"), tokenizer_path())


def find_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every secret in the documents."""
    model = secret_scan.train(secret_scan.labelled_findings(spark))
    return secret_scan.find_secrets(read(spark, base_dir, "documents"), model).drop("text_hash")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint of each document and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(read(spark, base_dir, "documents"))


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document; one id in three is kept from training."""
    return language.predict_languages(read(spark, base_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
