"""From raw documents to packed training sequences.

Each stage takes (spark, docs, base_dir). Its result is written and read again before the
next one, so a stage that fails can be run again alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpath.llm import decontaminate, jobs, packing, quality, secret_scan, simhash
from creditpath.llm.storage import stored


def quality_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fill a host's pages.

    Null, empty and very short texts fail the rules. Repeated rows are judged alike.
    """
    own_id = "own_id"
    while own_id in map(str.lower, docs.columns):
        own_id += "_"
    kept = quality.quality_rules(docs.withColumn(own_id, F.col("doc_id")), with_rest=True).where("kept")
    new = {"doc_id": F.col(f"rest.{own_id}"), "text": F.col("text"), "n_chars": F.length("text")}
    return kept.select([new.get(c, F.col(f"rest.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def by_text(docs: DataFrame) -> DataFrame:
    """The texts, named by their hashes, since ids can be missing or repeated."""
    return docs.select(F.xxhash64("text").alias("doc_id"), "text")


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; one without an id if none has any.

    Texts without a word, null ones included, are near-duplicates of each other. Of repeated rows, one stays.
    """
    groups = simhash.near_duplicates(by_text(docs)).select(F.col("doc_id").alias("text_hash"), "component_id").distinct()
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("first_id"), F.xxhash64("text").alias("first_hash"))).alias("first")
    texts = docs.groupBy(F.xxhash64("text").alias("text_hash")).agg(least)
    firsts = texts.join(groups, "text_hash").groupBy("component_id").agg(F.min("first").alias("first")).select("first.*")
    same = F.col("docs.doc_id").eqNullSafe(F.col("firsts.first_id")) & (F.xxhash64("docs.text") == F.col("firsts.first_hash"))
    return docs.alias("docs").join(firsts.alias("firsts"), same, "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])


def benchmark_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages of the benchmark; null and empty texts have none."""
    found = decontaminate.benchmark_overlaps(by_text(docs), jobs.read(spark, base_dir, "benchmark")).select(F.col("doc_id").alias("text_hash"))
    same = F.xxhash64("docs.text") == F.col("found.text_hash")
    return docs.alias("docs").join(found.alias("found"), same, "left_anti").select(docs.columns)


def secret_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with secrets replaced; null and empty texts stay as they are."""
    return secret_scan.without_secrets(docs, secret_scan.train(secret_scan.labelled_findings(spark)))


def packing_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The place of each document in the training sequences; a null or empty text is one end token."""
    return packing.pack(docs, jobs.tokenizer_path())


STAGES = [
    ("quality rules", quality_stage),
    ("near-duplicates", near_duplicate_stage),
    ("benchmark passages", benchmark_stage),
    ("secrets", secret_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = jobs.read(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir))
    return docs
