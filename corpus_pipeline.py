"""From raw documents to packed training sequences.

Documents of low quality go first, then copies, near-copies and documents with benchmark
passages; what is left is tokenized and packed. Each stage reads what the one before it kept
from Parquet, so a run survives lost executors and can be taken up at any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netscope.llm import decontamination, exact_dedup, quality, queries, simhash, tables


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones accepts."""
    model = quality.train(docs, tables.read(spark, data_dir, "labels"))
    return quality.score(docs, model).filter(F.col("score") >= quality.THRESHOLD).select("document.*")


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(spark, docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates. One without an id
    stays if nothing is near it."""
    stays = simhash.near_duplicates(spark, docs).filter("id <=> component_id")
    return docs.join(stays, docs["doc_id"].eqNullSafe(stays["id"]), "left_semi")


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth are benchmark passages."""
    found = decontamination.benchmark_passages(spark, docs, tables.read(spark, data_dir, "benchmark"))
    return found.filter(~decontamination.is_contaminated(F.col("n_words"), F.col("n_hit"))).select("document.*")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces placed in training sequences."""
    return queries.pack_with_default_tokenizer(docs)


STAGES = [
    ("quality", good_quality),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``data_dir``."""
    docs = tables.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = tables.written(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
