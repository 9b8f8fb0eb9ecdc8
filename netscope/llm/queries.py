"""Each corpus operator applied to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netscope.llm import (centroids, decontamination, exact_dedup, fm_index, html_text, labelled, packing,
                          periodic_runs, personal_data, quality, simhash, suffix_dedup, tables, token_counts, toxicity)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with equal texts: which one stays, and how many there are."""
    return exact_dedup.label_copies(spark, f"{data_dir}/documents.parquet").select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def pack_with_default_tokenizer(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents packed with the lower-case word tokenizer of ``tokenizer_dir`` or $TOKENIZER_DIR."""
    return packing.pack(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed into training sequences of 4096."""
    return pack_with_default_tokenizer(tables.read(spark, data_dir, "documents")).select(
        F.col("key").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(spark, tables.read(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of 13 words that a benchmark item contains."""
    found = decontamination.benchmark_passages(spark, tables.read(spark, data_dir, "documents"),
                                               tables.read(spark, data_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is to be labelled good, learnt from four fifths of the labels."""
    docs = tables.read(spark, data_dir, "documents")
    scored = quality.score(docs, quality.train(docs, tables.read(spark, data_dir, "labels")))
    return scored.select(F.col("id").alias("doc_id"), (labelled.fold(F.col("id")) == 0).alias("held_out"), "score",
                         (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is to be labelled toxic, learnt from four fifths of the labels."""
    docs = tables.read(spark, data_dir, "documents")
    scored = toxicity.score(docs, toxicity.train(docs, tables.read(spark, data_dir, "labels")))
    return scored.select(F.col("id").alias("doc_id"), (labelled.fold(F.col("id")) == 0).alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = html_text.main_texts(tables.read(spark, data_dir, "pages"), keep=("url",))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts.count_by_line(tables.read(spark, data_dir, "documents"), path).select(
        F.col("id").alias("doc_id"), "line", "start", "end", "n_tokens")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses, numbers and disclosing words in every document, as spans."""
    found = personal_data.personal_spans(spark, tables.read(spark, data_dir, "documents"))
    counts = {f"n_{kind}": F.expr(f"cast(size(filter(base, x -> x.kind = '{kind}')) as long)") for kind in personal_data.PATTERNS}
    return found.withColumns(counts).select(F.col("id").alias("doc_id"), *counts, F.sha2(personal_data.listed("base"), 256).alias("base_sha256"),
                                            personal_data.listed("spans").alias("spans"))


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere."""
    return fm_index.drop_repeated_words(spark, tables.read(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), F.col("n_elements").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def texts_without_earlier_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that earlier documents have."""
    return suffix_dedup.drop_repeated_bytes(spark, tables.read(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), F.col("n_elements").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def longest_runs(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its longest one, and digests of all runs and of
    the text with each run cut to its first period."""
    found = periodic_runs.collapse_runs(docs).withColumn("longest", F.array_max(F.transform(
        "runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period")))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        length.alias("length"), period.alias("period"), F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its cluster, by k-means on whole numbers."""
    found = centroids.cluster(spark, tables.read(spark, data_dir, "embeddings"))
    return found.select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"))
