"""Copies found through the stream's state, against grouping the texts in Python."""

import hashlib
import os
from collections import defaultdict
from pathlib import Path

from pyspark.sql import functions as F

from netscope.llm import exact_dedup

TEXTS = ["a b", "a b", None, "", "A b", "a b ", "é", "é", "é", "x" * 50000, "x" * 50000, "x" * 49999 + "y"]


def expected(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    return sorted((i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
                   hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)


def test_labels_match_grouping(spark, documents, scratch):
    documents(TEXTS).write.parquet(f"{scratch}/d")
    got = exact_dedup.label_copies(spark, f"{scratch}/d").collect()
    assert sorted(map(tuple, got)) == expected(list(enumerate(TEXTS)))


def test_full_texts_are_compared_when_digests_collide(spark, documents, scratch):
    documents(TEXTS).write.parquet(f"{scratch}/d")
    weak = lambda text: F.substring(F.sha2(text, 256), 1, 1)
    got = exact_dedup.label_copies(spark, f"{scratch}/d", digest=weak).collect()
    assert sorted(tuple(r)[:4] for r in got) == [r[:4] for r in expected(list(enumerate(TEXTS)))]


def test_later_files_meet_the_kept_state(spark, documents, scratch):
    documents(["old", "other"]).write.parquet(f"{scratch}/d")
    exact_dedup.label_copies(spark, f"{scratch}/d", checkpoint=f"{scratch}/state").collect()
    documents(["old", "new"], first=10).write.mode("append").parquet(f"{scratch}/d")
    got = exact_dedup.label_copies(spark, f"{scratch}/d", checkpoint=f"{scratch}/state").collect()
    assert sorted(tuple(r)[:4] for r in got) == [(0, 10, 2, False), (1, 1, 1, True), (10, 10, 2, True),
                                                 (11, 11, 1, True)]


def test_old_files_that_come_later_count(spark, documents, scratch):
    documents(["old", "other"]).write.parquet(f"{scratch}/d")
    exact_dedup.label_copies(spark, f"{scratch}/d", checkpoint=f"{scratch}/state").collect()
    before = set(Path(scratch, "d").glob("*.parquet"))
    documents(["old", "new"], first=10).write.mode("append").parquet(f"{scratch}/d")
    for file in set(Path(scratch, "d").glob("*.parquet")) - before:
        os.utime(file, (10**9, 10**9))
    got = exact_dedup.label_copies(spark, f"{scratch}/d", checkpoint=f"{scratch}/state").collect()
    assert sorted(r.id for r in got) == [0, 1, 10, 11]


def test_dropping_keeps_columns_and_one_of_repeated_rows(spark, documents):
    docs = documents(["same", "same", "same", None], ids=[3, 7, 7, 9]).withColumn("digest", F.lit("clash"))
    kept = exact_dedup.drop_copies(spark, docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.digest) for r in kept.collect()) == [(7, "same", "clash"), (9, None, "clash")]
    assert exact_dedup.drop_copies(spark, docs.limit(0)).count() == 0


def test_whole_tables_are_read_in_place(spark, documents, scratch):
    documents(["a"]).write.parquet(f"{scratch}/d")
    docs = spark.read.parquet(f"{scratch}/d")
    assert exact_dedup.stored_path(spark, docs).endswith(f"{scratch}/d")
    assert not exact_dedup.stored_path(spark, docs.filter("doc_id > 0")).endswith(f"{scratch}/d")


def test_hot_texts_are_labelled_like_others(spark, documents, scratch):
    texts = ["hot"] * 300 + ["warm"] * 150 + ["cold", "cold", "single"]
    documents(texts).repartition(5).write.parquet(f"{scratch}/d")
    for digest in (exact_dedup.sha256, lambda text: F.substring(F.sha2(text, 256), 1, 1)):
        got = exact_dedup.label_copies(spark, f"{scratch}/d", digest=digest).collect()
        assert sorted(tuple(r)[:4] for r in got) == [r[:4] for r in expected(list(enumerate(texts)))]
