"""Features against a plain count, and accuracy on documents that training did not see."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from netscope.llm import labelled, quality, tables


def test_features_do_not_cross_texts():
    texts = ["", "abc", "été été x", "", "a", "abc", "日本 語"]
    found, at = quality.features(pa.array(texts))
    for i, text in enumerate(texts):
        grams = sum(max(0, len(text) - n + 1) for n in quality.GRAMS)
        words = text.split()
        again = sum(a == b for a, b in zip(words, words[1:]))
        assert at[i + 1] - at[i] == grams + len(words) + again
        alone, _ = quality.features(pa.array([text]))
        assert Counter(found[at[i]:at[i + 1]].tolist()) == Counter(alone.tolist())


def test_unseen_documents_are_told_apart(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = tables.read(spark, folder, "documents"), tables.read(spark, folder, "labels")
    scored = quality.score(docs, quality.train(docs, labels)).join(labels.withColumnRenamed("doc_id", "id"), "id")
    rows = scored.filter(labelled.fold(F.col("id")) == 0).select("score", "quality").collect()
    right = {q: np.mean([(r.score >= quality.THRESHOLD) == q for r in rows if r.quality == q]) for q in (0, 1)}
    assert right[1] > 0.99 and right[0] > 0.9


def test_odd_rows_and_few_labels(spark, documents):
    docs = documents([None, "", "good text here", "!!!! ????", "good text here"] * 4).withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(i, None if i == 4 else i % 5 // 3, 0) for i in range(20)],
                                   "doc_id long, quality int, toxic int")
    rows = quality.score(docs, quality.train(docs, labels)).collect()
    assert len(rows) == 20 and all(0 <= r.score <= 1 and r.document.score == "clash" for r in rows)
    for kept, expected in (("quality = 1", 1.0), ("quality = 0", 0.0), ("false", 1.0)):
        model = quality.train(docs, labels.filter(kept))
        assert {r.score for r in quality.score(docs, model).collect()} == {expected}
    assert quality.score(docs.limit(0), quality.train(docs, labels)).count() == 0
