"""What clauses do, word by word, and accuracy on documents that training did not see.

All sentences are made up for the tests.
"""

import os
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from netscope.llm import labelled, tables, toxicity


def kinds(text):
    found = toxicity.Lexicon.of({}).clauses(pa.array([text]))[0]
    return {kind for kind, strength in zip(toxicity.KINDS, found) if strength}


@pytest.mark.parametrize("text, expected", [
    ("What a stupid idea", {"insult"}),
    ("You IDIOT!", {"aimed insult"}),
    ("You came. What an idiot", {"insult"}),
    ("That is not stupid", {"denied insult"}),
    ("She said it was trash, you clown", {"reported insult", "aimed insult"}),
    ("I will hurt you", {"threat", "aimed threat"}),
    ("They never hurt anybody", {"denied threat"}),
    ("You and they are kind", set()), ("", set()), ("idiotic", set()),
])
def test_clauses(text, expected):
    assert kinds(text) == expected


def test_composed_grammar_equals_its_rules_in_turn():
    rules = [toxicity.DENIED, toxicity.REPORTED, toxicity.AIMED_INSULT, toxicity.AIMED_THREAT]
    for symbols in product(toxicity.VOCABULARY, repeat=5):
        state, states = toxicity.GRAMMAR.start, [rule.start for rule in rules]
        for symbol in symbols:
            state, out = toxicity.GRAMMAR.step(state, symbol)
            for i, rule in enumerate(rules):
                states[i], symbol = rule.step(states[i], symbol)
            assert out == symbol


def test_texts_do_not_mix():
    texts = ["you", "idiot", None, "not", "", "trash. You", "scum"] * 3
    filled = pa.array([t or "" for t in texts])
    together = toxicity.Lexicon.of({}).clauses(filled)
    alone = [toxicity.Lexicon.of({}).clauses(filled[i:i + 1])[0] for i in range(len(texts))]
    assert np.array_equal(together, np.array(alone))


def test_unseen_documents_are_told_apart(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = tables.read(spark, folder, "documents"), tables.read(spark, folder, "labels")
    scored = toxicity.score(docs, toxicity.train(docs, labels)).join(labels.withColumnRenamed("doc_id", "id"), "id")
    rows = scored.filter(labelled.fold(F.col("id")) == 0).select("score", "toxic").collect()
    right = {t: np.mean([(r.score >= toxicity.THRESHOLD) == t for r in rows if r.toxic == t]) for t in (0, 1)}
    assert right[0] > 0.99 and right[1] > 0.9


def test_odd_rows_and_few_labels(spark, documents):
    docs = documents([None, "", "you idiot", "a fine day", "a fine day", "you idiot " * 50_000]).withColumn("score", F.lit("clash"))
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for labels in (none, spark.createDataFrame([(i, 0, 0) for i in range(5)], none.schema)):
        model = toxicity.train(docs.filter("doc_id < 2"), labels)
        scores = [r.score for r in toxicity.score(docs, model).orderBy("id").collect()]
        assert scores[0] == scores[1] == scores[3] == scores[4] < scores[2] == scores[5]
    assert toxicity.score(docs.limit(0), model).count() == 0
