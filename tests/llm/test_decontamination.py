"""Hit words and items against a search for every window in every document."""

import os
import random
import re
import tracemalloc

import pytest
from pyspark.sql import functions as F

from netscope.llm import decontamination, tables

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return [(m[0], m.start(), m.end()) for m in WORD.finditer(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]


def plain(text, items, window):
    doc = words(text)
    sequence, hit, found = [w for w, _, _ in doc], set(), set()
    for item, item_text in items:
        own = [w for w, _, _ in words(item_text)]
        size = min(window, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(sequence) - size + 1 if own else 0):
            if tuple(sequence[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    letters = {c for i in hit for c in range(doc[i][1], doc[i][2])}
    return len(doc), len(hit), sorted(found), letters


def check(spark, docs, benchmark, texts, items, window=13, **options):
    found = decontamination.benchmark_passages(spark, docs, benchmark, window=window, **options).collect()
    assert len(found) == len(texts)
    for r in found:
        n_words, n_hit, own, letters = plain(texts[r.id], items, window)
        assert (r.n_words, r.n_hit, r["items"]) == (n_words, n_hit, own), texts[r.id]
        covered = {c for s in r.spans for c in range(s.start, s.end)}
        assert letters <= covered and len(r.spans) <= max(n_hit, 0)


@pytest.mark.parametrize("blocks", [1 << 20, 60])
def test_random_texts_of_few_words(spark, documents, blocks):
    random.seed(7)
    text = lambda n: "".join(random.choice(["a", "B", "é", "7", "b"]) + random.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(i, text(random.choice([1, 2, 3, 4, 5, 9, 12]) if i else 6)) for i in range(9)] + [(50, None), (51, " .,"), (0, "b é 7")]
    texts = [text(random.randrange(40)) for _ in range(150)] + [None, "", "...", "a"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    check(spark, documents(texts), benchmark, dict(enumerate(texts)), items, window=5, block_bytes=blocks)


def test_missing_ids_and_clashing_names(spark, documents):
    benchmark = spark.createDataFrame([(None, "a b c"), ("7", "b c d e"), ("7", "a b c")], "item_id string, text string").withColumn("_hits", F.lit(1))
    docs = documents(["x a b c d e", "a b c", "b"]).selectExpr("*", "1 as _text", "2 as items", "3 as n_hit")
    found = decontamination.benchmark_passages(spark, docs, benchmark).collect()
    assert sorted((r.id, r.n_hit, r["items"]) for r in found) == [(0, 5, ["7"]), (1, 3, ["7"]), (2, 0, [])]
    found = decontamination.benchmark_passages(spark, docs, benchmark.limit(1)).collect()
    assert sorted((r.id, r.n_hit, r["items"]) for r in found) == [(0, 3, []), (1, 3, []), (2, 0, [])]


def test_one_word_over_and_over(spark, documents):
    items = [("long", "a " * 20_000), ("short", "a a a"), ("one", "a")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.benchmark_passages(spark, documents(["a " * 200_000, "a a"]), benchmark).orderBy("id").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in found] == [(200_000, 200_000, ["long", "one", "short"]), (2, 2, ["one"])]


def test_automaton_takes_little_memory():
    rng = random.Random(2)
    items = [(str(i), " ".join(f"w{int(rng.paretovariate(0.5)) % 50_000}" for _ in range(100))) for i in range(1000)]
    tracemalloc.start()
    kept = decontamination.Benchmark(items, 13)
    used = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept.words and used < 80 * sum(len(t) for _, t in items)


def test_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/odd"
    docs, benchmark = tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark")
    texts = {r.doc_id: r.text for r in docs.collect()}
    check(spark, docs, benchmark, texts, [(r.item_id, r.text) for r in benchmark.collect()])


def test_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    docs = documents(["a b", "c"])
    assert decontamination.benchmark_passages(spark, docs.limit(0), benchmark).count() == 0
    assert [r.n_hit for r in decontamination.benchmark_passages(spark, docs, benchmark.limit(0)).collect()] == [0, 0]


def test_passages_are_cut_from_texts(spark, documents):
    item = " ".join(f"w{i}" for i in range(13))
    docs = documents([f"é 🎉 before {item}, between {item} after", "clean", None, item])
    benchmark = spark.createDataFrame([("a", item)], "item_id string, text string")
    kept = decontamination.without_passages(decontamination.benchmark_passages(spark, docs, benchmark))
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {0: "é 🎉 before , between  after", 1: "clean", 2: None, 3: ""}
