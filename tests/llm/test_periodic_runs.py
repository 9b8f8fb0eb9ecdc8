"""Periodic runs against a search that tries every period at every word."""

import random

import pytest

from netscope.llm import periodic_runs


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // periodic_runs.PERIODS + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > i and end - i + q >= max(periodic_runs.SHORTEST, periodic_runs.PERIODS * q):
                found.setdefault((i, end - i + q), q)  # shorter periods come first
            i = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def plain_rest(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def random_text(rng):
    words = []
    for _ in range(rng.randrange(1, 6)):
        phrase = [rng.choice("ab" if rng.random() < 0.5 else ["x", "y", "é", "日本", "long-word"]) for _ in range(rng.randrange(1, 9))]
        words += (phrase * rng.randrange(1, 9))[:rng.randrange(1, 60)]
    return "".join(w + rng.choice([" ", "\n", " \t "]) for w in words)


def test_runs_of_random_texts(spark, documents):
    rng = random.Random(3)
    texts = [random_text(rng) for _ in range(400)]
    texts += ["", None, "  \n ", "a", "a " * 5, "a " * 6, "one two " * 4, "one two " * 3, " ".join(map(str, range(300))) + " x" * 7000]
    docs = documents(texts).selectExpr("*", "'clash' as runs", "1 as id").repartition(3)
    rows = {r.id: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert len(rows) == len(texts)
    seen = 0
    for i, text in enumerate(texts):
        words = (text or "").split()
        expected = plain_runs(words) if i < len(texts) - 1 else [(300, 7000, 1)]
        assert [tuple(r) for r in rows[i].runs] == expected, text
        assert rows[i].collapsed == plain_rest(words, expected)
        seen += len(expected)
    assert seen > 400


def test_repeated_rows_and_empty_table(spark, documents):
    docs = documents(["a b " * 9, "a b " * 9, None], ids=[1, 1, None])
    rows = periodic_runs.collapse_runs(docs).collect()
    assert sorted((r.id or 0, r.collapsed, len(r.runs)) for r in rows) == [(0, "", 0), (1, "a b", 1), (1, "a b", 1)]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("period", [1, 2, 3, 4, 5, 8, 9, 700])
def test_long_periods(spark, documents, period):
    text = " ".join([f"w{i % period}" for i in range(4 * period + 3)] + ["end"])
    row = periodic_runs.collapse_runs(documents([text])).first()
    assert [tuple(r) for r in row.runs] == [(0, 4 * period + 3, period)]
