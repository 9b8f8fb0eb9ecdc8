"""Removed passages against a dictionary of every window of every document."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from netscope.llm import fm_index, repeats, suffix_dedup, tables


def runs(gone):
    return sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))


def plain_bytes(texts):
    first = {}
    for i, t in texts:
        data = (t or "").encode()
        for a in range(len(data) - 49):
            first[data[a:a + 50]] = min(i, first.get(data[a:a + 50], i))
    for i, t in texts:
        data = (t or "").encode()
        gone = [False] * len(data)
        for a in range(len(data) - 49):
            if first[data[a:a + 50]] < i:
                gone[a:a + 50] = [True] * 50
        yield i, len(data), sum(gone), runs(gone), bytes(b for b, g in zip(data, gone) if not g)


def plain_words(texts):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts]
    count = Counter(tuple(w[a:a + 35]) for _, w in words for a in range(len(w) - 34))
    for i, w in words:
        gone = [False] * len(w)
        for a in range(len(w) - 34):
            if count[tuple(w[a:a + 35])] > 1:
                gone[a:a + 35] = [True] * 35
        yield i, len(w), sum(gone), runs(gone), " ".join(x for x, g in zip(w, gone) if not g).encode()


CASES = {"bytes": (suffix_dedup.drop_repeated_bytes, plain_bytes), "words": (fm_index.drop_repeated_words, plain_words)}


def made_texts():
    """Documents put together from shared passages, with copies, near-copies, short and odd texts."""
    random.seed(11)
    word = lambda: random.choice(["a", "bé", "the", "of", "日本", "x1", "lorem", "ipsum", "dolor"])
    passages = [" ".join(word() for _ in range(random.randrange(5, 90))) for _ in range(12)]
    texts = []
    for _ in range(60):
        parts = [random.choice(passages) if random.random() < 0.6 else " ".join(word() for _ in range(random.randrange(60)))
                 for _ in range(random.randrange(1, 6))]
        texts.append(random.choice([" ", "\n", "  "]).join(parts))
    near = texts[0].replace("lorem", "LOREM", 1)
    return texts + texts[:5] + [near, None, "", " ", "a " * 400, "a " * 300, "b" * 200, "x" * 49, "c d " * 200, "z" * 50, "z" * 50]


@pytest.mark.parametrize("kind", CASES)
def test_made_texts(spark, documents, kind):
    drop, plain = CASES[kind]
    texts = made_texts()
    ids = list(range(len(texts)))
    random.Random(3).shuffle(ids)
    got = sorted((r.id, r.n_elements, r.n_removed, r.n_spans, bytes(r.kept))
                 for r in drop(spark, documents(texts, ids=ids).repartition(3)).collect())
    assert got == sorted(plain(list(zip(ids, texts))))
    assert drop(spark, documents(["a"]).limit(0)).count() == 0


@pytest.mark.parametrize("kind", CASES)
def test_documents_in_several_shards(spark, monkeypatch, kind):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 300_000)
    drop, plain = CASES[kind]
    docs = tables.read(spark, f"{os.environ['TEST_DATA_DIR']}/odd", "documents")
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    got = sorted((r.id, r.n_elements, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop(spark, docs.repartition(4)).collect())
    assert got == sorted(plain(texts))


SEARCHES = {"bytes": repeats.Search(suffix_dedup.WINDOW, suffix_dedup.SHALLOW, False, suffix_dedup.earlier_copies),
            "words": repeats.Search(fm_index.WINDOW, fm_index.GRAM, True, fm_index.repeated_windows)}


@pytest.mark.parametrize("kind", SEARCHES)
def test_windows_of_hot_anchors_meet(spark, documents, monkeypatch, kind):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 10_000)
    texts = made_texts()
    rows = repeats.without_repeats(spark, documents(texts).repartition(3), SEARCHES[kind], "doc_id", "text", hot=1).collect()
    assert sorted((*r[:4], bytes(r.kept)) for r in rows) == sorted(CASES[kind][1](list(enumerate(texts))))


def test_ends_of_a_widely_shared_passage_are_not_gathered(spark, documents):
    shared = " ".join(f"s{i}" for i in range(60))
    texts = [f"{shared} " + " ".join(f"d{n}x{i}" for i in range(60)) for n in range(80)]

    def find(segments, segment, ids):
        assert len(segments) < 40  # each text has a segment of its own where the passage ends
        return fm_index.repeated_windows(segments, segment, ids)

    search = repeats.Search(fm_index.WINDOW, fm_index.GRAM, True, find)
    rows = repeats.without_repeats(spark, documents(texts), search, "doc_id", "text", hot=8).collect()
    assert [r.n_removed for r in rows] == [60] * 80


def test_deep_shallow_order_is_the_suffix_order():
    random.seed(2)
    data = "".join(random.choice("ab") * random.randrange(1, 30) for _ in range(150)).encode()
    at = np.arange(len(data) - 50)
    padded = np.frombuffer(data + bytes(8), np.uint8)
    order, group = suffix_dedup.shallow_sort(padded, at, 24)
    group = suffix_dedup.deep_sort(padded, at, order, group, 24, 50)
    found = [data[i:i + 50] for i in order]
    assert found == sorted(found)
    assert (np.diff(group) == [a != b for a, b in zip(found, found[1:])]).all()


@pytest.mark.parametrize("letters", [1, 2, 5, 200])
def test_matching_statistics(letters):
    rng = np.random.default_rng(letters)
    parts = [rng.integers(1, letters + 1, n) for n in (1, 40, 60, 33, 60, 2)]
    parts[4][10:50] = parts[2][5:45]
    sequence = np.concatenate([np.append(p, 0) for p in parts])
    weights = np.repeat([1, 1, 1, 3, 1, 1], [len(p) + 1 for p in parts])
    end = np.cumsum([len(p) + 1 for p in parts]) - 1
    start = end - [len(p) for p in parts]
    text = bytes(sequence.tolist())
    count = lambda a, b: sum(int(weights[i]) for i in range(len(text)) if text.startswith(text[a:b], i))
    expected = np.zeros(len(text), int)
    for a, b in zip(start, end):
        for i in range(a, b):
            expected[i] = max((n for n in range(1, b - i + 1) if count(i, i + n) > 1), default=0)
    index = fm_index.FMIndex(sequence, weights, 61)
    assert index.matching_statistics(sequence, start, end).tolist() == expected.tolist()
