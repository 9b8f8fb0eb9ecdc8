"""Fingerprints and groups against a plain computation over all pairs."""

import os
import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from netscope.llm import components, simhash, tables


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks):
    group = dict(marks)
    seen = {}
    for i in sorted(group):
        if i in seen:
            continue
        todo = [i]
        while todo:
            a = todo.pop()
            if a in seen:
                continue
            seen[a] = i
            todo += [b for b in group if b not in seen and (group[a] ^ group[b]).bit_count() <= 4]
    return seen


def check(rows, texts):
    marks = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {r.id: r.fingerprint % 2**64 for r in rows} == marks
    assert {r.id: r.component_id for r in rows} == plain_groups(marks)


def test_odd_texts(spark, documents):
    texts = [None, "", " \n", "one", "ONE", "a b c", "a b  c", "a\tb c d", "É é", "é é", "w " * 5000, "a\x1fb\x85 c",
             "a b c d e", "a b c d e", "trailing blank ", "trailing blank"]
    rows = simhash.near_duplicates(spark, documents(texts).repartition(3)).collect()
    check(rows, dict(enumerate(texts)))
    assert simhash.near_duplicates(spark, documents(["a"]).limit(0)).count() == 0


def test_repeated_and_missing_ids(spark, documents):
    texts = ["a b c d e"] * 250 + ["other words here now"] * 2 + ["a b c d e", "one more text of its own", "x y"]
    ids = [*range(250), None, 7, 7, None, 300]
    docs = documents(texts, ids=ids).selectExpr("*", "1 as fingerprint", "2 as node", "3 as id")
    rows = simhash.near_duplicates(spark, docs).collect()
    groups = {plain_fingerprint(t): [] for t in texts}
    for i, t in zip(ids, texts):
        groups[plain_fingerprint(t)].append(i)
    expected = [(i, min((j for j in groups[plain_fingerprint(t)] if j is not None), default=None)) for i, t in zip(ids, texts)]
    assert sorted(((r.id, r.component_id) for r in rows), key=str) == sorted(expected, key=str)


def test_documents_match_all_pairs(spark):
    docs = tables.read(spark, f"{os.environ['TEST_DATA_DIR']}/odd", "documents")
    check(simhash.near_duplicates(spark, docs).collect(), {r.doc_id: r.text for r in docs.collect()})


def test_no_pair_within_five_bits_is_missed():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**64, 400, dtype=np.uint64)
    other = base.copy()
    for i in range(len(other)):
        for bit in rng.choice(64, i % 6, replace=False):
            other[i] ^= np.uint64(1) << np.uint64(bit)
    marks = np.unique(np.concatenate([base, other]))
    row, anchor, home = simhash.anchors(marks)
    a, b = simhash.links_at_anchors(anchor, marks[row], home, 5)
    parent, at = np.arange(len(marks)), {int(m): i for i, m in enumerate(marks)}
    components.merge(parent, np.array([at[int(x)] for x in a]), np.array([at[int(x)] for x in b]))
    assert all(parent[at[int(x)]] == parent[at[int(y)]] for x, y in zip(base, other))


def test_components_of_long_chains(spark):
    random.seed(3)
    chain = list(range(60))
    random.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(100, 101), (103, 101), (7, 7)]
    got = components.smallest_reachable(spark, spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.a: r.b for r in got} == {**{i: 0 for i in range(1, 60)}, 101: 100, 103: 100}
