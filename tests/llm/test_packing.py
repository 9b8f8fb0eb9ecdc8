"""Packed pieces put back together, against the tokenizer run on whole texts."""

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from netscope.llm import packing, tables

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " ", "\n\n", "It's  HERE\tand there", "été İstanbul ΌΣ x\x1cy z", "word " * 9000,
       "a", "a", "日本語 text 123,45!!", "a|b | || |x <|endoftext|> c|", "\u0301 e \u0301x | '"]


def whole(texts):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(TOKENIZER)
    return [t.encode(x or "", add_special_tokens=False).ids + [2] for x in texts]


def check(rows, expected, size):
    docs, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.doc_tokens == len(expected[r.key])
        docs[r.key].append((r.start, ids))
        windows[r.sequence_id].append((r.offset, r.length))
    assert {k: [i for _, p in sorted(v) for i in p] for k, v in docs.items()} == dict(enumerate(expected))
    for pieces in windows.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at == size or at & (at - 1) == 0


def test_odd_texts_come_back_whole(spark, documents):
    rows = packing.pack(documents(ODD).repartition(2), TOKENIZER).collect()
    check(rows, whole(ODD), packing.WINDOW)


def test_random_texts_encode_as_whole():
    rng = np.random.default_rng(11)
    pieces = ["a", "s", "S", "T", "ll", "RE", "Word", "9", "'", '"', ",", ".", "-", "=", "<", "|", " ", "  ", "\n", "\t", "\u00a0", "é", "É", "×",
              "÷", "ß", "J", "H", "I", "\u030c", "\u0338", "\u0307", "\u0331", "İ", "Σ", "…", "日", "😀", "<|endoftext|>", "<|ENDOFTEXT|>"]
    cached = packing.CachedTokenizer(TOKENIZER, capacity=500)
    for share in (len(pieces), 20):
        texts = ["".join(rng.choice(pieces[:share], rng.integers(0, 12))) for _ in range(6000)]
        for at in range(0, len(texts), 1500):
            part = texts[at:at + 1500]
            ids, ends = cached.encode(pa.array(part))
            for text, own, expected in zip(part, np.split(ids, ends[1:-1]), whole(part)):
                assert own.tolist() + [2] == expected, ascii(text)


def test_words_are_encoded_as_if_alone():
    words = ["a", "|", "", "don't", "x|y|", "||", "1,5", "<|endoftext|>", "\u0301", "é", "\u200b", "-"] * 3
    cached = packing.CachedTokenizer(TOKENIZER)
    lengths, ids = cached._tokenize(words)
    assert [x.tolist() + [2] for x in np.split(ids, np.cumsum(lengths)[:-1])] == whole(words)


def test_real_documents_in_small_windows(spark):
    docs = tables.read(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001", "documents")
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    check(packing.pack(docs, TOKENIZER, size=256).collect(), whole(texts), 256)


def test_empty_table(spark, documents):
    assert packing.pack(documents(["a"]).limit(0), TOKENIZER).count() == 0


@pytest.mark.parametrize("n", [1, 7, 64])
def test_level_has_the_smallest_sum_of_squares(n):
    rng = np.random.default_rng(n)
    w = packing.Windows(64, 0)
    w.levels[1:64] = rng.integers(0, 4, 63)

    def after(level):
        counts = w.levels.copy()
        counts[level] -= level > 0
        counts[level + n] += level + n < 64
        return (counts ** 2).sum()

    allowed = [h for h in range(64 - n + 1) if h == 0 or w.levels[h]]
    assert after(w.best_level(n)) == min(map(after, allowed))


def test_few_documents_are_cut():
    rng = np.random.default_rng(5)
    w, rows = packing.Windows(512, 0), []
    for i in range(3000):
        rows += w.add(i, np.zeros(rng.integers(1, 300), np.uint32))
    rows += w.finish()
    assert len(rows) < 3000 * 1.05
