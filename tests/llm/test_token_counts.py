"""Line counts against the offsets that another tokenizer library reports for the same vocabulary."""

import os
from collections import Counter

from pyspark.sql import functions as F

from netscope.llm import tables, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
TEXTS = ["one line", "two\nlines", "\n\n\n", "", None, "end\n", "  blanks \n  é 日本語 🎉\n\n x", "a\r\nb", "word " * 20000,
         "same\nrow", "same\nrow"]


def expected(text):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    t.encode_special_tokens = True
    text = text or ""
    lines, at = [], 0
    for line in text.split("\n"):
        lines.append((at, at + len(line)))
        at += len(line) + 1
    found = Counter(max(i for i, (a, _) in enumerate(lines) if a <= start) for start, _ in
                    t.encode(text, add_special_tokens=False).offsets)
    return [(i, a, b, found[i]) for i, (a, b) in enumerate(lines)]


def test_lines_match_reported_offsets(spark, documents):
    rows = token_counts.count_by_line(documents(TEXTS).withColumn("id", F.lit("clash")), RANKS).collect()
    for i, text in enumerate(TEXTS):
        assert sorted((r.line, r.start, r.end, r.n_tokens) for r in rows if r.id == i) == expected(text), text
    assert token_counts.count_by_line(documents(["a"]).limit(0), RANKS).count() == 0


def test_fields_are_encoded_together(spark):
    docs = spark.createDataFrame([(1, "A title", "Body\ntext"), (2, None, "x")], "doc_id long, title string, text string")
    rows = token_counts.count_by_line(docs, RANKS, fields=("title", "text")).collect()
    assert sorted((r.id, r.field, r.line, r.start, r.end) for r in rows) == [
        (1, "text", 0, 0, 4), (1, "text", 1, 5, 9), (1, "title", 0, 0, 7), (2, "text", 0, 0, 1), (2, "title", 0, 0, 0)]
    whole = len(token_counts.token_starts("A title\nBody\ntext", RANKS))
    assert sum(r.n_tokens for r in rows if r.id == 1) == whole


def test_documents_add_up(spark):
    docs = tables.read(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001", "documents")
    sums = {r.id: r.n for r in token_counts.count_by_line(docs, RANKS).groupBy("id").agg(F.sum("n_tokens").alias("n")).collect()}
    assert sums == {r.doc_id: len(token_counts.token_starts(r.text, RANKS)) for r in docs.collect()}


def test_very_long_blanks():
    assert token_counts.token_starts("a" + " " * 1_000_000 + "b", RANKS)[-1] <= 1_000_001
