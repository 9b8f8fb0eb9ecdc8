"""Near-duplicates by SimHash, with candidates found through a covering code.

A fingerprint summarises the word shingles of a text in 64 bits. To find all pairs within
a few bits without comparing everything, the 64 bits are cut into three blocks: fingerprints
at most five bits apart differ in at most one bit of some block. In each block the words of
a code are anchors: the [15, 11] Hamming code on fifteen bits, every value on the other six or
seven. Each value lies within one bit of an anchor, its home. A fingerprint is copied to
every anchor within that radius plus the one differing bit that can be the home of a
partner, and compared there with the fingerprints at home.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from netscope.llm import components, tables
from netscope.llm.batches import flat_bytes, ragged, text_slices
from netscope.llm.words import BLANK, LOWER, word_spans

SEED = 42
BLOCKS = ((0, 21), (21, 21), (42, 22))  # first bit and number of bits
CODE_BITS = 15
PAIRS_AT_ONCE = 1 << 21


def fingerprints(body: np.ndarray, offsets: np.ndarray, shingle: int) -> np.ndarray:
    """One fingerprint for each text of a byte array."""
    starts, ends, before = word_spans(body, offsets)
    # Words and one blank after each, so that a shingle is one run of bytes.
    body = LOWER[body]
    keep = ~BLANK[body]
    keep[ends[ends < len(body)]] = True
    moved = np.concatenate([[0], np.cumsum(keep)])
    body = body[keep]
    body[BLANK[body]] = ord(" ")
    starts, ends = moved[starts], moved[ends]
    # A blank at ends[i] belongs to the next text where two texts meet without one.
    words = np.diff(before)
    count = np.where(words < shingle, np.minimum(words, 1), words - shingle + 1)
    first = ragged(before[:-1], count)
    last = first + np.repeat(np.minimum(words, shingle), count) - 1
    data = body.tobytes()
    hashes = np.fromiter((xxh64_intdigest(data[a:b], SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist())),
                         "<u8", len(first))
    out = np.zeros(len(words), "<u8")
    some = np.flatnonzero(count)
    if len(some):
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones = np.add.reduceat(bits, (np.cumsum(count) - count)[some], axis=0, dtype=np.int32)
        out[some] = np.packbits(2 * ones > count[some, None], axis=1, bitorder="little").view("<u8").ravel()
    return out


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(id, fingerprint as a signed 64-bit number) of every row; a text without words has 0."""
    def batch(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(parts):
            marks = fingerprints(*flat_bytes(part.column(1)), shingle)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(marks.view(np.int64))], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        batch, f"id {kind}, fingerprint long")


def _homes() -> np.ndarray:
    """The code word within one bit of every 15-bit value: its positions of ones, 1 to 15,
    add up without carry to the position of the bit that is wrong, or to 0."""
    values = np.arange(1 << CODE_BITS)
    wrong = np.zeros_like(values)
    for i in range(CODE_BITS):
        wrong ^= (values >> i & 1) * (i + 1)
    return np.where(wrong, values ^ (1 << np.maximum(wrong - 1, 0)), values)


def anchors(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, anchor and whether it is the home, for every anchor a fingerprint is copied to."""
    homes, out = _homes(), []
    for block, (shift, bits) in enumerate(BLOCKS):
        value = (marks >> np.uint64(shift)).astype(np.int64) & ((1 << bits) - 1)
        near = value[:, None] ^ np.concatenate([[0], 1 << np.arange(bits)])
        near = near >> CODE_BITS << CODE_BITS | homes[near & ((1 << CODE_BITS) - 1)]
        home = near[:, 0].copy()
        near.sort(axis=1)
        new = np.concatenate([np.ones((len(near), 1), bool), near[:, 1:] != near[:, :-1]], axis=1)
        row, at = np.nonzero(new)
        out.append((row, near[row, at] | block << 22, near[row, at] == home[row]))
    return tuple(np.concatenate(x) for x in zip(*out))


def links_at_anchors(anchor: np.ndarray, marks: np.ndarray, home: np.ndarray, distance: int) -> tuple:
    """Links that connect what lies within ``distance`` bits at the same anchor: no more than rows."""
    order = np.argsort(anchor, kind="stable")
    anchor, marks, home = anchor[order], marks[order], home[order]
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    size = np.diff(np.append(first, len(anchor)))
    cell = np.repeat(np.arange(len(first)), size)
    at_home = np.flatnonzero(home)
    pairs = np.cumsum(size[cell[at_home]])
    parent, start = np.arange(len(marks)), 0
    while start < len(at_home):
        done = pairs[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(pairs, done + PAIRS_AT_ONCE, side="right")))
        own = at_home[start:stop]
        left = np.repeat(own, size[cell[own]])
        right = ragged(first[cell[own]], size[cell[own]])
        near = np.bitwise_count(marks[left] ^ marks[right]) <= distance
        components.merge(parent, left[near], right[near])
        start = stop
    linked = np.flatnonzero(parent != np.arange(len(parent)))
    return marks[linked], marks[parent[linked]]


def _links(copies: DataFrame, distance: int) -> DataFrame:
    """Read copies sorted by anchor and link them, holding one anchor or one batch at a time."""
    def batch(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.Table) -> pa.RecordBatch:
            anchor, marks, home = (rows.column(i).to_numpy() for i in range(3))
            a, b = links_at_anchors(anchor, marks.view(np.uint64), home, distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        held: list[pa.RecordBatch] = []
        for part in parts:
            if not part.num_rows:
                continue
            anchor = part.column(0).to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
            if held and (cut or held[-1].column(0)[-1].as_py() != anchor[0]):
                yield found(pa.Table.from_batches([*held, part.slice(0, cut)]))
                held = []
            elif cut:
                yield found(pa.Table.from_batches([part.slice(0, cut)]))
            held.append(part.slice(cut))
        if held:
            yield found(pa.Table.from_batches(held))

    return copies.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(batch, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, distance: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) of every row.

    Fingerprints at most ``distance`` (up to 5) bits apart are linked; component_id is the
    smallest id that links lead to. Equal fingerprints are compared once, so thousands of
    copies cost no more than one. Null and empty texts, and texts of blanks, have fingerprint
    0 and are linked like any other; texts shorter than a shingle are one shingle. Repeated
    rows keep a row each; an empty table gives none.
    """
    if not 0 <= distance <= 5:
        raise ValueError("three blocks find fingerprints up to 5 bits apart")
    marked = tables.written(spark, with_fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))

    def spread(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            marks = part.column(0).to_numpy()
            row, anchor, home = anchors(marks.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(anchor.astype(np.int32)), pa.array(marks[row]), pa.array(home)],
                                             ["anchor", "fingerprint", "home"])

    copies = distinct.select("fingerprint").mapInArrow(spread, "anchor int, fingerprint long, home boolean")
    # Nodes are told apart by fingerprint and compared by the smallest id that has it, so that the
    # smallest node of a component names its smallest id; missing ids come last.
    node = F.struct(F.col("first").isNull().alias("missing"), "first", "fingerprint")
    nodes = tables.written(spark, distinct.select("fingerprint", node.alias("node")), "nodes")
    links = _links(copies, distance)
    for end in "ab":
        links = links.join(nodes.withColumnsRenamed({"fingerprint": end, "node": f"node_{end}"}), end)
    roots = components.smallest_reachable(spark, links.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))
    groups = nodes.join(roots.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left").select(
        "fingerprint", F.coalesce("root", "node").getField("first").alias("component_id"))
    hot = tables.hot_keys(marked.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n")), "fingerprint", "n")
    return tables.join_keyed(marked, groups, "fingerprint", hot).select("id", "fingerprint", "component_id")
