"""Passages that occur more than once in a corpus, found shard by shard.

A passage (window) of fixed length is looked up only where copies of it can be. Every window
has an anchor: of the short runs of elements inside it, the one with the smallest hash.
Equal windows have equal anchors, so all copies of a window meet in the anchor's shard.
Neighbouring windows mostly share their anchor and travel together as one segment.

1. Hashes of all anchors are counted per shard; anchors that occur once hold no repeats.
2. Segments around repeated anchors go to their shard, equal ones of a slice only once.
3. In each shard an index over the segments tells which windows repeat.
4. The answers go back to the slices of documents that the segments came from.

Where a passage that very many documents share ends, each of them has another segment with the
same anchor. Windows of such hot anchors are dealt by a hash of the whole window instead: equal
ones still meet, the others spread over all shards and, once counted, stay at home.

Documents travel as slices of several megabytes, so Spark moves few, large rows. The work
in a shard follows its distinct text: thousands of copies of a document weigh as one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netscope.llm import tables
from netscope.llm.batches import ragged, text_slices
from netscope.llm.words import mix, word_hashes, word_spans

SLICE_BYTES = 4 << 20
SHARD_BYTES = 64 << 20  # documents' bytes for each shard
PARTS = 32  # pieces in which a shard is indexed, one after the other
AT_ONCE = 1 << 20  # elements whose anchors are sought at once
HOT = 1 << 14  # different segments (in each slice) that make an anchor hot
NO_ID = np.iinfo(np.int64).min  # rows without an id come before all others

_FACTORS = np.random.default_rng(5).integers(0, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass(frozen=True)
class Search:
    """What a passage is. ``find`` gets a shard's distinct segments, and for each occurrence its
    segment and document id; it returns a bit for each window of each occurrence."""

    window: int
    gram: int  # elements of the runs that serve as anchors; at most 31 fewer than the window
    words: bool  # whether elements are words between single blanks, or bytes
    find: Callable[[list[bytes], np.ndarray, np.ndarray], np.ndarray]


def elements(body: np.ndarray, offsets: np.ndarray, search: Search) -> tuple:
    """Where elements start and end, and how many lie before each offset."""
    if search.words:
        return word_spans(body, offsets)
    at = np.arange(len(body) + 1)
    return at[:-1], at[1:], offsets


def _gram_hashes(body: np.ndarray, starts: np.ndarray, ends: np.ndarray, search: Search) -> np.ndarray:
    if search.words:
        one, step = word_hashes(body, starts, ends), 1
    else:  # eight bytes at every position, read as one number
        padded = np.concatenate([body, np.zeros(8, np.uint8)])
        one, step = np.ndarray(len(body), "<u8", padded, strides=(1,)).copy(), 8
    n = len(one) - search.gram + 1
    total = np.zeros(n, np.uint64)
    for i in range(search.gram // step):
        total += one[i * step:i * step + n] * _FACTORS[i]
    return mix(total)


def _smallest(x: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` neighbours."""
    have = 1
    while 2 * have <= size:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    return x if have == size else np.minimum(x[:have - size], x[size - have:])


def _window_hashes(body: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, search: Search) -> np.ndarray:
    """Hashes of the whole windows that begin at the elements ``first``."""
    if search.words:
        one, step = word_hashes(body, starts, ends), 1
    else:
        one, step = np.ndarray(len(body), "<u8", np.concatenate([body, np.zeros(8, np.uint8)]), strides=(1,)), 8
    total = np.zeros(len(first), np.uint64)
    for at in [*range(0, search.window - step, step), search.window - step]:
        total = mix(total * _FACTORS[0] + one[first + at])
    return total


def segments(body: np.ndarray, offsets: np.ndarray, search: Search) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor's hash of every run of windows with one anchor,
    and a hash of the anchor and both ends that tells different segments apart."""
    starts, ends, before = elements(body, offsets, search)
    out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64))]
    row = 0
    while row < len(before) - 1:
        stop = max(row + 1, int(np.searchsorted(before, before[row] + AT_ONCE, side="right")) - 1)
        a, b = int(before[row]), int(before[stop])
        windows = np.diff(before[row:stop + 1]) - search.window + 1
        if (some := windows > 0).any():
            low = int(starts[a])
            grams = _gram_hashes(body[low:int(ends[b - 1])], starts[a:b] - low, ends[a:b] - low, search)
            bits = np.uint64(len(grams).bit_length())
            place = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
            valid = ragged(before[row:stop][some] - a, windows[some])
            anchor = (_smallest(place, search.window - search.gram + 1)[valid] & ((np.uint64(1) << bits) - np.uint64(1))
                      ).astype(np.int64)
            new = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
            count, hashes = np.diff(np.append(new, len(valid))), grams[anchor[new]]
            last = valid[new] + count - 1 + search.window - search.gram
            out.append((valid[new] + a, count, hashes,
                        hashes + grams[valid[new]] * _FACTORS[0] + grams[last] * _FACTORS[1]))
        row = stop
    return tuple(np.concatenate(x) for x in zip(*out))


def _packed(**columns) -> bytes:
    """Arrays as compressed Arrow bytes."""
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def _document_slices(docs: DataFrame, id_col: str, text_col: str, search: Search) -> DataFrame:
    """Documents gathered in slices: slice, n_bytes and their ids and texts packed."""
    def batch(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for part in text_slices(parts, SLICE_BYTES):
            texts = part.column(1).cast(pa.binary()).to_pylist()
            if search.words:  # blanks between words don't matter, and one is enough
                texts = [b" ".join(t.split()) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([sum(map(len, texts))]), pa.array([_packed(id=part.column(0), text=texts)])],
                ["slice", "n_bytes", "packed"])
            number += 1

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        batch, "slice long, n_bytes long, packed binary")


def _opened(packed: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Ids, bytes and offsets of a slice."""
    docs = _unpacked(packed)
    text = docs.column("text")
    offsets = np.frombuffer(text.buffers()[1], np.int32)[:len(text) + 1].astype(np.int64)
    return docs.column("id"), np.frombuffer(text.buffers()[2] or b"", np.uint8)[:offsets[-1]], offsets


def _by_shard(hashes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of segments by shard, and where each shard's begin."""
    shard = (hashes % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    return order, np.searchsorted(shard[order], np.arange(shards + 1))


def _rows(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * len(kinds), kinds)], names)


def _repeated(group: pa.Table, hot: int) -> pa.Table:
    """Which of a shard's hashes occur again, as bits in the order in which they came; those with more
    than ``hot`` different segments are told apart."""
    parts = [np.frombuffer(x, np.uint32) for x in group.column("hashes").to_pylist()]
    ordered = np.sort(np.concatenate(parts))
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    ordered = np.sort(np.concatenate([p[np.unpackbits(np.frombuffer(x, np.uint8), count=len(p)).astype(bool)] if x else p[:0]
                                      for p, x in zip(parts, group.column("new").to_pylist())]))
    many = np.unique(ordered[hot:][ordered[hot:] == ordered[:len(ordered[hot:])]])
    flags, hots = [], []
    for p in parts:
        more = again[np.minimum(np.searchsorted(again, p), len(again) - 1)] == p if len(again) else np.zeros(len(p), bool)
        apart = np.isin(p, many) if len(many) else np.zeros(len(p), bool)
        flags.append(np.packbits(more & ~apart).tobytes() if len(again) else b"")
        hots.append(np.packbits(apart).tobytes() if apart.any() else b"")
    return pa.table({"slice": group.column("slice"), "shard": group.column("shard"), "answer": pa.array(flags, pa.binary()),
                     "hot": pa.array(hots, pa.binary())})


def without_repeats(spark: SparkSession, docs: DataFrame, search: Search, id_col: str, text_col: str,
                    hot: int = HOT) -> DataFrame:
    """Every row with its repeated windows cut out: id, n_elements, n_removed, n_spans and kept
    (bytes). Null texts are empty; repeated rows keep a row each."""
    slices = tables.bucketed(spark, _document_slices(docs, id_col, text_col, search), "slices", "slice")
    shards = 1 + (slices.agg(F.sum("n_bytes")).first()[0] or 0) // SHARD_BYTES

    def anchors(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for number, packed in zip(*(c.to_pylist() for c in part.columns)):
                _, body, offsets = _opened(packed)
                _, _, hashes, kinds = segments(body, offsets, search)
                new = np.zeros(len(kinds), bool)
                new[np.unique(kinds, return_index=True)[1]] = True
                yield _counted(number, hashes, new)

    def hot_windows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for number, packed, answers in zip(*(c.to_pylist() for c in part.columns)):
                _, body, offsets = _opened(packed)
                yield _counted(number, _spread(body, offsets, segments(body, offsets, search), answers)[1])

    def _counted(number: int, hashes: np.ndarray, new: np.ndarray | None = None) -> pa.RecordBatch:
        """A slice's hashes for each shard, and which of them stand for a new segment."""
        order, at = _by_shard(hashes, shards)
        short = (hashes[order] >> np.uint64(32)).astype(np.uint32)
        return _rows([(s, number, short[a:b].tobytes(), b"" if new is None else np.packbits(new[order[a:b]]).tobytes())
                      for s, (a, b) in enumerate(zip(at, at[1:])) if b > a],
                     ["shard", "slice", "hashes", "new"], [pa.int32(), pa.int64(), pa.binary(), pa.binary()])

    def _marked(hashes: np.ndarray, answers: list[dict] | None, field: str) -> np.ndarray:
        """Numbers of the hashes whose bit is set in the answers."""
        order, at = _by_shard(hashes, shards)
        out = [np.empty(0, np.int64)]
        for x in answers or []:
            if x[field]:
                own = order[at[x["shard"]]:at[x["shard"] + 1]]
                out.append(own[np.unpackbits(np.frombuffer(x[field], np.uint8), count=len(own)).astype(bool)])
        return np.concatenate(out)

    def _spread(body: np.ndarray, offsets: np.ndarray, found: tuple, answers: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """The windows of hot anchors in order, and their hashes."""
        own = np.sort(_marked(found[2], answers, "hot"))
        if not len(own):
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        first = ragged(found[0][own], found[1][own])
        return first, _window_hashes(body, *elements(body, offsets, search)[:2], first, search)

    def candidates(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for number, packed, answers, windows in zip(*(c.to_pylist() for c in part.columns)):
                ids, body, offsets = _opened(packed)
                first, _, chosen, spans, row = _chosen(body, offsets, answers, windows)
                ids, data = ids.fill_null(NO_ID).to_numpy()[row], body.tobytes()
                rows = []
                for shard, (a, b) in chosen.items():
                    texts = pa.array([data[x:y] for x, y in spans[a:b].tolist()], pa.binary()).dictionary_encode()
                    rows.append((shard, number, _packed(text=texts.dictionary), _packed(
                        segment=texts.indices, id=ids[a:b], part=(first[a:b] % np.uint64(PARTS)).astype(np.uint8))))
                yield _rows(rows, ["shard", "slice", "texts", "places"], [pa.int32(), pa.int64(), pa.binary(), pa.binary()])

    def _chosen(body: np.ndarray, offsets: np.ndarray, answers: list[dict], windows: list[dict] | None) -> tuple:
        """Segments with a repeated anchor, and repeated windows of hot ones, in shard order: part
        number, first window, place of each shard's segments, their bytes and their document."""
        starts, ends, before = elements(body, offsets, search)
        found = segments(body, offsets, search)
        keep = _marked(found[2], answers, "answer")
        window, count, hashes = (x[keep] for x in found[:3])
        if windows:
            first, whole = _spread(body, offsets, found, answers)
            keep = _marked(whole, windows, "answer")
            window, hashes = np.concatenate([window, first[keep]]), np.concatenate([hashes, whole[keep]])
            count = np.concatenate([count, np.ones(len(keep), np.int64)])
        order, at = _by_shard(hashes, shards)
        window, count, hashes = window[order], count[order], hashes[order]
        places = {s: (a, b) for s, (a, b) in enumerate(zip(at.tolist(), at[1:].tolist())) if b > a}
        spans = np.stack([starts[window], ends[window + count + search.window - 2]], axis=1)
        return hashes // np.uint64(shards), window, places, spans, np.searchsorted(before, window, side="right") - 1

    def matches(group: pa.Table) -> pa.Table:
        """Index a shard part by part; a bit for each window of each segment goes back."""
        texts = [_unpacked(x).column("text") for x in group.column("texts").to_pylist()]
        shift = np.cumsum([0, *map(len, texts)])
        distinct = pa.concat_arrays(texts).dictionary_encode()
        number = distinct.indices.to_numpy()
        places = [_unpacked(x) for x in group.column("places").to_pylist()]
        segment, ids, part = (np.concatenate([x.column(c).to_numpy() for x in places]) for c in ("segment", "id", "part"))
        segment = number[segment + np.repeat(shift[:-1], [p.num_rows for p in places])]
        bits = np.zeros(len(segment), np.uint32)
        for p in range(PARTS):
            own = np.flatnonzero(part == p)
            if len(own):
                used, index = np.unique(segment[own], return_inverse=True)
                bits[own] = search.find(distinct.dictionary.take(pa.array(used)).to_pylist(), index, ids[own])
        ends = np.cumsum([p.num_rows for p in places])
        return pa.table({"slice": group.column("slice"), "shard": group.column("shard"),
                         "answer": pa.array([bits[b - p.num_rows:b].tobytes() for b, p in zip(ends, places)], pa.binary())})

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for _, packed, answers, windows, found in zip(*(c.to_pylist() for c in part.columns)):
                ids, body, offsets = _opened(packed)
                starts, ends, before = elements(body, offsets, search)
                edge = np.zeros(len(starts) + 1, np.int32)
                if found:
                    window = _chosen(body, offsets, answers, windows)[1]
                    bits = np.concatenate([np.frombuffer(x["answer"], np.uint32) for x in sorted(found, key=lambda x: x["shard"])])
                    some = np.flatnonzero(bits)
                    at, bit = np.nonzero(bits[some, None] >> np.arange(32, dtype=np.uint32) & np.uint32(1))
                    edge += np.bincount(window[some][at] + bit, minlength=len(edge)).astype(np.int32)
                    edge -= np.bincount(window[some][at] + bit + search.window, minlength=len(edge)).astype(np.int32)
                gone = np.cumsum(edge)[:-1] > 0
                yield _cut_rows(ids, body, starts, ends, before, gone)

    def _cut_rows(ids, body, starts, ends, before, gone) -> pa.RecordBatch:
        removed = np.concatenate([[0], np.cumsum(gone)])
        new_span = gone.copy()
        new_span[1:] &= ~gone[:-1]
        heads = before[before < len(gone)]
        new_span[heads] = gone[heads]
        spans = np.concatenate([[0], np.cumsum(new_span)])
        kept = []
        for a, b in zip(before[:-1], before[1:]):
            stay = ~gone[a:b]
            if a == b or not stay.any():
                kept.append(b"")
            elif stay.all():
                kept.append(body[starts[a]:ends[b - 1]].tobytes())
            elif search.words:
                data, low = body[starts[a]:ends[b - 1]].tobytes(), starts[a]
                kept.append(b" ".join(w for w, s in zip(data.split(b" "), stay.tolist()) if s))
            else:
                kept.append(body[a:b][stay].tobytes())
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(np.diff(before)), pa.array(np.diff(removed[before])), pa.array(np.diff(spans[before])),
             pa.array(kept, pa.binary())], ["id", "n_elements", "n_removed", "n_spans", "kept"])

    def gathered(answers: DataFrame, name: str, *fields: str) -> DataFrame:
        return answers.groupBy("slice").agg(F.collect_list(F.struct("shard", "answer", *fields)).alias(name))

    def counted(hashes: DataFrame, name: str, hot: int) -> DataFrame:
        return gathered(hashes.groupBy("shard").applyInArrow(lambda group: _repeated(group, hot), f"{answer}, hot binary"),
                        name, "hot")

    answer, hashed = "slice long, shard int, answer binary", "shard int, slice long, hashes binary, new binary"
    flags = tables.written(spark, counted(slices.select("slice", "packed").mapInArrow(anchors, hashed), "answers", hot),
                           "repeated-anchors")
    some = flags.filter("exists(answers, x -> length(x.hot) > 0)")
    if some.isEmpty():
        flags = flags.withColumn("windows", F.lit(None).cast(flags.schema["answers"].dataType))
    else:
        windows = slices.join(some, "slice").select("slice", "packed", "answers").mapInArrow(hot_windows, hashed)
        flags = tables.written(spark, flags.join(counted(windows, "windows", hot), "slice", "left"), "repeated-windows")
    found = gathered(
        slices.join(flags, "slice").select("slice", "packed", "answers", "windows")
        .mapInArrow(candidates, "shard int, slice long, texts binary, places binary")
        .groupBy("shard").applyInArrow(matches, answer), "found")
    return (slices.join(flags, "slice", "left").join(found, "slice", "left")
            .select("slice", "packed", "answers", "windows", "found")
            .mapInArrow(cut, "id long, n_elements long, n_removed long, n_spans long, kept binary"))
