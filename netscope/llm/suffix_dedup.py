"""Removing passages of bytes that an earlier document has, with deep-shallow suffix sorting.

In each shard of :mod:`netscope.llm.repeats` the suffixes that begin a passage are sorted
(Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm").
Multikey quicksort orders them to a shallow depth, eight bytes at a time. Groups that still
agree go into blind tries, which look only at the first byte in which a suffix leaves
another. Passages that end up side by side as equals are copies of each other.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from netscope.llm.batches import ragged
from netscope.llm.repeats import Search, without_repeats

WINDOW = 50
SHALLOW = 24


def _groups(key: np.ndarray) -> np.ndarray:
    """Number of the group of equal neighbours that each element is in."""
    return np.cumsum(np.concatenate([[False], key[1:] != key[:-1]]))


def _shared(group: np.ndarray) -> np.ndarray:
    """Elements whose group has others."""
    return np.flatnonzero(np.bincount(group)[group] > 1)


def shallow_sort(data: np.ndarray, at: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Multikey quicksort to ``depth``: suffixes in order, and their groups of equal beginnings.

    A key has eight bytes. Only suffixes equal so far are compared by the next key.
    """
    words = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    order, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    for start in range(0, depth, 8):
        open_ = _shared(group)
        if not len(open_):
            break
        key = words[at[order[open_]] + start].astype(np.uint64)
        by = np.lexsort((key, group[open_]))
        order[open_] = order[open_][by]
        # A suffix starts a group if it differs from the one before it, by an earlier key or by this one.
        new = np.concatenate([[False], group[1:] != group[:-1]])
        key = key[by]
        differs = np.concatenate([[False], key[1:] != key[:-1]])
        new[open_[differs]] = True
        group = np.cumsum(new)
    return order, group


def deep_sort(data: np.ndarray, at: np.ndarray, order: np.ndarray, group: np.ndarray, done: int, depth: int) -> np.ndarray:
    """Order each group by blind tries, all tries at once; returns the groups equal to ``depth``.

    The first suffix of a group is the trie's leaf to compare with. Each other one leaves it at
    some byte: those that do so at the same byte with the same value share a branch, in
    which the first of them is compared next. Branches with smaller bytes come before the leaf,
    the earliest to leave it first; those with larger bytes after it, in the reverse order.
    """
    final = np.zeros(len(at), bool)  # suffixes equal to their leaf in all bytes
    while len(open_ := np.flatnonzero((np.bincount(group)[group] > 1) & ~final)):
        own = group[open_]
        leaf = order[open_[np.searchsorted(own, own)]]
        mine = order[open_]
        columns = np.arange(done, depth)
        branch = np.empty(len(open_), np.int64)
        for a in range(0, len(open_), 1 << 18):
            x = data[at[mine[a:a + (1 << 18), None]] + columns]
            y = data[at[leaf[a:a + (1 << 18), None]] + columns]
            unlike = x != y
            byte = unlike.argmax(axis=1)
            row = np.arange(len(x))
            value, other = x[row, byte].astype(np.int64), y[row, byte]
            code = byte * 256 + value + 1
            branch[a:a + (1 << 18)] = np.where(~unlike[row, byte], 0, np.where(
                value < other, code - (1 << 20), (1 << 20) - byte * 256 + value))
        by = np.lexsort((branch, own))
        order[open_] = mine[by]
        branch, own = branch[by], own[by]
        new = np.concatenate([[False], group[1:] != group[:-1]])
        new[open_[1:]] |= (branch[1:] != branch[:-1]) | (own[1:] != own[:-1])
        final[open_] = branch == 0
        group = np.cumsum(new)
    return group


def earlier_copies(texts: list[bytes], segment: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each occurrence of a segment: bits of the windows that a document with a smaller id has."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    count = lengths - WINDOW + 1
    at = ragged(np.cumsum(lengths) - lengths, count)
    data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    order, group = shallow_sort(data, at, SHALLOW)
    group = deep_sort(data, at, order, group, SHALLOW, WINDOW)
    lowest = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(lowest, segment, ids)
    first = np.full(group[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, group, np.repeat(lowest, count)[order])
    earliest = np.empty(len(at), np.int64)
    earliest[order] = first[group]
    bits = np.empty(len(segment), np.uint32)
    starts = np.cumsum(count) - count
    for a in range(0, len(segment), 1 << 16):
        own = segment[a:a + (1 << 16)]
        here = np.arange(32)
        windows = earliest[np.minimum(starts[own, None] + here, len(earliest) - 1)]
        hit = (windows < ids[a:a + (1 << 16), None]) & (here < count[own, None])
        bits[a:a + (1 << 16)] = np.packbits(hit, axis=1, bitorder="little").view("<u4").ravel()
    return bits


def drop_repeated_bytes(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without the bytes covered by a string of 50 bytes that also starts in a document
    with a smaller id: id, n_elements (bytes), n_removed, n_spans and kept (bytes, as a cut may
    fall inside a character). Ids are whole numbers; rows that repeat an id are no copies of
    each other. Null texts are empty; an empty table gives no rows."""
    return without_repeats(spark, docs, Search(WINDOW, SHALLOW, False, earlier_copies), id_col, text_col)
