"""Stretches of a text that repeat one phrase over and over.

A run is a stretch of words with a smallest period of q words that covers at least four periods
and six words. Every word of a run stands in it at least four times. So words that are rarer
within their segment can't belong to one and split it; the parts are counted anew until nothing
more splits. In ordinary prose little is left after that, and only what is left is scanned.

The scan takes the lags in octaves. For lags up to a power of two, each position is compared by
the group of that many words that begins there: its lag is the distance to the next equal group.
In a run that is the smallest period at every position, so a run is a stretch of equal lags.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netscope.llm.batches import flat_bytes, text_slices
from netscope.llm.words import encoded_words, word_spans

PERIODS = 4
SHORTEST = 6


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers from 0 for equal keys, and how often each key occurs, both by position."""
    _, number, count = np.unique(keys, return_inverse=True, return_counts=True)
    return number, count[number]


def surviving_segments(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions that may lie in a run, and the segment of each; ``text`` numbers each word's text."""
    at, segment = np.arange(len(words)), text
    while len(at):
        _, count = _numbered(segment * (words.max() + 1) + words[at])
        often = count >= PERIODS
        before, at, segment = len(at), at[often], segment[often]
        if not len(at):
            break
        begins = np.append(True, (np.diff(at) > 1) | (np.diff(segment) != 0))
        segment = np.cumsum(begins) - 1
        long = np.bincount(segment)[segment] >= SHORTEST
        at, segment = at[long], segment[long]
        if len(at) == before:
            break
    return at, segment


def find_runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, by start and then period."""
    at, segment = surviving_segments(words, text)
    found = [np.empty((3, 0), np.int64)]
    if len(at):
        # Segments side by side, each with a gap behind it, and the number of the group at every place.
        place = np.arange(len(at)) + segment
        origin, home, group = (np.full(place[-1] + 2, -1) for _ in range(3))
        origin[place], home[place] = at, segment
        group[place], _ = _numbered(segment * (words.max() + 1) + words[at])
        size = np.bincount(segment)
        width = 1  # words in a group, and the greatest lag of this octave
        while True:
            here = np.flatnonzero(group >= 0)
            order = here[np.argsort(group[here], kind="stable")]
            again = group[order[1:]] == group[order[:-1]]
            lag = np.zeros(len(group), np.int64)
            lag[order[:-1][again]] = np.diff(order)[again]
            lag[(lag > width) | (2 * lag <= width)] = 0
            edges = np.flatnonzero(np.diff(lag, prepend=0, append=0))
            first, last = edges[:-1], edges[1:]
            period = lag[first]
            length = last - first - 1 + width + period
            fits = (period > 0) & (length >= np.maximum(SHORTEST, PERIODS * period))
            found.append(np.stack([origin[first[fits]], length[fits], period[fits]]))
            # Groups of twice the width, in segments with room for a run of the next octave.
            here = here[:np.searchsorted(here, len(group) - width)]
            here = here[(group[here + width] >= 0) & (home[here] == home[here + width])
                        & (size[home[here]] >= PERIODS * (width + 1))]
            number, count = _numbered(group[here] * len(group) + group[here + width])
            group[:] = -1
            group[here[count > 1]] = number[count > 1]
            width *= 2
            if not (count > 1).any():
                break
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text with its runs, and with only the first period of each run kept.

    Returns id, runs (start, length and period in words, by start and then period) and
    collapsed (the words left, joined by one space). Words lie between spaces and the control
    characters 9 to 13. A word goes if any run holds it after that run's first period. A null
    or blank text has no runs and an empty rest. Repeated rows keep a row each; an empty table
    gives no rows.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            body, offsets = flat_bytes(part.column(1))
            starts, ends, first = word_spans(body, offsets)
            text = np.repeat(np.arange(part.num_rows), np.diff(first))
            words = encoded_words(body, starts, ends).indices.to_numpy().astype(np.int64)
            start, length, period = find_runs(words, text)
            owner = np.searchsorted(first, start, side="right") - 1
            runs = pa.ListArray.from_arrays(
                np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32),
                pa.StructArray.from_arrays([pa.array(c) for c in (start - first[owner], length, period)],
                                           ["start", "length", "period"]))
            dropped = np.zeros(len(starts) + 1, np.int64)
            np.add.at(dropped, start + period, 1)
            np.add.at(dropped, start + length, -1)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), runs, _joined(body, starts, ends, text, np.cumsum(dropped[:-1]) == 0, part.num_rows)],
                ["id", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        scan, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def _joined(body: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray, kept: np.ndarray, n: int) -> pa.Array:
    """The kept words of each of ``n`` texts, joined by one space."""
    starts, ends, text = starts[kept], ends[kept], text[kept]
    follows = np.append(text[1:] == text[:-1], False) if len(text) else np.empty(0, bool)
    edge = np.zeros(len(body) + 2, np.int8)
    edge[starts] += 1
    edge[ends + follows] -= 1  # the separator behind a word stays if another word follows
    taken = np.cumsum(edge[:len(body)], dtype=np.int8).astype(bool)
    spaced = body.copy()
    spaced[ends[follows]] = 32
    sizes = np.bincount(text, ends - starts + follows, minlength=n).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.LargeStringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(spaced[taken])).cast(pa.string())
