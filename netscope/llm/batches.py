"""Helpers for operators that work on Arrow batches with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def text_slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts in their last column take about ``limit`` bytes, or are
    a single document; null texts become empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text = pc.fill_null(batch.column(batch.num_columns - 1), "")
        batch = pa.RecordBatch.from_arrays([*batch.columns[:-1], text], batch.schema.names)
        ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False), dtype=np.int64)
        first, before = 0, 0
        while first < batch.num_rows:
            stop = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(first, stop - first)
            first, before = stop, int(ends[stop - 1])


def flat_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of an array in one byte array, and the n + 1 offsets between them."""
    text = text.cast(pa.large_binary())
    _, offsets, data = text.buffers()
    at = np.frombuffer(offsets, np.int64)[text.offset:text.offset + len(text) + 1]
    body = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.empty(0, np.uint8)
    return body, at - at[0]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every run, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
