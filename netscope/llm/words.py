"""Words of many texts at once, as positions in one byte array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

BLANK = np.zeros(256, bool)  # space and the five control characters that separate words
BLANK[[32, 9, 10, 11, 12, 13]] = True


def word_spans(body: np.ndarray, offsets: np.ndarray, separators: np.ndarray = BLANK) -> tuple[np.ndarray, ...]:
    """Start and end of every word, and how many words lie before each of the n + 1 offsets.

    No word crosses an offset; ``separators`` says which of the 256 bytes separate words.
    """
    inside = np.concatenate([[False], ~separators[body], [False]])
    first, last = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cut = offsets[1:-1]
    cut = cut[inside[cut] & inside[cut + 1]]  # two texts meet without a separator
    first[cut] = last[cut] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return starts, ends, np.searchsorted(starts, offsets)


def encoded_words(body: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.DictionaryArray:
    """The words as bytes, each different one stored once."""
    inside = np.zeros(len(body) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    letters = body[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()


# Polynomial hashes modulo 2^64: powers of an odd base and of its inverse, and a random value per byte.
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(0).integers(0, 2**64, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


def word_hashes(body: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every word."""
    if len(_powers[0]) < len(body):
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            factors = np.full(len(body), base, np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[body] * _powers[0][:len(body)])])
    return mix((sums[ends] - sums[starts]) * _powers[1][starts])
