"""Removing passages of words that occur again, with an FM-index for each shard.

The words of a shard's segments (see :mod:`netscope.llm.repeats`) are held as their
Burrows-Wheeler transform in a wavelet matrix of packed bits (Ferragina and Manzini;
Claude, Navarro and Ordóñez). Backward search extends a pattern to the left one word at a
time and always knows how often it occurs. Segments are streamed through the index once, from their
last word to their first. This gives the matching statistics: how long the longest passage is that
starts at a word and occurs again. Where no longer match exists, words are dropped from the match's
right end, just as many as it takes to occur in more places (Ohlebusch, Gog and Kügel). Windows
repeat where the match is at least as long as they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from netscope.llm.repeats import Search, without_repeats

WINDOW = 35
GRAM = 8


def suffix_array(sequence: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of suffixes by their first ``depth`` elements at least, by doubling, and how many
    elements each has in common with the one before it. The first has -1, as has the end."""
    rank, size = sequence.astype(np.uint64), 1
    order, ranks = np.argsort(rank, kind="stable"), [rank]
    while size < depth:
        follow = np.zeros(len(rank), np.uint64)
        follow[:-size] = rank[size:] + np.uint64(1)
        key = rank * np.uint64(len(rank) + int(sequence.max()) + 2) + follow
        order = np.argsort(key)
        key = key[order]
        rank = np.empty(len(rank), np.uint64)
        rank[order] = np.cumsum(np.concatenate([[False], key[1:] != key[:-1]]))
        ranks.append(rank)
        size *= 2
    common, one, other = np.zeros(len(order) - 1, np.int64), order[:-1].copy(), order[1:].copy()
    for rank in reversed(ranks):  # equal ranks mean that the next ``size`` elements are equal
        same = np.append(rank, [len(rank) + 1])[one] == np.append(rank, [len(rank) + 2])[other]
        for x in (common, one, other):
            x[same] += size
        one, other = np.minimum(one, len(order)), np.minimum(other, len(order))
        size //= 2
    return order, np.concatenate([[-1], common, [-1]])


def _last_smaller(x: np.ndarray) -> np.ndarray:
    """Where the last smaller number before each one is; the first and last number are the smallest."""
    before = np.maximum(np.arange(len(x)) - 1, 0)
    open_ = np.arange(1, len(x) - 1)
    while len(open_ := open_[x[before[open_]] >= x[open_]]):
        before[open_] = before[before[open_]]
    return before


class WaveletMatrix:
    """Ranks in a sequence of numbers, a bit of each number at a level, packed in 64-bit words."""

    def __init__(self, sequence: np.ndarray):
        self.levels = []
        self.bits = max(1, int(sequence.max()).bit_length())
        for bit in reversed(range(self.bits)):
            ones = (sequence >> bit & 1).astype(bool)
            padded = np.zeros(len(ones) // 64 * 64 + 64, bool)
            padded[:len(ones)] = ones
            words = np.packbits(padded, bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((bit, words, before.astype(np.int32), int((~ones).sum())))
            sequence = np.concatenate([sequence[~ones], sequence[ones]])

    def place(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where position ``at`` of the sequence lies on the way to ``value`` at the last level."""
        for bit, words, before, zeros in self.levels:
            block, rest = at >> 6, (at & 63).astype(np.uint64)
            ones = before[block] + np.bitwise_count(words[block] & ((np.uint64(1) << rest) - np.uint64(1)))
            at = np.where(value >> bit & 1, zeros + ones, at - ones)
        return at


class FMIndex:
    """Counts of patterns in weighted segments. Numbers from 1 stand for words; 0 ends a segment."""

    def __init__(self, sequence: np.ndarray, weights: np.ndarray, depth: int):
        order, self.common = suffix_array(sequence, depth)
        self.wider_low = _last_smaller(self.common)
        self.wider_high = len(sequence) - _last_smaller(self.common[::-1])[::-1]
        self.matrix = WaveletMatrix(sequence[order - 1])
        values = np.arange(int(sequence.max()) + 1)
        smaller = np.concatenate([[0], np.cumsum(np.bincount(sequence))])[:-1]
        self.shift = smaller - self.matrix.place(values, np.zeros(len(values), np.int64))
        self.weight = np.concatenate([[0], np.cumsum(weights[order])])
        self.size = len(sequence)

    def matching_statistics(self, sequence: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """For every place in the streams sequence[start:end], all read at once: the length of the longest
        passage of the stream that starts there and occurs more than once."""
        out = np.zeros(len(sequence), np.int64)
        at, first = end[end > start], start[end > start]
        low, high, length = np.zeros(len(at), np.int64), np.full(len(at), self.size), np.zeros(len(at), np.int64)
        while len(at):
            word = sequence[at - 1]
            both = self.matrix.place(np.concatenate([word, word]), np.concatenate([low, high])) + np.tile(self.shift[word], 2)
            further = self.weight[both[len(at):]] - self.weight[both[:len(at)]] > 1
            # Matches that can't be extended get shorter, until they occur where the word stands before them.
            left, right = self.common[low], self.common[high]
            shorter = np.maximum(left, right)
            moved = further | (length == 0)
            low, high = (np.where(further, new, np.where(moved | (edge < shorter), old, wider[old])) for new, old, edge, wider in (
                (both[:len(at)], low, left, self.wider_low), (both[len(at):], high, right, self.wider_high)))
            length = np.where(further, length + 1, np.where(moved, 0, shorter))
            at = at - moved
            out[at[moved]] = length[moved]
            rest = at > first
            at, first, low, high, length = (x[rest] for x in (at, first, low, high, length))
        return out


def repeated_windows(texts: list[bytes], segment: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each occurrence of a segment: bits of the windows that occur anywhere else."""
    words = [t.split(b" ") for t in texts]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes = pa.array([w for t in words for w in t], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    end = np.cumsum(lengths + 1) - 1  # of segments in the sequence with a 0 after each
    sequence = np.zeros(len(codes) + len(texts), np.int64)
    inside = np.ones(len(sequence), bool)
    inside[end] = False
    sequence[inside] = codes
    copies = np.bincount(segment, minlength=len(texts))
    index = FMIndex(sequence, np.repeat(copies, lengths + 1), int(lengths.max()) + 1)
    statistics = index.matching_statistics(sequence, end - lengths, end)
    count = lengths - WINDOW + 1
    owner = np.repeat(np.arange(len(texts)), count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    hit = statistics[(end - lengths)[owner] + place] >= WINDOW
    bits = np.zeros(len(texts), np.uint64)
    np.bitwise_or.at(bits, owner[hit], np.uint64(1) << place[hit].astype(np.uint64))
    return bits.astype(np.uint32)[segment]


def drop_repeated_words(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without the words covered by a passage of 35 words that also starts anywhere
    else, in the same document or another: id, n_elements (words), n_removed, n_spans and kept
    (the other words joined by blanks, as bytes). Words lie between blanks, tabs and line ends.
    Ids are whole numbers. Null texts have no words; an empty table gives no rows."""
    return without_repeats(spark, docs, Search(WINDOW, GRAM, True, repeated_windows), id_col, text_col)
