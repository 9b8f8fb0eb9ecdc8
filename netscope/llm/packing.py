"""Packing tokenized documents into training windows by the sum-of-squares rule.

Documents arrive in any order and are placed at once. An array counts the partially filled
windows at each fill level; a document goes into the level that makes the sum of the
squared counts smallest, which keeps windows of every level at hand and so leaves few that
never fill up (Csirik et al., "On the sum-of-squares algorithm for bin packing"). Only
documents longer than a window are cut, and those in the windows still open at the end of a
partition, whose tokens are dealt into full windows and then into powers of two.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netscope.llm.batches import flat_bytes, ragged, text_slices
from netscope.llm.words import LOWER, encoded_words, word_spans

WINDOW = 4096
WORDS_AT_ONCE = 4096  # the tokenizer's results take many times the memory of their words
MARK = "|"  # one token by itself
PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


LETTER = np.zeros(256, bool)
LETTER[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"]] = True
SIGN = np.zeros(256, bool)
SIGN[33:127] = ~LETTER[33:127]
LINES = np.zeros(256, bool)
LINES[[32, 10]] = True


def with_split_signs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of all texts, with A-Z in lower case and blanks between letters and signs.

    A tokenizer that folds case and never joins letters with signs gives the same ids, and far
    fewer words are different. An apostrophe keeps what follows it, as in "it's". Texts that may
    hold special tokens stay as they are, and so do capitals before a combining accent, which
    could join with the small letter only.
    """
    body, offsets = flat_bytes(texts)
    if not len(body):
        return body, offsets
    plain = np.repeat(~pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False), np.diff(offsets))
    after = np.append(body[1:], 0)
    body = np.where(plain & (after != 0xCC) & (after != 0xCD), LOWER[body], body)
    letter, sign = LETTER[body], SIGN[body]
    # Accented Latin letters take two bytes, of which the first is C3; two signs share that byte.
    accented = np.append(False, (body[:-1] == 0xC3) & (body[1:] != 0x97) & (body[1:] != 0xB7))
    ends = letter | accented
    begins = letter | np.append(accented[1:], False)
    cut = (ends[:-1] & sign[1:] | sign[:-1] & (body[:-1] != ord("'")) & begins[1:]) & plain[1:]
    places = np.flatnonzero(cut) + 1
    return np.insert(body, places, 32), offsets + np.searchsorted(places, offsets)


class CachedTokenizer:
    """Token ids of whole texts, asking the tokenizer once for each word.

    For tokenizers that fold case, never join characters across a blank, a line end or between
    letters and signs, and drop blanks. The first ``capacity`` different words are remembered.
    """

    def __init__(self, path: str, capacity: int = 300_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.mark, = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.capacity = capacity
        self.places: dict[bytes, int] = {}
        self.ids, self.lengths = np.empty(0, np.uint32), np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and the n + 1 offsets between texts."""
        body, offsets = with_split_signs(texts)
        starts, stops, first = word_spans(body, offsets, LINES)
        words = encoded_words(body, starts, stops)
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        places = np.fromiter((self.places.get(w, -1) for w in distinct), np.int64, len(distinct))
        unseen = np.flatnonzero(places < 0)
        places[unseen] = len(self.lengths) + np.arange(len(unseen))
        lengths, ids = [self.lengths], [self.ids]
        for a in range(0, len(unseen), WORDS_AT_ONCE):
            new = self._tokenize([distinct[i].decode() for i in unseen[a:a + WORDS_AT_ONCE]])
            for out, part in zip((lengths, ids), new):
                out.append(part)
        lengths, ids = np.concatenate(lengths), np.concatenate(ids)
        room = self.capacity - len(self.places)
        if room > 0 and len(unseen):
            self.places.update((distinct[i], int(places[i])) for i in unseen[:room])
            self.lengths = lengths[:len(self.places)]
            self.ids = ids[:int(self.lengths.sum())]
        each = places[words.indices.to_numpy()]
        counts = lengths[each]
        out = ids[ragged((np.cumsum(lengths) - lengths)[each], counts)]
        return out, np.concatenate([[0], np.cumsum(counts)])[first]

    def _tokenize(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and all ids. The words are encoded as one text with a mark
        after each, which is far quicker than one by one; those that hold the mark go alone."""
        joined = f" {MARK} ".join("" if MARK in w else w for w in [*words, ""])
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        marks = np.flatnonzero(ids == self.mark)
        lengths = np.diff(marks, prepend=-1) - 1
        ids = np.delete(ids, marks)
        alone = [i for i, w in enumerate(words) if MARK in w]
        if alone:
            new = [e.ids for e in self.tokenizer.encode_batch_fast([words[i] for i in alone], add_special_tokens=False)]
            at = np.cumsum(lengths)[alone]
            sizes = np.fromiter(map(len, new), np.int64, len(new))
            ids = np.insert(ids, np.repeat(at, sizes), np.fromiter(chain.from_iterable(new), np.uint32))
            lengths[alone] = sizes
        return lengths, ids


class Windows:
    """Open windows of one partition. A piece is (key, start, document tokens, ids)."""

    def __init__(self, size: int, first_id: int, most_open: int = 2048):
        self.size, self.next_id, self.most_open = size, first_id, most_open
        self.levels = np.zeros(size + 1, np.int64)  # at the size itself: none, full windows close
        self.open: dict[int, list[list]] = defaultdict(list)

    def best_level(self, n: int) -> int:
        """Where ``n`` tokens leave the smallest sum of squared counts; 0 is a new window."""
        taken = self.levels[:self.size - n + 1]
        change = 2 * (self.levels[n:] - taken) + 2
        change[-1] -= 1  # the window fills up and leaves the array
        change[0] -= 1 if n < self.size else 0  # no window leaves level 0
        change[1:][taken[1:] == 0] = np.iinfo(np.int64).max
        return int(np.argmin(change))

    def add(self, key, ids: np.ndarray) -> Iterator[tuple]:
        """Place a document; yields rows of the windows that it fills."""
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            yield from self.close([(key, start, len(ids), ids[start:start + self.size])])
        if whole == len(ids):
            return
        piece = (key, whole, len(ids), ids[whole:])
        level = self.best_level(len(piece[3]))
        pieces = self.open[level].pop() if level else []
        pieces.append(piece)
        self.levels[level] -= level > 0
        level += len(piece[3])
        if level == self.size:
            yield from self.close(pieces)
        else:
            self.levels[level] += 1
            self.open[level].append(pieces)
            if self.levels.sum() > self.most_open:
                yield from self.finish()

    def close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for key, start, total, ids in pieces:
            yield key, start, len(ids), total, self.next_id, offset, ids.tobytes()
            offset += len(ids)
        self.next_id += 1

    def finish(self) -> Iterator[tuple]:
        """Deal what lies in open windows, fullest first, into windows without padding."""
        left = [p for level in sorted(self.open, reverse=True) for w in self.open[level] for p in w]
        self.open.clear()
        self.levels[:] = 0
        tokens = sum(len(p[3]) for p in left)
        while tokens:
            room = min(self.size, 1 << (tokens.bit_length() - 1))
            tokens -= room
            window = []
            while room:
                key, start, total, ids = left.pop(0)
                window.append((key, start, total, ids[:room]))
                if len(ids) > room:
                    left.insert(0, (key, start + room, total, ids[room:]))
                room -= len(window[-1][3])
            yield from self.close(window)


_tokenizers: dict[str, CachedTokenizer] = {}


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
         end_id: int = 2, size: int = WINDOW) -> DataFrame:
    """Cut and place every document; one row per piece.

    ``start`` is the number of the document's tokens before the piece, ``offset`` its place
    in the sequence, ``ids`` the token ids as little-endian unsigned 32-bit integers. Every
    document ends with ``end_id``, so a null or empty text is that id alone. Repeated rows
    are packed each time; an empty table gives no rows. Each partition packs on its own,
    without a shuffle. ``size`` is a power of two.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _tokenizers:  # kept while the Python worker lives
            _tokenizers[tokenizer_path] = CachedTokenizer(tokenizer_path)
        windows = Windows(size, TaskContext.get().partitionId() << 33)

        def rows(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found)) or [[]] * 7
            kinds = [key_type, *[pa.int64()] * 5, pa.binary()]
            start, length, total, sequence, offset, ids = columns[1:]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip((columns[0], start, length, total, sequence, offset, ids), kinds)],
                ["key", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        key_type = None
        for part in text_slices(batches):
            key_type = part.column(0).type
            ids, at = _tokenizers[tokenizer_path].encode(part.column(1))
            found = []
            for i, key in enumerate(part.column(0).to_pylist()):
                found.extend(windows.add(key, np.append(ids[at[i]:at[i + 1]], np.uint32(end_id))))
            yield rows(found)
        if key_type is not None:
            yield rows(list(windows.finish()))

    key = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
            .mapInArrow(place, f"key {key}, {PIECE_SCHEMA}"))
