"""Benchmark passages in training documents, found with a suffix automaton.

All texts of a benchmark go into one generalised suffix automaton over words. A document's
words are streamed through it, which gives at every word the longest passage ending there
that some item contains. Words are hit where that passage reaches the window length, or
where a whole shorter item ends. Most words of most documents are not worth the walk: numpy
first finds the runs of words whose neighbouring pairs all occur in items.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netscope.llm import tables
from netscope.llm.batches import flat_bytes, text_slices
from netscope.llm.words import LOWER, word_hashes, word_spans

WINDOW = 13
# One automaton holds about this much text, in some forty times the memory; a larger benchmark
# takes several passes.
BLOCK_BYTES = 4 << 20

# Words are made of letters, digits and all characters beyond ASCII.
SEPARATORS = np.ones(256, bool)
SEPARATORS[0x30:0x3A] = SEPARATORS[0x61:0x7B] = SEPARATORS[0x80:] = False


class SuffixAutomaton:
    """All passages of the added word sequences; state 0 is the empty passage.

    Most states have one edge and belong to one item. Those lie in arrays, and only what is
    beyond the first of each in dictionaries.
    """

    def __init__(self, window: int):
        self.window = window
        self.word, self.target = array("i", [-1]), array("i", [-1])  # the first edge of each state
        self.more: dict[int, dict[int, int]] = {}  # its other edges
        self.link, self.length = array("i", [-1]), array("i", [0])
        self.names: list[str] = []
        self.owner, self.shared = array("i"), {}  # items by state: the first one, and all if there are more
        self.short: dict[int, int] = {}  # by state: the words of a whole item that is shorter than a window

    def step(self, state: int, word: int) -> int:
        """Where ``word`` leads from a state, or -1."""
        if self.word[state] == word:
            return self.target[state]
        return self.more[state].get(word, -1) if state in self.more else -1

    def _connect(self, state: int, word: int, target: int) -> None:
        if self.word[state] in (-1, word):
            self.word[state], self.target[state] = word, target
        else:
            self.more.setdefault(state, {})[word] = target

    def _new(self, length: int, link: int, like: int | None = None) -> int:
        """A new state, with the edges of the state ``like``."""
        state = len(self.length)
        self.word.append(-1 if like is None else self.word[like])
        self.target.append(-1 if like is None else self.target[like])
        if like in self.more:
            self.more[state] = dict(self.more[like])
        self.length.append(length)
        self.link.append(link)
        return state

    def _split(self, state: int, word: int) -> int:
        """The state of exactly one more word than ``state``, reached from it by ``word``."""
        target = self.step(state, word)
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], target)
        self.link[target] = copy
        while state >= 0 and self.step(state, word) == target:
            self._connect(state, word, copy)
            state = self.link[state]
        return copy

    def add(self, words: Iterable[int]) -> None:
        last = 0
        for word in words:
            if self.step(last, word) >= 0:
                last = self._split(last, word)
                continue
            new, state = self._new(self.length[last] + 1, 0), last
            while state >= 0 and self.step(state, word) < 0:
                self._connect(state, word, new)
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word)
            last = new

    def walk(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each word: the state and length of the longest passage that ends there."""
        state = length = 0
        for word in words:
            while (after := self.step(state, word)) < 0 and state:
                state = self.link[state]
                length = self.length[state]
            if after >= 0:
                state, length = after, length + 1
            yield state, length

    def label(self, items: list[tuple[str | None, list[int]]]) -> None:
        """Note which items the windows of all added sequences belong to. Nothing is added later."""
        link, length = np.array(self.link), np.array(self.length)
        link[0] = 0
        # The shortest ending of each state's passages that is a window, along its links.
        self.window_state = _furthest(np.where(length[link] >= self.window, link, np.arange(len(link))))
        self.owner = array("i", [-1]) * len(link)
        for item, words in items:
            self.names.append(item)
            last = None
            for state, size in self.walk(words):
                if size >= self.window and self.window_state[state] != last:
                    last = int(self.window_state[state])
                    self._belongs(last, len(self.names) - 1)
            if 0 < len(words) < self.window:
                self.short[state] = len(words)
                self._belongs(state, len(self.names) - 1)
        own = np.zeros(len(link), bool)
        own[list(self.short)] = True
        self.next_short = _furthest(np.where(own, np.arange(len(link)), link))  # itself, or the next along the links

    def _belongs(self, state: int, item: int) -> None:
        if self.owner[state] < 0:
            self.owner[state] = item
        elif self.owner[state] != item:
            self.shared.setdefault(state, {self.owner[state]}).add(item)

    def items(self, state: int) -> set[str]:
        """Ids of the items that have a window or, if shorter, are the passage of a state; those without an id are left out."""
        return {self.names[i] for i in self.shared.get(state, (self.owner[state],))} - {None}

    def hits(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """(first word, word after the last, state) of every window that occurs."""
        for end, (state, length) in enumerate(self.walk(words), 1):
            if length >= self.window:
                yield end - self.window, end, int(self.window_state[state])
            while (state := int(self.next_short[state])) > 0:
                if self.short[state] <= length:
                    yield end - self.short[state], end, state
                state = self.link[state]


def _furthest(after: np.ndarray) -> np.ndarray:
    """Where each chain of steps ends."""
    while ((further := after[after]) != after).any():
        after = further
    return after


class Benchmark:
    """The automaton of some items, and what finds the passages worth a walk."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        body, offsets = flat_bytes(pa.array([t or "" for _, t in items], pa.string()))
        body = LOWER[body]
        starts, ends, before = word_spans(body, offsets, SEPARATORS)
        data = body.tobytes()
        self.words: dict[bytes, int] = {}
        ids = [self.words.setdefault(data[a:b], len(self.words)) for a, b in zip(starts.tolist(), ends.tolist())]
        sequences = [ids[a:b] for a, b in zip(before[:-1], before[1:])]
        self.automaton = SuffixAutomaton(window)
        for sequence in sequences:
            self.automaton.add(sequence)
        self.automaton.label([(item, sequence) for (item, _), sequence in zip(items, sequences)])
        self.shortest = min([window, *(len(s) for s in sequences if s)])
        hashes = word_hashes(body, starts, ends)
        self.known = np.unique(hashes)
        at = np.searchsorted(self.known, hashes)
        follows = np.ones(len(at) + 1, bool)
        follows[before] = False
        inside = np.flatnonzero(follows[:-1])
        self.pairs = np.unique(at[inside - 1] * len(self.known) + at[inside])

    def runs(self, hashes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs of words, long enough for a window, whose neighbouring pairs occur in items."""
        if not len(self.known) or not len(hashes):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        known = self.known[at] == hashes
        joined = np.zeros(len(hashes) + 1, bool)  # word i follows word i - 1 in some item
        both = np.flatnonzero(known[1:] & known[:-1]) + 1
        if len(self.pairs):
            code = at[both - 1] * len(self.known) + at[both]
            joined[both] = self.pairs[np.minimum(np.searchsorted(self.pairs, code), len(self.pairs) - 1)] == code
        joined[before] = False
        first = np.flatnonzero(known & ~joined[:-1])
        last = np.flatnonzero(known & ~joined[1:]) + 1
        long = last - first >= self.shortest
        return first[long], last[long]


RESULT = pa.schema([("n_words", pa.int64()), ("n_hit", pa.int64()),
                    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    ("items", pa.list_(pa.string()))])
RESULT_DDL = "n_words long, n_hit long, spans array<struct<start:long,end:long>>, items array<string>"


def _match(part: pa.RecordBatch, benchmark: Benchmark) -> pa.RecordBatch:
    """Add this benchmark's hits to the columns _hits (words, first and last + 1) and _items;
    the text is the last column."""
    body, offsets = flat_bytes(part.column("_text"))
    body = LOWER[body]
    starts, ends, before = word_spans(body, offsets, SEPARATORS)
    hits = [x or [] for x in part.column("_hits").to_pylist()]
    items = [set(x or ()) for x in part.column("_items").to_pylist()]
    for first, last in zip(*benchmark.runs(word_hashes(body, starts, ends), before)):
        words = [benchmark.words.get(body[starts[i]:ends[i]].tobytes(), -1) for i in range(first, last)]
        row = int(np.searchsorted(before, first, side="right")) - 1
        states = set()
        for a, b, state in benchmark.automaton.hits(words):
            hits[row] += int(first + a - before[row]), int(first + b - before[row])
            states.add(state)
        items[row] = items[row].union(*map(benchmark.automaton.items, states))
    new = {"_hits": pa.array(hits, pa.list_(pa.int64())), "_items": pa.array(map(sorted, items), pa.list_(pa.string()))}
    return pa.RecordBatch.from_arrays([new.get(n, c) for n, c in zip(part.schema.names, part.columns)],
                                      part.schema.names)


def _report(part: pa.RecordBatch) -> list[pa.Array]:
    """The result's columns from _hits, _items and _text."""
    body, offsets = flat_bytes(part.column("_text"))
    starts, ends, before = word_spans(LOWER[body], offsets, SEPARATORS)
    n_hit, spans = [], []
    for row, hits in enumerate(part.column("_hits").to_pylist()):
        hit = np.zeros(before[row + 1] - before[row], np.int8)
        for a, b in zip(hits[::2], hits[1::2]):
            hit[a:b] = 1
        n_hit.append(int(hit.sum()))
        spans.append([])
        if hits:
            text = body[offsets[row]:offsets[row + 1]]
            letters = np.concatenate([[0], np.cumsum(text & 0xC0 != 0x80)])  # code points before each byte
            edges = before[row] + np.flatnonzero(np.diff(hit, prepend=0, append=0)).reshape(-1, 2)
            spans[-1] = [{"start": int(letters[starts[a] - offsets[row]]), "end": int(letters[ends[b - 1] - offsets[row]])}
                         for a, b in edges]
    return [pa.array(c, kind) for c, kind in zip((np.diff(before), n_hit, spans), RESULT.types)] + [part.column("_items")]


def benchmark_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                       window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document with the passages it shares with benchmark items.

    Returns id, ``document`` (the whole row), n_words, n_hit (words inside a window that some
    item contains), spans (the hit passages, as code points from start to before end) and
    items (ids, as strings, of items whose windows occur; one without an id counts as a hit only). Words are compared without the case
    of A to Z; an item of fewer words than a window is one window, one without words none. A
    null or empty text has no words. Repeated rows keep a row each; an empty table gives no rows. Only ``block_bytes`` of
    the benchmark are sent to the executors at once; a larger one takes several passes.
    """
    item = benchmark.select(F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    blocks = 1 + (item.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    found = docs.select(F.struct("*").alias("document"), F.lit(None).cast("array<long>").alias("_hits"),
                        F.lit(None).cast("array<string>").alias("_items"), F.col(text_col).alias("_text"))
    head = found.schema["document"].dataType.simpleString()
    for block in range(blocks):
        last = block == blocks - 1
        rows = item.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast(Benchmark([(r.item, r.text) for r in rows], window))

        def batch(parts: Iterator[pa.RecordBatch], sent=sent, last=last) -> Iterator[pa.RecordBatch]:
            for part in text_slices(parts):
                part = _match(part, sent.value)
                yield part if not last else pa.RecordBatch.from_arrays(
                    [part.column(0), *_report(part)], ["document", *RESULT.names])

        found = found.mapInArrow(batch, f"document {head}, " + (
            RESULT_DDL if last else "_hits array<long>, _items array<string>, _text string"))
        found = found if last else tables.written(spark, found, "matched-documents")
    return found.select(F.col("document")[id_col].alias("id"), "document", *RESULT.names)


def without_passages(found: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents of :func:`benchmark_passages` with the passages it found cut out of their text."""
    text = f"document.`{text_col}`"
    cut = F.expr(f"""
        aggregate(spans, struct(0L as at, cast(array() as array<string>) as parts),
            (a, x) -> struct(x.end as at, concat(a.parts, array(substring({text}, int(a.at) + 1, int(x.start - a.at)))) as parts),
            a -> concat(array_join(a.parts, ''), substring({text}, int(a.at) + 1)))""")
    return found.select(F.col("document").withField(f"`{text_col}`", cut).alias("document")).select("document.*")


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """Whether hit words make up a twentieth of a document or more."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
