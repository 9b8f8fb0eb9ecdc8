"""Toxic documents, found by a weighted grammar over clauses.

Words of five classes matter: insults, threats, whom they are aimed at, negations and verbs of
reported speech. Each rule of the grammar is a small transducer that reads the classes of a
clause's words and rewrites them: after a negation an insult becomes a denied one, after a target
an aimed one. Composed, the rules are a single machine that names what a clause does. Each such
kind has a weight, so that "you idiot" can count for more than "nobody called it stupid".

Which words insult is learned from labelled documents, on top of a short list for each language,
as are the weights. Both are fitted on the Spark driver from a bounded sample.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netscope.llm import labelled
from netscope.llm.batches import flat_bytes, text_slices
from netscope.llm.words import encoded_words, word_hashes, word_spans

SAMPLE_DOCUMENTS = 10_000
SAMPLE_CHARACTERS = 20_000  # labelled texts beyond this length are not trained on, only scored
THRESHOLD = 0.5
KNOWN_STRENGTH = 5.0  # log odds of a listed word that labelled documents hardly have
SEEN = 5  # documents from which on a word's own odds count
CERTAINTY = 0.7  # times the logarithm of the number of words tried

# Words of each class in English, German, French and Spanish.
VOCABULARY = {
    "insult": """idiot moron loser scum trash stupid pathetic worthless disgusting clown
                 arschloch trottel abschaum dumm wertlos widerlich connard crétin minable dégoûtant
                 imbécil estúpido basura inútil asqueroso""",
    "threat": """kill hurt destroy punish töten umbringen verletzen tuer frapper détruire matar golpear destruir""",
    "target": """you your he him she her they them du dich dein ihr er sie tu te toi vous lui elle eux tú ti usted él ella ellos""",
    "negation": """not no never nobody isn aren wasn don doesn nicht kein keine nie niemand pas jamais personne aucun nunca nadie""",
    "report": """said says called wrote claimed quoted sagte nannte schrieb dit appelé écrit dijo llamó escribió""",
}
# What a clause can do, and how much it counts before anything is learned.
KINDS = {"insult": 1.0, "aimed insult": 1.2, "denied insult": 0.5, "reported insult": 0.5,
         "threat": 0.3, "aimed threat": 1.0, "denied threat": 0.1, "reported threat": 0.2}
CONSTANT = -4.0

SEPARATORS = np.ones(256, bool)  # all but letters; bytes of characters outside ASCII count as letters
SEPARATORS[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = False
CLAUSE_ENDS = np.zeros(256, bool)
CLAUSE_ENDS[[ord(c) for c in '.,;:!?()"\n']] = True


class Transducer:
    """Moves of (state, symbol) to (state, symbol); all other pairs keep the state and the symbol."""

    def __init__(self, moves: dict, start=""):
        self.moves, self.start = moves, start

    def step(self, state, symbol: str) -> tuple:
        return self.moves.get((state, symbol), (state, symbol))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that rewrites as ``first`` and then ``second`` would."""
    start = first.start, second.start
    moves, waiting, reached = {}, [start], {start}
    while waiting:
        state = waiting.pop()
        for symbol in VOCABULARY:
            one, between = first.step(state[0], symbol)
            two, out = second.step(state[1], between)
            moves[state, symbol] = (one, two), out
            if (one, two) not in reached:
                reached.add((one, two))
                waiting.append((one, two))
    return Transducer(moves, start)


DENIED = Transducer({("", "negation"): ("no", "negation"), ("no", "insult"): ("no", "denied insult"),
                     ("no", "threat"): ("no", "denied threat")})
REPORTED = Transducer({("", "report"): ("said", "report"), ("said", "insult"): ("said", "reported insult"),
                       ("said", "threat"): ("said", "reported threat")})
AIMED_INSULT = Transducer({("", "target"): ("whom", "target"), ("whom", "insult"): ("whom", "aimed insult")})
AIMED_THREAT = Transducer({("", "threat"): ("what", "threat"), ("what", "target"): ("", "aimed threat")})
GRAMMAR = reduce(compose, [DENIED, REPORTED, AIMED_INSULT, AIMED_THREAT])


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts some megabytes at a time, as their words take many times the memory."""
    for part in text_slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
        yield part.column(0)


def _split(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """The lower-case words of all texts: bytes, starts, ends and the n + 1 places between texts."""
    body, offsets = flat_bytes(pc.utf8_lower(texts))
    return body, *word_spans(body, offsets, SEPARATORS)


@dataclass
class Lexicon:
    """Words with their class and, for insults and threats, how strongly they tell of toxicity."""

    words: pa.Array
    classes: list[str]
    strengths: np.ndarray

    @classmethod
    def of(cls, insults: dict[bytes, float]) -> Lexicon:
        """The listed words, with ``insults`` added or given another strength."""
        listed = {w.encode(): (c, KNOWN_STRENGTH) for c, words in VOCABULARY.items() for w in words.split()}
        for word, strength in insults.items():
            listed[word] = listed.get(word, ("insult", 0))[0], strength
        return cls(pa.array(list(listed), pa.large_binary()), [c for c, _ in listed.values()],
                   np.array([s for _, s in listed.values()]))

    def clauses(self, texts: pa.Array) -> np.ndarray:
        """Strength of each kind of clause in each text; the same word in the same kind counts once."""
        return np.concatenate([np.empty((0, len(KINDS))), *map(self._clauses, _slices(texts))])

    def _clauses(self, texts: pa.Array) -> np.ndarray:
        body, starts, ends, first = _split(texts)
        out = np.zeros((len(texts), len(KINDS)))
        if not len(starts):
            return out
        stops = np.concatenate([[0], np.cumsum(CLAUSE_ENDS[body])])
        new = np.append(True, stops[starts[1:]] > stops[ends[:-1]])
        new[first[:-1][first[:-1] < len(new)]] = True
        clause = np.cumsum(new)
        words = encoded_words(body, starts, ends)
        entry = pc.fill_null(pc.index_in(words.dictionary, value_set=self.words), -1).to_numpy()[words.indices.to_numpy()]
        scored = np.array([c in ("insult", "threat") for c in self.classes] + [False])
        busy = np.zeros(clause[-1] + 1, bool)
        busy[clause[scored[entry]]] = True
        at = np.flatnonzero((entry >= 0) & busy[clause])
        text = np.searchsorted(first, at, side="right") - 1
        numbers = {kind: i for i, kind in enumerate(KINDS)}
        seen, last, state, word = set(), None, None, None
        for row, part, found in zip(text.tolist(), clause[at].tolist(), entry[at].tolist()):
            if part != last:
                last, state = part, GRAMMAR.start
            if scored[found]:
                word = found
            state, kind = GRAMMAR.step(state, self.classes[found])
            if kind in numbers and (row, kind, word) not in seen:
                seen.add((row, kind, word))
                out[row, numbers[kind]] += self.strengths[word]
        return out


def different_texts(texts: pa.Array) -> np.ndarray:
    """True for texts that are no near copy of an earlier one: none of three least hashes of their
    groups of three words came before. Otherwise the words of a much copied text would look telling."""
    seen, out = set(), []
    for part in _slices(texts):
        body, starts, ends, first = _split(part)
        hashes = word_hashes(body, starts, ends)
        for a, b in zip(first[:-1], first[1:]):
            h = hashes[a:b] if b - a < 3 else hashes[a:b - 2] ^ hashes[a + 1:b - 1] * np.uint64(3) ^ hashes[a + 2:b] * np.uint64(5)
            least = {int((h * np.uint64(c)).min()) for c in (1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)} if len(h) else {0}
            out.append(not least & seen)
            seen |= least
    return np.array(out, bool)


def telling_words(texts: pa.Array, toxic: np.ndarray) -> dict[bytes, float]:
    """Words that toxic texts have far more often than others, with their log odds; listed insults
    and threats get theirs once enough texts have them."""
    counts, sizes = (Counter(), Counter()), np.bincount(toxic, minlength=2)
    for part in text_slices(iter([pa.RecordBatch.from_arrays([pa.array(toxic), texts], ["toxic", "text"])])):
        body, starts, ends, first = _split(part.column(1))
        words = encoded_words(body, starts, ends)
        n = max(1, len(words.dictionary))
        pairs = np.unique(np.repeat(np.arange(part.num_rows), np.diff(first)) * n + words.indices.to_numpy())
        label = part.column(0).to_numpy()[pairs // n]
        for value in (0, 1):
            found = np.bincount(pairs[label == value] % n, minlength=n)
            some = np.flatnonzero(found)
            counts[value].update(dict(zip(words.dictionary.take(pa.array(some)).to_pylist(), found[some].tolist())))
    share = sizes[1] / max(1, sizes.sum())
    known = {w.encode() for c in ("insult", "threat") for w in VOCABULARY[c].split()}
    others = {w.encode() for c in ("target", "negation", "report") for w in VOCABULARY[c].split()}
    out = {}
    for word in (counts[1].keys() | known) - others:
        clean, bad = counts[0][word], counts[1][word]
        odds = math.log((bad + 0.5) / (sizes[1] + 1)) - math.log((clean + 0.5) / (sizes[0] + 1))
        surprise = sum(n * math.log(n / (bad + clean) / p) for n, p in ((bad, share), (clean, 1 - share)) if n)
        if bad > 2 and odds > 0 and surprise > CERTAINTY * math.log(len(counts[1])):
            out[word] = odds
        elif word in known and bad + clean >= SEEN:
            out[word] = max(0.0, odds)
    return out


@dataclass
class Model:
    lexicon: Lexicon
    weights: np.ndarray  # of each kind, and the constant

    def likely(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.lexicon.clauses(texts) @ self.weights[:-1] + self.weights[-1])))


def fitted_weights(clauses: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, held near the weights of ``KINDS``."""
    known = np.array([*KINDS.values(), CONSTANT])
    x, weights = np.column_stack([clauses, np.ones(len(clauses))]), known.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - toxic) + (weights - known)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(known)), slope)
        weights = weights - step * min(1.0, 2 / max(1e-9, np.abs(step).max()))
    return weights


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> Model:
    """Learn from at most ``SAMPLE_DOCUMENTS`` labelled documents (see :func:`labelled.sample`).

    Weights are fitted on each half of them with the words that the other half taught. Without
    labels the listed words and weights serve.
    """
    texts, toxic = labelled.sample(docs, labels, label_col, SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS, id_col, text_col)
    kept = different_texts(texts)
    texts, toxic = texts.filter(pa.array(kept)), toxic[kept].astype(np.int64)
    half = np.arange(len(toxic)) % 2 == 0
    clauses = np.zeros((len(toxic), len(KINDS)))
    for own in (half, ~half):
        lexicon = Lexicon.of(telling_words(texts.filter(pa.array(~own)), toxic[~own]))
        clauses[own] = lexicon.clauses(texts.filter(pa.array(own)))
    return Model(Lexicon.of(telling_words(texts, toxic)), fitted_weights(clauses, toxic))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document as (id, document, score): how likely it is toxic, from 0 to 1.

    ``document`` is the whole row. A null or empty text scores like any text without a match.
    Repeated rows keep a row each, and an empty table gives no rows.
    """
    @F.arrow_udf("double")
    def likely(text: pa.Array) -> pa.Array:
        return pa.array(model.likely(text))

    return docs.select(F.col(id_col).alias("id"), F.struct("*").alias("document"), likely(text_col).alias("score"))
