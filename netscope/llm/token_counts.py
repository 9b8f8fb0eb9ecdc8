"""Token counts of the parts of a document, from one encoding of the whole.

A text encodes differently in parts than as a whole, so counts of parts encoded alone don't
add up. Here every document is encoded once. The byte length of each token gives its span,
and the spans are joined to those of the document's fields and lines. A token that crosses a
boundary counts for the part in which it begins, so that the parts add up to the whole.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netscope.llm.batches import flat_bytes, text_slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern can't match longer runs of white space; such runs are encoded in pieces.
LONG_BLANKS = re.compile(r"(\s{50000})")

_encodings: dict[str, tuple] = {}


def encoding(path: str) -> tuple:
    """The byte-level encoding of a rank file, and the byte length of each of its tokens."""
    if path not in _encodings:  # kept while the Python worker lives
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            lengths[rank] = len(token)
        _encodings[path] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths
    return _encodings[path]


def token_starts(text: str, path: str) -> np.ndarray:
    """The byte at which every token of a text begins."""
    encoder, lengths = encoding(path)
    tokens = [t for piece in LONG_BLANKS.split(text) for t in encoder.encode_ordinary(piece)]
    size = lengths[np.array(tokens, np.int64)]
    return np.cumsum(size) - size


def count_by_line(docs: DataFrame, ranks_path: str, fields: tuple[str, ...] = ("text",), id_col: str = "doc_id") -> DataFrame:
    """Tokens of every line of every field: id, field, line, start, end, n_tokens.

    A document's fields are encoded together, joined by line ends. ``line`` counts from 0 in
    each field; start and end are code points in the field, the line end not included though
    its token counts for the line before it. A null field is an empty one; an empty field has
    one line without characters. Repeated rows are counted each time; an empty table gives no rows.
    """
    def batch(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(parts):
            body, offsets = flat_bytes(part.column(2))
            rows, columns = [], []
            for row, (text, sizes) in enumerate(zip(part.column(2).to_pylist(), part.column(1).to_pylist())):
                own = body[offsets[row]:offsets[row + 1]]
                letters = np.concatenate([[0], np.cumsum(own & 0xC0 != 0x80)])
                breaks = np.flatnonzero(own == 10)
                first = np.concatenate([[0], breaks + 1])  # bytes where lines begin
                last = np.append(breaks, len(own))
                tokens = np.bincount(np.searchsorted(first, token_starts(text, ranks_path), side="right") - 1,
                                     minlength=len(first))
                starts, ends = letters[first], letters[last]
                field_starts = np.concatenate([[0], np.cumsum(np.array(sizes[:-1], np.int64) + 1)])
                field = np.searchsorted(field_starts, starts, side="right") - 1
                line = np.arange(len(first)) - np.searchsorted(field, field)
                rows.append(np.full(len(first), row))
                columns.append((field, line, starts - field_starts[field], ends - field_starts[field], tokens))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(np.concatenate(rows))), *(pa.array(np.concatenate(c), pa.int64()) for c in zip(*columns))],
                ["id", "field", "line", "start", "end", "n_tokens"])

    texts = [F.coalesce(F.col(f), F.lit("")) for f in fields]
    kind = docs.schema[id_col].dataType.simpleString()
    counted = docs.select(F.col(id_col).alias("id"), F.array(*map(F.length, texts)), F.concat_ws("\n", *texts)).mapInArrow(
        batch, f"id {kind}, field long, line long, start long, end long, n_tokens long")
    names = F.array(*map(F.lit, fields))
    return counted.withColumn("field", names[F.col("field").cast("int")])
