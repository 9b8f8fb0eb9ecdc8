"""Bounded samples of labelled documents, for classifiers fitted on the Spark driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: Column) -> Column:
    """Number 0 to 4 of a document's fold; fold 0 is never trained on."""
    return F.crc32(id_column.cast("string")) % 5


def sample(docs: DataFrame, labels: DataFrame, label_col: str, documents: int, characters: int,
           id_col: str = "doc_id", text_col: str = "text") -> tuple[pa.Array, np.ndarray]:
    """Texts and labels of at most ``documents`` labelled documents outside fold 0, chosen by a hash
    of their id, of those no longer than ``characters``. Labels other than 0 and 1 are left out."""
    label = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter(
        F.col("label").isin(0, 1) & (fold(F.col("id")) != 0))
    text = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).filter(
        F.length("text") <= characters)
    chosen = label.orderBy(F.xxhash64("id"), "id").limit(documents)
    rows = text.join(F.broadcast(chosen), "id").select("id", "label", "text").toArrow().sort_by("id").combine_chunks()
    return pa.concat_arrays([pa.array([], pa.string()), *rows.column("text").chunks]), rows.column("label").to_numpy()
