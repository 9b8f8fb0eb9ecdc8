"""Exact deduplication with the state of a streaming query.

A file stream reads the documents and keeps, for every digest of a text, how many
documents have it and which of them stays: its id and where its content lies (file and
row). The state lives in RocksDB on disk and never expires. With a lasting checkpoint
folder a later run reads only new files and still finds copies of the oldest ones.

Equal digests alone prove nothing: the full texts of every digest that occurs twice are
compared, and should different texts share a digest, they are told apart by their bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netscope.llm import tables

# State on local disk with a bound on its memory, however many keys there are. Stores take
# disk space as they fill, not megabytes each ahead of that.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _located(raw: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return raw.select(F.struct(F.col(id_col).alias("id"), F.col("_metadata.file_path").alias("file"),
                               F.col("_metadata.row_index").alias("row")).alias("place"),
                      digest(text).alias("digest"), text.alias("content"), F.struct("*").alias("document"))


def update_state(spark: SparkSession, path: str, checkpoint: str, id_col: str = "doc_id",
                 text_col: str = "text", digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Bring the state up to date with every file under ``path`` and return it:
    digest, ``copies`` and ``keep`` (id, file and row of the document that stays)."""
    schema = spark.read.parquet(path).schema
    # As a pattern, the path may name a single file as well as a folder.
    # New files count however old they are; by default a week before the newest is too old.
    stream = spark.readStream.schema(schema).option("maxFileAge", "36500d").parquet(f"{path[:-1]}[{path[-1]}]")
    state = (_located(stream, id_col, text_col, digest).groupBy("digest")
             .agg(F.count(F.lit(1)).alias("copies"), F.max("place").alias("keep")))
    with _settings(spark, STATE_STORE):
        (state.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())
        return spark.read.format("statestore").load(checkpoint).select(
            "key.digest", F.col("value.count").alias("copies"), F.col("value.max").alias("keep"))


def label_copies(spark: SparkSession, path: str, checkpoint: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text", digest: Callable[[Column], Column] = sha256,
                 with_document: bool = False) -> DataFrame:
    """Every document under ``path`` with the one that stays for its text.

    Returns id, keep_id, group_size, kept, digest and, if asked for, the whole row as
    ``document``. The largest id of equal texts stays; of rows that repeat an id and its
    text, the last one. A null text is an empty one, and all empty texts are equal. An
    empty table gives no rows. Other columns may have any name.
    """
    state = tables.written(spark, update_state(
        spark, path, checkpoint or tables.shared_path(spark, "exact-dedup-state"), id_col, text_col, digest),
        "exact-dedup-keepers")
    docs = _located(spark.read.parquet(path), id_col, text_col, digest)
    carried = ["place", "digest"] + ["document"] * with_document
    hot = tables.hot_keys(state, "digest", "copies")
    # A state small enough to be broadcast is joined the same way as any other.
    merged = state.hint("merge")
    # Only the least and greatest text of a hot digest leave a task.
    hits = tables.join_keyed(docs.select("digest", "content"), merged.filter("copies > 1").select("digest"), "digest", hot)
    mixed = tables.written(spark, hits.groupBy("digest").agg(
        (F.min("content") != F.max("content")).alias("mixed")).filter("mixed").select("digest"), "mixed-digests")
    labelled = tables.join_keyed(docs.select(*carried), merged, "digest", hot)
    if not mixed.isEmpty():
        same = Window.partitionBy("digest", "content")
        apart = (docs.join(mixed, "digest", "left_semi")
                 .withColumns({"copies": F.count(F.lit(1)).over(same), "keep": F.max("place").over(same)}))
        labelled = labelled.join(mixed, "digest", "left_anti").unionByName(
            apart.select(*labelled.columns))
    return labelled.select(F.col("place.id").alias("id"), F.col("keep.id").alias("keep_id"),
                           F.col("copies").alias("group_size"), (F.col("place") == F.col("keep")).alias("kept"),
                           "digest", *carried[2:])


def stored_path(spark: SparkSession, docs: DataFrame) -> str:
    """Where the rows of ``docs`` lie as Parquet: the place they were read from if they are
    one whole table, else a new copy in the shared folder."""
    files = docs.inputFiles()
    folders = {files[0], files[0].rpartition("/")[0]} if files else set()
    for path in folders | {urlsplit(p).path for p in folders}:  # with or without the file system's name
        if docs.sameSemantics(spark.read.parquet(path)):
            return path
    path = tables.shared_path(spark, "documents")
    docs.write.parquet(path)
    return path


def drop_copies(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another row repeats; see :func:`label_copies`."""
    labelled = label_copies(spark, stored_path(spark, docs), id_col=id_col, text_col=text_col, with_document=True)
    return labelled.filter("kept").select("document.*")
