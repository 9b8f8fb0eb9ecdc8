"""Reading a corpus, and intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netscope.session import checkpoint_root


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir``, a Parquet file or a folder of them."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path under the session's shared folder."""
    return f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again: it is computed once, and a lost
    executor costs no more than the tasks that were running there."""
    path = shared_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bucketed(spark: SparkSession, df: DataFrame, name: str, key: str) -> DataFrame:
    """Like :func:`written`, but laid out by ``key``, so that joins on it don't move these rows again."""
    table = f"{name.replace('-', '_')}_{uuid.uuid4().hex}"
    (df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key)
     .option("path", shared_path(spark, name)).saveAsTable(table, format="parquet"))
    return spark.table(table)


HOT_KEYS = 1000  # at most so many keys can each hold more than this part of all rows
FEWEST = 100  # rows of a key below which it is never hot


def hot_keys(counts: DataFrame, key: str, count: str) -> DataFrame:
    """Keys of ``counts``, which has each key once, that hold over a thousandth of all rows.

    There are no more than ``HOT_KEYS`` of them, so they may be broadcast.
    """
    total = counts.agg(F.sum(count)).first()[0] or 0
    return counts.filter(F.col(count) > max(FEWEST, total // HOT_KEYS)).select(key)


def join_keyed(many: DataFrame, one: DataFrame, key: str, hot: DataFrame, how: str = "inner") -> DataFrame:
    """``many`` joined with ``one``, which has each key once. Rows of ``hot`` keys stay where they
    are and get their partner by broadcast, so that no task has to take in all rows of a key."""
    if hot.isEmpty():
        return many.join(one, key, how)
    partners = one.join(F.broadcast(hot), key, "left_semi")
    return many.join(F.broadcast(hot), key, "left_semi").join(F.broadcast(partners), key, how).unionByName(
        many.join(F.broadcast(hot), key, "left_anti").join(one, key, how))
