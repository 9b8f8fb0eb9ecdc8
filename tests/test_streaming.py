"""Streaming reports: final results equal the batch reports, and restarts neither lose nor
double-count rows."""

import os
from glob import glob

import pandas as pd

from frames import assert_same_rows, data_dir, duckdb_frame
from netscope.plans import road
from netscope.sql_checks import ORACLE_SQL
from netscope.streaming import live


def _split_table(spark, src, dst, name, parts):
    """Copy a table into ``dst`` as several files, returning a function that adds the next one."""
    df = spark.read.parquet(f"{src}/{name}.parquet")
    pieces = df.randomSplit([1.0] * parts, seed=7)
    state = {"next": 0}

    def add_next():
        i = state["next"]
        before = set(glob(f"{dst}/{name}.parquet/part-*"))
        pieces[i].coalesce(1).write.mode("append").parquet(f"{dst}/{name}.parquet")
        for new in set(glob(f"{dst}/{name}.parquet/part-*")) - before if i else ():
            os.utime(new, (10**9, 10**9))  # years older than the first file
        state["next"] += 1
    return add_next


def _copy(spark, src, dst, names):
    for n in names:
        spark.read.parquet(f"{src}/{n}.parquet").write.parquet(f"{dst}/{n}.parquet")


def test_live_trip_counts_restart(spark, scratch):
    src = data_dir("odd")
    add = _split_table(spark, src, scratch, "joined_trips", 3)
    add()
    first = live.live_trip_counts(spark, scratch, run="restart").toPandas()
    assert first["trips"].sum() > 0
    add()
    add()
    again = live.live_trip_counts(spark, scratch, run="restart").toPandas()
    # A third run with nothing new must not count anything twice.
    final = live.live_trip_counts(spark, scratch, run="restart").toPandas()
    expected = duckdb_frame(ORACLE_SQL["live_trip_counts"], src)
    assert_same_rows(again, expected, list(expected.columns))
    assert_same_rows(final, expected, list(expected.columns))
    assert str(final["window_start"].dtype).startswith("datetime64")


def test_vkt_stream_matches_batch_after_restart(spark, scratch):
    src = data_dir("odd")
    _copy(spark, src, scratch, ["link_table"])
    add = _split_table(spark, src, scratch, "link_volumes", 2)
    add()
    live.vkt_stream(spark, scratch, run="r")
    add()
    streamed = live.vkt_stream(spark, scratch, run="r").toPandas()
    batch = road.vehicle_km(spark, src).toPandas()
    assert_same_rows(streamed, batch, ["scenario", "boundary", "region", "period", "value"],
                     float_cols=["value"], rel=1e-9)
