"""Readers bind by name, fail on missing columns and bad values, and read NaN as null."""

import pytest
from pyspark.errors import PySparkException

from builders import hourly_row, write_tables
from netscope.plans import network, trips
from netscope.sources import tables


def _trip(dep="07:00:00", person="p1", distance=1000.0):
    return ("t", person, dep, "00:10:00", distance, "car", "home", "work", "A", "B", "a", "b", None, "s")


@pytest.mark.parametrize("dep", ["7:00", "07:00:xx", "-1:00:00", "07:00:00:00"])
def test_malformed_clock_fails(spark, scratch, dep):
    # Deliberately broken departure times, made up for the test.
    folder = write_tables(spark, scratch, {"joined_trips": [_trip(dep=dep)]})
    with pytest.raises(PySparkException):
        trips.prepare_trips(spark, folder).collect()


def test_single_digit_hour_and_overrun_hours_parse(spark, scratch):
    folder = write_tables(spark, scratch, {"joined_trips": [_trip(dep="7:05:00"), _trip(dep="25:00:00")]})
    rows = trips.prepare_trips(spark, folder).collect()
    assert sorted(round(r["dep_hours"], 4) for r in rows) == [7.0833, 25.0]


def test_null_person_fails(spark, scratch):
    folder = write_tables(spark, scratch, {"joined_trips": [_trip(person=None)]})
    with pytest.raises(PySparkException):
        trips.prepare_trips(spark, folder).collect()


def test_null_link_id_fails(spark, scratch):
    folder = write_tables(spark, scratch, {"link_volumes": [hourly_row("s", "pv", None, {7: 1})]})
    with pytest.raises(PySparkException):
        network.scan_hourly(spark, folder).collect()


def test_missing_required_column_is_reported(spark, scratch):
    spark.createDataFrame([("1", 1.0)], "id string, length double").write.parquet(
        f"{scratch}/link_table.parquet")
    with pytest.raises(tables.MissingColumnError, match="capacity"):
        tables.network(spark, scratch)


def test_columns_bind_by_name_and_nan_reads_as_null(spark, scratch):
    df = spark.createDataFrame(
        [("x", "s", "R", "Z", float("nan"), 2.0, 10.0, 1.0)],
        "extra string, scenario string, regional_council string, sa2 string, length double, "
        "lanes double, capacity double, id_num double").withColumn("id", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("L1"))
    df.write.parquet(f"{scratch}/link_table.parquet")
    row = network.scan_network(spark, scratch).collect()[0]
    assert row["id"] == "L1" and row["length"] is None and row["capacity"] == 10.0
