"""Every report agrees with its DuckDB statement on the small tables with nulls and repeats."""

import pytest

from frames import assert_same_rows, data_dir, duckdb_frame
from netscope.sql_checks import ORACLE_SQL
from reports import report_function


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_report_matches_sql_on_odd_tables(spark, name):
    folder = data_dir("odd")
    expected = duckdb_frame(ORACLE_SQL[name], folder)
    actual = report_function(name)(spark, folder).toPandas()
    floats = [c for c in expected.columns if expected[c].dtype.kind == "f"]
    assert_same_rows(actual, expected, list(expected.columns), float_cols=floats, rel=1e-7)


@pytest.mark.parametrize("name", ["vehicle_km", "congested_hours_share", "passenger_km",
                                  "trip_counts", "households_count", "trip_rate"])
def test_report_matches_sql_on_sf001(spark, name):
    folder = data_dir("sf0.01")
    expected = duckdb_frame(ORACLE_SQL[name], folder)
    actual = report_function(name)(spark, folder).toPandas()
    floats = [c for c in expected.columns if expected[c].dtype.kind == "f"]
    assert_same_rows(actual, expected, list(expected.columns), float_cols=floats, rel=1e-7)
