"""Randomly generated link tables with every awkward case, against the DuckDB statements."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import SQUARE, write_tables
from frames import assert_same_rows, duckdb_frame
from netscope.plans import road, transit
from netscope.sql_checks import ORACLE_SQL

LINK_IDS = ["1", "2", "3", "4", "5"]
REGIONS = ["North", "South", None, "north "]
VOLUME = st.one_of(st.none(), st.just(math.nan), st.integers(0, 400).map(float))


@st.composite
def model_run(draw):
    scenario = "s"
    links = []
    for link_id in draw(st.lists(st.sampled_from(LINK_IDS), min_size=1, max_size=7)):
        links.append((link_id, float(draw(st.integers(0, 3000))),
                      draw(st.one_of(st.none(), st.sampled_from([1.0, 2.0]))),
                      draw(st.sampled_from([0.0, 100.0, 200.0])),
                      draw(st.sampled_from(REGIONS)), draw(st.sampled_from(REGIONS)), "primary", scenario))

    def hourly(mode, link_id):
        return (scenario, mode, link_id, *[draw(VOLUME) for _ in range(24)])

    def matrix(modes):
        keys = draw(st.lists(st.tuples(st.sampled_from(modes), st.sampled_from(LINK_IDS + ["9"])),
                             max_size=8))
        return [hourly(m, k) for m, k in keys]

    return {
        "link_table": links,
        "link_volumes": matrix(["pv", "bus", "rail"]),
        "link_times": matrix(["pv", "bus", "rail"]),
        "link_passengers": matrix(["bus", "rail"]),
        "sa2_layer": [("1", "Zone", SQUARE)],
    }


@settings(max_examples=6, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(run=model_run())
def test_link_reports_match_sql_on_random_tables(spark, tmp_path_factory, run):
    folder = write_tables(spark, str(tmp_path_factory.mktemp("random")), run)
    for name, fn in (("vehicle_km", road.vehicle_km), ("congested_hours_share", road.congested_hours_share),
                     ("road_km", road.road_km), ("passenger_km", transit.passenger_km),
                     ("passenger_hours", transit.passenger_hours)):
        expected = duckdb_frame(ORACLE_SQL[name], folder)
        actual = fn(spark, folder).toPandas()
        floats = [c for c in expected.columns if expected[c].dtype.kind == "f"]
        assert_same_rows(actual, expected, list(expected.columns), float_cols=floats, rel=1e-9)
