"""Approximate reports against exact answers on the test tables."""

import duckdb

from frames import data_dir
from netscope.plans import trips


def test_distinct_travellers_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {(r["scenario"], r["region"]): r["travellers"]
           for r in trips.approx_distinct_travellers(spark, folder).collect()}
    exact = duckdb.sql(
        f"SELECT scenario, end_regional_council, count(DISTINCT person) FROM "
        f"read_parquet('{folder}/joined_trips.parquet') WHERE end_regional_council IS NOT NULL "
        "GROUP BY ALL").fetchall()
    assert len(got) == len(exact)
    for s, r, n in exact:
        assert abs(got[(s, r)] - n) <= 0.05 * n


def test_distance_quantiles_obey_the_rank_rule(spark):
    folder = data_dir("odd")
    prepared = trips.prepare_trips(spark, folder).filter("mode IS NOT NULL").toPandas()
    for r in trips.trip_distance_quantiles(spark, folder).collect():
        values = prepared[(prepared.scenario == r["scenario"]) & (prepared["mode"] == r["mode"])]["distance_km"]
        n = len(values)
        below = (values < r["distance_km"]).sum()
        at_or_below = (values <= r["distance_km"]).sum()
        target = r["q"] * n
        assert (r["distance_km"] == values).any()
        assert below - 0.01 * n <= target <= at_or_below + 0.01 * n
