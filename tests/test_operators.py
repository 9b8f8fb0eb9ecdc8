"""Shared operators against brute-force versions, with a hot group and null keys."""

import random

from pyspark.sql import functions as F

from netscope.operators.compare import compare_scenarios
from netscope.operators.fill import sum_with_domain
from netscope.operators.rank import top_k


def test_top_k_matches_brute_force_with_a_hot_group(spark):
    rnd = random.Random(5)
    rows = [("hot" if i % 3 else f"g{i % 7}", f"id{i:05d}", float(rnd.randint(0, 50)))
            for i in range(3000)]
    rows += [("hot", "tie-b", 999.0), ("hot", "tie-a", 999.0), ("tiny", "only", 1.0)]
    df = spark.createDataFrame(rows, "g string, id string, v double")
    got = top_k(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 5)
    got = {(r["g"], r["rank"]): r["id"] for r in got.collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:5]
        for i, r in enumerate(ranked, 1):
            expected[(g, i)] = r[1]
    assert got == expected
    assert got[("hot", 1)] == "tie-a" and got[("tiny", 1)] == "only"


def test_compare_scenarios_matches_null_keys_and_drops_partial_keys(spark):
    rows = [("a", None, 1.0), ("b", None, 2.0), ("a", "x", None), ("b", "x", 3.0), ("a", "only-a", 5.0)]
    df = spark.createDataFrame(rows, "scenario string, k string, value double")
    out = {r["k"]: (r["a"], r["b"]) for r in compare_scenarios(df, ["k"], ["a", "b"]).collect()}
    assert out == {None: (1.0, 2.0), "x": (None, 3.0)}


def test_sum_with_domain_zero_fills_and_keeps_measured(spark):
    measured = spark.createDataFrame([("r1", 2.0), ("r1", 3.0), ("r2", 1.0)], "region string, v double")
    domain = spark.createDataFrame([("r1",), ("r3",), (None,), ("r3",)], "region string")
    out = {r["region"]: r["v"] for r in sum_with_domain(measured, domain, ["region"], ["v"]).collect()}
    assert out == {"r1": 5.0, "r2": 1.0, "r3": 0.0, None: 0.0}
