"""Matrices, zones, trips under way and patterns of made-up travellers, against plain counts."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from builders import write_tables
from frames import data_dir
from netscope.plans import appraisal, demand
from netscope.streaming import live


def trip(scenario, person, n, dep="7:00:00", trav="0:10:00", mode="car", start="home", end="work", a="A", b="B", logged="2030-01-01 00:00:00"):
    import datetime

    return (f"{person}_{n}", person, dep, trav, 1500.0, mode, start, end, a and "C" + a, b and "C" + b, a, b,
            datetime.datetime.fromisoformat(logged), scenario)


@pytest.fixture
def folder(spark, scratch):
    return lambda trips: write_tables(spark, scratch, {"joined_trips": trips})


def test_balanced_matrix(spark, folder):
    rng = random.Random(3)
    trips = [trip(s, f"{s}{i}", 1, a=rng.choice("ABCD"), b=rng.choice("ABCE")) for i in range(150) for s in ("base-ref", "s", "t") if i % 3 or s != "t"]
    trips += [trip("s", "new", i, a="new", b="A") for i in range(9)] + [trip("base-ref", "old", 1, a="old", b="gone"), trip("s", "x", 1, a=None), trips[0]]
    found = defaultdict(dict)
    for r in demand.balanced_od_matrix(spark, folder(trips)).collect():
        found[r.scenario, r.boundary][r.origin, r.destination] = (r.base_trips, r.trips)
    assert set(found) == {(s, b) for s in "st" for b in ("sa2", "regional_council")}
    count = lambda s: Counter((t[10], t[11]) for t in trips if t[13] == s and t[10])
    base = count("base-ref")
    for s in "st":
        own, cells = count(s), found[s, "sa2"]
        origins, destinations = ({p[i] for p in base | own} for i in (0, 1))
        assert set(cells) == {(o, d) for o in origins for d in destinations}
        assert all(cells[p][0] == base[p] for p in cells)
        for i, names in enumerate((origins, destinations)):
            for name in names:
                assert sum(t for p, (_, t) in cells.items() if p[i] == name) == pytest.approx(
                    sum(n for p, n in own.items() if p[i] == name), abs=1e-6)
        seed = {p: n or demand.NEW_FLOW for p, (n, _) in cells.items()}
        live_cells = {p: t / seed[p] for p, (_, t) in cells.items() if t}
        for (o, d), f in live_cells.items():  # a factor of the origin times one of the destination
            assert f * live_cells["A", "A"] == pytest.approx(live_cells[o, "A"] * live_cells["A", d])


def test_zones_follow_chains(spark, folder):
    flows = {("a", "b"): 3, ("a", "a"): 2, ("b", "c"): 20, ("c", "d"): 40, ("d", "c"): 1, ("d", "d"): 90, ("lone", "lone"): 1, ("e", "b"): 2,
             ("e", "c"): 2, ("f", "g"): 1, ("g", "f"): 1}
    trips = [trip("s", f"{a}{b}{i}", 1, a=a, b=b) for (a, b), n in flows.items() for i in range(n)] + [trip("s", "z", 1, end="Work", a="z"), trip("s", "z", 2, b=None)]
    rows = {r.region: (r.joins, r.zone) for r in demand.commuting_zones(spark, folder(trips)).collect()}
    assert rows == {"a": ("b", "d"), "b": ("c", "d"), "c": ("d", "d"), "d": (None, "d"), "lone": (None, "lone"), "e": ("c", "d"),
                    "f": (None, "f"), "g": ("f", "f")}


def test_trips_under_way(spark, folder):
    trips = [trip("s", "1", 1, "0:00:00", "0:02:00"), trip("s", "1", 1, "0:00:00", "0:02:00"), trip("s", "2", 1, "0:00:30", "0:00:29"),
             trip("s", "2", 2, "0:00:30", "0:00:31"), trip("s", "3", 1, "24:10:00", "0:01:01"), trip("s", "3", 2, "5:00:00", "0:00:00"),
             trip("s", "4", 1, "5:00:00", "0:00:01", mode=None)]
    rows = {tuple(r) for r in demand.travellers_en_route(spark, folder(trips)).collect()}
    assert rows == {("s", "pv", 0, 1, False), ("s", "pv", 1, 2, True), ("s", "pv", 1450, 1, False), ("s", "pv", 1451, 1, False), ("s", None, 300, 1, True)}


def test_patterns_of_random_days(spark, folder):
    rng, trips, days = random.Random(8), [], []
    for person in range(60):
        day = [rng.choice(["home", "work", "shop", None, "Home"]) for _ in range(rng.randrange(2, 8))]
        legs = [trip("s", str(person), i, f"{6 + i}:00:00", start=a, end=b) for i, (a, b) in enumerate(zip(day, day[1:]))]
        trips += rng.sample(legs, len(legs)) + legs[:1]
        days.append([a for a in day if a])
    found = {tuple(r.pattern): (r.persons, r.share) for r in demand.common_day_patterns(spark, folder(trips), 0.05).collect()}
    counts = Counter(p for day in days for p in {c for n in range(2, len(day) + 1) for c in combinations(day, n)})
    assert found == {p: (n, n / 60) for p, n in counts.items() if n >= 3} and max(map(len, found)) > 3


def test_shared_travellers(spark, folder):
    trips = [trip(s, str(i), 1, b=b) for s, b, people in (("a", "X", range(30_000)), ("b", "X", range(20_000, 60_000)), ("a", "Y", range(5)), ("c", None, [1]))
             for i in people]
    rows = {(r.scenario, r.other_scenario, r.region): (r.in_either, r.in_both) for r in demand.shared_travellers(spark, folder(trips)).collect()}
    assert set(rows) == {("a", "b", "CX"), ("a", "c", "CX"), ("b", "c", "CX"), ("a", "b", "CY"), ("a", "c", "CY")}
    assert rows["a", "b", "CX"] == pytest.approx((60_000, 10_000), abs=3000)
    assert rows["a", "b", "CY"] == (5, 0) and rows["b", "c", "CX"] == pytest.approx((40_000, 0), abs=2000)


def test_late_trips_change_reported_tours(spark, scratch):
    day = [trip("s", "1", 1, "7:00:00", end="work", logged="2030-01-01 08:00:00"), trip("s", "1", 2, "9:00:00", start="work", end="home", logged="2030-01-01 10:00:00"),
           trip("s", "1", 3, "12:00:00", end="home", logged="2030-01-01 13:00:00")]
    late = trip("s", "1", 4, "8:00:00", start="work", end="home", logged="2030-01-01 15:00:00")
    write_tables(spark, scratch, {"joined_trips": day[:1] + day[2:]})
    tours = lambda: sorted((r.person, r.tour, r.trips, r.closed_at.hour) for r in live.live_tours(spark, scratch, run="day").collect())
    add = lambda *rows: spark.createDataFrame(rows, spark.read.parquet(f"{scratch}/joined_trips.parquet").schema).write.mode("append").parquet(
        f"{scratch}/joined_trips.parquet")
    assert tours() == [("1", 1, 2, 13)]
    add(day[1], day[0], trip("s", "2", 1, end="home"))
    assert tours() == [("1", 1, 2, 10), ("1", 2, 1, 13), ("2", 1, 1, 0)]
    add(late, trip("s", "2", 2, "6:00:00", start="shop", end="shop"))
    assert tours() == [("1", 1, 2, 15), ("1", 3, 1, 13)] == tours()


def test_streamed_tours_equal_daily_tours(spark):
    found = live.live_tours(spark, data_dir("odd")).drop("closed_at")
    expected = appraisal.daily_tours(spark, data_dir("odd")).filter("closed").drop("closed", "activities")
    assert found.count() == expected.count() and found.exceptAll(expected).isEmpty()
