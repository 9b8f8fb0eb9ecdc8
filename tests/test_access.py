"""Jobs within reach, people present and main modes of made-up travellers, against plain counts."""

import random
from collections import Counter, defaultdict

import pytest

from builders import write_tables
from netscope.plans import access

GROUPS = {"car": "pv", "bus": "pt", "walk": "active"}


def trip(scenario, person, n, dep=0, trav=600, mode="car", a="A", b="B", activity="work", metres=1500.5):
    clock = lambda s: f"{s // 3600}:{s // 60 % 60:02}:{s % 60:02}"
    return (f"{person}_{n}", str(person), clock(dep), clock(trav), metres, mode, "home", activity, a and "C" + a, b and "C" + b, a, b, None, scenario)


def person(scenario, number, council=1, sa2=5):
    return (number, 10, 30, council, sa2, "none", "none", scenario)


@pytest.fixture
def folder(spark, scratch):
    return lambda trips, persons=(): write_tables(spark, scratch, {
        "joined_trips": trips, "synthetic_persons": list(persons), "sa2_layer": [("5", "A", []), ("6", "B", [])]})


def test_jobs_within_reach(spark, folder):
    rng = random.Random(4)
    trips = [trip(s, rng.randrange(90), i, trav=rng.randrange(0, 2400), mode=rng.choice([*GROUPS, "taxi"]), a=rng.choice("ABCDEFGHIJ"),
                  b=rng.choice("ABCDEFGHIJ"), activity=rng.choice(["work", "Work", "shop"])) for i in range(70) for s in "st"]
    trips += [trips[0], trip("s", 1, "x", a=None), trip("s", 1, "y", a="far", b="A", trav=9999), trip("t", 2, "z", a="A", b="B", trav=1)]
    expected = {}
    for s in "st":
        own = [t for t in trips if t[13] == s and t[10] and t[11]]
        names = {n for t in own for n in t[10:12]}
        jobs = {n: len({t[1] for t in own if t[11] == n and t[7] == "work"}) for n in names}
        for group in GROUPS.values():
            times = defaultdict(list)
            for t in own:
                if GROUPS.get(t[5]) == group:
                    h, m, sec = map(int, t[3].split(":"))
                    times[t[10], t[11]].append(h * 3600 + m * 60 + sec)
            way = {(a, b): 0 if a == b else int(sum(x) / len(x) + 0.5) if (x := times.get((a, b))) else 10**9 for a in names for b in names}
            for via in names:
                for a in names:
                    for b in names:
                        way[a, b] = min(way[a, b], way[a, via] + way[via, b])
            for a in names:
                near = [b for b in names if way[a, b] <= 2700]
                expected[s, group, a] = (len(near), sum(jobs[b] for b in near))
    found = {(r.scenario, r["mode"], r.region): (r.regions, r.jobs) for r in access.reachable_jobs(spark, folder(trips)).collect()}
    assert found == expected and max(n for n, _ in found.values()) > 3


def test_people_present(spark, folder):
    rng = random.Random(5)
    persons = [person(s, i, rng.choice([1, 2, 99]), rng.choice([5, 6, 7])) for i in range(40) for s in "st"]
    trips = [trip(s, rng.randrange(50), i, rng.choice([0, 3600, 3601, 7200, rng.randrange(100_000)]), rng.choice([0, 1, 3600, rng.randrange(20_000)]),
                  a=rng.choice(["A", "B", None]), b=rng.choice(["A", "B", None])) for i in range(60) for s in "st"]
    seconds = lambda text: sum(int(x) * n for x, n in zip(text.split(":"), (3600, 60, 1)))
    expected = Counter()
    for number, _, _, council, sa2, _, _, s in persons:
        own = sorted((seconds(t[2]), t[0], seconds(t[3]), t) for t in trips if t[13] == s and t[1] == str(number))
        for hour in range(24):
            gone = [t for t in own if t[0] <= hour * 3600]
            if gone and gone[-1][0] + gone[-1][2] > hour * 3600:
                continue
            places = ((gone[-1][3][9], gone[-1][3][11]) if gone else (own[0][3][8], own[0][3][10]) if own
                      else ({1: "Northland Region", 2: "Auckland Region"}.get(council), {5: "A", 6: "B"}.get(sa2)))
            expected.update((s, boundary, hour, place) for boundary, place in zip(("regional_council", "sa2"), places))
    rows = access.daytime_population(spark, folder(trips + trips[:5], persons + persons[:5])).collect()
    assert {tuple(r)[:4]: r.people for r in rows} == expected and len(rows) == len(expected)


def test_main_modes(spark, folder):
    trips = [trip("base-ref", 1, 1), trip("base-ref", 1, 1), trip("base-ref", 1, 2, mode="walk", metres=1500.9),
             trip("future", 1, 1, mode="bus"), trip("future", 1, 2, mode="taxi", metres=9e6), trip("future", 1, 3, metres=800.9),
             trip("future", 1, 4, metres=700.9), trip("future", 2, 1), trip("future", 3, 1), trip("base-ref", 4, 1), trip("future", "05", 1)]
    persons = [person(s, i, c) for s, c in (("base-ref", 1), ("future", 2)) for i in (1, 2, 5)] + [
        person("base-ref", 1), person("future", 3), person("base-ref", 4), person("base-ref", 6, 99), person("future", 6)]
    rows = Counter({tuple(r)[:4]: r.persons for r in access.mode_shift(spark, folder(trips, persons)).collect()})
    assert rows == {("future", "Northland Region", "active", "pt"): 1, ("future", "Northland Region", None, "pv"): 1,
                    ("future", "Northland Region", None, None): 1, ("future", None, None, None): 1}


def test_main_modes_gather_trips_once(spark, folder, capsys):
    access.mode_shift(spark, folder([])).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 2 and "SortAggregate" not in plan
    assert "Aggregate" not in plan[plan.rindex("Exchange hashpartitioning"):]  # trips are not held where they are read


def test_no_rows(spark, folder):
    empty = folder([])
    assert [f(spark, empty).count() for f in (access.reachable_jobs, access.daytime_population, access.mode_shift)] == [0, 0, 0]
