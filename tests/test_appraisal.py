"""Tours, income bands and time savings worked by hand on made-up travellers."""

import pytest

from builders import write_tables
from netscope.plans import appraisal


def trip(scenario, trip_id, dep, hours, km, mode, start, end, a="N", b="N"):
    return (trip_id, trip_id.split("_")[0], dep, f"{hours}:00:00", km * 1000.0 + 0.5, mode, start, end, a, b, a, b, None, scenario)


TRIPS = [
    trip("base-ref", "1_1", "7:00:00", 1, 5, "car", "home", "work"),
    trip("base-ref", "1_2", "12:00:00", 2, 6, "walk", "work", None),
    trip("base-ref", "1_3", "17:00:00", 1, 7, "car", None, "home"),
    trip("base-ref", "1_4", "25:00:00", 1, 1, "taxi", "home", "Home"),
    trip("base-ref", "1_1", "7:00:00", 1, 5, "car", "home", "work"),
    trip("future", "1_1", "7:00:00", 2, 5, "car", "home", "home"),
    trip("future", "2_1", "7:00:00", 2, 5, "bus", "home", "home", "N", "S"),
]
PERSONS = [(1, 10, 30, 1, 5, "none", "none", "base-ref"), (1, 10, 30, 1, 5, "none", "none", "base-ref"),
           (3, 10, 30, 1, 5, "none", "none", "base-ref"), (1, 11, 30, 1, 5, "none", "none", "future")]
HOMES = [(10, 1, 5, "low", "base-ref"), (10, 1, 5, None, "base-ref"), (None, 1, 5, "low", "base-ref"), (None, 2, 9, "high", "base-ref"),
         (12, 1, 5, "Low", "base-ref"), (11, 1, 5, "low", "future"), (11, 1, 5, "high", "future")]


@pytest.fixture
def folder(spark, scratch):
    return write_tables(spark, scratch, {"joined_trips": TRIPS, "synthetic_persons": PERSONS, "synthetic_households": HOMES,
                                         "sa2_layer": [("5", "A", [])]})


def test_tours(spark, folder):
    rows = {(r.scenario, r.person, r.tour): tuple(r)[3:] for r in appraisal.daily_tours(spark, folder).collect()}
    first = rows["base-ref", "1", 1]
    assert first[:2] == (3, ["work", None, "home"]) and first[2:] == (7.0, 11.0, 18.0, True)
    assert rows["base-ref", "1", 2] == (1, ["Home"], 25.0, 1.0, 1.0, False)
    assert len(rows) == 4


def test_income_bands(spark, folder):
    rows = {tuple(r) for r in appraisal.household_income_bands(spark, folder).collect()}
    assert {r for r in rows if r[0] == "base-ref"} == {
        ("base-ref", "regional_council", "Northland Region", "low", 1.0), ("base-ref", "sa2", "A", "low", 1.0),
        ("base-ref", "regional_council", "Auckland Region", "high", 0.0)}


def test_travel_by_income(spark, folder):
    rows = {(r.scenario, r.income_band, r["mode"]): tuple(r)[3:] for r in appraisal.travel_by_income(spark, folder).collect()}
    assert rows == {("base-ref", "low", "pv"): (2, 3, 1.5, 8.5, 1.5), ("base-ref", "low", "active"): (2, 1, 0.5, 3.0, 1.0),
                    ("base-ref", "low", None): (2, 1, 0.5, 0.5, 0.5), ("future", None, "pv"): (1, 1, 1.0, 5.0, 2.0)}


def test_time_savings(spark, folder):
    rows = {(r.boundary, r["mode"], r.region): tuple(r)[4:] for r in appraisal.travel_time_benefits(spark, folder).collect()}
    assert rows == {(b, m, "N"): v for b in ("regional_council", "sa2") for m, v in {
        "pv": (3, 1, 1, -2.0), "active": (1, 0, 0, 0.0), "pt": (0, 1, 0, 0.0)}.items()}
