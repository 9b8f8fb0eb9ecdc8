"""Region names and what each source knows, worked by hand on made-up tables with nulls and repeated rows."""

import pytest

from builders import SQUARE, hourly_row, write_tables
from netscope.plans import boundaries, population, quality, road, trips

LAYER = [("5", "Abel", SQUARE), ("5", "Zeal", None), ("5", "abel", SQUARE), ("5", "Zeal", None), ("07", "Zeal", SQUARE), ("8", None, SQUARE)]
LINKS = [("l1", 10.0, 1.0, 100.0, "N", "A", None, "s"), ("l2", 10.0, 1.0, 100.0, "N", "B", None, "s"), ("l2", 10.0, 1.0, 100.0, "N", "B", None, "s"),
         ("l3", 10.0, 1.0, 100.0, "S", None, None, "s"), ("l4", 10.0, 1.0, 100.0, None, "b", None, "s"), ("l1", 10.0, 1.0, 100.0, "N", "A", None, "t")]
VOLUMES = [hourly_row("s", "pv", "l1"), hourly_row("s", "pv", "l1"), hourly_row("s", "bus", "l2"), hourly_row("t", "pv", "l3"), hourly_row("s", "pv", "gone")]
TRIPS = [("1_1", "1", "7:00:00", "0:10:00", 5.5, "car", "home", "work", "N", None, "A", "a ", None, "s")] * 2 + [
    ("1_2", "1", "25:00:00", "0:10:00", 5.5, None, "home", None, "N", "N", "A", "A", None, "s")]
PERSONS = [(1, 1, 30, 1, 5, "full_time_school", None, "s")] * 2 + [(2, 1, 30, 11, 7, None, "full_time", "s"), (3, 1, 30, 6, 99, "none", "none", "t")]
HOMES = [(1, 1, 8, "low", "s"), (None, 15, 7, None, "s"), (None, 15, 7, None, "s")]


@pytest.fixture
def folder(spark, scratch):
    return write_tables(spark, scratch, {
        "sa2_layer": LAYER, "council_layer": [("1", "N", SQUARE), ("1", "N", SQUARE)], "link_table": LINKS, "link_volumes": VOLUMES,
        "joined_trips": TRIPS, "synthetic_persons": PERSONS, "synthetic_households": HOMES})


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def expect(*expected):
    return sorted(expected, key=repr)


def test_one_name_for_a_code(spark, folder):
    assert rows(boundaries.sa2_lookup(spark, folder)) == expect((5, "abel"), (7, "Zeal"), (8, None))


def test_layers_keep_every_row(spark, folder):
    found = boundaries.scan_boundaries(spark, folder)
    assert rows(found) == expect(
        ("sa2", 5, "Abel", SQUARE), ("sa2", 5, "Zeal", None), ("sa2", 5, "abel", SQUARE), ("sa2", 5, "Zeal", None), ("sa2", 7, "Zeal", SQUARE),
        ("sa2", 8, None, SQUARE), ("regional_council", 1, "N", SQUARE), ("regional_council", 1, "N", SQUARE))


def test_persons_and_households_get_names(spark, folder):
    one = ("s", "Northland Region", "abel", "full_time_school", None)
    assert rows(population.scan_persons(spark, folder)) == expect(
        one, one, ("s", None, "Zeal", None, "full_time"), ("t", "Hawke's Bay Region", None, "none", "none"))
    home = ("s", None, "Southland Region", "Zeal")
    assert rows(population.scan_households(spark, folder)) == expect(("s", 1, "Northland Region", None), home, home)


def test_trips_stay_as_they_are(spark, folder):
    one = ("s", "1_1", "1", "7:00:00", "0:10:00", 5.5, "car", "work", "N", None, "A", "a ")
    assert rows(trips.scan_trips(spark, folder)) == expect(one, one, ("s", "1_2", "1", "25:00:00", "0:10:00", 5.5, None, None, "N", "N", "A", "A"))


def test_regions_that_sources_know(spark, folder):
    known = {("s", "network", "regional_council"): ["N", "S", None], ("s", "network", "sa2"): ["A", "B", "b", None],
             ("t", "network", "regional_council"): ["N"], ("t", "network", "sa2"): ["A"],
             ("s", "trips", "regional_council"): ["N", None], ("s", "trips", "sa2"): ["A", "a "],
             ("s", "persons", "regional_council"): ["Northland Region", None], ("s", "persons", "sa2"): ["abel", "Zeal"],
             ("t", "persons", "regional_council"): ["Hawke's Bay Region"], ("t", "persons", "sa2"): [None]}
    assert rows(quality.region_domains(spark, folder)) == expect(*((*key, region) for key, regions in known.items() for region in regions))


def test_regions_without_volumes(spark, folder):
    assert rows(road.missing_regions(spark, folder)) == expect(
        ("s", "pv", "regional_council", "S"), ("s", "pv", "sa2", "B"), ("s", "pv", "sa2", "b"),
        ("t", "pv", "regional_council", "N"), ("t", "pv", "sa2", "A"))
