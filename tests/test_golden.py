"""A small scenario worked by hand: links, trips and population with every edge case."""

import pytest

from builders import SQUARE, hourly_row, write_tables
from netscope.plans import population, report, road, transit, trips

S = "base"


def link_rows(scenario=S, with_l4=True):
    links = [
        ("L1", 1000.0, 2.0, 100.0, "North", "A", "primary", scenario),
        ("L2", 3000.0, 1.0, 100.0, "North", "A", "primary", scenario),
        ("L3", 500.0, 1.0, 100.0, "South", "B", "primary", scenario),
        ("L5", 1000.0, 1.0, 100.0, None, None, "primary", scenario),
    ]
    if with_l4:
        links.append(("L4", 2000.0, 2.0, 100.0, "East", "C", "primary", scenario))
    volumes = [
        hourly_row(scenario, "pv", "L1", {7: 75, 8: 125, 18: 40}),
        hourly_row(scenario, "pv", "L2", {7: 10, 8: 30}),
        hourly_row(scenario, "pv", "L3", {7: 20, 8: 20}),
        hourly_row(scenario, "pv", "L5", {7: 50, 8: 50}),
        hourly_row(scenario, "pv", "L9", {7: 999}),
        hourly_row(scenario, "bus", "L1", {7: 4}),
    ]
    times = [
        hourly_row(scenario, "pv", "L1", every=72),
        hourly_row(scenario, "pv", "L2", every=180),
        hourly_row(scenario, "pv", "L5", every=36),
        hourly_row(scenario, "bus", "L1", every=180),
    ]
    passengers = [hourly_row(scenario, "bus", "L1", {7: 120})]
    return links, volumes, times, passengers


# Made-up trips for the test, one per edge case.
TRIPS = [
    ("t1", "p1", "07:30:00", "00:30:00", 10000.9, "car", "home", "work", "North", "South", "A", "B"),
    ("t2", "p2", "08:59:59", "00:15:00", 5000.0, "car_passenger", "home", "work", "North", "North", "A", "A"),
    ("t3", "p3", "18:00:00", "01:00:00", 20000.0, "train", "home", "education", "South", "North", "B", "A"),
    ("t4", "hgv_1", "07:30:00", "00:30:00", 9000.0, "car", "depot", "work", "North", "East", "A", "C"),
    ("t5", "p4", "24:10:00", "00:10:00", 800.0, "walk", "home", "work", "North", "North", "A", "A"),
    ("t6", "p5", "07:10:00", "00:20:00", 4000.0, "pt", "home", "work", "North", "North", "A", "A"),
]

PERSONS = [(1, 1, 30, 2, 100, "full_time_school", "none"),
           (2, 1, 31, 2, 100, "part_time_tertiary", "part_time"),
           (3, 2, 32, 9, 100, "none", "full_time"),
           (4, 3, 33, 11, 100, "none", "full_time")]
HOUSEHOLDS = [(1, 2, 100, "low"), (1, 2, 100, "low"), (None, 9, 100, "high"), (3, 13, 100, "low")]


def scenario_rows(scenario=S, with_l4=True):
    links, volumes, times, passengers = link_rows(scenario, with_l4)
    return {
        "link_table": links, "link_volumes": volumes, "link_times": times,
        "link_passengers": passengers,
        "joined_trips": [t + (None, scenario) for t in TRIPS],
        "synthetic_persons": [p + (scenario,) for p in PERSONS],
        "synthetic_households": [h + (scenario,) for h in HOUSEHOLDS],
    }


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    rows = scenario_rows()
    rows["sa2_layer"] = [("100", "Zone", SQUARE)]
    rows["council_layer"] = [("02", "Auckland Region", SQUARE)]
    return write_tables(spark, folder, rows)


def by_region(df, period=None, threshold=None, boundary="regional_council"):
    out = {}
    for r in df.collect():
        d = r.asDict()
        if d.get("boundary") != boundary:
            continue
        if period is not None and d.get("period") != period:
            continue
        if threshold is not None and d.get("threshold") != threshold:
            continue
        out[d["region"]] = d["value"]
    return out


def test_vehicle_km(spark, golden):
    df = road.vehicle_km(spark, golden)
    assert by_region(df, "AM") == {"North": 320, "South": 20, "East": 0, None: 0}
    assert by_region(df, "PM") == {"North": 40, "South": 0, "East": 0, None: 0}
    assert by_region(df, "Daily") == {"North": 360, "South": 20, "East": 0, None: 0}


def test_vehicle_hours_is_a_left_match_on_times(spark, golden):
    assert by_region(road.vehicle_hours(spark, golden), "AM") == pytest.approx(
        {"North": 6, "South": 0, "East": 0, None: 0})


def test_road_and_lane_km_count_links_with_volumes_only(spark, golden):
    assert by_region(road.road_km(spark, golden)) == {"North": 4, "South": 0.5, "East": 0, None: 0}
    assert by_region(road.lane_km(spark, golden)) == {"North": 5, "South": 0.5, "East": 0, None: 0}


def test_congested_shares(spark, golden):
    km = road.congested_km_share(spark, golden)
    hours = road.congested_hours_share(spark, golden)
    length = road.congested_road_share(spark, golden)
    assert by_region(km, "AM", 0.8) == {"North": 0.625, "South": None, "East": 0, None: 0}
    assert by_region(hours, "AM", 0.8) == pytest.approx({"North": 2 / 3, "South": None, "East": 0, None: 0})
    assert by_region(length, "AM", 0.8) == {"North": 0.25, "South": None, "East": 0, None: 0}
    # L1 sits exactly on 1.0, which is not strictly above it.
    for df in (km, hours, length):
        assert by_region(df, "AM", 1.0) == {"North": None, "South": None, "East": 0, None: 0}


def test_transit_measures(spark, golden):
    def bus_am(df):
        return {r["region"]: r["value"] for r in df.collect()
                if r["mode"] == "bus" and r["period"] == "AM" and r["boundary"] == "regional_council"}
    assert bus_am(transit.service_km(spark, golden))["North"] == pytest.approx(4)
    assert bus_am(transit.service_hours(spark, golden))["North"] == pytest.approx(0.2)
    assert bus_am(transit.passenger_km(spark, golden))["North"] == pytest.approx(120)
    assert bus_am(transit.passenger_hours(spark, golden))["North"] == pytest.approx(6)
    assert bus_am(transit.service_km(spark, golden))["South"] == 0


def test_trip_segments(spark, golden):
    results = {}
    for name, f in (("km", trips.avg_trip_distance), ("hours", trips.avg_trip_time),
                    ("n", trips.trip_counts)):
        for r in f(spark, golden).filter("boundary = 'regional_council'").collect():
            key = (r["mode"], r["period"], r["activity"], r["trip_end"], r["region"])
            results.setdefault(key, {})[name] = r["value"]
    assert len(results) == 3 * 48
    nonzero = {k: v for k, v in results.items() if any(x != 0 for x in v.values())}
    assert nonzero == {
        ("pv", "AM", "work", "start", "North"): {"km": 7.5, "hours": 0.375, "n": 2},
        ("pv", "AM", "work", "end", "North"): {"km": 5, "hours": 0.25, "n": 1},
        ("pv", "AM", "work", "end", "South"): {"km": 10, "hours": 0.5, "n": 1},
        ("pt", "OP", "education", "start", "South"): {"km": 20, "hours": 1, "n": 1},
        ("pt", "OP", "education", "end", "North"): {"km": 20, "hours": 1, "n": 1},
    }


def test_prepared_trips(spark, golden):
    rows = {r["trip_id"]: r for r in trips.prepare_trips(spark, golden).collect()}
    assert rows["t1"]["distance_km"] == 10.0
    assert rows["t3"]["period"] == "OP"
    assert rows["t5"]["period"] is None
    assert rows["t4"]["mode"] == "freight"
    assert rows["t6"]["mode"] is None
    assert rows["t2"]["period"] == "AM"


def test_demographics(spark, golden):
    def counts(f):
        return {r["region"]: r["value"] for r in f(spark, golden).collect()
                if r["boundary"] == "regional_council"}
    assert counts(population.population) == {"Auckland Region": 2, "Wellington Region": 1, None: 0}
    assert counts(population.households_count) == {
        "Auckland Region": 2, "Wellington Region": 0, "Canterbury Region": 1, None: 0}
    assert counts(population.school_enrolments) == {"Auckland Region": 1, "Wellington Region": 0, None: 0}
    assert counts(population.university_enrolments) == {"Auckland Region": 1, "Wellington Region": 0, None: 0}
    assert counts(population.employment) == {"Auckland Region": 1, "Wellington Region": 1, None: 0}


@pytest.fixture(scope="module")
def two_scenarios(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("compare"))
    a = scenario_rows("base")
    b = scenario_rows("copy", with_l4=False)
    rows = {k: a[k] + b[k] for k in a}
    rows["sa2_layer"] = [("100", "Zone", SQUARE)]
    return write_tables(spark, folder, rows)


def test_comparison_keeps_null_keys_and_drops_absent_regions(spark, two_scenarios):
    df = report.scenario_report(spark, two_scenarios, ["base", "copy"])
    rows = [r.asDict() for r in df.collect()]
    keys = [tuple(r[k] for k in report.KEYS) for r in rows]
    assert len(keys) == len(set(keys))
    east_links = [r for r in rows if r["Region"] == "East" and r["Group"].startswith("Assignment")]
    assert east_links == []
    road_km = [r for r in rows if r["Metric"] == "Road Kilometers" and r["Region"] == "North"
               and r["Boundaries"] == "regional_council"]
    assert len(road_km) == 1 and road_km[0]["base"] == 4 and road_km[0]["copy"] == 4
    south_share = [r for r in rows if r["Region"] == "South" and r["Time Period"] == "AM"
                   and r["Metric"] == "% of Vehicles Kilometers Travelled (> 80.0% cap)."]
    assert len(south_share) == 1 and south_share[0]["base"] is None and south_share[0]["copy"] is None
    demo = [r for r in rows if r["Group"] == "Demographics" and r["Region"] == "Auckland Region"
            and r["Boundaries"] == "regional_council"]
    assert {r["Metric"] for r in demo} == {"Population", "Households", "School Enrolments",
                                            "University Enrolments", "Employments"}
    east_trips = [r for r in rows if r["Region"] == "East" and r["Group"].startswith("Mode by trips")]
    assert east_trips, "trip regions are not affected by the network change"
