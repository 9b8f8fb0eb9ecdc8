"""Randomly generated trips and population with every awkward case, against the DuckDB statements."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import SQUARE, write_tables
from frames import assert_same_rows, duckdb_frame
from netscope.plans import population, trips
from netscope.sql_checks import ORACLE_SQL

# Made-up trips and persons for the test, drawn to hit the edge cases.
MODES = ["car", "car_passenger", "bus", "train", "walk", "bike", "freight", "pt", "Car", "taxi", None]
ACTIVITIES = ["work", "education", "Work", "work ", "home", None]
COUNCILS = ["North", "South", "Māori Hill", None]
ZONES = ["A", "B", "C", None]
CLOCK = st.builds(lambda h, m, s, pad: (f"{h:02d}" if pad else str(h)) + f":{m:02d}:{s:02d}",
                  st.integers(0, 29), st.integers(0, 59), st.integers(0, 59), st.booleans())


@st.composite
def model_run(draw):
    rows = []
    for i in range(draw(st.integers(1, 25))):
        person = draw(st.sampled_from(["1", "2", "3", "hgv_7", "HGV_8", "99"]))
        row = (f"{person}_{i}", person, draw(CLOCK), draw(CLOCK),
               float(draw(st.integers(0, 45000))) + draw(st.sampled_from([0.0, 0.5, 0.999])),
               draw(st.sampled_from(MODES)), "home", draw(st.sampled_from(ACTIVITIES)),
               draw(st.sampled_from(COUNCILS)), draw(st.sampled_from(COUNCILS)),
               draw(st.sampled_from(ZONES)), draw(st.sampled_from(ZONES)), None,
               draw(st.sampled_from(["s1", "s2"])))
        rows.append(row)
        if draw(st.booleans()):
            rows.append(row)
    # A person id within a scenario always carries the same attributes; repeats are copies.
    persons = []
    for scenario in ("s1", "s2"):
        for pid in draw(st.lists(st.integers(1, 4), max_size=4, unique=True)):
            person = (pid, draw(st.integers(1, 3)), 30, draw(st.sampled_from([2, 9, 11, 13])),
                      draw(st.sampled_from([100, 200, 300])),
                      draw(st.sampled_from(["full_time_school", "part_time_tertiary", "none", None])),
                      draw(st.sampled_from(["full_time", "part_time", "none", None])), scenario)
            persons += [person] * draw(st.integers(1, 2))
    if not persons:
        persons = [(1, 1, 30, 2, 100, "none", "none", "s1")]
    households = [(draw(st.one_of(st.none(), st.integers(1, 3))), draw(st.sampled_from([2, 9, 15])),
                   draw(st.sampled_from([100, 300])), "low", draw(st.sampled_from(["s1", "s2"])))
                  for _ in range(draw(st.integers(0, 5)))]
    return {"joined_trips": rows, "synthetic_persons": persons, "synthetic_households": households,
            "sa2_layer": [("100", "Zone A", SQUARE), ("200", "Zone B", SQUARE), ("200", "Zone C", SQUARE)]}


@settings(max_examples=6, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(run=model_run())
def test_trip_and_population_reports_match_sql_on_random_tables(spark, tmp_path_factory, run):
    folder = write_tables(spark, str(tmp_path_factory.mktemp("random")), run)
    for name, fn in (("trip_counts", trips.trip_counts), ("avg_trip_time", trips.avg_trip_time),
                     ("od_matrix", trips.od_matrix), ("mode_share", trips.mode_share),
                     ("departure_profile", trips.departure_profile),
                     ("trip_distance_bins", trips.trip_distance_bins),
                     ("trip_rate", population.trip_rate), ("households_count", population.households_count),
                     ("university_enrolments", population.university_enrolments)):
        expected = duckdb_frame(ORACLE_SQL[name], folder)
        actual = fn(spark, folder).toPandas()
        floats = [c for c in expected.columns if expected[c].dtype.kind == "f"]
        assert_same_rows(actual, expected, list(expected.columns), float_cols=floats, rel=1e-9)
