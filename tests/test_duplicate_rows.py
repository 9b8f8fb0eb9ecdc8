"""Input rows are copies only when they are equal in every column."""

from datetime import datetime

from builders import hourly_row, write_tables
from netscope.plans import quality


def test_rows_with_one_id_may_differ(spark, scratch):
    def trip(trip_id, km):
        return (trip_id, "1", "7:00:00", "0:10:00", km, "car", "home", "work", "R", "R", "A", "A", None, "s")

    nan = float("nan")
    write_tables(spark, scratch, {
        "joined_trips": [trip("1_1", 5.0), trip("1_1", 6.0), trip("1_2", nan), trip("1_2", nan)],
        "synthetic_persons": [(1, 1, 30, 1, 5, None, None, "s"), (1, 1, 30, 1, 5, None, None, "s"), (1, 2, 30, 1, 5, None, None, "s")],
        "link_volumes": [hourly_row("s", "pv", "a", every=1.0)] * 3})
    rows = {(r.table, r.scenario): (r.rows, r.distinct_rows) for r in quality.duplicate_input_rows(spark, scratch).collect()}
    assert rows == {("joined_trips", "s"): (4, 3), ("synthetic_persons", "s"): (3, 2), ("link_volumes", "s"): (3, 1)}


def test_rows_are_compared_by_value(spark, scratch):
    at = datetime(2026, 3, 2, 8, 0, 0, 1)

    def trip(mode, start, km=1.0, logged_at=at):
        return ("1_1", "1", "7:00:00", "0:10:00", km, mode, start, "work", "R", "R", "A", "A", logged_at, "s")

    different = [trip("ab", "c"), trip("a", "bc"), trip("", None), trip(None, ""), trip("-", None), trip(None, "-"), trip("1:a", ""),
                 trip("car", "home"), trip("car", "home", 0.0), trip("car", "home", logged_at=at.replace(microsecond=2)), trip("car", "home", logged_at=None)]
    write_tables(spark, scratch, {"joined_trips": [*different, different[2], trip("car", "home", -0.0)]})
    rows = [tuple(r) for r in quality.duplicate_input_rows(spark, scratch).collect()]
    assert rows == [("joined_trips", "s", len(different) + 2, len(different))]


def test_rows_are_shuffled_once_and_narrow(spark, scratch, capsys):
    quality.duplicate_input_rows(spark, write_tables(spark, scratch, {})).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 2 and "Exchange hashpartitioning(digest" in plan
