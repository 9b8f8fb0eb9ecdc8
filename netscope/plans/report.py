"""The scenario report: every indicator as a labelled metric table, set side by side per scenario.

The metric table has the columns ``Group, Boundaries, Region, Metric, Time Period,
Mode`` (the key), ``scenario`` and ``value``. It is built from four aggregations
(links, trips, persons and households), each labelled with ``inline`` rather than
hundreds of small frames. The comparison pivots the scenarios into one column
each, keeping keys present in every scenario (null keys match each other).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netscope.config import DEFAULT, ReportConfig
from netscope.operators.compare import compare_scenarios
from netscope.plans.network import link_totals, share_sql
from netscope.plans.population import demographic_counts
from netscope.plans.quality import scenario_names
from netscope.plans.trips import prepare_trips, segment_totals
from netscope.session import checkpoint_root
from netscope.sources import tables
from netscope.sources.sinks import keys_as_text, write_csv, write_parquet

KEYS = ["Group", "Boundaries", "Region", "Metric", "Time Period", "Mode"]
PV_GROUP = "Assignment (Private Vehicle)"


def _text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _label(group: str, metric: str, period: str, mode: str, value: str, keep: str = "true") -> str:
    """One labelled metric of a source row, as SQL text for ``inline``.

    ``group``, ``metric``, ``period`` and ``mode`` are SQL expressions; ``keep`` says
    whether the source row emits this metric.
    """
    return (f"named_struct('Group', {group}, 'Metric', {metric}, 'Time Period', {period}, "
            f"'Mode', {mode}, 'value', CAST({value} AS DOUBLE), 'keep', {keep})")


def _labelled(df: DataFrame, labels: list[str]) -> DataFrame:
    out = df.selectExpr("scenario", "boundary AS Boundaries", "region AS Region",
                        f"inline(array({', '.join(labels)}))")
    return out.filter("keep").select("scenario", *KEYS, "value")


def _cap(t: float) -> str:
    """Threshold as printed in labels: the float ``t * 100`` (80.0, 100.0)."""
    return f"{t * 100}"


NULL_TEXT = "CAST(NULL AS STRING)"


def assignment_metrics(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT,
                       with_road: bool = True, with_transit: bool = True) -> DataFrame:
    """Road and transit indicators as labelled metric rows, from one link aggregation.

    Every aggregated row is labelled in a single pass: each candidate label carries
    a ``keep`` flag (road labels for road modes, transit labels for transit modes),
    so the aggregation is computed once.
    """
    modes = list(cfg.road_modes) * with_road + list(cfg.transit_modes) * with_transit
    measures = (["vkt", "vht"] + ["pairs", "length", "lane_m"] * with_road + ["pkt", "pht"] * with_transit)
    t = link_totals(spark, data_dir, modes, cfg, with_times=True, with_passengers=with_transit,
                    thresholds=None if with_road else (), measures=measures)
    road = "mode IN (" + ", ".join(_text(m) for m in cfg.road_modes) + ")"
    transit = "mode IN (" + ", ".join(_text(m) for m in cfg.transit_modes) + ")"
    pv = _text(PV_GROUP)

    def by_mode(freight: str, other: str) -> str:
        return f"CASE WHEN mode = 'freight' THEN {_text(freight)} ELSE {_text(other)} END"

    labels = [
        _label(pv, by_mode("Freight Kilometers Travelled", "Vehicle Kilometers Travelled"),
               "period", "mode", "vkt", road),
        _label(pv, by_mode("Freight Hours Travelled", "Vehicle Hours Travelled"),
               "period", "mode", "vht", road),
    ]
    for i, th in enumerate(cfg.thresholds if with_road else ()):
        c = _cap(th)
        labels += [
            _label(pv, by_mode(f"% of congested Freight Kilometers Travelled (> {c}% cap).",
                               f"% of Vehicles Kilometers Travelled (> {c}% cap)."),
                   "period", "mode", share_sql(f"c{i}_vkt", "vkt", "pairs", f"c{i}_pairs"), road),
            _label(pv, by_mode(f"% of congested Freight Hours Travelled (> {c}% cap).",
                               f"% of Vehicles Hours Travelled (> {c}% cap)."),
                   "period", "mode", share_sql(f"c{i}_vht", "vht", "pairs", f"c{i}_pairs"), road),
            _label(pv, _text(f"% of Road Km. (> {c}% cap)."), "period", "mode",
                   share_sql(f"c{i}_length", "length", "pairs", f"c{i}_pairs"), road),
        ]
    # Road and lane km have no period or mode; they come from the first road mode only,
    # so the key stays unique when several road modes are reported.
    sized = f"mode = {_text(cfg.road_modes[0])} AND period = {_text(cfg.period_names[0])}"
    labels += [
        _label(pv, _text("Road Kilometers"), NULL_TEXT, NULL_TEXT, "length / 1000D", sized),
        _label(pv, _text("Lane Kilometers"), NULL_TEXT, NULL_TEXT, "lane_m / 1000D", sized),
    ]
    labels *= with_road
    group = "concat('Assignment (', mode, ')')"
    for metric, col in (("Service Kilometers Travelled", "vkt"), ("Service Hours Travelled", "vht"),
                        ("Passengers Kilometers Travelled", "pkt"),
                        ("Passengers Hours Travelled", "pht")) * with_transit:
        labels.append(_label(group, _text(metric), "period", "mode", col, transit))
    return _labelled(t, labels)


def trip_metrics(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Average trip distance, average trip time and trip counts as labelled metric rows.

    Here the measure names the Group (with the trip end and boundary level) and the
    Metric holds the end activity.
    """
    t = segment_totals(prepare_trips(spark, data_dir, cfg), cfg)
    suffix = "' (', trip_end, ') in ', boundary"

    def mean(c: str) -> str:
        return f"CASE WHEN trips > 0 THEN {c} / trips ELSE 0D END"

    labels = [
        _label(f"concat('Average trips distance', {suffix})", "activity", "period", "mode", mean("km")),
        _label(f"concat('Average trips time', {suffix})", "activity", "period", "mode", mean("hours")),
        _label(f"concat('Mode by trips counts for trip', {suffix})", "activity", "period", "mode",
               "trips"),
    ]
    return _labelled(t, labels)


def demographic_metrics(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Population, households, enrolments and employment as labelled metric rows.

    Households are reported for every region that has persons or households; the
    other counts only for the regions of persons.
    """
    t = demographic_counts(spark, data_dir, cfg, with_households=True)
    labels = [
        _label(_text("Demographics"), _text(metric), NULL_TEXT, NULL_TEXT, col,
               "true" if metric == "Households" else "in_persons = 1")
        for metric, col in (("Population", "population"), ("Households", "households"),
                            ("School Enrolments", "school"),
                            ("University Enrolments", "tertiary"), ("Employments", "employed"))
    ]
    return _labelled(t, labels)


def pv_report(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Road indicators (travel, network size, congestion) of every scenario as labelled rows."""
    return assignment_metrics(spark, data_dir, cfg, with_transit=False)


def freight_report(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The road indicators of freight vehicles under their own labels."""
    return pv_report(spark, data_dir, replace(cfg, road_modes=("freight",)))


def pt_report(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Transit service and passenger indicators of every scenario as labelled rows."""
    return assignment_metrics(spark, data_dir, cfg, with_road=False)


def assignment_report(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Road and transit indicators of every scenario as labelled rows."""
    return assignment_metrics(spark, data_dir, cfg)


def trip_report(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Trip averages and counts of every scenario as labelled rows."""
    return trip_metrics(spark, data_dir, cfg)


def demographics_report(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Population, households, enrolments and employment of every scenario as labelled rows."""
    return demographic_metrics(spark, data_dir, cfg)


def metric_table(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """All indicators of every scenario in long form: scenario, the six keys, value."""
    return (assignment_metrics(spark, data_dir, cfg)
            .unionByName(trip_metrics(spark, data_dir, cfg))
            .unionByName(demographic_metrics(spark, data_dir, cfg)))


def _scenarios(spark, data_dir, scenarios):
    if scenarios is not None:
        return list(scenarios)
    return scenario_names(tables.network(spark, data_dir))


def scenario_report(spark: SparkSession, data_dir: str, scenarios: Sequence[str] | None = None,
                    cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Every indicator with one value column per scenario (keys present in all scenarios).

    Scenarios default to those of the link table, in name order.
    """
    names = _scenarios(spark, data_dir, scenarios)
    return compare_scenarios(metric_table(spark, data_dir, cfg), KEYS, names)


def trip_comparison(spark: SparkSession, data_dir: str, scenarios: Sequence[str] | None = None,
                    cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Trip indicators compared across scenarios, every cell as text (missing as ``nan``)."""
    names = _scenarios(spark, data_dir, scenarios)
    wide = compare_scenarios(trip_metrics(spark, data_dir, cfg), KEYS, names)
    return keys_as_text(wide, wide.columns)


def export_report(report: DataFrame, csv_path: str | None = None, parquet_path: str | None = None,
                  single_file: bool = False) -> None:
    """Write a comparison as CSV (missing values empty) and/or Parquet (keys as text, ``nan``
    for missing keys).

    The comparison is checkpointed once into the session's shared checkpoint folder,
    so both writes read the stored result: neither recomputes the reports, and a lost
    executor costs a re-read rather than a rerun of every aggregation.
    """
    checkpoint_root(report.sparkSession)
    stored = report.checkpoint(eager=True)
    if csv_path:
        write_csv(stored, csv_path, single_file)
    if parquet_path:
        write_parquet(keys_as_text(stored, KEYS), parquet_path, single_file)


# DuckDB statements stating what the labelled reports and the comparison return,
# composed from the statements of the single reports (default configuration; the
# comparison spells out the scenarios base-ref, future-pricing and future-ref).

def _from(sql: str, group: str, metric: str, period: str, mode: str, where: str = "TRUE") -> str:
    return (f'SELECT scenario, {group} AS "Group", boundary AS "Boundaries", region AS "Region", '
            f'{metric} AS "Metric", {period} AS "Time Period", {mode} AS "Mode", '
            f"CAST(value AS DOUBLE) AS value FROM ({sql}) AS t WHERE {where}")


def _road_sql() -> str:
    from netscope.plans import road
    pv = _text(PV_GROUP)
    parts = [
        _from(road.VEHICLE_KM_SQL, pv, "'Vehicle Kilometers Travelled'", "period", "'pv'"),
        _from(road.VEHICLE_HOURS_SQL, pv, "'Vehicle Hours Travelled'", "period", "'pv'"),
        _from(road.ROAD_KM_SQL, pv, "'Road Kilometers'", "NULL", "NULL"),
        _from(road.LANE_KM_SQL, pv, "'Lane Kilometers'", "NULL", "NULL"),
    ]
    for th in DEFAULT.thresholds:
        c = _cap(th)
        where = f"threshold = {th!r}"
        parts += [
            _from(road.CONGESTED_KM_SHARE_SQL, pv, _text(f"% of Vehicles Kilometers Travelled (> {c}% cap)."),
                  "period", "'pv'", where),
            _from(road.CONGESTED_HOURS_SHARE_SQL, pv, _text(f"% of Vehicles Hours Travelled (> {c}% cap)."),
                  "period", "'pv'", where),
            _from(road.CONGESTED_ROAD_SHARE_SQL, pv, _text(f"% of Road Km. (> {c}% cap)."),
                  "period", "'pv'", where),
        ]
    return "\nUNION ALL\n".join(parts)


def _transit_sql() -> str:
    from netscope.plans import transit
    group = "'Assignment (' || mode || ')'"
    return "\nUNION ALL\n".join(
        _from(sql, group, _text(metric), "period", "mode")
        for sql, metric in ((transit.SERVICE_KM_SQL, "Service Kilometers Travelled"),
                            (transit.SERVICE_HOURS_SQL, "Service Hours Travelled"),
                            (transit.PASSENGER_KM_SQL, "Passengers Kilometers Travelled"),
                            (transit.PASSENGER_HOURS_SQL, "Passengers Hours Travelled")))


def _trip_sql() -> str:
    from netscope.plans import trips as trip_reports
    suffix = "' (' || trip_end || ') in ' || boundary"
    return "\nUNION ALL\n".join(
        _from(sql, f"'{name}' || {suffix}", "activity", "period", "mode")
        for sql, name in ((trip_reports.AVG_TRIP_DISTANCE_SQL, "Average trips distance"),
                          (trip_reports.AVG_TRIP_TIME_SQL, "Average trips time"),
                          (trip_reports.TRIP_COUNTS_SQL, "Mode by trips counts for trip")))


def _demographics_sql() -> str:
    from netscope.plans import population as people
    return "\nUNION ALL\n".join(
        _from(sql, "'Demographics'", _text(metric), "NULL", "NULL")
        for sql, metric in ((people.POPULATION_SQL, "Population"),
                            (people.HOUSEHOLDS_COUNT_SQL, "Households"),
                            (people.SCHOOL_ENROLMENTS_SQL, "School Enrolments"),
                            (people.UNIVERSITY_ENROLMENTS_SQL, "University Enrolments"),
                            (people.EMPLOYMENT_SQL, "Employments")))


PV_REPORT_SQL = _road_sql()
PT_REPORT_SQL = _transit_sql()
ASSIGNMENT_REPORT_SQL = PV_REPORT_SQL + "\nUNION ALL\n" + PT_REPORT_SQL
TRIP_REPORT_SQL = _trip_sql()
DEMOGRAPHICS_REPORT_SQL = _demographics_sql()
METRIC_TABLE_SQL = "\nUNION ALL\n".join([ASSIGNMENT_REPORT_SQL, TRIP_REPORT_SQL, DEMOGRAPHICS_REPORT_SQL])

_COMPARED = ("base-ref", "future-pricing", "future-ref")
_KEY_LIST = ", ".join(f'"{k}"' for k in KEYS)
SCENARIO_REPORT_SQL = (
    f"WITH m AS ({METRIC_TABLE_SQL})\nSELECT {_KEY_LIST}, "
    + ", ".join(f"max(value) FILTER (WHERE scenario = '{s}') AS \"{s}\"" for s in _COMPARED)
    + f"\nFROM m GROUP BY {_KEY_LIST}\nHAVING "
    + " AND ".join(f"count(*) FILTER (WHERE scenario = '{s}') > 0" for s in _COMPARED))
