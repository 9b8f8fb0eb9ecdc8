"""The labelled metric table and the comparisons carry exactly the values of the single reports."""

import math

import pandas as pd
import pytest

from frames import data_dir
from netscope.plans import population, report, road, transit, trips

FOLDER = "sf0.001"


@pytest.fixture(scope="module")
def metrics(spark):
    return report.metric_table(spark, data_dir(FOLDER)).toPandas()


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not (isinstance(b, float) and math.isnan(b)) and \
        abs(a - b) <= 1e-9 * max(1.0, abs(b))


def _labelled(metrics, group, metric, with_period=True, with_mode=None):
    rows = metrics[(metrics["Group"] == group) & (metrics["Metric"] == metric)]
    if with_mode is not None:
        rows = rows[rows["Mode"] == with_mode]
    out = {}
    for d in rows.to_dict("records"):
        region = None if d["Region"] is None or d["Region"] != d["Region"] else d["Region"]
        key = (d["scenario"], d["Boundaries"], region) + ((d["Time Period"],) if with_period else ())
        out[key] = d["value"]
    return out


def _report(df, with_period=True, mode=None, extra=None):
    out = {}
    for r in df.collect():
        if mode is not None and r["mode"] != mode:
            continue
        if extra and any(r[k] != v for k, v in extra.items()):
            continue
        key = (r["scenario"], r["boundary"], r["region"]) + ((r["period"],) if with_period else ())
        out[key] = r["value"]
    return out


def _check(labelled, direct):
    assert labelled.keys() == direct.keys()
    assert all(_same(labelled[k], direct[k]) for k in direct)


@pytest.mark.parametrize("metric,fn,with_period", [
    ("Vehicle Kilometers Travelled", road.vehicle_km, True),
    ("Vehicle Hours Travelled", road.vehicle_hours, True),
    ("Road Kilometers", road.road_km, False),
    ("Lane Kilometers", road.lane_km, False),
])
def test_road_labels(spark, metrics, metric, fn, with_period):
    labelled = _labelled(metrics, report.PV_GROUP, metric, with_period)
    _check(labelled, _report(fn(spark, data_dir(FOLDER)), with_period))


@pytest.mark.parametrize("cap,fn", [(0.8, road.congested_km_share), (1.0, road.congested_hours_share)])
def test_share_labels(spark, metrics, cap, fn):
    name = "Kilometers" if fn is road.congested_km_share else "Hours"
    metric = f"% of Vehicles {name} Travelled (> {cap * 100}% cap)."
    direct = _report(fn(spark, data_dir(FOLDER)), True, extra={"threshold": cap})
    _check(_labelled(metrics, report.PV_GROUP, metric), direct)


@pytest.mark.parametrize("mode", ["bus", "rail"])
@pytest.mark.parametrize("metric,fn", [("Service Kilometers Travelled", transit.service_km),
                                       ("Passengers Hours Travelled", transit.passenger_hours)])
def test_transit_labels(spark, metrics, mode, metric, fn):
    labelled = _labelled(metrics, f"Assignment ({mode})", metric, True, with_mode=mode)
    _check(labelled, _report(fn(spark, data_dir(FOLDER)), True, mode=mode))


@pytest.mark.parametrize("metric,fn", [("Population", population.population),
                                       ("Households", population.households_count),
                                       ("Employments", population.employment)])
def test_demographic_labels(spark, metrics, metric, fn):
    _check(_labelled(metrics, "Demographics", metric, False),
           _report(fn(spark, data_dir(FOLDER)), False))


def test_trip_labels(spark, metrics):
    direct = {}
    for r in trips.avg_trip_distance(spark, data_dir(FOLDER)).collect():
        group = f"Average trips distance ({r['trip_end']}) in {r['boundary']}"
        direct[(r["scenario"], group, r["region"], r["activity"], r["period"], r["mode"])] = r["value"]
    rows = metrics[metrics["Group"].str.startswith("Average trips distance")]
    labelled = {}
    for d in rows.to_dict("records"):
        region = None if d["Region"] is None or d["Region"] != d["Region"] else d["Region"]
        labelled[(d["scenario"], d["Group"], region, d["Metric"], d["Time Period"], d["Mode"])] = d["value"]
    _check(labelled, direct)


def test_trip_comparison_is_the_text_pivot_of_the_trip_report(spark):
    folder = data_dir(FOLDER)
    long = report.trip_report(spark, folder).toPandas()
    names = sorted(long["scenario"].unique())
    keys = report.KEYS
    filled = long.fillna({k: "<null>" for k in keys})
    wide = filled.pivot_table(index=keys, columns="scenario", values="value", aggfunc="first")
    wide = wide.dropna()
    got = report.trip_comparison(spark, folder).toPandas()
    assert len(got) == len(wide)
    got = got.replace("nan", "<null>").set_index(keys)
    for idx, row in wide.iterrows():
        for s in names:
            assert float(got.loc[idx, s]) == pytest.approx(row[s], rel=1e-12, abs=1e-12)
