"""Properties every report run must have, checked on the test tables."""

import pytest

from frames import assert_same_rows, data_dir
from netscope.plans import report, road, transit


@pytest.mark.parametrize("report_fn", [road.vehicle_km, road.vehicle_hours, transit.service_km,
                                       transit.passenger_km, transit.passenger_hours])
def test_daily_equals_the_sum_of_the_four_periods(spark, report_fn):
    df = report_fn(spark, data_dir("odd")).toPandas()
    keys = [c for c in df.columns if c not in ("period", "value")]
    df[keys] = df[keys].fillna("<null>")
    wide = df.set_index(keys + ["period"])["value"].unstack("period")
    assert not wide.isna().any().any()
    parts = wide["AM"] + wide["IP"] + wide["PM"] + wide["OP"]
    assert ((parts - wide["Daily"]).abs() <= 1e-9 * wide["Daily"].abs().clip(lower=1)).all()


@pytest.mark.parametrize("report_fn", [road.congested_km_share, road.congested_hours_share,
                                       road.congested_road_share])
def test_shares_are_null_or_fractions(spark, report_fn):
    values = report_fn(spark, data_dir("odd")).toPandas()["value"].dropna()
    assert ((values >= 0) & (values <= 1)).all()


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = road.congested_hours_share(spark, folder).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = road.congested_hours_share(spark, folder).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, many, list(one.columns), float_cols=["value"], rel=1e-9)


def test_comparison_keys_are_unique_and_one_scenario_keeps_every_row(spark):
    folder = data_dir("sf0.001")
    metrics = report.metric_table(spark, folder)
    wide = report.scenario_report(spark, folder)
    keys = report.KEYS
    assert wide.count() == wide.select(*keys).distinct().count()
    per_scenario = metrics.filter("scenario = 'base-ref'")
    assert per_scenario.count() == per_scenario.select(*keys).distinct().count()
    alone = report.scenario_report(spark, folder, ["base-ref"])
    assert alone.count() == per_scenario.count()
