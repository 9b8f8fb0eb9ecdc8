"""The command line compares scenarios and writes the report and boundary files."""

import os

import pyarrow.parquet as pq

from frames import assert_same_rows, data_dir
from netscope.__main__ import main
from netscope.plans import report
from netscope.sources.boundaries import LAYER_FIELDS
from netscope.sources.sinks import write_geojson
from test_folders import write_folders


def test_command_line_writes_report_and_boundaries(spark, scratch):
    out = f"{scratch}/out"
    main([data_dir("sf0.001"), out])
    assert {"report.csv", "report.parquet", "regional_council.geojson", "sa2.geojson"} <= set(os.listdir(out))
    back = spark.read.parquet(f"{out}/report.parquet")
    assert back.columns[:6] == ["Group", "Boundaries", "Region", "Metric", "Time Period", "Mode"]
    assert back.count() > 0


def test_report_from_folders_with_only_the_needed_columns(spark, scratch):
    source, runs, layers, out = data_dir("odd"), f"{scratch}/runs", f"{scratch}/layers", f"{scratch}/out"
    scenarios = write_folders(source, runs, without=("logged_at", "start_activity_type", "person_id", "age", "income_band", "link_type"))
    for layer, (table, code, name) in LAYER_FIELDS.items():
        write_geojson(spark.read.parquet(f"{source}/{table}.parquet"), f"{layers}/{layer}.geojson", properties=(code, name))
    main([layers, out, "--folders", runs, "--geojson", "--scenarios", *scenarios])
    expected = report.scenario_report(spark, source, scenarios)
    report.export_report(expected, parquet_path=f"{scratch}/expected")
    got, want = (pq.read_table(p).to_pandas() for p in (f"{out}/report.parquet", f"{scratch}/expected"))
    assert_same_rows(got, want, list(want.columns), float_cols=scenarios)
