"""Per-scenario CSV folders read back to the same tables as the Parquet inputs."""

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from frames import assert_same_rows, data_dir
from netscope.plans import road
from netscope.sources import folders, tables

HOURLY = {"link_volumes": "volumes", "link_times": "times", "link_passengers": "passengers"}


def write_folders(src: str, root: str, without=()) -> list[str]:
    """Lay the Parquet tables out as the model writes them: a CSV folder per scenario."""
    scenarios = set()
    for name in folders.FILES:
        df = pq.read_table(f"{src}/{name}.parquet").to_pandas()
        df = df.drop(columns=[c for c in without if c in df])
        for scenario, part in df.groupby("scenario"):
            scenarios.add(scenario)
            os.makedirs(f"{root}/{scenario}", exist_ok=True)
            part = part.drop(columns=["scenario"])
            if name in HOURLY:
                for mode, rows in part.groupby("mode"):
                    rows = rows.drop(columns=["mode"]).rename(
                        columns={f"h{h:02d}": str(h) for h in range(24)})
                    rows.to_csv(f"{root}/{scenario}/{HOURLY[name]}_{mode}.csv", index=False)
            else:
                part.to_csv(f"{root}/{scenario}/{name}.csv", index=False)
    return sorted(scenarios)


def test_csv_folders_read_as_the_parquet_tables(spark, scratch):
    src = data_dir("sf0.001")
    root = f"{scratch}/runs"
    scenarios = write_folders(src, root)
    read = folders.read_scenario_folders(spark, root, scenarios)
    for spec in tables.SCENARIO_TABLES:
        got = read[spec.name].toPandas()
        want = tables.read_table(spark, src, spec).toPandas()
        cols = [c for c, _ in spec.columns if c not in ("logged_at",)]
        floats = [c for c, t in spec.columns if t == "double"]
        assert_same_rows(got, want, cols, float_cols=floats, rel=1e-12)


def test_reports_run_on_converted_folders(spark, scratch):
    src = data_dir("sf0.001")
    root = f"{scratch}/runs"
    scenarios = write_folders(src, root)
    out = folders.convert_scenario_folders(spark, root, scenarios, f"{scratch}/tables")
    for name in ("sa2_layer", "council_layer"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    got = road.vehicle_km(spark, out).toPandas()
    want = road.vehicle_km(spark, src).toPandas()
    assert_same_rows(got, want, list(want.columns), float_cols=["value"], rel=1e-9)


def test_each_file_is_read_by_its_own_header(spark, scratch):
    for name, text in {"a": "id,length,lanes,capacity,regional_council,sa2\n1,5,2,900,R,S\n",
                       "b": "extra,capacity,length,id,lanes,sa2,regional_council\nx,900,5,1,2,S,R\n"}.items():
        os.makedirs(f"{scratch}/{name}")
        with open(f"{scratch}/{name}/link_table.csv", "w") as out:
            out.write(text)
    rows = folders.read_scenario_table(spark, scratch, ["a", "b"], "link_table").collect()
    assert [(r.scenario, r.id, r.length, r.capacity, r.regional_council, r.sa2) for r in rows] == [
        (s, "1", 5.0, 900.0, "R", "S") for s in "ab"]


def test_missing_files_are_named(spark, scratch):
    os.makedirs(f"{scratch}/a")
    with pytest.raises(FileNotFoundError, match="a/volumes_"):
        folders.read_scenario_table(spark, scratch, ["a"], "link_volumes")
    with pytest.raises(FileNotFoundError, match="nowhere/link_table.csv"):
        folders.read_scenario_table(spark, scratch, ["nowhere"], "link_table")
