"""File-order person numbering, GeoJSON export and report sinks."""

import json
import os

import pandas as pd
import pyarrow.parquet as pq

from frames import data_dir
from netscope.plans import boundaries, population
from netscope.plans.report import KEYS, export_report
from netscope.sources.boundaries import read_geojson_features


def test_person_numbering_follows_file_order(spark):
    folder = data_dir("odd")
    got = population.person_numbering(spark, folder, block_rows=1000).toPandas()
    raw = pq.read_table(f"{folder}/synthetic_persons.parquet").to_pandas()
    raw["expected"] = raw.groupby("scenario").cumcount() + 1
    assert len(got) == len(raw)
    for s, part in got.groupby("scenario"):
        assert sorted(part["person_id"]) == list(range(1, len(part) + 1))
    merged = got.sort_values(["scenario", "person_id"]).reset_index(drop=True)
    exp = raw.sort_values(["scenario", "expected"]).reset_index(drop=True)
    assert (merged["age"].values == exp["age"].values).all()
    assert (merged["household_id"].values == exp["household_id"].values).all()


def test_geojson_export_round_trips(spark, scratch):
    folder = data_dir("sf0.001")
    out = boundaries.boundary_export(spark, folder, out_dir=scratch)
    assert set(os.listdir(scratch)) >= {"regional_council.geojson", "sa2.geojson"}
    back = read_geojson_features(spark, f"{scratch}/sa2.geojson", "sa2", "code", "region")
    first = json.loads(spark.read.text(f"{scratch}/sa2.geojson").first()["value"])
    assert first["type"] == "Feature" and list(first["properties"]) == ["region"]
    assert first["geometry"]["type"] == "MultiPolygon"
    mine = sorted((r["region"], json.dumps(r["geometry"])) for r in out.filter("layer = 'sa2'").collect())
    theirs = sorted((r["region"], json.dumps(r["geometry"])) for r in back.collect())
    assert mine == theirs
    lon = [v[0] for r in out.collect() for poly in r["geometry"] for ring in poly for v in ring]
    assert 165 < min(lon) and max(lon) < 180
