"""Reporting freight as a second road mode: freight labels, and keys that stay unique."""

from dataclasses import replace

from frames import data_dir
from netscope.config import DEFAULT
from netscope.plans import report, road


def test_freight_road_mode_uses_freight_labels_and_unique_keys(spark):
    cfg = replace(DEFAULT, road_modes=("pv", "freight"))
    df = report.assignment_metrics(spark, data_dir("sf0.01"), cfg)
    rows = df.filter("Mode = 'freight' OR Metric IN ('Road Kilometers', 'Lane Kilometers')").collect()
    metrics = {r["Metric"] for r in rows if r["Mode"] == "freight"}
    assert metrics == {
        "Freight Kilometers Travelled", "Freight Hours Travelled",
        "% of congested Freight Kilometers Travelled (> 80.0% cap).",
        "% of congested Freight Kilometers Travelled (> 100.0% cap).",
        "% of congested Freight Hours Travelled (> 80.0% cap).",
        "% of congested Freight Hours Travelled (> 100.0% cap).",
        "% of Road Km. (> 80.0% cap).", "% of Road Km. (> 100.0% cap).",
    }
    keys = report.KEYS + ["scenario"]
    assert df.count() == df.select(*keys).distinct().count()
    freight_km = {(r["scenario"], r["Boundaries"], r["Region"], r["Time Period"]): r["value"]
                  for r in rows if r["Metric"] == "Freight Kilometers Travelled"}
    direct = {(r["scenario"], r["boundary"], r["region"], r["period"]): r["value"]
              for r in road.vehicle_km(spark, data_dir("sf0.01"), mode="freight").collect()}
    assert freight_km.keys() == direct.keys()
    assert all(abs(freight_km[k] - direct[k]) <= 1e-9 * max(1.0, abs(direct[k])) for k in direct)
