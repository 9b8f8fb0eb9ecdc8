"""Command line: compare the scenarios of a model run and write the report.

    python -m netscope DATA_DIR OUT_DIR [--scenarios base-ref future-ref ...] [--master local[8]]
    python -m netscope DATA_DIR OUT_DIR --folders RUNS_DIR --scenarios base-ref future-ref ...

The second form reads the model's own CSV folders, one in RUNS_DIR for each scenario, and
only the boundary layers from DATA_DIR; it keeps the tables in ``OUT_DIR/tables``. Layers are
tables or, with ``--geojson``, files ``sa2.geojson`` and ``regional_council.geojson`` with one
feature a line.

Writes ``OUT_DIR/report.csv`` (keys first, missing values empty),
``OUT_DIR/report.parquet`` (keys as text) and the boundary layers as
``OUT_DIR/regional_council.geojson`` and ``OUT_DIR/sa2.geojson``.
"""

from __future__ import annotations

import argparse

from netscope.plans import boundaries, report
from netscope.session import build_session
from netscope.sources.boundaries import convert_layers
from netscope.sources.folders import convert_scenario_folders
from netscope.sources.tables import table_path


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="netscope", description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder holding the model's <table>.parquet inputs")
    parser.add_argument("out_dir", help="folder for the report and boundary files")
    parser.add_argument("--scenarios", nargs="*", help="scenarios to compare (default: all)")
    parser.add_argument("--folders", metavar="RUNS_DIR", help="folder holding one CSV folder per scenario")
    parser.add_argument("--geojson", action="store_true", help="with --folders: DATA_DIR holds the layers as GeoJSON")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    if args.folders and not args.scenarios:
        parser.error("--folders needs --scenarios")

    spark = build_session(args.master)
    out = args.out_dir.rstrip("/")
    data = args.data_dir
    if args.folders:
        data = convert_scenario_folders(spark, args.folders, args.scenarios, f"{out}/tables")
        if args.geojson:
            convert_layers(spark, args.data_dir, data)
        for layer in () if args.geojson else ("sa2_layer", "council_layer"):
            spark.read.parquet(table_path(args.data_dir, layer)).write.mode("overwrite").parquet(table_path(data, layer))
    comparison = report.scenario_report(spark, data, args.scenarios)
    report.export_report(comparison, csv_path=f"{out}/report.csv", parquet_path=f"{out}/report.parquet")
    boundaries.boundary_export(spark, data, out_dir=out)


if __name__ == "__main__":
    main()
