"""Read the model's native per-scenario CSV folders into the report tables.

The model writes one folder per scenario::

    <root>/<scenario>/link_table.csv
    <root>/<scenario>/volumes_<mode>.csv, times_<mode>.csv, passengers_<mode>.csv
    <root>/<scenario>/joined_trips.csv, synthetic_persons.csv, synthetic_households.csv

Hourly files name their hour columns ``0``..``23``; there is one for every mode that the
scenario has. Every file is read by its own header, so columns may come in another order or
in addition. Folders are read in place on any Hadoop file system. All CSV values are read
as text and then bound by name to the declared schemas, exactly like the Parquet tables
(integer codes such as ``"12.0"`` still bind).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netscope.config import HOUR_COLUMNS
from netscope.sources import tables

# Table name -> file name in a scenario folder; hourly files add ``_<mode>``.
FILES = {
    "link_table": "link_table",
    "link_volumes": "volumes",
    "link_times": "times",
    "link_passengers": "passengers",
    "joined_trips": "joined_trips",
    "synthetic_persons": "synthetic_persons",
    "synthetic_households": "synthetic_households",
}
HOURLY = ("link_volumes", "link_times", "link_passengers")


def _files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern; a handful for each scenario."""
    try:
        found = spark.read.format("binaryFile").load(pattern).select("path").collect()
    except AnalysisException as error:
        raise FileNotFoundError(f"no file {pattern}") from error
    if not found:
        raise FileNotFoundError(f"no file {pattern}")
    return sorted(r.path for r in found)


def read_scenario_table(spark: SparkSession, root: str, scenarios: Sequence[str],
                        name: str, modes: Sequence[str] | None = None) -> DataFrame:
    """One report table from the scenario folders under ``root``, bound and validated.

    Hourly tables take every mode present, or those listed. A scenario without the file, or
    without the file of a listed mode, fails with its path.
    """
    spec = next(s for s in tables.SCENARIO_TABLES if s.name == name)
    stem, table = FILES[name], None
    hours = {str(h): HOUR_COLUMNS[h] for h in range(24)}
    for scenario in scenarios:
        folder = f"{root.rstrip('/')}/{scenario}"
        wanted = [f"{stem}_{m}" for m in modes or ["*"]] if name in HOURLY else [stem]
        for path in [p for w in wanted for p in _files(spark, f"{folder}/{w}.csv")]:
            raw = spark.read.option("header", True).csv(path)
            cols = [F.col(f"`{c}`").alias(hours.get(c, c)) for c in raw.columns if c not in ("scenario", "mode")]
            cols.append(F.lit(scenario).alias("scenario"))
            if name in HOURLY:
                cols.append(F.lit(path.rpartition("/")[2][len(stem) + 1:-len(".csv")]).alias("mode"))
            part = tables.bind_table(raw.select(*cols), spec, path)
            table = part if table is None else table.unionByName(part)
    return table


def read_scenario_folders(spark: SparkSession, root: str, scenarios: Sequence[str],
                          modes: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """Every report table from the scenario folders, keyed by table name."""
    return {name: read_scenario_table(spark, root, scenarios, name, modes) for name in FILES}


def convert_scenario_folders(spark: SparkSession, root: str, scenarios: Sequence[str],
                             out_dir: str, modes: Sequence[str] | None = None) -> str:
    """Write the scenario folders as ``<out_dir>/<table>.parquet`` for the reports."""
    for name, df in read_scenario_folders(spark, root, scenarios, modes).items():
        df.write.mode("overwrite").parquet(tables.table_path(out_dir, name))
    return out_dir
