"""Typed readers for the transport model's output tables.

Each table has a declared schema. Columns are bound by name (extra columns are
ignored, order does not matter), cast to the declared type, NaN measures become
null, and the identifiers the reports rely on are checked for nulls as rows are
read. A required column that is missing fails at once with the table's name.

Tables live under one folder as ``<folder>/<table>.parquet`` (a file or a folder
of part files); every scenario-level table carries a ``scenario`` column, so one
scan covers all scenarios and a scenario filter prunes row groups at the source.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from netscope.config import HOUR_COLUMNS


@dataclass(frozen=True)
class TableSpec:
    """Declared columns of an input table.

    ``required`` columns must be present; ``optional`` ones, which only some reports need, become
    null when absent unless the report names them.
    ``not_null`` columns fail the job on a null value. Whole numbers may be stored as text
    such as ``"12.0"``, as CSV files with gaps have them.
    """

    name: str
    required: tuple[tuple[str, str], ...]
    optional: tuple[tuple[str, str], ...] = ()
    not_null: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[tuple[str, str], ...]:
        return self.required + self.optional


_HOURS = tuple((h, "double") for h in HOUR_COLUMNS)

NETWORK = TableSpec(
    "link_table",
    required=(("scenario", "string"), ("id", "string"), ("length", "double"),
              ("lanes", "double"), ("capacity", "double"),
              ("regional_council", "string"), ("sa2", "string")),
    optional=(("link_type", "string"),),
    not_null=("id",),
)
VOLUMES = TableSpec(
    "link_volumes",
    required=(("scenario", "string"), ("mode", "string"), ("link_id", "string")) + _HOURS,
    not_null=("link_id",),
)
TIMES = TableSpec(
    "link_times",
    required=(("scenario", "string"), ("mode", "string"), ("link_id", "string")) + _HOURS,
    not_null=("link_id",),
)
PASSENGERS = TableSpec(
    "link_passengers",
    required=(("scenario", "string"), ("mode", "string"), ("link_id", "string")) + _HOURS,
    not_null=("link_id",),
)
TRIPS = TableSpec(
    "joined_trips",
    required=(("scenario", "string"), ("trip_id", "string"), ("person", "string"),
              ("dep_time", "string"), ("trav_time", "string"),
              ("traveled_distance", "double"), ("longest_distance_mode", "string"),
              ("end_activity_type", "string"),
              ("start_regional_council", "string"), ("end_regional_council", "string"),
              ("start_sa2", "string"), ("end_sa2", "string")),
    optional=(("start_activity_type", "string"), ("logged_at", "timestamp_ntz")),
    not_null=("trip_id", "person", "dep_time", "trav_time", "traveled_distance"),
)
PERSONS = TableSpec(
    "synthetic_persons",
    required=(("scenario", "string"), ("regional_council_simplified", "bigint"), ("sa2", "bigint"),
              ("student_status", "string"), ("labour_force_status", "string")),
    optional=(("person_id", "bigint"), ("household_id", "bigint"), ("age", "bigint")),
    not_null=("regional_council_simplified", "sa2"),
)
HOUSEHOLDS = TableSpec(
    "synthetic_households",
    required=(("scenario", "string"), ("household_id", "bigint"),
              ("regional_council_simplified", "bigint"), ("sa2", "bigint")),
    optional=(("income_band", "string"),),
    not_null=("regional_council_simplified", "sa2"),
)

SCENARIO_TABLES = (NETWORK, VOLUMES, TIMES, PASSENGERS, TRIPS, PERSONS, HOUSEHOLDS)
HOURLY_TABLES = {"volume": VOLUMES, "time": TIMES, "passengers": PASSENGERS}


class MissingColumnError(ValueError):
    """An input table lacks a column that the reports need."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _bind(raw: DataFrame, spec: TableSpec, source: str, keep: Iterable[str] = (),
          needed: Iterable[str] = ()) -> DataFrame:
    present = {c.lower(): c for c in raw.columns}
    missing = [c for c in (*(name for name, _ in spec.required), *needed) if c.lower() not in present]
    if missing:
        raise MissingColumnError(f"{source}: missing required column(s) {', '.join(missing)}")
    exprs: list[str] = []
    for name, dtype in spec.columns:
        if name.lower() not in present:
            exprs.append(f"CAST(NULL AS {dtype}) AS {_quote(name)}")
            continue
        c = _quote(present[name.lower()])
        if dtype == "bigint" and isinstance(raw.schema[present[name.lower()]].dataType, StringType):
            c = f"CAST({c} AS DECIMAL(38, 2))"
        c = f"CAST({c} AS {dtype})"
        if dtype == "double":
            c = f"nanvl({c}, CAST(NULL AS DOUBLE))"
        if name in spec.not_null:
            msg = _sql_text(f"{spec.name}: null {name}")
            c = f"CASE WHEN {c} IS NULL THEN raise_error({msg}) ELSE {c} END"
        exprs.append(f"{c} AS {_quote(name)}")
    exprs += [_quote(k) for k in keep]
    return raw.selectExpr(*exprs)


def bind_table(raw: DataFrame, spec: TableSpec, source: str | None = None,
               keep: Iterable[str] = (), needed: Iterable[str] = ()) -> DataFrame:
    """Bind an already-loaded DataFrame to ``spec``: by name, typed, cleaned and checked.

    Columns named in ``keep`` are passed through unchanged after the declared ones. The optional
    columns named in ``needed`` must be present.
    """
    return _bind(raw, spec, source or spec.name, keep, needed)


def stored_schema(spark: SparkSession, path: str) -> StructType:
    """The columns a stored table actually has."""
    return spark.read.parquet(path).schema


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec,
               scenarios: Iterable[str] | None = None, needed: Iterable[str] = ()) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` as the declared, validated table."""
    path = table_path(data_dir, spec.name)
    raw = spark.read.schema(stored_schema(spark, path)).parquet(path)
    if scenarios is not None and "scenario" in raw.columns:
        raw = raw.filter(F.col("scenario").isin(list(scenarios)))
    return _bind(raw, spec, path, needed=needed)


def network(spark: SparkSession, data_dir: str, scenarios=None) -> DataFrame:
    return read_table(spark, data_dir, NETWORK, scenarios)


def hourly(spark: SparkSession, data_dir: str, kind: str, scenarios=None) -> DataFrame:
    """One hourly matrix: ``kind`` is volume, time or passengers."""
    return read_table(spark, data_dir, HOURLY_TABLES[kind], scenarios)


def trips(spark: SparkSession, data_dir: str, scenarios=None, needed: Iterable[str] = ()) -> DataFrame:
    return read_table(spark, data_dir, TRIPS, scenarios, needed)


def persons(spark: SparkSession, data_dir: str, scenarios=None, needed: Iterable[str] = ()) -> DataFrame:
    return read_table(spark, data_dir, PERSONS, scenarios, needed)


def households(spark: SparkSession, data_dir: str, scenarios=None) -> DataFrame:
    return read_table(spark, data_dir, HOUSEHOLDS, scenarios)
