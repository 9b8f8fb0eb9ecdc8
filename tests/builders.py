"""Build small model tables for tests and write them as a data folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

HOURS = [f"h{h:02d}" for h in range(24)]
HOURLY_SCHEMA = "scenario string, mode string, link_id string, " + ", ".join(f"{h} double" for h in HOURS)
SCHEMAS = {
    "link_table": "id string, length double, lanes double, capacity double, regional_council string, "
                  "sa2 string, link_type string, scenario string",
    "link_volumes": HOURLY_SCHEMA,
    "link_times": HOURLY_SCHEMA,
    "link_passengers": HOURLY_SCHEMA,
    "joined_trips": "trip_id string, person string, dep_time string, trav_time string, "
                    "traveled_distance double, longest_distance_mode string, start_activity_type string, "
                    "end_activity_type string, start_regional_council string, end_regional_council string, "
                    "start_sa2 string, end_sa2 string, logged_at timestamp_ntz, scenario string",
    "synthetic_persons": "person_id bigint, household_id bigint, age bigint, "
                         "regional_council_simplified bigint, sa2 bigint, student_status string, "
                         "labour_force_status string, scenario string",
    "synthetic_households": "household_id bigint, regional_council_simplified bigint, sa2 bigint, "
                            "income_band string, scenario string",
    "sa2_layer": "SA22018_V1 string, SA22018__1 string, geometry array<array<array<array<double>>>>",
    "council_layer": "REGC2018_V1 string, REGC2018_1 string, geometry array<array<array<array<double>>>>",
}


def hourly_row(scenario: str, mode: str, link_id: str, values: dict[int, float] | None = None,
               every: float | None = None) -> tuple:
    """One hourly matrix row: ``values`` by hour (others 0), or ``every`` hour the same."""
    if every is not None:
        hours = [float(every)] * 24
    else:
        hours = [float((values or {}).get(h, 0.0)) for h in range(24)]
    return (scenario, mode, link_id, *hours)


def write_tables(spark: SparkSession, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write every table of ``SCHEMAS`` under ``folder`` (empty when not given)."""
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame(rows.get(name, []), schema)
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


SQUARE = [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]]
