"""Public-transport reports: service and passenger travel per mode, region and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netscope.config import DEFAULT, ReportConfig
from netscope.plans import sqlparts
from netscope.plans.network import link_totals

KEYS = ["scenario", "mode", "boundary", "region", "period"]


def service_km(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Transit vehicle km (vehicles x length / 1000) per mode, region and period, zero-filled."""
    t = link_totals(spark, data_dir, cfg.transit_modes, cfg, thresholds=(), measures=["vkt"])
    return t.select(*KEYS, F.col("vkt").alias("value"))


def service_hours(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Transit vehicle hours (vehicles x traversal seconds / 3600), zero-filled."""
    t = link_totals(spark, data_dir, cfg.transit_modes, cfg, with_times=True, thresholds=(), measures=["vht"])
    return t.select(*KEYS, F.col("vht").alias("value"))


def passenger_km(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Passenger km (passengers x length / 1000), zero-filled."""
    t = link_totals(spark, data_dir, cfg.transit_modes, cfg, with_passengers=True, thresholds=(), measures=["pkt"])
    return t.select(*KEYS, F.col("pkt").alias("value"))


def passenger_hours(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Passenger hours (passengers x traversal seconds / 3600), zero-filled."""
    t = link_totals(spark, data_dir, cfg.transit_modes, cfg, with_times=True, with_passengers=True,
                    thresholds=(), measures=["pht"])
    return t.select(*KEYS, F.col("pht").alias("value"))


def pt_occupancy(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Average passengers per vehicle: passenger km over service km; null where service km is 0."""
    t = link_totals(spark, data_dir, cfg.transit_modes, cfg, with_passengers=True, thresholds=(),
                    measures=["vkt", "pkt"])
    value = F.when(F.col("vkt") == 0, F.lit(None).cast("double")).otherwise(F.col("pkt") / F.col("vkt"))
    return t.select(*KEYS, value.alias("value"))


# DuckDB statements stating what the reports above return (modes bus and rail),
# joining time and passenger rows row by row as the definitions read.

_TRANSIT = f"""
net AS (
  SELECT scenario, id, CASE WHEN isnan(length) THEN NULL ELSE length END AS length,
         regional_council, sa2 FROM link_table),
vol AS (SELECT scenario, mode, link_id, {sqlparts.clean_hours()} FROM link_volumes WHERE mode IN ('bus', 'rail')),
tim AS (SELECT scenario, mode, link_id, {sqlparts.clean_hours()} FROM link_times),
pax AS (SELECT scenario, mode, link_id, {sqlparts.clean_hours()} FROM link_passengers),
pairs AS (
  SELECT row_number() OVER () AS pair_id, n.scenario, v.mode, v.link_id, n.length,
         n.regional_council, n.sa2, v.* EXCLUDE (scenario, mode, link_id)
  FROM net n JOIN vol v ON n.scenario = v.scenario AND n.id = v.link_id),
service AS (
  SELECT p.pair_id, per.period, {sqlparts.period_case(lambda h: h)} * p.length / 1000 AS vkt
  FROM pairs p CROSS JOIN {sqlparts.PERIOD_VALUES}),
timed AS (
  SELECT p.pair_id, per.period, sum({sqlparts.period_case(lambda h: f'p.{h} * t.{h}')}) / 3600 AS vht
  FROM pairs p LEFT JOIN tim t ON t.scenario = p.scenario AND t.mode = p.mode AND t.link_id = p.link_id
  CROSS JOIN {sqlparts.PERIOD_VALUES}
  GROUP BY ALL),
carried AS (
  SELECT p.pair_id, per.period,
         sum({sqlparts.period_case(lambda h: f'x.{h}')} * p.length / 1000) AS pkt,
         sum({sqlparts.period_case(lambda h: f'x.{h} * t.{h}')}) / 3600 AS pht
  FROM pairs p
  LEFT JOIN tim t ON t.scenario = p.scenario AND t.mode = p.mode AND t.link_id = p.link_id
  LEFT JOIN pax x ON x.scenario = p.scenario AND x.mode = p.mode AND x.link_id = p.link_id
  CROSS JOIN {sqlparts.PERIOD_VALUES}
  GROUP BY ALL),
by_region AS (
  SELECT p.scenario, p.mode, b.boundary, {sqlparts.boundary_region('p.')} AS region, s.period,
         sum(s.vkt) AS vkt, sum(t.vht) AS vht, sum(c.pkt) AS pkt, sum(c.pht) AS pht
  FROM pairs p JOIN service s ON s.pair_id = p.pair_id
  JOIN timed t ON t.pair_id = p.pair_id AND t.period = s.period
  JOIN carried c ON c.pair_id = p.pair_id AND c.period = s.period
  CROSS JOIN {sqlparts.BOUNDARY_VALUES}
  GROUP BY ALL),
domain AS (
  SELECT DISTINCT n.scenario, b.boundary, {sqlparts.boundary_region('n.')} AS region
  FROM link_table n CROSS JOIN {sqlparts.BOUNDARY_VALUES}),
filled AS (
  SELECT d.scenario, m.mode, d.boundary, d.region, per.period, a.vkt, a.vht, a.pkt, a.pht,
         a.scenario IS NOT NULL AND d.region IS NOT NULL AS has_pairs
  FROM domain d CROSS JOIN (VALUES ('bus'), ('rail')) AS m(mode) CROSS JOIN {sqlparts.PERIOD_VALUES}
  LEFT JOIN by_region a ON a.scenario = d.scenario AND a.mode = m.mode AND a.boundary = d.boundary
       AND a.region = d.region AND a.period = per.period)"""


def _transit_sql(value: str) -> str:
    return (f"WITH {_TRANSIT}\nSELECT scenario, mode, boundary, region, period, {value} AS value "
            f"FROM filled")


SERVICE_KM_SQL = _transit_sql("CASE WHEN has_pairs THEN vkt ELSE 0 END")
SERVICE_HOURS_SQL = _transit_sql("CASE WHEN has_pairs THEN vht ELSE 0 END")
PASSENGER_KM_SQL = _transit_sql("CASE WHEN has_pairs THEN pkt ELSE 0 END")
PASSENGER_HOURS_SQL = _transit_sql("CASE WHEN has_pairs THEN pht ELSE 0 END")
PT_OCCUPANCY_SQL = _transit_sql(
    "CASE WHEN NOT has_pairs THEN NULL WHEN vkt = 0 THEN NULL ELSE pkt / vkt END")
