"""Road reports: travel, network size and congestion per region and period, and per-link views.

All regional reports share :func:`netscope.plans.network.region_totals`; each one
reads only the tables it needs and names the measures to compute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netscope.config import DEFAULT, HOURS, ReportConfig, hour_column
from netscope.functions.links import period_mean_ratio
from netscope.operators.rank import top_k
from netscope.plans import sqlparts
from netscope.plans.network import (link_totals, load_pairs, network_size, period_rows_sql, share,
                                    with_hour_ratios)
from netscope.sources import tables

REGION_KEYS = ["scenario", "boundary", "region", "period"]


def vehicle_km(spark: SparkSession, data_dir: str, mode: str = "pv",
               cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Vehicle kilometres per scenario, boundary level, region and period for one road mode.

    Sum over link pairs and the period's hours of volume x length / 1000. Every
    region of the scenario's link table gets a row; regions without traffic and the
    null region report 0.
    """
    t = link_totals(spark, data_dir, [mode], cfg, thresholds=(), measures=["vkt"])
    return t.select(*REGION_KEYS, F.col("vkt").alias("value"))


def vehicle_hours(spark: SparkSession, data_dir: str, mode: str = "pv",
                  cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Vehicle hours: volume x traversal seconds / 3600 over the period's hours, zero-filled."""
    t = link_totals(spark, data_dir, [mode], cfg, with_times=True, thresholds=(), measures=["vht"])
    return t.select(*REGION_KEYS, F.col("vht").alias("value"))


def road_km(spark: SparkSession, data_dir: str, mode: str = "pv",
            cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Kilometres of road carrying ``mode``: link length / 1000 once per volume row, zero-filled."""
    t = network_size(spark, data_dir, mode, cfg)
    return t.select("scenario", "boundary", "region",
                    (F.col("length") / F.lit(1000.0)).alias("value"))


def lane_km(spark: SparkSession, data_dir: str, mode: str = "pv",
            cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Lane kilometres carrying ``mode``: length x lanes / 1000 (missing lanes add 0), zero-filled."""
    t = network_size(spark, data_dir, mode, cfg)
    return t.select("scenario", "boundary", "region",
                    (F.col("lane_m") / F.lit(1000.0)).alias("value"))


def _congested_share(t: DataFrame, measure: str, thresholds) -> DataFrame:
    total = "length" if measure == "length" else measure
    rows = [
        F.struct(
            F.lit(float(th)).alias("threshold"),
            share(f"c{i}_{measure}", total, "pairs", f"c{i}_pairs").alias("value"),
        )
        for i, th in enumerate(thresholds)
    ]
    return t.select("scenario", "boundary", "region", "period", F.inline(F.array(*rows))).select(
        "scenario", "boundary", "region", "period", "threshold", "value")


def congested_km_share(spark: SparkSession, data_dir: str, mode: str = "pv",
                       cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Share of vehicle km on pairs whose period mean volume over capacity is strictly above
    each threshold. 0 for regions without pairs and the null region; null when a region
    has pairs but none congested, or its total is 0."""
    t = link_totals(spark, data_dir, [mode], cfg, measures=["pairs", "vkt"])
    return _congested_share(t, "vkt", cfg.thresholds)


def congested_hours_share(spark: SparkSession, data_dir: str, mode: str = "pv",
                          cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Share of vehicle hours on congested pairs, per threshold (see :func:`congested_km_share`)."""
    t = link_totals(spark, data_dir, [mode], cfg, with_times=True, measures=["pairs", "vht"])
    return _congested_share(t, "vht", cfg.thresholds)


def congested_road_share(spark: SparkSession, data_dir: str, mode: str = "pv",
                         cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Share of road length on congested pairs, per threshold (see :func:`congested_km_share`)."""
    t = link_totals(spark, data_dir, [mode], cfg, measures=["pairs", "length"])
    return _congested_share(t, "length", cfg.thresholds)


def average_speed(spark: SparkSession, data_dir: str, mode: str = "pv",
                  cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Average network speed (km/h): vehicle km over vehicle hours; null when the hours are 0."""
    t = link_totals(spark, data_dir, [mode], cfg, with_times=True, thresholds=(), measures=["vkt", "vht"])
    speed = F.when(F.col("vht") == 0, F.lit(None).cast("double")).otherwise(
        F.col("vkt") / F.col("vht"))
    return t.select("scenario", "mode", "boundary", "region", "period", speed.alias("value"))


def missing_regions(spark: SparkSession, data_dir: str, mode: str = "pv",
                    cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Network regions none of whose links has a volume row for ``mode``.

    These are the regions that road reports fill with 0 for that mode.
    """
    net = tables.network(spark, data_dir)
    carried = (tables.hourly(spark, data_dir, "volume")
               .filter(F.col("mode") == mode)
               .select(F.col("scenario").alias("v_scenario"), F.col("link_id"))
               .distinct())
    flagged = net.join(
        carried, (net.scenario == carried.v_scenario) & (net.id == carried.link_id), "left"
    ).select("scenario", "regional_council", "sa2",
             F.col("link_id").isNotNull().cast("int").alias("carried"))
    rows = [F.struct(F.lit(b).alias("boundary"), F.col(b).alias("region")) for b in cfg.boundaries]
    by_region = (flagged.select("scenario", "carried", F.inline(F.array(*rows)))
                 .filter(F.col("region").isNotNull())
                 .groupBy("scenario", "boundary", "region")
                 .agg(F.max("carried").alias("carried")))
    return by_region.filter(F.col("carried") == 0).select(
        "scenario", F.lit(mode).alias("mode"), "boundary", "region")


def hourly_vkt_profile(spark: SparkSession, data_dir: str,
                       cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Vehicle km per hour of the day by scenario, mode and regional council (every mode).

    Hourly totals are summed per council first and only then turned into 24 rows.
    """
    _, p = load_pairs(spark, data_dir, None)
    p = p.filter(F.col("regional_council").isNotNull())
    sums = [F.expr(f"sum(coalesce({hour_column(h)}, 0D) * length / 1000D)").alias(hour_column(h))
            for h in HOURS]
    per_region = p.groupBy("scenario", "mode", F.col("regional_council").alias("region")).agg(*sums)
    rows = ", ".join(f"named_struct('hour', {h}, 'vkt', {hour_column(h)})" for h in HOURS)
    return per_region.select("scenario", "mode", "region", F.expr(f"inline(array({rows}))"))


def _pair_period_rows(p: DataFrame, cfg: ReportConfig, with_times: bool,
                      extra: list[str]) -> DataFrame:
    """One row per pair and period: vkt, vht (when times are attached) and vc_mean."""
    rows = with_hour_ratios(p).select(
        "scenario", "mode", "link_id", *extra, F.expr(period_rows_sql(cfg, with_times)))
    return rows.withColumnRenamed("vc", "vc_mean")


def link_period_measures(spark: SparkSession, data_dir: str,
                         cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per pair and period: vehicle km, vehicle hours and mean volume over capacity (every mode).

    For maps and for inspecting single links; repeated link ids repeat rows.
    """
    _, p = load_pairs(spark, data_dir, None, with_times=True)
    out = _pair_period_rows(p, cfg, True, ["capacity"])
    return out.select("scenario", "mode", "link_id", "period", "capacity", "vkt", "vht", "vc_mean")


def congested_links(spark: SparkSession, data_dir: str,
                    cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Pairs whose period mean volume over capacity is strictly above each threshold (every mode)."""
    _, p = load_pairs(spark, data_dir, None)
    per = _pair_period_rows(p, cfg, False, ["regional_council", "sa2"])
    th = F.explode(F.array(*[F.lit(float(t)) for t in cfg.thresholds])).alias("threshold")
    out = per.select("scenario", "mode", "link_id", "regional_council", "sa2", "period",
                     "vc_mean", th)
    return out.filter(F.col("vc_mean") > F.col("threshold")).select(
        "scenario", "mode", "link_id", "regional_council", "sa2", "period", "threshold", "vc_mean")


def top_congested_links(spark: SparkSession, data_dir: str, mode: str = "pv",
                        period: str = "AM", k: int = 10,
                        cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The ``k`` links with the highest period mean volume over capacity per scenario and council.

    A link id with several pairs takes its highest value; ties go to the smaller id.
    """
    hours = dict(cfg.link_periods)[period]
    _, p = load_pairs(spark, data_dir, [mode])
    vc = period_mean_ratio(hour_column, "capacity", hours)
    per_link = (p.filter(F.col("regional_council").isNotNull())
                .select("scenario", F.col("regional_council").alias("region"), "link_id",
                        vc.alias("vc_mean"))
                .groupBy("scenario", "region", "link_id")
                .agg(F.max("vc_mean").alias("vc_mean")))
    ranked = top_k(per_link, ["scenario", "region"],
                   [F.col("vc_mean").desc(), F.col("link_id").asc()], k)
    return ranked.select("scenario", "region", F.col("rank").cast("int"), "link_id", "vc_mean")



# DuckDB statements stating what the reports above return (mode pv, default
# periods and thresholds), over the input tables registered as views. They join
# row by row, as the definitions read, instead of pre-aggregating.

_LINKS = f"""
net AS (
  SELECT scenario, id, CASE WHEN isnan(length) THEN NULL ELSE length END AS length,
         CASE WHEN isnan(lanes) THEN NULL ELSE lanes END AS lanes,
         CASE WHEN isnan(capacity) THEN NULL ELSE capacity END AS capacity,
         regional_council, sa2
  FROM link_table),
vol AS (SELECT scenario, mode, link_id, {sqlparts.clean_hours()} FROM link_volumes),
tim AS (SELECT scenario, mode, link_id, {sqlparts.clean_hours()} FROM link_times),
pairs AS (
  SELECT row_number() OVER () AS pair_id, n.scenario, v.mode, v.link_id, n.length, n.lanes,
         n.capacity, n.regional_council, n.sa2, v.* EXCLUDE (scenario, mode, link_id)
  FROM net n JOIN vol v ON n.scenario = v.scenario AND n.id = v.link_id),
pair_periods AS (
  SELECT p.*, per.period,
         {sqlparts.period_case(lambda h: h)} * length / 1000 AS vkt,
         ({sqlparts.period_case(lambda h: sqlparts.ratio(h, 'capacity'))}) / {sqlparts.period_hours_case()} AS vc
  FROM pairs p CROSS JOIN {sqlparts.PERIOD_VALUES}),
pair_hours AS (
  SELECT p.pair_id, per.period,
         sum({sqlparts.period_case(lambda h: f'p.{h} * t.{h}')}) / 3600 AS vht
  FROM pairs p LEFT JOIN tim t ON t.scenario = p.scenario AND t.mode = p.mode AND t.link_id = p.link_id
  CROSS JOIN {sqlparts.PERIOD_VALUES}
  GROUP BY p.pair_id, per.period),
measured AS (
  SELECT pp.*, ph.vht FROM pair_periods pp JOIN pair_hours ph USING (pair_id, period)),
domain AS (
  SELECT DISTINCT n.scenario, b.boundary, {sqlparts.boundary_region('n.')} AS region
  FROM link_table n CROSS JOIN {sqlparts.BOUNDARY_VALUES})"""

_BY_REGION = f"""
by_region AS (
  SELECT m.scenario, b.boundary, {sqlparts.boundary_region('m.')} AS region, m.period, th.threshold,
         sum(m.vkt) AS vkt, sum(m.vht) AS vht, sum(m.length) AS length,
         sum(m.length * coalesce(m.lanes, 0)) AS lane_m, count(*) AS pairs,
         sum(CASE WHEN m.vc > th.threshold THEN 1 ELSE 0 END) AS hot_pairs,
         sum(CASE WHEN m.vc > th.threshold THEN m.vkt ELSE 0 END) AS hot_vkt,
         sum(CASE WHEN m.vc > th.threshold THEN m.vht ELSE 0 END) AS hot_vht,
         sum(CASE WHEN m.vc > th.threshold THEN m.length ELSE 0 END) AS hot_length
  FROM measured m CROSS JOIN {sqlparts.BOUNDARY_VALUES} CROSS JOIN (VALUES (0.8::DOUBLE), (1.0::DOUBLE)) AS th(threshold)
  WHERE m.mode = 'pv'
  GROUP BY ALL),
filled AS (
  SELECT d.scenario, d.boundary, d.region, per.period, th.threshold, a.* EXCLUDE (scenario, boundary, region, period, threshold)
  FROM domain d CROSS JOIN {sqlparts.PERIOD_VALUES} CROSS JOIN (VALUES (0.8::DOUBLE), (1.0::DOUBLE)) AS th(threshold)
  LEFT JOIN by_region a ON a.scenario = d.scenario AND a.boundary = d.boundary
       AND a.region = d.region AND a.period = per.period AND a.threshold = th.threshold)"""


def _region_sql(value: str, with_threshold: bool = False, period: bool = True,
                mode_col: bool = False) -> str:
    cols = ["scenario"] + (["'pv' AS mode"] if mode_col else []) + ["boundary", "region"]
    cols += (["period"] if period else []) + (["threshold"] if with_threshold else [])
    where = "" if with_threshold else "WHERE threshold = 0.8"
    if not period:
        where += " AND period = 'AM'"
    return (f"WITH {_LINKS},{_BY_REGION}\nSELECT {', '.join(cols)}, "
            f"CASE WHEN region IS NULL OR pairs IS NULL THEN 0 ELSE {value} END AS value\n"
            f"FROM filled {where}")


def _share(hot: str, total: str) -> str:
    return f"(CASE WHEN hot_pairs = 0 OR {total} = 0 THEN NULL ELSE {hot} / {total} END)"


VEHICLE_KM_SQL = _region_sql("vkt")
VEHICLE_HOURS_SQL = _region_sql("vht")
ROAD_KM_SQL = _region_sql("length / 1000", period=False)
LANE_KM_SQL = _region_sql("lane_m / 1000", period=False)
CONGESTED_KM_SHARE_SQL = _region_sql(_share("hot_vkt", "vkt"), with_threshold=True)
CONGESTED_HOURS_SHARE_SQL = _region_sql(_share("hot_vht", "vht"), with_threshold=True)
CONGESTED_ROAD_SHARE_SQL = _region_sql(_share("hot_length", "length"), with_threshold=True)
AVERAGE_SPEED_SQL = (
    f"WITH {_LINKS},{_BY_REGION}\nSELECT scenario, 'pv' AS mode, boundary, region, period, "
    "CASE WHEN region IS NULL OR pairs IS NULL THEN NULL WHEN vht = 0 THEN NULL ELSE vkt / vht END AS value\n"
    "FROM filled WHERE threshold = 0.8")

MISSING_REGIONS_SQL = f"""
WITH carried AS (SELECT DISTINCT scenario, link_id FROM link_volumes WHERE mode = 'pv'),
regions AS (
  SELECT n.scenario, b.boundary, {sqlparts.boundary_region('n.')} AS region,
         max(CASE WHEN c.link_id IS NULL THEN 0 ELSE 1 END) AS carried
  FROM link_table n LEFT JOIN carried c ON c.scenario = n.scenario AND c.link_id = n.id
  CROSS JOIN {sqlparts.BOUNDARY_VALUES}
  GROUP BY ALL)
SELECT scenario, 'pv' AS mode, boundary, region FROM regions WHERE region IS NOT NULL AND carried = 0
"""

HOURLY_VKT_PROFILE_SQL = f"""
WITH {_LINKS},
hours AS (SELECT unnest(range(24)) AS hour)
SELECT p.scenario, p.mode, p.regional_council AS region, h.hour::INTEGER AS hour,
       sum(coalesce(CASE h.hour {' '.join(f'WHEN {i} THEN p.h{i:02d}' for i in range(24))} END, 0) * p.length / 1000) AS vkt
FROM pairs p CROSS JOIN hours h
WHERE p.regional_council IS NOT NULL
GROUP BY ALL
"""

LINK_PERIOD_MEASURES_SQL = f"""
WITH {_LINKS}
SELECT scenario, mode, link_id, period, capacity, vkt, vht, vc AS vc_mean FROM measured
"""

CONGESTED_LINKS_SQL = f"""
WITH {_LINKS}
SELECT m.scenario, m.mode, m.link_id, m.regional_council, m.sa2, m.period, th.threshold, m.vc AS vc_mean
FROM pair_periods m CROSS JOIN (VALUES (0.8::DOUBLE), (1.0::DOUBLE)) AS th(threshold)
WHERE m.vc > th.threshold
"""

TOP_CONGESTED_LINKS_SQL = f"""
WITH {_LINKS},
per_link AS (
  SELECT scenario, regional_council AS region, link_id, max(vc) AS vc_mean
  FROM pair_periods WHERE mode = 'pv' AND period = 'AM' AND regional_council IS NOT NULL
  GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY scenario, region ORDER BY vc_mean DESC, link_id) AS rank
  FROM per_link)
SELECT scenario, region, rank::INTEGER AS rank, link_id, vc_mean FROM ranked WHERE rank <= 10
"""
