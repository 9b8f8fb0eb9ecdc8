"""Link pairs and their per-period measures: the engine under every road and transit report.

A *pair* is one row of the link table matched with one hourly volume row of the
same scenario and link id (an inner match, so links without volumes drop out and
repeated ids multiply). Traversal-time and passenger rows of the same scenario,
mode and link multiply a pair; rather than joining them row by row, they are
summed per hour and counted first, which gives the same totals without growing
rows when ids repeat:

* vehicle hours = sum_h volume_h * (sum of the link's time rows)_h / 3600
* passenger km  = max(time rows, 1) * sum_h (sum of passenger rows)_h * length / 1000
* passenger hours = sum_h (sum of passenger rows)_h * (sum of time rows)_h / 3600

The companion sums are keyed by (scenario, link id) with a map from mode, so the
link table, the volumes and the companions are all partitioned the same way and the
two joins share one shuffle per input.

The 24 hours are folded into period totals inside the pair's projection, then
each pair becomes one row per (boundary level, period), and a single aggregation
computes every report measure (totals and congested shares for every threshold).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netscope.config import DEFAULT, HOUR_COLUMNS, ReportConfig, hour_column
from netscope.functions.links import ratio_sql, total_sql
from netscope.operators.expand import by_boundary, literal_grid
from netscope.operators.fill import sum_with_domain
from netscope.sources import tables

BASE_MEASURES = ("pairs", "vkt", "vht", "pkt", "pht", "length", "lane_m")


def scan_network(spark: SparkSession, data_dir: str, scenarios=None) -> DataFrame:
    """The link tables of all scenarios as typed links; a null id fails the job."""
    return tables.network(spark, data_dir, scenarios).select(
        "scenario", "id", "length", "lanes", "capacity", "regional_council", "sa2")


def scan_hourly(spark: SparkSession, data_dir: str, scenarios=None) -> DataFrame:
    """Volume, traversal-time and passenger matrices in one typed table keyed by link id.

    ``kind`` tells the matrices apart; NaN hours become null and a null link id
    fails the job. Rows whose link is not in the network are kept.
    """
    parts = []
    for kind in ("volume", "time", "passengers"):
        t = tables.hourly(spark, data_dir, kind, scenarios)
        parts.append(t.select(F.lit(kind).alias("kind"), "scenario", "mode",
                              F.col("link_id").alias("id"), *HOUR_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def companions(times: DataFrame | None, passengers: DataFrame | None) -> DataFrame:
    """Per (scenario, link_id): maps from mode to the hourly sums and row count of
    the link's traversal-time rows (``time``) and passenger rows (``pax``).

    Rows are first summed per (scenario, link_id, mode, kind), so each map holds
    one entry per mode and no group grows with repeated rows.
    """
    sums = [F.expr(f"sum(coalesce({h}, 0D)) AS {h}") for h in HOUR_COLUMNS]
    parts = []
    for kind, df in (("time", times), ("pax", passengers)):
        if df is None:
            continue
        parts.append(
            df.groupBy("scenario", "link_id", "mode")
            .agg(*sums, F.expr("count(1) AS rows"), F.expr(f"'{kind}' AS kind"))
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    entry = "struct(mode, struct(" + ", ".join(HOUR_COLUMNS) + ", rows))"
    return rows.groupBy("scenario", "link_id").agg(*[
        F.expr(f"map_from_entries(collect_list(CASE WHEN kind = '{kind}' THEN {entry} END)) AS {kind}")
        for kind in ("time", "pax")
    ])


def pairs(network: DataFrame, volumes: DataFrame, times: DataFrame | None = None,
          passengers: DataFrame | None = None) -> DataFrame:
    """Link-table rows matched with volume rows (inner), with their companions attached.

    Output: scenario, mode, link_id, length, lanes, capacity, regional_council, sa2,
    hourly volumes ``h00..h23`` and, when companions are given, the structs
    ``time`` and ``pax`` (hour sums and row count; null when the link has none).
    """
    v = volumes.select("scenario", "mode", "link_id", *HOUR_COLUMNS)
    n = network.select(F.col("scenario").alias("n_scenario"), F.col("id"), "length", "lanes",
                       "capacity", "regional_council", "sa2")
    joined = v.join(n, (v.scenario == n.n_scenario) & (v.link_id == n.id), "inner").drop(
        "n_scenario", "id")
    if times is None and passengers is None:
        return joined
    comp = companions(times, passengers).withColumnsRenamed(
        {"scenario": "c_scenario", "link_id": "c_link_id"})
    joined = joined.join(
        comp,
        (joined.scenario == comp.c_scenario) & (joined.link_id == comp.c_link_id),
        "left",
    )
    return joined.select(
        *[c for c in joined.columns if c not in ("c_scenario", "c_link_id", "time", "pax")],
        F.try_element_at(F.col("time"), F.col("mode")).alias("time"),
        F.try_element_at(F.col("pax"), F.col("mode")).alias("pax"),
    )


def with_hour_ratios(p: DataFrame) -> DataFrame:
    """Add ``r00..r23``: each hour's volume over capacity (see :func:`ratio_sql`)."""
    return p.select("*", *[F.expr(ratio_sql(h, "capacity")).alias("r" + h[1:]) for h in HOUR_COLUMNS])


def period_rows_sql(cfg: ReportConfig = DEFAULT, with_times: bool = False,
                    with_passengers: bool = False,
                    fields: Sequence[str] = ("vkt", "vht", "pkt", "pht", "vc")) -> str:
    """SQL generator expression giving one row per period of a pair, with the measures ``fields``.

    Spark computes every field of such a row, so reports name only those they need.

    Expects the pair's hour columns, ``length``, ``r00..r23`` and, as requested, the
    ``time`` and ``pax`` companion structs.
    """
    structs = []
    for name, hours in cfg.link_periods:
        hc = [hour_column(h) for h in hours]
        vkt = f"{total_sql(lambda h: hour_column(h), hours)} * length / 1000D"
        vht = (f"{total_sql(lambda h: f'{hour_column(h)} * time.{hour_column(h)}', hours)} / 3600D"
               if with_times else "0D")
        if with_passengers:
            pkt = (f"greatest(coalesce(time.rows, 0L), 1L) * "
                   f"{total_sql(lambda h: f'pax.{hour_column(h)}', hours)} * length / 1000D")
            pht = (f"{total_sql(lambda h: f'pax.{hour_column(h)} * time.{hour_column(h)}', hours)}"
                   f" / 3600D")
        else:
            pkt = pht = "0D"
        vc = "(" + " + ".join("r" + c[1:] for c in hc) + f") / {float(len(hours))}D"
        terms = {"vkt": vkt, "vht": vht, "pkt": pkt, "pht": pht, "vc": vc}
        structs.append(f"named_struct('period', '{name}', "
                       + ", ".join(f"'{f}', {terms[f]}" for f in fields) + ")")
    return "inline(array(" + ", ".join(structs) + "))"


def region_totals(network: DataFrame, pair_rows: DataFrame, modes: Sequence[str],
                  cfg: ReportConfig = DEFAULT, with_times: bool = False,
                  with_passengers: bool = False,
                  thresholds: Sequence[float] | None = None,
                  measures: Sequence[str] = BASE_MEASURES) -> DataFrame:
    """The link ``measures`` per (scenario, mode, boundary, region, period), zero-filled.

    The domain is every region value of each scenario's whole link table, null
    included, for each requested mode and period. Pairs with a null region are left
    out, so the null region always reports 0.

    Columns: keys and, as asked for, ``pairs`` (pair count), ``vkt``, ``vht``, ``pkt``, ``pht``,
    ``length`` (metres), ``lane_m`` (lane metres) and, for threshold number ``i``,
    ``c{i}_pairs``, ``c{i}_vkt``, ``c{i}_vht``, ``c{i}_length`` over congested pairs
    (period mean volume over capacity strictly above the threshold).
    """
    thresholds = list(cfg.thresholds if thresholds is None else thresholds)
    measures = list(measures)
    fields = [m for m in measures if m in ("vkt", "vht", "pkt", "pht")] + ["vc"] * bool(thresholds)
    keep = ["scenario", "mode", "regional_council", "sa2", "length",
            F.expr("length * coalesce(lanes, 0D)").alias("lane_m")]
    expanded = (with_hour_ratios(pair_rows) if thresholds else pair_rows).select(
        *keep, F.expr(period_rows_sql(cfg, with_times, with_passengers, fields)))
    expanded = by_boundary(
        expanded, ["scenario", "mode", "period", *fields, "length", "lane_m"], cfg.boundaries,
    ).filter(F.col("region").isNotNull())

    cols = [F.lit(1).cast("long").alias("pairs") if m == "pairs" else F.col(m) for m in measures]
    shared = [m for m in ("vkt", "vht", "length") if m in measures]
    for i, t in enumerate(thresholds):
        hot = f"vc > {float(t)}D"
        cols += [F.expr(f"CASE WHEN {hot} THEN 1L ELSE 0L END").alias(f"c{i}_pairs"),
                 *(F.expr(f"CASE WHEN {hot} THEN {m} ELSE 0D END").alias(f"c{i}_{m}") for m in shared)]
        measures += [f"c{i}_pairs", *(f"c{i}_{m}" for m in shared)]
    keys = ["scenario", "mode", "boundary", "region", "period"]
    measured = expanded.select("scenario", "mode", "boundary", "region", "period", *cols)

    # Distinct regions first (a small shuffle running beside the pair stages), so each
    # region, not each link, is expanded into its mode and period rows.
    regions = by_boundary(network, ["scenario"], cfg.boundaries).distinct()
    domain = regions.select(
        "scenario", "boundary", "region",
        F.inline(literal_grid(mode=list(modes), period=list(cfg.period_names))))
    types = {m: ("long" if m.endswith("pairs") else "double") for m in measures}
    return sum_with_domain(measured, domain, keys, measures, types)


def share_sql(part: str, total: str, pairs: str, congested_pairs: str) -> str:
    """Congested share of a region (SQL text): 0 without pairs, null when no pair is
    congested or the total is 0, else part / total."""
    return (f"CASE WHEN {pairs} = 0 THEN 0D WHEN {congested_pairs} = 0 OR {total} = 0 "
            f"THEN CAST(NULL AS DOUBLE) ELSE {part} / {total} END")


def share(part: str, total: str, pairs: str, congested_pairs: str) -> Column:
    """Column form of :func:`share_sql`, over column names."""
    return F.expr(share_sql(part, total, pairs, congested_pairs))


def load_pairs(spark: SparkSession, data_dir: str, modes: Sequence[str] | None,
               with_times: bool = False, with_passengers: bool = False,
               scenarios=None) -> tuple[DataFrame, DataFrame]:
    """Read the network and the pairs of the given modes (all modes when ``None``)."""
    net = tables.network(spark, data_dir, scenarios)
    vol = tables.hourly(spark, data_dir, "volume", scenarios)
    # Passenger measures need the time rows too: they multiply passenger km.
    need_times = with_times or with_passengers
    t = tables.hourly(spark, data_dir, "time", scenarios) if need_times else None
    px = tables.hourly(spark, data_dir, "passengers", scenarios) if with_passengers else None
    if modes is not None:
        vol = vol.filter(F.col("mode").isin(list(modes)))
        t = t.filter(F.col("mode").isin(list(modes))) if t is not None else None
        px = px.filter(F.col("mode").isin(list(modes))) if px is not None else None
    return net, pairs(net, vol, t, px)


def link_totals(spark: SparkSession, data_dir: str, modes: Sequence[str],
                cfg: ReportConfig = DEFAULT, with_times: bool = False,
                with_passengers: bool = False, thresholds=None, scenarios=None,
                measures: Sequence[str] = BASE_MEASURES) -> DataFrame:
    """:func:`region_totals` straight from the tables in ``data_dir``."""
    net, p = load_pairs(spark, data_dir, modes, with_times, with_passengers, scenarios)
    return region_totals(net, p, modes, cfg, with_times, with_passengers, thresholds, measures)


def network_size(spark: SparkSession, data_dir: str, mode: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Metres and lane metres of the links with a volume row of ``mode``, per scenario, boundary
    and region, zero-filled. Needs no hourly value, so none is read."""
    net, p = load_pairs(spark, data_dir, [mode])
    measured = by_boundary(p, ["scenario", "length", F.expr("length * coalesce(lanes, 0D)").alias("lane_m")],
                           cfg.boundaries).filter(F.col("region").isNotNull())
    domain = by_boundary(net, ["scenario"], cfg.boundaries).distinct()
    return sum_with_domain(measured, domain, ["scenario", "boundary", "region"], ["length", "lane_m"])
