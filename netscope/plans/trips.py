"""Trip reports: cleaning, segment averages and counts, distributions and matrices.

All reports start from :func:`prepare_trips_frame`, one projection over the trip
table. Segment reports (average distance, average time, counts) share one
aggregation keyed by scenario, boundary level, trip end, mode group, activity,
period and region, with the region domain appended as zero rows so absent
regions report 0 without a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netscope.config import DEFAULT, FREIGHT_AGENT_MARK, ReportConfig
from netscope.functions.clock import clock_hour_field, clock_hours, trip_period
from netscope.functions.trips import distance_band, distance_km, is_known_mode, mode_group
from netscope.operators.expand import sql_literal
from netscope.operators.rank import top_k
from netscope.sources import tables

def prepare_trips_frame(trips: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Clean trips: clock text to hours, metres to km, departure period, distance band, mode group.

    One row per input row. Malformed clock text, or a null person, time or distance,
    fails the job.
    """
    dep = clock_hours(F.col("dep_time"), "dep_time")
    km = distance_km(F.col("traveled_distance"))
    return trips.select(
        "scenario", "trip_id", "person",
        dep.alias("dep_hours"),
        clock_hours(F.col("trav_time"), "trav_time").alias("trav_hours"),
        km.alias("distance_km"),
        trip_period(dep, cfg).alias("period"),
        distance_band(km).alias("bin_hi"),
        mode_group(F.col("person"), F.col("longest_distance_mode"), cfg).alias("mode"),
        "end_activity_type", "start_regional_council", "end_regional_council",
        "start_sa2", "end_sa2",
    )


def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of every scenario as stored, bound by name and validated; times stay text."""
    return tables.trips(spark, data_dir).select(
        "scenario", "trip_id", "person", "dep_time", "trav_time", "traveled_distance",
        "longest_distance_mode", "end_activity_type", "start_regional_council",
        "end_regional_council", "start_sa2", "end_sa2")


def prepare_trips(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Cleaned trips of every scenario (see :func:`prepare_trips_frame`)."""
    return prepare_trips_frame(tables.trips(spark, data_dir), cfg)


SEGMENT_KEYS = ["scenario", "boundary", "trip_end", "mode", "activity", "period", "region"]


MEASURES = {"trips": ("1", "0L"), "km": ("distance_km", "0D"), "hours": ("trav_hours", "0D")}  # term and zero


def segment_totals(prepared: DataFrame, cfg: ReportConfig = DEFAULT,
                   measures: Sequence[str] = tuple(MEASURES)) -> DataFrame:
    """Trip count, km and hours per segment and region, zero-filled over the trip domain.

    Segments are the configured mode groups, exact end activities and departure
    periods. For each boundary level and trip end the region is the trip's
    ``<end>_<boundary>`` value (the activity is always the trip's end activity). The
    domain of a scenario and level is every start and end value over all its trips,
    null included; the null region always reports 0.

    The trips are read once, and each is one row per boundary level and trip end until a
    first aggregation sums the segments. Its small result also yields one marker per
    region, which becomes the region's zero rows; a final aggregation merges both.
    """
    ends = [(b, e) for b in cfg.boundaries for e in cfg.trip_ends]
    in_segment = (
        F.col("mode").isin(list(cfg.trip_modes))
        & F.col("end_activity_type").isin(list(cfg.trip_activities))
        & F.col("period").isin(list(cfg.trip_period_names))
    )
    rows = ", ".join(
        f"named_struct('boundary', '{b}', 'trip_end', '{e}', 'region', `{e}_{b}`)" for b, e in ends)
    dims = ["trip_end", "mode", "activity", "period"]
    sides = prepared.select(
        "scenario", "mode", F.col("end_activity_type").alias("activity"), "period",
        *[F.expr(f"{MEASURES[m][0]} AS {m}") for m in measures], in_segment.alias("_in_segment"),
        F.expr(f"inline(array({rows}))"))
    counted = F.col("_in_segment") & F.col("region").isNotNull()
    sums = [F.expr(f"sum({m}) AS {m}") for m in measures]
    # Trips outside every segment only tell that their region exists: no trip end is kept.
    by_segment = sides.groupBy("scenario", "boundary", "region",
                               *[F.when(counted, F.col(c)).alias(c) for c in dims]).agg(*sums)
    own = ", ".join([*dims, *measures])
    marker = ", ".join([*(f"CAST(NULL AS STRING) AS {c}" for c in dims), *(f"{MEASURES[m][1]} AS {m}" for m in measures)])
    first = by_segment.select("scenario", "boundary", "region", F.expr(
        f"inline(CASE WHEN trip_end IS NULL THEN array(struct({marker})) ELSE array(struct({own}), struct({marker})) END)")
    ).groupBy("scenario", "boundary", "region", *dims).agg(*sums)
    grid = []
    for trip_end in cfg.trip_ends:
        for mode in cfg.trip_modes:
            for activity in cfg.trip_activities:
                for period in cfg.trip_period_names:
                    grid.append(
                        f"named_struct('trip_end', {sql_literal(trip_end)}, 'mode', {sql_literal(mode)}, "
                        f"'activity', {sql_literal(activity)}, 'period', {sql_literal(period)}, "
                        + ", ".join(f"'{m}', {MEASURES[m][1]}" for m in measures) + ")")
    # A measure row passes through; a region marker becomes the region's zero rows.
    emitted = first.select(
        "scenario", "boundary", "region",
        F.expr(f"inline(CASE WHEN trip_end IS NOT NULL THEN array(struct({own})) "
               f"ELSE array({', '.join(grid)}) END)"))
    return emitted.groupBy(*SEGMENT_KEYS).agg(
        *sums)


def _segment_report(spark, data_dir, cfg, value, *measures: str) -> DataFrame:
    t = segment_totals(prepare_trips(spark, data_dir, cfg), cfg, measures)
    return t.select("scenario", "boundary", "trip_end", "mode", "activity", "period", "region",
                    value.alias("value"))


def _mean(total: str) -> F.Column:
    return F.when(F.col("trips") > 0, F.col(total) / F.col("trips")).otherwise(F.lit(0.0))


def avg_trip_distance(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Mean trip distance (km) per scenario, boundary, trip end, mode group, activity, period, region."""
    return _segment_report(spark, data_dir, cfg, _mean("km"), "trips", "km")


def avg_trip_time(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Mean trip travel time (hours) per segment and region, zero-filled."""
    return _segment_report(spark, data_dir, cfg, _mean("hours"), "trips", "hours")


def trip_counts(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Number of trips per segment and region (as a double), zero-filled."""
    return _segment_report(spark, data_dir, cfg, F.col("trips").cast("double"), "trips")


def trip_distance_bins(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Trip length distribution: trips per scenario, mode group and 1 km band (0, 39]."""
    p = prepare_trips(spark, data_dir, cfg)
    return p.groupBy("scenario", "mode", "bin_hi").agg(F.count(F.lit(1)).alias("trips"))


def departure_profile(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Trips by whole departure hour (24 and later kept) and mode group per scenario."""
    t = tables.trips(spark, data_dir)
    return (t.select("scenario",
                     mode_group(F.col("person"), F.col("longest_distance_mode"), cfg).alias("mode"),
                     clock_hour_field(F.col("dep_time"), "dep_time").alias("hour"))
            .groupBy("scenario", "mode", "hour").agg(F.count(F.lit(1)).alias("trips")))


def od_matrix(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Origin-destination trip counts per scenario, boundary level, mode group and period.

    Null mode groups, periods and regions form their own groups.
    """
    p = prepare_trips(spark, data_dir, cfg)
    rows = ", ".join(
        f"named_struct('boundary', '{b}', 'origin', `start_{b}`, 'destination', `end_{b}`)"
        for b in cfg.boundaries)
    return (p.select("scenario", "mode", "period", F.expr(f"inline(array({rows}))"))
            .groupBy("scenario", "boundary", "mode", "period", "origin", "destination")
            .agg(F.count(F.lit(1)).alias("trips")))


def mode_share(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Share of trips by mode group among trips ending in each region, per scenario,
    boundary level and period. Trips without a mode group, period or region are left out."""
    p = prepare_trips(spark, data_dir, cfg).filter(
        F.col("mode").isNotNull() & F.col("period").isNotNull())
    rows = ", ".join(f"named_struct('boundary', '{b}', 'region', `end_{b}`)" for b in cfg.boundaries)
    counts = (p.select("scenario", "mode", "period", F.expr(f"inline(array({rows}))"))
              .filter(F.col("region").isNotNull())
              .groupBy("scenario", "boundary", "period", "region", "mode")
              .agg(F.count(F.lit(1)).alias("trips")))
    # The window runs over aggregated rows: at most one per mode group in each region.
    w = Window.partitionBy("scenario", "boundary", "period", "region")
    return counts.select("scenario", "boundary", "period", "region", "mode", "trips",
                         (F.col("trips") / F.sum("trips").over(w)).alias("share"))


def freight_trip_summary(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Freight trips by start council: count, mean km and mean hours."""
    p = prepare_trips(spark, data_dir, cfg).filter(F.col("mode") == "freight")
    return (p.groupBy("scenario", F.col("start_regional_council").alias("region"))
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("distance_km").alias("avg_km"),
                 F.avg("trav_hours").alias("avg_hours")))


def unmapped_trip_modes(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Raw modes that map to no mode group (freight agents aside), with trip counts."""
    t = tables.trips(spark, data_dir)
    unmapped = ~F.col("person").contains(FREIGHT_AGENT_MARK) & ~is_known_mode(
        F.col("longest_distance_mode"), cfg)
    return (t.filter(unmapped)
            .groupBy("scenario", F.col("longest_distance_mode").alias("raw_mode"))
            .agg(F.count(F.lit(1)).alias("trips")))


def approx_distinct_travellers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct persons with a trip ending in each council (HyperLogLog++)."""
    t = tables.trips(spark, data_dir).filter(F.col("end_regional_council").isNotNull())
    return (t.groupBy("scenario", F.col("end_regional_council").alias("region"))
            .agg(F.approx_count_distinct("person", rsd).cast("double").alias("travellers")))


def trip_distance_quantiles(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT,
                            quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate distance quantiles (km) per scenario and mode group.

    ``percentile_approx`` keeps a bounded sketch per group, so a huge group costs
    no more memory than a small one; rank error is at most 1/accuracy of the count.
    """
    p = prepare_trips(spark, data_dir, cfg).filter(F.col("mode").isNotNull())
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per = p.groupBy("scenario", "mode").agg(
        F.percentile_approx("distance_km", qs, accuracy).alias("values"))
    return per.select("scenario", "mode",
                      F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("distance_km"))))


def top_od_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest SA2 origin-destination pairs per scenario (ties by origin, destination)."""
    t = tables.trips(spark, data_dir).filter(
        F.col("start_sa2").isNotNull() & F.col("end_sa2").isNotNull())
    pairs = (t.groupBy("scenario", F.col("start_sa2").alias("origin"),
                       F.col("end_sa2").alias("destination"))
             .agg(F.count(F.lit(1)).alias("trips")))
    ranked = top_k(pairs, ["scenario"],
                   [F.col("trips").desc(), F.col("origin").asc(), F.col("destination").asc()], k)
    return ranked.select("scenario", F.col("rank").cast("int"), "origin", "destination", "trips")


# DuckDB statements stating what the reports above return, over the input tables
# registered as views.

def _clock_sql(col: str) -> str:
    return (f"(CAST(split_part({col}, ':', 1) AS BIGINT) * 3600 + "
            f"CAST(split_part({col}, ':', 2) AS BIGINT) * 60 + "
            f"CAST(split_part({col}, ':', 3) AS BIGINT)) / 3600.0")


_MODE_CASE = "CASE longest_distance_mode " + " ".join(
    f"WHEN '{raw}' THEN '{group}'" for raw, group in DEFAULT.mode_groups.items()) + " END"

_PREPARED = f"""
prepared AS (
  SELECT scenario, trip_id, person,
         {_clock_sql('dep_time')} AS dep_hours,
         {_clock_sql('trav_time')} AS trav_hours,
         trunc(traveled_distance) / 1000.0 AS distance_km,
         CASE WHEN dep_hours >= 7 AND dep_hours < 9 THEN 'AM'
              WHEN dep_hours >= 9 AND dep_hours < 15 THEN 'IP'
              WHEN dep_hours >= 15 AND dep_hours < 18 THEN 'PM'
              WHEN dep_hours < 7 OR (dep_hours >= 18 AND dep_hours < 24) THEN 'OP' END AS period,
         CASE WHEN distance_km > 0 AND distance_km <= 39 THEN CAST(ceil(distance_km) AS INTEGER) END AS bin_hi,
         CASE WHEN contains(person, 'hgv') THEN 'freight' ELSE {_MODE_CASE} END AS mode,
         end_activity_type, start_regional_council, end_regional_council, start_sa2, end_sa2
  FROM joined_trips)"""

PREPARE_TRIPS_SQL = f"WITH {_PREPARED}\nSELECT * FROM prepared"

SCAN_TRIPS_SQL = """
SELECT scenario, trip_id, person, dep_time, trav_time,
       CASE WHEN isnan(traveled_distance) THEN NULL ELSE traveled_distance END AS traveled_distance,
       longest_distance_mode, end_activity_type, start_regional_council, end_regional_council,
       start_sa2, end_sa2
FROM joined_trips"""

_SEGMENT_REGION = """CASE WHEN e.trip_end = 'start' AND b.boundary = 'regional_council' THEN p.start_regional_council
     WHEN e.trip_end = 'start' THEN p.start_sa2
     WHEN b.boundary = 'regional_council' THEN p.end_regional_council ELSE p.end_sa2 END"""

_SEGMENTS = f"""{_PREPARED},
segments AS (
  SELECT p.scenario, b.boundary, e.trip_end, p.mode, p.end_activity_type AS activity, p.period,
         {_SEGMENT_REGION} AS region,
         avg(p.distance_km) AS km, avg(p.trav_hours) AS hrs, count(p.trip_id) AS n
  FROM prepared p CROSS JOIN (VALUES ('regional_council'), ('sa2')) AS b(boundary)
  CROSS JOIN (VALUES ('start'), ('end')) AS e(trip_end)
  WHERE p.mode IN ('pv', 'pt', 'active') AND p.end_activity_type IN ('work', 'education')
    AND p.period IN ('AM', 'IP', 'PM', 'OP') AND region IS NOT NULL
  GROUP BY ALL),
domain AS (
  SELECT DISTINCT scenario, 'regional_council' AS boundary, start_regional_council AS region FROM joined_trips
  UNION SELECT DISTINCT scenario, 'regional_council', end_regional_council FROM joined_trips
  UNION SELECT DISTINCT scenario, 'sa2', start_sa2 FROM joined_trips
  UNION SELECT DISTINCT scenario, 'sa2', end_sa2 FROM joined_trips),
grid AS (
  SELECT d.scenario, d.boundary, e.trip_end, m.mode, a.activity, per.period, d.region
  FROM domain d CROSS JOIN (VALUES ('start'), ('end')) AS e(trip_end)
  CROSS JOIN (VALUES ('pv'), ('pt'), ('active')) AS m(mode)
  CROSS JOIN (VALUES ('work'), ('education')) AS a(activity)
  CROSS JOIN (VALUES ('AM'), ('IP'), ('PM'), ('OP')) AS per(period))"""


def _segment_sql(value: str) -> str:
    return (f"WITH {_SEGMENTS}\nSELECT g.*, CASE WHEN g.region IS NULL OR s.n IS NULL THEN 0 "
            f"ELSE {value} END AS value\nFROM grid g LEFT JOIN segments s ON s.scenario = g.scenario "
            "AND s.boundary = g.boundary AND s.trip_end = g.trip_end AND s.mode = g.mode "
            "AND s.activity = g.activity AND s.period = g.period AND s.region = g.region")


AVG_TRIP_DISTANCE_SQL = _segment_sql("s.km")
AVG_TRIP_TIME_SQL = _segment_sql("s.hrs")
TRIP_COUNTS_SQL = _segment_sql("CAST(s.n AS DOUBLE)")

TRIP_DISTANCE_BINS_SQL = f"""WITH {_PREPARED}
SELECT scenario, mode, bin_hi, count(*) AS trips FROM prepared GROUP BY ALL"""

DEPARTURE_PROFILE_SQL = f"""WITH {_PREPARED}
SELECT p.scenario, p.mode, CAST(split_part(t.dep_time, ':', 1) AS INTEGER) AS hour, count(*) AS trips
FROM (SELECT *, row_number() OVER () AS rid FROM prepared) p
JOIN (SELECT dep_time, row_number() OVER () AS rid FROM joined_trips) t USING (rid)
GROUP BY ALL"""

OD_MATRIX_SQL = f"""WITH {_PREPARED}
SELECT scenario, 'regional_council' AS boundary, mode, period, start_regional_council AS origin,
       end_regional_council AS destination, count(*) AS trips FROM prepared GROUP BY ALL
UNION ALL
SELECT scenario, 'sa2', mode, period, start_sa2, end_sa2, count(*) FROM prepared GROUP BY ALL"""

MODE_SHARE_SQL = f"""WITH {_PREPARED},
ends AS (
  SELECT scenario, 'regional_council' AS boundary, period, end_regional_council AS region, mode FROM prepared
  UNION ALL SELECT scenario, 'sa2', period, end_sa2, mode FROM prepared),
counts AS (
  SELECT scenario, boundary, period, region, mode, count(*) AS trips FROM ends
  WHERE mode IS NOT NULL AND period IS NOT NULL AND region IS NOT NULL GROUP BY ALL)
SELECT *, trips / sum(trips) OVER (PARTITION BY scenario, boundary, period, region) AS share FROM counts"""

FREIGHT_TRIP_SUMMARY_SQL = f"""WITH {_PREPARED}
SELECT scenario, start_regional_council AS region, count(*) AS trips, avg(distance_km) AS avg_km,
       avg(trav_hours) AS avg_hours
FROM prepared WHERE mode = 'freight' GROUP BY ALL"""

UNMAPPED_TRIP_MODES_SQL = """
SELECT scenario, longest_distance_mode AS raw_mode, count(*) AS trips FROM joined_trips
WHERE NOT contains(person, 'hgv')
  AND (longest_distance_mode IS NULL OR longest_distance_mode NOT IN
       ('car', 'car_passenger', 'bus', 'rail', 'ferry', 'lightrail', 'train', 'walk', 'bike', 'freight'))
GROUP BY ALL"""

TOP_OD_PAIRS_SQL = """
WITH pairs AS (
  SELECT scenario, start_sa2 AS origin, end_sa2 AS destination, count(*) AS trips FROM joined_trips
  WHERE start_sa2 IS NOT NULL AND end_sa2 IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY scenario ORDER BY trips DESC, origin, destination) AS rank
  FROM pairs)
SELECT scenario, CAST(rank AS INTEGER) AS rank, origin, destination, trips FROM ranked WHERE rank <= 10"""
