"""Where people travel: forecasts of trip matrices, commuting zones, trips under way and daily patterns."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netscope.config import DEFAULT, ReportConfig
from netscope.functions.clock import clock_seconds
from netscope.functions.trips import mode_group
from netscope.session import checkpoint_root
from netscope.sources import tables

NEW_FLOW = 0.01  # trips that a pair without any in the base starts from
CLOSE_ENOUGH = 1e-11  # relative change of the factors at which balancing ends
MOST_ROUNDS = 2000


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read again, for jobs that go over it repeatedly."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def balanced_od_matrix(spark: SparkSession, data_dir: str, base: str = "base-ref", cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The base scenario's trip matrix scaled to the trip ends of every other scenario.

    Trips of a pair are its trips in the base times a factor of the origin and one of the
    destination, found by balancing origins and destinations in turn (iterative proportional
    fitting). Pairs without base trips start from ``NEW_FLOW``; as that is the same for all of
    them, only pairs with trips are stored, one row per origin. Each round is one pass over those rows,
    after which the driver holds a number for each destination.
    """
    ends = ", ".join(f"named_struct('boundary', '{b}', 'origin', start_{b}, 'destination', end_{b})" for b in cfg.boundaries)
    pairs = (tables.trips(spark, data_dir).select("scenario", F.expr(f"inline(array({ends}))"))
             .filter("scenario IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL")
             .groupBy("scenario", "boundary", "origin", "destination").agg(F.count(F.lit(1)).alias("n")))
    pairs = _stored(pairs, "trip-pairs")
    others = [r.scenario for r in pairs.select("scenario").distinct().collect() if r.scenario != base]
    to = F.when(F.col("scenario") == base, F.array(*map(F.lit, others)).cast("array<string>")).otherwise(F.array("scenario"))
    both = pairs.select(F.explode(to).alias("to"), "boundary", "origin", "destination", F.when(F.col("scenario") == base, F.col("n")).otherwise(0).alias("base"),
                        F.when(F.col("scenario") != base, F.col("n")).otherwise(0).alias("own"))
    matrix = _stored(both.groupBy("to", "boundary", "origin").agg(
        F.sum("own").cast("double").alias("total"), F.expr("collect_list(CASE WHEN base > 0 THEN destination END)").alias("destinations"),
        F.expr("collect_list(CASE WHEN base > 0 THEN base END)").alias("base")), "trip-matrix")
    # What each destination is to receive, and its factor.
    wanted: dict[tuple, tuple[pa.Array, np.ndarray]] = {}
    found = both.groupBy("to", "boundary", "destination").agg(F.sum("own").alias("n")).orderBy("to", "boundary", "destination").collect()
    for key in {(r.to, r.boundary) for r in found}:
        own = [(r.destination, r.n) for r in found if (r.to, r.boundary) == key]
        wanted[key] = pa.array([d for d, _ in own]), np.array([n for _, n in own], float)
    factors = {key: (total > 0).astype(float) for key, (_, total) in wanted.items()}

    def rows(batches: Iterator[pa.RecordBatch], factors: dict) -> Iterator[tuple]:
        """Each matrix's part of a batch: its key, origins, their factors, and the pairs with base trips."""
        for batch in batches:
            keys = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            for key in dict.fromkeys(keys):
                part = batch.filter(pa.array([k == key for k in keys]))
                cells = part.column(4)
                row = np.repeat(np.arange(len(part)), pc.list_value_length(cells).to_numpy())
                column = pc.index_in(cells.flatten(), value_set=wanted[key][0]).to_numpy().astype(np.int64)
                base = part.column(5).flatten().to_numpy()
                total, f = part.column(3).to_numpy(), factors[key]
                sums = np.bincount(row, (base - NEW_FLOW) * f[column], minlength=len(part)) + NEW_FLOW * f.sum()
                yield key, part.column(2), np.divide(total, sums, out=np.zeros(len(total)), where=total > 0), row, column, base

    def received(factors: dict):
        def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for (to, boundary), _, factor, row, column, base in rows(batches, factors):
                n = len(factors[to, boundary])
                sums = np.bincount(column, (base - NEW_FLOW) * factor[row], minlength=n) + NEW_FLOW * factor.sum()
                yield pa.RecordBatch.from_arrays([pa.array([to] * n), pa.array([boundary] * n), pa.array(np.arange(n)), pa.array(sums)],
                                                 ["to", "boundary", "at", "sum"])
        return batch

    for _ in range(MOST_ROUNDS if factors else 0):
        sums = {key: np.zeros(len(f)) for key, f in factors.items()}
        for r in matrix.mapInArrow(received(factors), "to string, boundary string, at long, sum double").groupBy(
                "to", "boundary", "at").agg(F.sum("sum").alias("sum")).collect():
            sums[r.to, r.boundary][r.at] = r["sum"]
        new = {key: np.divide(total, sums[key], out=np.zeros(len(total)), where=total > 0) for key, (_, total) in wanted.items()}
        change = max(np.abs(new[key] - f).max() / max(1e-300, new[key].max()) for key, f in factors.items())
        factors = new
        if change < CLOSE_ENOUGH:
            break

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (to, boundary), origins, factor, row, column, base in rows(batches, factors):
            names, f = wanted[to, boundary][0], factors[to, boundary]
            for i in range(len(origins)):  # one origin has as many pairs as there are destinations
                own = np.zeros(len(f), np.int64)
                own[column[row == i]] = base[row == i]
                trips = np.where(own > 0, own, NEW_FLOW) * factor[i] * f
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v] * len(f), pa.string()) for v in (to, boundary, origins[i].as_py())] + [names, pa.array(own), pa.array(trips)],
                    ["scenario", "boundary", "origin", "destination", "base_trips", "trips"])

    return matrix.mapInArrow(whole, "scenario string, boundary string, origin string, destination string, base_trips long, trips double")


def commuting_zones(spark: SparkSession, data_dir: str, activity: str = "work") -> DataFrame:
    """SA2s grouped around the centres that most of their commuters travel to.

    A region joins the one that receives most of its commuters if that is larger, so chains of
    joins end at a centre. Each step halves what is left of the chains.
    """
    flows = _stored(tables.trips(spark, data_dir).filter(
        (F.col("end_activity_type") == activity) & F.col("start_sa2").isNotNull() & F.col("end_sa2").isNotNull())
        .groupBy("scenario", F.col("start_sa2").alias("region"), F.col("end_sa2").alias("to")).agg(F.count(F.lit(1)).alias("n")), "commuters")
    ends = F.expr("inline(array(struct(region AS region, 0L AS n), struct(to AS region, n AS n)))")
    sizes = flows.select("scenario", ends).groupBy("scenario", "region").agg(F.sum("n").alias("size"))
    # The first of equal names wins: the larger region is the smaller pair (-size, name).
    rank = F.struct((-F.col("size")).alias("size"), F.col("to").alias("name"))
    best = flows.filter("region != to").join(sizes.withColumnRenamed("region", "to"), ["scenario", "to"]).groupBy("scenario", "region").agg(
        F.min(F.struct((-F.col("n")).alias("n"), rank.alias("rank"))).getField("rank").alias("rank"))
    own = F.struct((-F.col("size")).alias("size"), F.col("region").alias("name"))
    zones = sizes.join(best, ["scenario", "region"], "left").select(
        "scenario", "region", F.when(F.col("rank") < own, F.col("rank.name")).alias("joins"))
    zones = _stored(zones.withColumn("zone", F.coalesce("joins", "region")), "zones")
    while True:
        ahead = zones.select("scenario", F.col("region").alias("zone"), F.col("zone").alias("next"))
        further = _stored(zones.join(ahead, ["scenario", "zone"]), "zones")
        zones = further.select("scenario", "region", "joins", F.col("next").alias("zone"))
        if further.filter("zone != next").isEmpty():
            return zones


COMMUTING_ZONES_SQL = """
WITH RECURSIVE flows AS (
  SELECT scenario, start_sa2 AS region, end_sa2 AS destination, count(*) AS n FROM joined_trips
  WHERE end_activity_type = 'work' AND start_sa2 IS NOT NULL AND end_sa2 IS NOT NULL GROUP BY ALL),
sizes AS (
  SELECT scenario, region, sum(n) AS size
  FROM (SELECT scenario, region, 0 AS n FROM flows UNION ALL SELECT scenario, destination, n FROM flows) GROUP BY ALL),
ranked AS (
  SELECT f.scenario, f.region, f.destination, o.size > s.size OR o.size = s.size AND o.region < s.region AS larger,
         row_number() OVER (PARTITION BY f.scenario, f.region ORDER BY f.n DESC, o.size DESC, o.region) AS place
  FROM flows f JOIN sizes o ON o.scenario = f.scenario AND o.region = f.destination
  JOIN sizes s ON s.scenario = f.scenario AND s.region = f.region WHERE f.region != f.destination),
joined AS (
  SELECT s.scenario, s.region, r.destination AS joins
  FROM sizes s LEFT JOIN ranked r ON r.scenario = s.scenario AND r.region = s.region AND r.place = 1 AND r.larger),
zones AS (
  SELECT scenario, region, region AS zone FROM joined WHERE joins IS NULL
  UNION ALL SELECT j.scenario, j.region, z.zone FROM joined j JOIN zones z ON z.scenario = j.scenario AND z.region = j.joins)
SELECT scenario, region, joins, zone FROM joined JOIN zones USING (scenario, region)"""


def travellers_en_route(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Trips under way at each full minute by mode group, and the minute with most of them.

    Every trip adds one at its first full minute and takes one away after its last; running sums
    over these changes give the trips under way, whatever the length of trips.
    """
    trips = tables.trips(spark, data_dir).dropDuplicates(["scenario", "trip_id"]).select(
        "scenario", mode_group(F.col("person"), F.col("longest_distance_mode"), cfg).alias("mode"),
        clock_seconds(F.col("dep_time"), "dep_time").alias("dep"), clock_seconds(F.col("trav_time"), "trav_time").alias("trav"))
    minute = "cast((dep{} + 59) div 60 AS int)"
    spans = trips.select("scenario", "mode", F.expr(minute.format("")).alias("a"), F.expr(minute.format(" + trav")).alias("b")).filter("a < b")
    changes = spans.select("scenario", "mode", F.expr("inline(array(struct(a AS minute, 1L AS n), struct(b AS minute, -1L AS n)))")).groupBy(
        "scenario", "mode", "minute").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("scenario", "mode").orderBy("minute")
    levels = changes.select("scenario", "mode", "minute", F.sum("n").over(order).alias("trips"), F.lead("minute").over(order).alias("next"))
    minutes = levels.filter("trips > 0").select("scenario", "mode", F.explode(F.expr("sequence(minute, next - 1)")).alias("minute"), "trips")
    most = Window.partitionBy("scenario", "mode").orderBy(F.desc("trips"), "minute")
    return minutes.withColumn("peak", F.row_number().over(most) == 1)


TRAVELLERS_EN_ROUTE_SQL = """
WITH trips AS (
  SELECT DISTINCT ON (scenario, trip_id) scenario, CASE
           WHEN contains(person, 'hgv') THEN 'freight'
           WHEN longest_distance_mode IN ('car', 'car_passenger') THEN 'pv'
           WHEN longest_distance_mode IN ('bus', 'rail', 'ferry', 'lightrail', 'train') THEN 'pt'
           WHEN longest_distance_mode IN ('walk', 'bike') THEN 'active'
           WHEN longest_distance_mode = 'freight' THEN 'freight' END AS mode,
         list_transform(string_split(dep_time, ':'), lambda x: CAST(x AS BIGINT)) AS d,
         list_transform(string_split(trav_time, ':'), lambda x: CAST(x AS BIGINT)) AS t
  FROM joined_trips),
seconds AS (SELECT scenario, mode, d[1] * 3600 + d[2] * 60 + d[3] AS dep, t[1] * 3600 + t[2] * 60 + t[3] AS trav FROM trips),
minutes AS (SELECT scenario, mode, unnest(range((dep + 59) // 60, (dep + trav + 59) // 60)) AS minute FROM seconds),
counts AS (SELECT scenario, mode, CAST(minute AS INTEGER) AS minute, count(*) AS trips FROM minutes GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY scenario, mode ORDER BY trips DESC, minute) = 1 AS peak FROM counts"""


def common_day_patterns(spark: SparkSession, data_dir: str, least_share: float = 0.01) -> DataFrame:
    """Sequences of activities that at least ``least_share`` of a scenario's days hold, in order but
    not necessarily side by side.

    Equal days are counted once with their number. Patterns then grow by one activity a round: a
    day passes on, for each pattern, the place where it is first complete, and each activity that
    follows that place makes one longer pattern. Only common patterns grow on.
    """
    trips = tables.trips(spark, data_dir, needed=("start_activity_type",)).dropDuplicates(["scenario", "trip_id"])
    days = trips.groupBy("scenario", "person").agg(F.array_sort(F.collect_list(F.struct(
        clock_seconds(F.col("dep_time"), "dep_time").alias("dep"), "trip_id", F.col("start_activity_type").alias("start"),
        F.col("end_activity_type").alias("end")))).alias("trips"))
    activities = F.expr("filter(concat(array(trips[0].start), trips.end), a -> a IS NOT NULL)")
    days = _stored(days.groupBy("scenario", activities.alias("day")).agg(F.count(F.lit(1)).alias("n")), "days")
    least = days.groupBy("scenario").agg(F.sum("n").alias("days"))
    held = days.select("scenario", "day", "n", F.expr("cast(array() AS array<string>)").alias("pattern"), F.lit(0).alias("at"))
    common, length = None, 0
    while True:
        # Every different activity after the place, with where it comes first.
        rest = held.select("scenario", "day", "n", "pattern", "at", F.expr("slice(day, at + 1, size(day))").alias("rest"))
        grown = rest.select("scenario", "day", "n", "pattern", "at", "rest", F.explode(F.array_distinct("rest")).alias("next")).select(
            "scenario", "day", "n", F.array_append("pattern", F.col("next")).alias("pattern"),
            (F.col("at") + F.array_position("rest", F.col("next"))).cast("int").alias("at"))
        counts = grown.groupBy("scenario", "pattern").agg(F.sum("n").alias("persons")).join(F.broadcast(least), "scenario").filter(
            F.col("persons") >= F.col("days") * F.lit(least_share)).select("scenario", "pattern", "persons", (F.col("persons") / F.col("days")).alias("share"))
        counts, length = _stored(counts, "patterns"), length + 1
        if length > 1:
            common = counts if common is None else common.unionByName(counts)
            if counts.isEmpty():
                return common
        held = _stored(grown.join(counts.select("scenario", "pattern"), ["scenario", "pattern"]).select(*held.columns), "held-patterns")


def shared_travellers(spark: SparkSession, data_dir: str, log_entries: int = 14) -> DataFrame:
    """Approximate number of persons who travel to a council in either, and in both, of two scenarios.

    Each scenario and council keeps a theta sketch of its visitors, at most 2 ** ``log_entries``
    hashes whatever their number; sketches are united and intersected pair by pair.
    """
    trips = tables.trips(spark, data_dir).filter("scenario IS NOT NULL")
    sketches = trips.filter("end_regional_council IS NOT NULL").groupBy("scenario", F.col("end_regional_council").alias("region")).agg(
        F.theta_sketch_agg("person", log_entries).alias("sketch"))
    names = trips.select("scenario").distinct().agg(F.array_sort(F.collect_list("scenario")).alias("names"))
    by_region = sketches.groupBy("region").agg(F.map_from_entries(F.collect_list(F.struct("scenario", "sketch"))).alias("of"))
    pairs = by_region.join(F.broadcast(names)).select("region", "of", "names", F.explode("names").alias("scenario")).select(
        "region", "of", "scenario", F.explode("names").alias("other_scenario")).filter("scenario < other_scenario")
    one, other = F.try_element_at("of", F.col("scenario")), F.try_element_at("of", F.col("other_scenario"))
    sized = pairs.select("scenario", "other_scenario", "region", one.alias("a"), other.alias("b")).filter("a IS NOT NULL OR b IS NOT NULL")
    either = F.theta_sketch_estimate(F.theta_union(F.coalesce("a", "b"), F.coalesce("b", "a"), log_entries)).cast("double")
    both = F.when(F.col("a").isNull() | F.col("b").isNull(), 0.0).otherwise(
        F.theta_sketch_estimate(F.theta_intersection(F.coalesce("a", "b"), F.coalesce("b", "a"))).cast("double"))
    return sized.select("scenario", "other_scenario", "region", either.alias("in_either"), F.least(either, both).alias("in_both"))
