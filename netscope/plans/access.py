"""What a scenario means for people: jobs within reach, where they are during the day, how they mainly travel."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netscope.config import DEFAULT, ReportConfig
from netscope.functions.clock import clock_seconds
from netscope.functions.regions import council_name
from netscope.functions.trips import mode_group
from netscope.plans.population import decode_regions, sa2_names
from netscope.sources import tables

HOURS = 24


def reachable_jobs(spark: SparkSession, data_dir: str, minutes: int = 45, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """SA2s within ``minutes`` of each SA2 by each mode group, and the jobs there.

    Jobs of a region are the different persons who travel there for work. Regions are connected where
    trips lead, at their mean time in whole seconds; a journey may chain connections. Trips are first
    reduced to one row for each pair of regions, so a task holds at most a matrix of the map's
    SA2s: about 20 MB for 2200 of them, whatever the number of trips.
    """
    trips = tables.trips(spark, data_dir).filter("start_sa2 IS NOT NULL AND end_sa2 IS NOT NULL").select(
        "scenario", "person", mode_group(F.col("person"), F.col("longest_distance_mode"), cfg).alias("mode"),
        F.col("start_sa2").alias("region"), F.col("end_sa2").alias("to"), "end_activity_type",
        clock_seconds(F.col("trav_time"), "trav_time").alias("seconds"))
    ends = "inline(array(struct(region, string(null) AS worker), struct(to AS region, CASE WHEN end_activity_type = 'work' THEN person END AS worker)))"
    regions = trips.select("scenario", F.expr(ends)).groupBy("scenario", "region").agg(F.countDistinct("worker").alias("jobs"))
    own = regions.select("scenario", F.explode(F.array(*map(F.lit, cfg.trip_modes))).alias("mode"), "region", F.col("region").alias("to"),
                         F.lit(0).cast("long").alias("seconds"), "jobs")
    links = trips.filter(F.col("mode").isin(*cfg.trip_modes) & (F.col("region") != F.col("to"))).groupBy(
        "scenario", "mode", "region", "to").agg(F.expr("(2 * sum(seconds) + count(*)) div (2 * count(*))").alias("seconds")).filter(
        F.col("seconds") <= minutes * 60).withColumn("jobs", F.lit(None).cast("long"))

    def within(group: pa.Table) -> pa.Table:
        places = group.filter(pc.is_valid(group.column("jobs")))
        names = places.column("region").combine_chunks()
        time = np.full((len(names), len(names)), minutes * 60 + 1, np.int32)
        time[tuple(pc.index_in(group.column(c), value_set=names).to_numpy() for c in ("region", "to"))] = group.column("seconds").to_numpy()
        for via in range(len(names)):
            np.minimum(time, time[:, via, None] + time[via], out=time)
        near = time <= minutes * 60
        return pa.table({"scenario": places.column("scenario"), "mode": places.column("mode"), "region": names,
                         "regions": near.sum(axis=1), "jobs": near @ places.column("jobs").to_numpy()})

    return own.unionByName(links).groupBy("scenario", "mode").applyInArrow(
        within, "scenario string, mode string, region string, regions long, jobs long")


def _persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scenario's different persons, with their id as trips name it."""
    return (tables.persons(spark, data_dir, needed=("person_id",)).dropDuplicates(["scenario", "person_id"])
            .withColumn("person", F.col("person_id").cast("string")))


def daytime_population(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Persons present in each region at every full hour of the day.

    Persons are where their latest trip ended, before their first trip where it starts, and without
    trips at home; on the way they are nowhere. A stay adds one at its first full hour and takes one away
    after its last, so regions are counted by running sums over at most 25 changes each.
    """
    homes = decode_regions(_persons(spark, data_dir), sa2_names(spark, data_dir), cfg).select(
        "scenario", "person", F.struct(*cfg.boundaries).alias("home"))
    dep = clock_seconds(F.col("dep_time"), "dep_time")
    trips = tables.trips(spark, data_dir).dropDuplicates(["scenario", "trip_id"]).select(
        "scenario", "person", "trip_id", dep.alias("dep"), (dep + clock_seconds(F.col("trav_time"), "trav_time")).alias("arrival"),
        *[F.struct(*[F.col(f"{end}_{b}").alias(b) for b in cfg.boundaries]).alias(end) for end in ("start", "end")])
    order = Window.partitionBy("scenario", "person").orderBy("dep", "trip_id")
    legs = homes.join(trips, ["scenario", "person"], "left").select(
        "*", F.lead("dep").over(order).alias("next"), (F.row_number().over(order) == 1).alias("first"))
    hour = "cast(least({}, (coalesce({}, {} * 3600) + 3599) div 3600) AS int)".format
    first, arrival, following = (hour(HOURS, c, HOURS) for c in ("dep", "arrival", "next"))
    stays = legs.select("scenario", F.expr(f"""inline(filter(array(
        CASE WHEN first THEN struct(0 AS a, {first} AS b, CASE WHEN trip_id IS NULL THEN home ELSE start END AS at) END,
        CASE WHEN trip_id IS NOT NULL THEN struct({arrival} AS a, {following} AS b, end AS at) END), x -> x.a < x.b))"""))
    changes = ", ".join(f"struct('{b}' AS boundary, at.{b} AS region, {h} AS hour, {n}L AS n)" for b in cfg.boundaries for h, n in (("a", 1), ("b", -1)))
    changes = stays.select("scenario", F.expr(f"inline(array({changes}))")).groupBy("scenario", "boundary", "region", "hour").agg(F.sum("n").alias("n"))
    by_hour = Window.partitionBy("scenario", "boundary", "region").orderBy("hour")
    levels = changes.select("scenario", "boundary", "region", F.sum("n").over(by_hour).alias("people"), "hour", F.lead("hour").over(by_hour).alias("next"))
    return levels.filter("people > 0").select(
        "scenario", "boundary", F.explode(F.expr("sequence(hour, next - 1)")).alias("hour"), "region", "people")


DAYTIME_POPULATION_SQL = """
WITH names AS (SELECT CAST(SA22018_V1 AS BIGINT) AS code, max(SA22018__1) AS sa2 FROM sa2_layer GROUP BY ALL),
persons AS (
  SELECT DISTINCT ON (p.scenario, p.person_id) p.scenario, CAST(p.person_id AS VARCHAR) AS person, n.sa2,
         CASE p.regional_council_simplified
           WHEN 1 THEN 'Northland' WHEN 2 THEN 'Auckland' WHEN 3 THEN 'Waikato' WHEN 4 THEN 'Bay of Plenty' WHEN 5 THEN 'Gisborne'
           WHEN 6 THEN 'Hawke''s Bay' WHEN 7 THEN 'Taranaki' WHEN 8 THEN 'Manawatu-Whanganui' WHEN 9 THEN 'Wellington'
           WHEN 10 THEN 'Marlborough' WHEN 12 THEN 'West Coast' WHEN 13 THEN 'Canterbury' WHEN 14 THEN 'Otago'
           WHEN 15 THEN 'Southland' END || ' Region' AS council
  FROM synthetic_persons p LEFT JOIN names n ON n.code = p.sa2),
parts AS (
  SELECT DISTINCT ON (scenario, trip_id) *, list_transform(string_split(dep_time, ':'), lambda x: CAST(x AS BIGINT)) AS de,
         list_transform(string_split(trav_time, ':'), lambda x: CAST(x AS BIGINT)) AS tr FROM joined_trips),
trips AS (SELECT *, de[1] * 3600 + de[2] * 60 + de[3] AS dep, tr[1] * 3600 + tr[2] * 60 + tr[3] AS trav FROM parts),
clock AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
latest AS (
  SELECT p.scenario, p.person, hour, max_by(t, (t.dep, t.trip_id)) AS t
  FROM persons p JOIN trips t USING (scenario, person) JOIN clock ON t.dep <= hour * 3600 GROUP BY ALL),
earliest AS (SELECT scenario, person, min_by(t, (t.dep, t.trip_id)) AS t FROM trips t GROUP BY ALL),
places AS (
  SELECT p.scenario, hour,
         CASE WHEN l.t IS NOT NULL THEN l.t.end_regional_council WHEN e.t IS NOT NULL THEN e.t.start_regional_council ELSE council END AS council,
         CASE WHEN l.t IS NOT NULL THEN l.t.end_sa2 WHEN e.t IS NOT NULL THEN e.t.start_sa2 ELSE sa2 END AS sa2
  FROM persons p CROSS JOIN clock LEFT JOIN latest l USING (scenario, person, hour) LEFT JOIN earliest e USING (scenario, person)
  WHERE l.t IS NULL OR l.t.dep + l.t.trav <= hour * 3600)
SELECT scenario, 'regional_council' AS boundary, hour, council AS region, count(*) AS people FROM places GROUP BY ALL
UNION ALL SELECT scenario, 'sa2', hour, sa2, count(*) FROM places GROUP BY ALL"""


def mode_shift(spark: SparkSession, data_dir: str, base: str = "base-ref", cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Persons by home council and main mode group, in a base scenario and in every other one.

    The main mode covers the most whole metres, at a tie the first by name; persons without such
    trips have none. Persons count if both scenarios have them, whether they change or not.

    Persons and trips of all scenarios are dealt out once, by person. Copies of a trip name the same
    person, so they meet there too. There are eight parts for each part of the trip table that a task reads,
    so what a task holds does not grow with the table.
    """
    groups = sorted({*cfg.mode_groups.values(), "freight"})
    trips = tables.trips(spark, data_dir).select(
        "scenario", "person", "trip_id",
        F.array_position(F.array(*map(F.lit, groups)), mode_group(F.col("person"), F.col("longest_distance_mode"), cfg)).alias("mode"),
        F.col("traveled_distance").cast("long").alias("metres"))
    persons = tables.persons(spark, data_dir, needed=("person_id",)).select(
        "scenario", F.col("person_id").cast("string").alias("person"), F.col("regional_council_simplified").alias("council"))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 8 * trips.rdd.getNumPartitions())
    rows = trips.unionByName(persons, allowMissingColumns=True).repartition(parts, "person").dropDuplicates(["scenario", "person", "trip_id"])
    days = rows.groupBy("scenario", "person").agg(
        F.max("council").alias("council"), *[F.sum(F.when(F.col("mode") == n, F.col("metres"))).alias(f"metres_{n}") for n, _ in enumerate(groups, 1)])
    main = F.array_min(F.array(*[F.when(F.col(f"metres_{n}").isNotNull(), F.struct((-F.col(f"metres_{n}")).alias("metres"), F.lit(g).alias("mode")))
                                 for n, g in enumerate(groups, 1)])).getField("mode")
    before = F.max(F.when(F.col("scenario") == base, F.struct("council", F.col("mode").alias("base_mode")))).over(Window.partitionBy("person"))
    both = days.filter("council IS NOT NULL").select("scenario", "person", "council", main.alias("mode")).withColumn("before", before).filter(
        (F.col("scenario") != base) & F.col("before").isNotNull())
    return both.groupBy("scenario", council_name(F.col("before.council"), cfg).alias("region"), "before.base_mode", "mode").agg(
        F.count(F.lit(1)).alias("persons"))


MODE_SHIFT_SQL = """
WITH persons AS (
  SELECT DISTINCT ON (scenario, person_id) scenario, CAST(person_id AS VARCHAR) AS person,
         CASE regional_council_simplified
           WHEN 1 THEN 'Northland' WHEN 2 THEN 'Auckland' WHEN 3 THEN 'Waikato' WHEN 4 THEN 'Bay of Plenty' WHEN 5 THEN 'Gisborne'
           WHEN 6 THEN 'Hawke''s Bay' WHEN 7 THEN 'Taranaki' WHEN 8 THEN 'Manawatu-Whanganui' WHEN 9 THEN 'Wellington'
           WHEN 10 THEN 'Marlborough' WHEN 12 THEN 'West Coast' WHEN 13 THEN 'Canterbury' WHEN 14 THEN 'Otago'
           WHEN 15 THEN 'Southland' END || ' Region' AS region
  FROM synthetic_persons),
trips AS (
  SELECT DISTINCT ON (scenario, trip_id) scenario, person, trunc(traveled_distance) AS metres, CASE
           WHEN contains(person, 'hgv') THEN 'freight'
           WHEN longest_distance_mode IN ('car', 'car_passenger') THEN 'pv'
           WHEN longest_distance_mode IN ('bus', 'rail', 'ferry', 'lightrail', 'train') THEN 'pt'
           WHEN longest_distance_mode IN ('walk', 'bike') THEN 'active'
           WHEN longest_distance_mode = 'freight' THEN 'freight' END AS mode
  FROM joined_trips),
ranked AS (
  SELECT scenario, person, mode, row_number() OVER (PARTITION BY scenario, person ORDER BY sum(metres) DESC, mode) AS place
  FROM trips WHERE mode IS NOT NULL GROUP BY scenario, person, mode),
main AS (SELECT p.*, r.mode FROM persons p LEFT JOIN ranked r ON r.scenario = p.scenario AND r.person = p.person AND r.place = 1)
SELECT o.scenario, b.region, b.mode AS base_mode, o.mode, count(*) AS persons
FROM main o JOIN main b ON b.person = o.person AND b.scenario = 'base-ref' WHERE o.scenario != 'base-ref' GROUP BY ALL"""
