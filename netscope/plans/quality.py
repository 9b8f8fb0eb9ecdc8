"""Input checks and scenario differences: what was read, repeats, orphans and network changes.

These reports explain the numbers of the main reports: repeated rows are counted
by every report, links without volumes drop out, and regions only appear where a
source knows them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, MapType, StructType, TimestampType

from netscope.config import DEFAULT, HOUR_COLUMNS, ReportConfig
from netscope.functions.regions import council_name
from netscope.operators.expand import by_boundary
from netscope.plans.population import decoded_persons
from netscope.sources import tables


def scenario_names(df: DataFrame) -> list[str]:
    """Distinct scenario names of a table, sorted.

    The list is tiny (one entry per scenario) and is used to spell out scenario
    columns and pairings; it is the only value the reports bring to the driver.
    """
    return sorted(r[0] for r in df.select("scenario").distinct().collect() if r[0] is not None)


def _validated_count(df: DataFrame, spec: tables.TableSpec) -> F.Column:
    """Row count that also forces every not-null check of the table to run."""
    checks = [F.col(c).isNull() for c in spec.not_null]
    if not checks:
        return F.count(F.lit(1))
    any_null = checks[0]
    for c in checks[1:]:
        any_null = any_null | c
    return F.sum(F.when(any_null, F.lit(0)).otherwise(F.lit(1))).cast("long")


def scan_scenarios(spark: SparkSession, data_dir: str,
                   scenarios: Sequence[str] | None = None) -> DataFrame:
    """Rows read per input table and scenario, after binding and validating every table.

    Columns are bound by name against the declared schemas (a missing required
    column fails at once); null ids, persons, times, distances or region codes fail
    the job; NaN measures read as null. A listed scenario absent from a table reports 0.
    By default the scenarios are all those present in any table.
    """
    counts = None
    for spec in tables.SCENARIO_TABLES:
        t = tables.read_table(spark, data_dir, spec, scenarios)
        n = t.groupBy("scenario").agg(_validated_count(t, spec).alias("rows")).select(
            F.lit(spec.name).alias("table"), "scenario", "rows")
        counts = n if counts is None else counts.unionByName(n)
    if scenarios is not None:
        listed = spark.createDataFrame([(None, s, 0) for s in scenarios], "table string, scenario string, rows long")
        counts = counts.unionByName(listed)
    # One map of counts per scenario, then a row for each table whether it is in the map or not.
    found = counts.groupBy("scenario").agg(F.expr(
        "map_from_entries(collect_list(CASE WHEN table IS NOT NULL THEN struct(table, rows) END)) AS found"))
    names = F.array(*[F.lit(s.name) for s in tables.SCENARIO_TABLES])
    return found.select(F.explode(names).alias("table"), "scenario", "found").select(
        "table", "scenario", F.coalesce(F.try_element_at("found", F.col("table")), F.lit(0)).cast("long").alias("rows"))


def _row_digest(df: DataFrame) -> F.Column:
    """SHA-256 of a row's values, each as text behind its length: rows share it when all columns are equal.

    Nulls equal nulls, NaN equals NaN and -0.0 equals 0.0, as in grouping by the columns themselves.
    """
    values = []
    for field in df.schema:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (FloatType, DoubleType)):
            value = value + F.lit(0.0)
        elif isinstance(field.dataType, TimestampType):
            value = F.unix_micros(value)  # as text, an hour comes twice when summer time ends
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            value = F.to_json(value, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
        text = value.cast("string")
        values.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*values), 256))


def duplicate_input_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct rows per input table and scenario (nulls equal nulls, NaN equals NaN).

    Rows are compared by a digest of all their columns, so that no wide rows are shuffled; rows that
    share an id but differ elsewhere are distinct. They are dealt out before they are grouped: as
    most differ, grouping them where they are read would fill the memory and remove little. There are
    four parts for each part that a task reads, so what a task holds does not grow with the tables.
    """
    rows = None
    for spec in tables.SCENARIO_TABLES:
        path = tables.table_path(data_dir, spec.name)
        raw = spark.read.schema(tables.stored_schema(spark, path)).parquet(path)
        r = raw.select(F.lit(spec.name).alias("table"), "scenario", _row_digest(raw).alias("digest"))
        rows = r if rows is None else rows.unionByName(r)
    return rows.repartition(4 * max(1, rows.rdd.getNumPartitions()), "digest").groupBy("table", "scenario", "digest").agg(F.count(F.lit(1)).alias("copies")).groupBy(
        "table", "scenario").agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))


def region_domains(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Distinct region values (null included) each source knows, per scenario and boundary level.

    network: the link table; trips: start and end regions; persons: decoded names.
    """
    net = by_boundary(tables.network(spark, data_dir), ["scenario"], cfg.boundaries)
    sides = ", ".join(f"named_struct('boundary', '{b}', 'region', `{e}_{b}`)"
                      for b in cfg.boundaries for e in ("start", "end"))
    trips = tables.trips(spark, data_dir).select("scenario", F.expr(f"inline(array({sides}))"))
    persons = by_boundary(decoded_persons(spark, data_dir, cfg), ["scenario"], cfg.boundaries)
    parts = [net.select("scenario", F.lit("network").alias("source"), "boundary", "region"),
             trips.select("scenario", F.lit("trips").alias("source"), "boundary", "region"),
             persons.select("scenario", F.lit("persons").alias("source"), "boundary", "region")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


def unmatched_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scenario, hourly source and mode: rows naming links absent from the network, and
    network links with no row of that mode in that source.

    Hourly rows are first reduced to (scenario, source, mode, link id) with a row
    count; idle links are the scenario's distinct network ids minus the distinct ids
    the source matches, so no network-by-mode grid is ever built.
    """
    ids = tables.network(spark, data_dir).select("scenario", "id").distinct()
    keyed = []
    for source, kind in (("link_volumes", "volume"), ("link_times", "time"),
                         ("link_passengers", "passengers")):
        h = tables.hourly(spark, data_dir, kind)
        keyed.append(h.groupBy("scenario", "mode", "link_id").agg(F.count(F.lit(1)).alias("n"))
                     .withColumn("source", F.lit(source)))
    rows = keyed[0].unionByName(keyed[1]).unionByName(keyed[2])
    net = ids.select(F.col("scenario").alias("n_scenario"), F.col("id"))
    j = rows.join(net, (rows.scenario == net.n_scenario) & (rows.link_id == net.id), "left")
    per = j.groupBy("scenario", "source", "mode").agg(
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).cast("long").alias("orphan_rows"),
        F.count(F.col("id")).alias("matched"))
    totals = ids.groupBy("scenario").agg(F.count(F.lit(1)).alias("ids"))
    return per.join(totals, "scenario", "left").select(
        "scenario", "source", "mode", "orphan_rows",
        (F.coalesce(F.col("ids"), F.lit(0)) - F.col("matched")).cast("long").alias("idle_links"))


def network_changes(spark: SparkSession, data_dir: str, base: str | None = None,
                    cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Link ids added in, or removed from, each other scenario compared with the base scenario.

    Each id's set of scenarios is gathered once (bounded by the number of
    scenarios); ids missing from a scenario are found against the list of scenario
    names rather than by pairing every id with every scenario in a join.
    """
    base = base or cfg.base_scenario
    net = tables.network(spark, data_dir).select("scenario", "id")
    others = [s for s in scenario_names(net) if s != base]
    if not others:
        return spark.createDataFrame([], "scenario string, link_id string, change string")
    present = net.groupBy("id").agg(F.collect_set("scenario").alias("in"))
    others_arr = F.array(*[F.lit(s) for s in others])
    in_base = F.array_contains("in", base)
    added = F.when(~in_base, F.array_intersect(F.col("in"), others_arr))
    removed = F.when(in_base, F.array_except(others_arr, F.col("in")))
    rows = present.select(
        "id",
        F.explode(F.concat(
            F.transform(F.coalesce(added, F.array().cast("array<string>")),
                        lambda s: F.struct(s.alias("scenario"), F.lit("added").alias("change"))),
            F.transform(F.coalesce(removed, F.array().cast("array<string>")),
                        lambda s: F.struct(s.alias("scenario"), F.lit("removed").alias("change"))),
        )).alias("c"))
    return rows.select(F.col("c.scenario").alias("scenario"), F.col("id").alias("link_id"),
                       F.col("c.change").alias("change"))


def link_volume_change(spark: SparkSession, data_dir: str, base: str | None = None,
                       cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Daily volume of each link in each scenario against the base scenario, per mode.

    A link's daily volume sums its 24 hours over all its rows (missing hours count
    0). Links with rows in only one of the two scenarios get a null on the other side.
    """
    base = base or cfg.base_scenario
    vol = tables.hourly(spark, data_dir, "volume")
    others = [s for s in scenario_names(vol) if s != base]
    if not others:
        return spark.createDataFrame(
            [], "scenario string, mode string, link_id string, base_daily double, daily double, change double")
    daily = "+".join(f"coalesce({h}, 0D)" for h in HOUR_COLUMNS)
    per = vol.groupBy("scenario", "mode", "link_id").agg(F.expr(f"sum({daily})").alias("daily"))
    by_link = per.groupBy("mode", "link_id").agg(
        F.map_from_entries(F.collect_list(F.struct("scenario", "daily"))).alias("m"))
    rows = by_link.select("mode", "link_id", F.try_element_at("m", F.lit(base)).alias("base_daily"),
                          F.explode(F.array(*[F.struct(F.lit(s).alias("scenario"),
                                                       F.try_element_at("m", F.lit(s)).alias("daily"))
                                              for s in others])).alias("o"))
    out = rows.select(F.col("o.scenario").alias("scenario"), "mode", "link_id", "base_daily",
                      F.col("o.daily").alias("daily"))
    out = out.filter(F.col("base_daily").isNotNull() | F.col("daily").isNotNull())
    return out.select("scenario", "mode", "link_id", "base_daily", "daily",
                      (F.col("daily") - F.col("base_daily")).alias("change"))


# DuckDB statements stating what the reports above return, over the input tables
# registered as views (base scenario base-ref).

SCAN_NETWORK_SQL = """
SELECT scenario, id, CASE WHEN isnan(length) THEN NULL ELSE length END AS length,
       CASE WHEN isnan(lanes) THEN NULL ELSE lanes END AS lanes,
       CASE WHEN isnan(capacity) THEN NULL ELSE capacity END AS capacity, regional_council, sa2
FROM link_table"""

SCAN_HOURLY_SQL = " UNION ALL ".join(
    f"SELECT '{kind}' AS kind, scenario, mode, link_id AS id, "
    + ", ".join(f"CASE WHEN isnan({h}) THEN NULL ELSE {h} END AS {h}" for h in HOUR_COLUMNS)
    + f" FROM {table}"
    for kind, table in (("volume", "link_volumes"), ("time", "link_times"),
                        ("passengers", "link_passengers")))

_SCENARIO_TABLE_NAMES = ("link_table", "link_volumes", "link_times", "link_passengers",
                         "joined_trips", "synthetic_persons", "synthetic_households")

SCAN_SCENARIOS_SQL = (
    "WITH counts AS ("
    + " UNION ALL ".join(f"SELECT '{t}' AS tbl, scenario, count(*) AS rows FROM {t} GROUP BY ALL"
                         for t in _SCENARIO_TABLE_NAMES)
    + "), listed AS (SELECT DISTINCT scenario FROM counts), names AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{t}')" for t in _SCENARIO_TABLE_NAMES)
    + ") AS n(tbl))\nSELECT n.tbl AS \"table\", l.scenario, coalesce(c.rows, 0) AS rows "
    "FROM names n CROSS JOIN listed l LEFT JOIN counts c ON c.tbl = n.tbl AND c.scenario = l.scenario")

DUPLICATE_INPUT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", scenario, count(*) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d WHERE d.scenario IS NOT DISTINCT FROM x.scenario) AS distinct_rows "
    f"FROM {t} x GROUP BY scenario"
    for t in _SCENARIO_TABLE_NAMES)

REGION_DOMAINS_SQL = f"""
WITH lookup AS (SELECT CAST(CAST(SA22018_V1 AS DOUBLE) AS BIGINT) AS code, max(SA22018__1) AS name
                FROM sa2_layer GROUP BY ALL)
SELECT DISTINCT scenario, 'network' AS source, 'regional_council' AS boundary, regional_council AS region FROM link_table
UNION SELECT DISTINCT scenario, 'network', 'sa2', sa2 FROM link_table
UNION SELECT DISTINCT scenario, 'trips', 'regional_council', start_regional_council FROM joined_trips
UNION SELECT DISTINCT scenario, 'trips', 'regional_council', end_regional_council FROM joined_trips
UNION SELECT DISTINCT scenario, 'trips', 'sa2', start_sa2 FROM joined_trips
UNION SELECT DISTINCT scenario, 'trips', 'sa2', end_sa2 FROM joined_trips
UNION SELECT DISTINCT scenario, 'persons', 'regional_council',
      CASE regional_council_simplified {' '.join(f"WHEN {n} THEN '{name.replace(chr(39), chr(39) * 2)}'" for n, name in sorted(DEFAULT.council_names.items()))} END
      FROM synthetic_persons
UNION SELECT DISTINCT p.scenario, 'persons', 'sa2', l.name FROM synthetic_persons p LEFT JOIN lookup l ON l.code = p.sa2"""

UNMATCHED_LINKS_SQL = """
WITH hourly AS (
  SELECT 'link_volumes' AS source, scenario, mode, link_id FROM link_volumes
  UNION ALL SELECT 'link_times', scenario, mode, link_id FROM link_times
  UNION ALL SELECT 'link_passengers', scenario, mode, link_id FROM link_passengers),
ids AS (SELECT DISTINCT scenario, id FROM link_table),
groups AS (SELECT DISTINCT source, scenario, mode FROM hourly)
SELECT g.scenario, g.source, g.mode,
       (SELECT count(*) FROM hourly h WHERE h.source = g.source AND h.scenario = g.scenario AND h.mode = g.mode
          AND NOT EXISTS (SELECT 1 FROM ids i WHERE i.scenario = h.scenario AND i.id = h.link_id)) AS orphan_rows,
       (SELECT count(*) FROM ids i WHERE i.scenario = g.scenario
          AND NOT EXISTS (SELECT 1 FROM hourly h WHERE h.source = g.source AND h.scenario = g.scenario
                          AND h.mode = g.mode AND h.link_id = i.id)) AS idle_links
FROM groups g"""

NETWORK_CHANGES_SQL = """
WITH ids AS (SELECT DISTINCT scenario, id FROM link_table),
others AS (SELECT DISTINCT scenario FROM link_table WHERE scenario <> 'base-ref')
SELECT o.scenario, i.id AS link_id, 'added' AS change FROM others o JOIN ids i ON i.scenario = o.scenario
WHERE NOT EXISTS (SELECT 1 FROM ids b WHERE b.scenario = 'base-ref' AND b.id = i.id)
UNION ALL
SELECT o.scenario, b.id, 'removed' FROM others o CROSS JOIN ids b
WHERE b.scenario = 'base-ref'
  AND NOT EXISTS (SELECT 1 FROM ids i WHERE i.scenario = o.scenario AND i.id = b.id)"""

LINK_VOLUME_CHANGE_SQL = f"""
WITH daily AS (
  SELECT scenario, mode, link_id,
         sum({' + '.join(f'coalesce(CASE WHEN isnan({h}) THEN NULL ELSE {h} END, 0)' for h in HOUR_COLUMNS)}) AS daily
  FROM link_volumes GROUP BY ALL),
base AS (SELECT mode, link_id, daily AS base_daily FROM daily WHERE scenario = 'base-ref'),
others AS (SELECT DISTINCT scenario FROM link_volumes WHERE scenario <> 'base-ref'),
keys AS (
  SELECT o.scenario, b.mode, b.link_id FROM others o CROSS JOIN base b
  UNION SELECT scenario, mode, link_id FROM daily WHERE scenario <> 'base-ref')
SELECT k.scenario, k.mode, k.link_id, b.base_daily, d.daily, d.daily - b.base_daily AS change
FROM keys k LEFT JOIN base b ON b.mode = k.mode AND b.link_id = k.link_id
LEFT JOIN daily d ON d.scenario = k.scenario AND d.mode = k.mode AND d.link_id = k.link_id"""
