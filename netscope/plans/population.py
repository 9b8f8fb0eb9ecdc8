"""Demographic reports from the synthetic population, and trip rates per resident.

Persons and households carry council and SA2 *codes*; they are decoded to the
region names the other reports use (councils through a fixed list, SA2s through
the boundary layer's lookup). All five regional counts come from one aggregation
over persons and households together, so the household-only regions of the
household count and the person domain of the other counts need no joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netscope.config import DEFAULT, ReportConfig
from netscope.functions.regions import council_name
from netscope.operators.expand import by_boundary
from netscope.plans.boundaries import sa2_lookup
from netscope.sources import tables

SCHOOL = ("full_time_school",)
TERTIARY = ("full_time_tertiary", "part_time_tertiary")
EMPLOYED = ("full_time", "part_time")


def sa2_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SA2 code lookup ready to join: one row per code (``_code``, ``_sa2``)."""
    lookup = sa2_lookup(spark, data_dir)
    return lookup.select(F.col("code").alias("_code"), F.col("region").alias("_sa2"))


def decode_regions(df: DataFrame, names: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Replace ``regional_council_simplified`` and ``sa2`` codes with names (null when unknown).

    ``names`` comes from :func:`sa2_names`. Keeps the codes as ``council_code`` and
    ``sa2_code``. The lookup has one row per code, so the join never multiplies rows.
    """
    j = df.join(names, df.sa2 == names._code, "left")
    rest = [c for c in df.columns if c not in ("regional_council_simplified", "sa2")]
    return j.select(
        *rest,
        F.col("regional_council_simplified").alias("council_code"),
        F.col("sa2").alias("sa2_code"),
        council_name(F.col("regional_council_simplified"), cfg).alias("regional_council"),
        F.col("_sa2").alias("sa2"),
    )


def decoded_persons(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return decode_regions(tables.persons(spark, data_dir), sa2_names(spark, data_dir), cfg)


def decoded_households(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return decode_regions(tables.households(spark, data_dir), sa2_names(spark, data_dir), cfg)


def scan_persons(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Persons with council and SA2 names; a null region code fails the job."""
    return decoded_persons(spark, data_dir, cfg).select(
        "scenario", "regional_council", "sa2", "student_status", "labour_force_status")


def scan_households(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Households with council and SA2 names; a null region code fails the job."""
    return decoded_households(spark, data_dir, cfg).select(
        "scenario", "household_id", "regional_council", "sa2")


COUNTS = ("population", "school", "tertiary", "employed", "households")


def demographic_totals(persons: DataFrame, households: DataFrame | None,
                       cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Counts per (scenario, boundary, region) with ``in_persons`` marking the person domain.

    Every person row counts (repeats included); codes sharing a name form one
    region. A region appears when persons carry it (null included, always counting
    0) or when households carry it (non-null only). Households count rows with a
    non-null id.
    """
    known = F.col("region").isNotNull()
    status = F.col("student_status")
    labour = F.col("labour_force_status")
    p = by_boundary(persons, ["scenario", "student_status", "labour_force_status"], cfg.boundaries)
    p = p.select(
        "scenario", "boundary", "region",
        F.when(known, 1).otherwise(0).cast("long").alias("population"),
        F.when(known & status.isin(*SCHOOL), 1).otherwise(0).cast("long").alias("school"),
        F.when(known & status.isin(*TERTIARY), 1).otherwise(0).cast("long").alias("tertiary"),
        F.when(known & labour.isin(*EMPLOYED), 1).otherwise(0).cast("long").alias("employed"),
        F.lit(0).cast("long").alias("households"),
        F.lit(1).alias("in_persons"),
    )
    if households is not None:
        h = by_boundary(households, ["scenario", "household_id"], cfg.boundaries).filter(known)
        p = p.unionByName(h.select(
            "scenario", "boundary", "region",
            *[F.lit(0).cast("long").alias(c) for c in COUNTS[:4]],
            F.when(F.col("household_id").isNotNull(), 1).otherwise(0).cast("long").alias("households"),
            F.lit(0).alias("in_persons"),
        ))
    return (p.groupBy("scenario", "boundary", "region")
            .agg(*[F.sum(c).alias(c) for c in COUNTS], F.max("in_persons").alias("in_persons")))


def demographic_counts(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT,
                       with_households: bool = True) -> DataFrame:
    """:func:`demographic_totals` straight from the tables in ``data_dir``."""
    names = sa2_names(spark, data_dir)
    persons = decode_regions(tables.persons(spark, data_dir), names, cfg)
    hh = decode_regions(tables.households(spark, data_dir), names, cfg) if with_households else None
    return demographic_totals(persons, hh, cfg)


def _person_count(spark, data_dir, cfg, measure: str) -> DataFrame:
    t = demographic_counts(spark, data_dir, cfg, with_households=False).filter(F.col("in_persons") == 1)
    return t.select("scenario", "boundary", "region", F.col(measure).cast("double").alias("value"))


def population(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Resident population (person rows) per scenario, boundary level and region."""
    return _person_count(spark, data_dir, cfg, "population")


def school_enrolments(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Persons enrolled full time at school per scenario, boundary level and region."""
    return _person_count(spark, data_dir, cfg, "school")


def university_enrolments(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Persons in full- or part-time tertiary study per scenario, boundary level and region."""
    return _person_count(spark, data_dir, cfg, "tertiary")


def employment(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Employed persons (full or part time) per scenario, boundary level and region."""
    return _person_count(spark, data_dir, cfg, "employed")


def households_count(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Household rows with an id per scenario, boundary level and region (not distinct)."""
    t = demographic_counts(spark, data_dir, cfg, with_households=True)
    return t.select("scenario", "boundary", "region",
                    F.col("households").cast("double").alias("value"))


def unmapped_population_codes(spark: SparkSession, data_dir: str,
                              cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Council and SA2 codes of persons and households that decode to no region, with row counts."""
    names = sa2_names(spark, data_dir)
    parts = []
    for source, df in (("persons", tables.persons(spark, data_dir)),
                       ("households", tables.households(spark, data_dir))):
        d = decode_regions(df.select("scenario", "regional_council_simplified", "sa2"), names, cfg)
        rows = ", ".join([
            "named_struct('boundary', 'regional_council', 'code', council_code, 'name', regional_council)",
            "named_struct('boundary', 'sa2', 'code', sa2_code, 'name', sa2)",
        ])
        parts.append(d.select("scenario", F.lit(source).alias("source"),
                              F.expr(f"inline(array({rows}))")).filter(F.col("name").isNull()))
    rows = parts[0].unionByName(parts[1])
    return rows.groupBy("scenario", "source", "boundary", "code").agg(
        F.count(F.lit(1)).alias("rows"))


def _distinct_persons(spark, data_dir, cfg) -> DataFrame:
    """One row per (scenario, person_id) with its household and decoded council.

    Rows sharing (scenario, person_id) are copies, so a plain distinct is exact.
    """
    p = tables.persons(spark, data_dir, needed=("person_id", "household_id"))
    return p.select("scenario", "person_id", "household_id",
                    council_name(F.col("regional_council_simplified"), cfg).alias("region")).distinct()


def household_size(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Average persons per household by council and scenario (distinct persons and households)."""
    persons = _distinct_persons(spark, data_dir, cfg).filter(F.col("region").isNotNull())
    per_household = persons.groupBy("scenario", "region", "household_id").agg(
        F.count(F.lit(1)).alias("members"))
    out = per_household.groupBy("scenario", "region").agg(
        F.sum("members").alias("persons"), F.count(F.lit(1)).alias("households"))
    return out.select("scenario", "region", "persons", "households",
                      (F.col("persons") / F.col("households")).alias("value"))


def trip_rate(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Trips per resident by home council: trip rows of the council's persons / its persons.

    Trips are counted per person before the join, so a prolific traveller (or a
    freight agent with no person row) never becomes a hot join key.
    """
    persons = _distinct_persons(spark, data_dir, cfg).filter(F.col("region").isNotNull())
    per_person = (tables.trips(spark, data_dir).groupBy("scenario", "person")
                  .agg(F.count(F.lit(1)).alias("trips"))
                  .withColumnRenamed("scenario", "t_scenario"))
    j = persons.join(
        per_person,
        (persons.scenario == per_person.t_scenario)
        & (persons.person_id.cast("string") == per_person.person),
        "left",
    )
    out = j.groupBy("scenario", "region").agg(
        F.count(F.lit(1)).alias("persons"),
        F.coalesce(F.sum("trips"), F.lit(0)).cast("long").alias("trips"))
    return out.select("scenario", "region", "persons", "trips",
                      (F.col("trips") / F.col("persons")).alias("value"))


def person_numbering(spark: SparkSession, data_dir: str, block_rows: int = 1 << 20) -> DataFrame:
    """Persons numbered 1..n per scenario in file order, the number overwriting ``person_id``.

    File order is (file path, row position in the file). Rows are numbered inside
    blocks of ``block_rows`` consecutive file rows and shifted by the count of all
    earlier rows of the scenario, so no window ever spans a whole scenario.
    """
    path = tables.table_path(data_dir, tables.PERSONS.name)
    raw = spark.read.schema(tables.stored_schema(spark, path)).parquet(path)
    located = raw.select("*", F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.row_index").alias("_row"))
    persons = tables.bind_table(located, tables.PERSONS, keep=("_file", "_row"))
    persons = persons.withColumn("_block", F.floor(F.col("_row") / F.lit(block_rows)))
    blocks = persons.groupBy("scenario", "_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("scenario").orderBy("_file", "_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = blocks.select("scenario", "_file", "_block",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("scenario", "_file", "_block").orderBy("_row")
    numbered = persons.withColumn("_rn", F.row_number().over(within))
    j = numbered.join(offsets, ["scenario", "_file", "_block"])
    return j.select(
        "scenario", (F.col("_offset") + F.col("_rn")).cast("long").alias("person_id"),
        "household_id", "age", "regional_council_simplified", "sa2", "student_status",
        "labour_force_status")


# DuckDB statements stating what the reports above return, over the input tables
# registered as views.

_COUNCIL_CASE = "CASE {code} " + " ".join(
    f"WHEN {n} THEN '{name.replace(chr(39), chr(39) * 2)}'" for n, name in sorted(DEFAULT.council_names.items())) + " END"

_DECODED = f"""
lookup AS (SELECT CAST(CAST(SA22018_V1 AS DOUBLE) AS BIGINT) AS code, max(SA22018__1) AS name
           FROM sa2_layer GROUP BY ALL),
persons AS (
  SELECT p.scenario, p.person_id, p.household_id,
         {_COUNCIL_CASE.format(code='p.regional_council_simplified')} AS regional_council,
         l.name AS sa2, p.student_status, p.labour_force_status,
         p.regional_council_simplified AS council_code, p.sa2 AS sa2_code
  FROM synthetic_persons p LEFT JOIN lookup l ON l.code = p.sa2),
households AS (
  SELECT h.scenario, h.household_id,
         {_COUNCIL_CASE.format(code='h.regional_council_simplified')} AS regional_council,
         l.name AS sa2, h.regional_council_simplified AS council_code, h.sa2 AS sa2_code
  FROM synthetic_households h LEFT JOIN lookup l ON l.code = h.sa2)"""

SCAN_PERSONS_SQL = f"""WITH {_DECODED}
SELECT scenario, regional_council, sa2, student_status, labour_force_status FROM persons"""

SCAN_HOUSEHOLDS_SQL = f"""WITH {_DECODED}
SELECT scenario, household_id, regional_council, sa2 FROM households"""

_PERSON_REGIONS = f"""{_DECODED},
person_rows AS (
  SELECT scenario, 'regional_council' AS boundary, regional_council AS region, student_status,
         labour_force_status FROM persons
  UNION ALL SELECT scenario, 'sa2', sa2, student_status, labour_force_status FROM persons),
household_rows AS (
  SELECT scenario, 'regional_council' AS boundary, regional_council AS region, household_id FROM households
  UNION ALL SELECT scenario, 'sa2', sa2, household_id FROM households)"""


def _person_count_sql(condition: str) -> str:
    return f"""WITH {_PERSON_REGIONS}
SELECT scenario, boundary, region,
       CASE WHEN region IS NULL THEN 0 ELSE CAST(count(CASE WHEN {condition} THEN 1 END) AS DOUBLE) END AS value
FROM person_rows GROUP BY scenario, boundary, region"""


POPULATION_SQL = _person_count_sql("TRUE")
SCHOOL_ENROLMENTS_SQL = _person_count_sql("student_status = 'full_time_school'")
UNIVERSITY_ENROLMENTS_SQL = _person_count_sql(
    "student_status IN ('full_time_tertiary', 'part_time_tertiary')")
EMPLOYMENT_SQL = _person_count_sql("labour_force_status IN ('full_time', 'part_time')")

HOUSEHOLDS_COUNT_SQL = f"""WITH {_PERSON_REGIONS},
domain AS (
  SELECT DISTINCT scenario, boundary, region FROM person_rows
  UNION SELECT DISTINCT scenario, boundary, region FROM household_rows WHERE region IS NOT NULL),
counts AS (
  SELECT scenario, boundary, region, count(household_id) AS n FROM household_rows
  WHERE region IS NOT NULL GROUP BY ALL)
SELECT d.scenario, d.boundary, d.region,
       CASE WHEN d.region IS NULL THEN 0 ELSE CAST(coalesce(c.n, 0) AS DOUBLE) END AS value
FROM domain d LEFT JOIN counts c ON c.scenario = d.scenario AND c.boundary = d.boundary AND c.region = d.region"""

UNMAPPED_POPULATION_CODES_SQL = f"""WITH {_DECODED},
coded AS (
  SELECT scenario, 'persons' AS source, 'regional_council' AS boundary, council_code AS code, regional_council AS name FROM persons
  UNION ALL SELECT scenario, 'persons', 'sa2', sa2_code, sa2 FROM persons
  UNION ALL SELECT scenario, 'households', 'regional_council', council_code, regional_council FROM households
  UNION ALL SELECT scenario, 'households', 'sa2', sa2_code, sa2 FROM households)
SELECT scenario, source, boundary, code, count(*) AS rows FROM coded WHERE name IS NULL GROUP BY ALL"""

HOUSEHOLD_SIZE_SQL = f"""WITH {_DECODED},
distinct_persons AS (SELECT DISTINCT scenario, person_id, household_id, regional_council AS region FROM persons)
SELECT scenario, region, count(*) AS persons, count(DISTINCT household_id) AS households,
       count(*) / count(DISTINCT household_id) AS value
FROM distinct_persons WHERE region IS NOT NULL GROUP BY ALL"""

TRIP_RATE_SQL = f"""WITH {_DECODED},
distinct_persons AS (SELECT DISTINCT scenario, person_id, regional_council AS region FROM persons),
trips AS (
  SELECT p.scenario, p.region, count(*) AS trips FROM distinct_persons p
  JOIN joined_trips t ON t.scenario = p.scenario AND t.person = CAST(p.person_id AS VARCHAR)
  GROUP BY ALL),
people AS (SELECT scenario, region, count(*) AS persons FROM distinct_persons GROUP BY ALL)
SELECT p.scenario, p.region, p.persons, coalesce(t.trips, 0) AS trips,
       coalesce(t.trips, 0) / p.persons AS value
FROM people p LEFT JOIN trips t ON t.scenario = p.scenario AND t.region = p.region
WHERE p.region IS NOT NULL"""
