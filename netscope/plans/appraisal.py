"""Who travels how, and what a scenario changes for them: tours, income bands and time savings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netscope.config import DEFAULT, ReportConfig
from netscope.functions.clock import clock_hours
from netscope.functions.trips import distance_km
from netscope.operators.expand import by_boundary
from netscope.plans.population import decode_regions, sa2_names
from netscope.plans.trips import prepare_trips
from netscope.sources import tables

INCOME_BANDS = ("high", "medium", "low")


def household_income_bands(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Households with an id per scenario, boundary level, region and income band.

    Repeated rows count each time. Other bands, and codes without a name, count nowhere.
    """
    homes = decode_regions(tables.households(spark, data_dir), sa2_names(spark, data_dir), cfg).filter(
        F.col("income_band").isin(*INCOME_BANDS))
    return (by_boundary(homes, ["scenario", "income_band", "household_id"], cfg.boundaries)
            .filter(F.col("region").isNotNull()).groupBy("scenario", "boundary", "region", "income_band")
            .agg(F.count("household_id").cast("double").alias("value")))


def travel_time_benefits(spark: SparkSession, data_dir: str, base: str = "base-ref",
                         cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Traveller hours saved against a base scenario, by the rule of half.

    Trips of a mode group from one region to another are a flow. A flow in both scenarios
    saves the difference of its mean times for the mean of its trips; others save nothing.
    """
    trips = prepare_trips(spark, data_dir, cfg).filter("mode IS NOT NULL")
    ends = ", ".join(f"named_struct('boundary', '{b}', 'region', start_{b}, 'destination', end_{b})" for b in cfg.boundaries)
    flows = (trips.select("scenario", "mode", "trav_hours", F.expr(f"inline(array({ends}))"))
             .filter("region IS NOT NULL AND destination IS NOT NULL")
             .groupBy("scenario", "boundary", "mode", "region", "destination")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("trav_hours").alias("t")))
    others = tables.trips(spark, data_dir).select("scenario").distinct().filter(F.col("scenario") != base)
    # Each base flow meets every other scenario: as many rows as that scenario's own flows could be.
    before = flows.filter(F.col("scenario") == base).drop("scenario").join(
        others.agg(F.collect_set("scenario").alias("others"))).withColumn("scenario", F.explode("others")).drop("others")
    keys = ["scenario", "boundary", "mode", "region", "destination"]
    both = flows.filter(F.col("scenario") != base).join(before.withColumnsRenamed({"n": "n0", "t": "t0"}), keys, "full")
    return both.groupBy("scenario", "boundary", "mode", "region").agg(
        F.coalesce(F.sum("n0"), F.lit(0)).alias("base_trips"), F.coalesce(F.sum("n"), F.lit(0)).alias("trips"),
        F.sum(F.expr("CASE WHEN n0 IS NOT NULL AND n IS NOT NULL THEN n ELSE 0 END")).alias("compared_trips"),
        F.sum(F.expr("coalesce((n0 + n) / 2 * (t0 - t), 0D)")).alias("hours_saved"))


def travel_by_income(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Trips, km and hours per person of each income band, by scenario and mode group.

    All persons of a band count, travelling or not. A household whose rows disagree on the
    band has none. Trips of unknown persons are left out; repeated trips count each time.
    """
    bands = tables.households(spark, data_dir).groupBy("scenario", "household_id").agg(
        F.min("income_band").alias("low"), F.max("income_band").alias("high")).select(
        "scenario", "household_id", F.expr("CASE WHEN low = high THEN low END").alias("income_band"))
    persons = (tables.persons(spark, data_dir, needed=("person_id", "household_id")).select("scenario", "person_id", "household_id")
               .dropDuplicates(["scenario", "person_id"]).join(bands, ["scenario", "household_id"], "left")
               .select("scenario", F.col("person_id").cast("string").alias("person"), "income_band"))
    trips = prepare_trips(spark, data_dir, cfg).groupBy("scenario", "person", "mode").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("distance_km").alias("km"), F.sum("trav_hours").alias("hours"))
    sizes = persons.groupBy("scenario", "income_band").agg(F.count(F.lit(1)).alias("persons"))
    travel = trips.join(persons, ["scenario", "person"]).groupBy("scenario", "income_band", "mode").agg(
        *[F.sum(c).alias(c) for c in ("trips", "km", "hours")])
    same = (travel.scenario == sizes.scenario) & travel.income_band.eqNullSafe(sizes.income_band)
    return travel.join(sizes, same).select(
        travel.scenario, travel.income_band, "mode", "persons", "trips",
        *[(F.col(c) / F.col("persons")).alias(f"{c}_per_person") for c in ("trips", "km", "hours")])


def daily_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each traveller's trips chained into tours: a tour ends with the trip that ends at home."""
    return chained_tours(tables.trips(spark, data_dir, needed=("start_activity_type",))).drop("closed_at")


def chained_tours(trips: DataFrame) -> DataFrame:
    """Tours of all travellers of ``trips``, with when the last of a tour's trips was logged.

    Copies of a trip count once. Trips are ordered by departure, then by id.
    """
    trips = trips.dropDuplicates(["scenario", "trip_id"]).select(
        "scenario", "person", clock_hours(F.col("dep_time"), "dep_time").alias("dep"), "trip_id",
        clock_hours(F.col("trav_time"), "trav_time").alias("trav"), distance_km(F.col("traveled_distance")).alias("km"),
        F.col("start_activity_type").alias("start"), F.col("end_activity_type").alias("activity"), "logged_at")
    earlier = Window.partitionBy("scenario", "person").orderBy("dep", "trip_id").rowsBetween(Window.unboundedPreceding, -1)
    homes = F.coalesce(F.count(F.when(F.col("activity") == "home", 1)).over(earlier), F.lit(0))
    tours = trips.withColumn("tour", (homes + 1).cast("int")).groupBy("scenario", "person", "tour").agg(
        F.array_sort(F.collect_list(F.struct("dep", "trip_id", "trav", "km", "start", "activity"))).alias("t"),
        F.max("logged_at").alias("closed_at"))
    return tours.select(
        "scenario", "person", "tour", F.size("t").cast("long").alias("trips"), F.col("t.activity").alias("activities"),
        F.expr("t[0].dep").alias("dep_hours"), F.expr("element_at(t, -1).dep + element_at(t, -1).trav - t[0].dep").alias("hours"),
        F.expr("aggregate(t.km, 0D, (a, x) -> a + x)").alias("km"),
        F.expr("coalesce(t[0].start = 'home', false) AND coalesce(element_at(t, -1).activity = 'home', false)").alias("closed"),
        "closed_at")
