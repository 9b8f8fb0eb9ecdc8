"""Reports maintained incrementally while model output files arrive.

The jobs read a table folder as a file stream and keep running aggregates in Spark's
state store. After every micro-batch they overwrite a result table with the full
current answer (complete output mode) or, for tours, add what has changed. Progress and state live in a checkpoint
folder, so a stopped job restarted with the same ``run`` (or setting
``netscope.stream.run``), in the same application or a new one, resumes from its last
committed batch: replayed batches rewrite the same answer, so rows are neither lost
nor counted twice.

Checkpoints and result tables go under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster must be shared storage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netscope.config import DEFAULT, ReportConfig
from netscope.operators.expand import by_boundary, literal_grid
from netscope.operators.fill import sum_with_domain
from netscope.plans.appraisal import chained_tours
from netscope.plans.network import period_rows_sql
from netscope.session import checkpoint_root
from netscope.sources import tables


def stream_table(spark: SparkSession, data_dir: str, spec: tables.TableSpec,
                 max_files_per_trigger: int | None = None, needed: tuple[str, ...] = ()) -> DataFrame:
    """A table of ``data_dir`` as a file stream, bound and validated like the batch readers.

    Files count however old they are: by default a stream leaves out those over a week older
    than the newest one it has seen.
    """
    path = tables.table_path(data_dir, spec.name)
    schema = tables.stored_schema(spark, path)
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path.startswith("/") or path.startswith("file:")
    local_path = path[len("file:"):] if path.startswith("file:") else path
    if local and os.path.isfile(local_path):
        # A single-file table: stream its folder, restricted to that file name.
        raw = reader.option("pathGlobFilter", os.path.basename(local_path)).parquet(
            os.path.dirname(local_path))
    else:
        raw = reader.parquet(path)
    return tables.bind_table(raw, spec, path, needed=needed)


def _run_folder(spark: SparkSession, job: str, run: str | None) -> tuple[str, str]:
    run = run or spark.conf.get("netscope.stream.run", None) or uuid.uuid4().hex
    root = f"{checkpoint_root(spark)}/{job}/{run}"
    return f"{root}/checkpoint", f"{root}/result"


def _run_to_end(stream: DataFrame, checkpoint: str, write_batch, mode: str = "complete") -> None:
    q = (stream.writeStream.outputMode(mode)
         .option("checkpointLocation", checkpoint)
         .foreachBatch(write_batch)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


def live_trip_counts(spark: SparkSession, data_dir: str, run: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Trips logged per hour (``logged_at`` truncated to the hour) and destination council.

    Late rows count whenever they arrive: there is no watermark, and the state is
    one counter per (scenario, hour, council). Processes every file available now,
    then returns the result table.
    """
    trips = stream_table(spark, data_dir, tables.TRIPS, max_files_per_trigger, needed=("logged_at",))
    counts = (trips.groupBy("scenario",
                            F.window("logged_at", "1 hour").start.alias("window_start"),
                            F.col("end_regional_council").alias("region"))
              .agg(F.count(F.lit(1)).alias("trips")))
    checkpoint, result = _run_folder(spark, "live_trip_counts", run)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("scenario", F.col("window_start").cast("timestamp_ntz").alias("window_start"),
                     "region", "trips").write.mode("overwrite").parquet(result)

    _run_to_end(counts, checkpoint, write_batch)
    return spark.read.parquet(result)


def vkt_stream(spark: SparkSession, data_dir: str, mode: str = "pv", run: str | None = None,
               max_files_per_trigger: int | None = None, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Vehicle km per scenario, boundary level, region and period, kept up to date as hourly
    volume rows stream in against the static network.

    Each batch's complete aggregate is zero-filled against the network's regions before
    it is written, so once all rows have arrived the result equals the batch report.
    """
    network = tables.network(spark, data_dir)
    volumes = stream_table(spark, data_dir, tables.VOLUMES, max_files_per_trigger).filter(
        F.col("mode") == mode)
    links = network.select(F.col("scenario").alias("n_scenario"), "id", "length", "regional_council", "sa2")
    pairs = volumes.join(links, (volumes.scenario == links.n_scenario)
                         & (volumes.link_id == links.id)).drop("n_scenario", "id")
    per_period = pairs.select("scenario", "regional_council", "sa2", F.expr(period_rows_sql(cfg, fields=("vkt",))))
    measured = (by_boundary(per_period, ["scenario", "period", "vkt"], cfg.boundaries)
                .filter(F.col("region").isNotNull())
                .groupBy("scenario", "boundary", "region", "period")
                .agg(F.sum("vkt").alias("vkt")))
    domain = by_boundary(network, ["scenario"], cfg.boundaries).distinct().select(
        "scenario", "boundary", "region", F.inline(literal_grid(period=list(cfg.period_names))))
    checkpoint, result = _run_folder(spark, "vkt_stream", run)
    keys = ["scenario", "boundary", "region", "period"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        filled = sum_with_domain(batch, domain, keys, ["vkt"])
        filled.select(*keys, F.col("vkt").alias("value")).write.mode("overwrite").parquet(result)

    _run_to_end(measured, checkpoint, write_batch)
    return spark.read.parquet(result)


def live_tours(spark: SparkSession, data_dir: str, run: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Tours from home to home, reported while trips stream in, and when each was complete.

    The state holds the trips of each traveller's day. A batch writes the closed tours of the
    travellers it brought trips of, so a late trip can lengthen, split or renumber tours that were
    reported before; the result takes each traveller's latest report.
    """
    trips = stream_table(spark, data_dir, tables.TRIPS, max_files_per_trigger, needed=("start_activity_type", "logged_at"))
    parts = ["trip_id", "dep_time", "trav_time", "traveled_distance", "start_activity_type", "end_activity_type", "logged_at"]
    days = trips.groupBy("scenario", "person").agg(F.collect_set(F.struct(*parts)).alias("day"))
    checkpoint, result = _run_folder(spark, "live_tours", run)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tours = chained_tours(batch.select("scenario", "person", F.inline("day")))
        own = F.struct("tour", "trips", "dep_hours", "hours", "km", "closed_at")
        # Travellers without a closed tour are written too: their earlier report no longer holds.
        tours.groupBy("scenario", "person").agg(F.collect_list(F.when(F.col("closed"), own)).alias("tours")).write.mode(
            "overwrite").parquet(f"{result}/batch={batch_id}")

    _run_to_end(days, checkpoint, write_batch, "update")
    latest = spark.read.parquet(result).groupBy("scenario", "person").agg(F.max_by("tours", "batch").alias("tours"))
    return latest.select("scenario", "person", F.inline("tours"))


# DuckDB statement stating the final result of live_trip_counts once every row is in.
LIVE_TRIP_COUNTS_SQL = """
SELECT scenario, date_trunc('hour', logged_at) AS window_start, end_regional_council AS region,
       count(*) AS trips
FROM joined_trips GROUP BY ALL"""
