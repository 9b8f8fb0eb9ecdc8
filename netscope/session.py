"""Spark session settings suited to the reports."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the reports rely on: adaptive execution re-plans joins and shuffle sizes
# at run time, splits skewed join partitions and coalesces small shuffle outputs.
REPORT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "netscope",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the report settings applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = dict(REPORT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables, from the session.

    This is ``spark.checkpoint.dir`` itself, which stays the same from one application
    to the next, so a restarted job finds what the stopped one left. Where it is unset,
    the context's checkpoint folder serves. Only a local session may fall back to a
    fresh temporary folder; a cluster must name a shared one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        import tempfile
        root = tempfile.mkdtemp(prefix="netscope-checkpoints-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
