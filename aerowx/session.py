"""Session settings and the shared work folder.

Jobs that land files, store tables or cut lineage write below one shared
folder: the cluster's ``spark.checkpoint.dir``.  Where the session names none
(a laptop or a test), a folder under the SQL warehouse is used and registered
as the checkpoint folder, so ``DataFrame.checkpoint()`` works everywhere.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, AQE re-planning with skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "aerowx", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def workspace(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Reads ``spark.checkpoint.dir`` from the session; only when it is unset
    does it choose a folder under the warehouse and register it.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # a session without a local SparkContext (Spark Connect)
        sc = None
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc is not None:
        configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_aerowx_work"
    if sc is not None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, never shared with another run."""
    return f"{workspace(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def apply_job_settings(spark: SparkSession) -> None:
    """Runtime SQL settings the jobs depend on (safe to set on a live session)."""
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    workspace(spark)
