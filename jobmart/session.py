"""Spark session settings and the shared folder that jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all timestamps, adaptive execution for
# skew and partition sizing, and the non-legacy datetime parser.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

WORK_DIR_CONF = "spark.jobmart.work.dir"


def build_session(master: str | None = None, app_name: str = "jobmart", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings jobs rely on to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        if key == "spark.sql.execution.arrow.pyspark.enabled":
            continue
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session; only a local-mode session without one gets a fresh
    folder of its own, since a machine-local folder is no use on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobmart jobs")
    folder = tempfile.mkdtemp(prefix="jobmart-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for the tables jobs write; defaults beside the checkpoints."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return os.path.join(checkpoint_dir(spark), "jobmart-tables")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job`, never reused."""
    return os.path.join(work_dir(spark), job, uuid.uuid4().hex)


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession, most_bytes: int) -> None:
    """Have rows reach Python workers in batches of about `most_bytes` at most.

    Spark bounds a batch by 10,000 rows only, so long texts would fill a worker's memory.
    """
    spark.conf.set(BATCH_BYTES, str(min(most_bytes, int(spark.conf.get(BATCH_BYTES, str(most_bytes)).rstrip("bB")))))


_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors' Python workers (once per application).

    Operators that run Python on executors call this first, so they work
    whether or not the package is installed on the cluster's machines.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="jobmart-lib-"), "jobmart.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)
