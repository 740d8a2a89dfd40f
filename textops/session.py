"""Session helpers: a configured SparkSession and the shared output folder.

Jobs that persist layers, models or sink files write below one root folder.
The root is taken from the session: ``spark.textops.output.dir`` when it is set,
otherwise a ``textops`` folder inside ``spark.checkpoint.dir``, which on a
cluster names storage that every executor can reach.  Only a local-mode
session without either setting gets a fresh temporary folder, as tests do.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.textops.output.dir"


def build_session(master: str = "local[*]", app_name: str = "textops",
                  shuffle_partitions: int = 8) -> SparkSession:
    """Return a session with the settings the jobs assume (UTC, AQE on, no UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="textops-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for persisted layers, models and sinks."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    # The checkpoint dir ends in an application-specific uuid folder; keep
    # outputs beside it so that reruns of a job replace their own layers.
    parent = base.rsplit("/", 1)[0] if "/" in base else base
    return f"{parent}/textops-output"


def job_dir(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Output folder of one job over one set of input tables.

    The folder is stable within a Spark application, so a rerun of a job
    replaces (or, for append-only tables, extends) its own output; a new
    application starts from empty outputs unless ``spark.textops.output.dir``
    points at an existing root.
    """
    tag = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:10]
    if spark.conf.get(OUTPUT_CONF, None):
        return f"{output_root(spark)}/{tag}/{job}"
    return f"{output_root(spark)}/{spark.sparkContext.applicationId}/{tag}/{job}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for a single run (stream checkpoints of a one-off run)."""
    return f"{output_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def table(spark: SparkSession, tables_dir: str, name: str):
    """Read one input table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
