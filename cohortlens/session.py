"""Session settings and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "cohortlens"


def build_session(master: str = "local[*]", app_name: str = "cohortlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When a session on one machine names none, a folder under the SQL warehouse
    is registered as the checkpoint folder. A cluster has to name one: a local
    default would leave every machine with its own files.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that all machines of the cluster share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), WORK_SUBDIR, f"{job}-{uuid.uuid4().hex[:12]}")


def stage_writer(spark: SparkSession, folder: str):
    """A ``stage(df, name)`` function that writes ``df`` to ``<folder>/<name>`` and reads it back.

    Used to cut long lineages at points that are read more than once; the
    stored copy lives on the shared checkpoint storage, so it survives lost
    executors.
    """
    def stage(df, name: str, **options):
        path = f"{folder.rstrip('/')}/{name}"
        df.write.mode("errorifexists").options(**options).parquet(path)
        return spark.read.parquet(path)

    return stage
