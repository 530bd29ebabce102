"""Folders that change by adding new committed subfolders, never by deleting.

A versioned table is a folder of ``v000001``, ``v000002``, ... subfolders;
the current version is the newest one holding Spark's ``_SUCCESS`` marker,
so a write that dies half way leaves the previous version current. Stream
batches use the same idea: each attempt at a batch writes its own
``attempt=...`` folder and readers take the newest committed attempt.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def version_folders(spark: SparkSession, root: str) -> list[str]:
    return [n for n in subfolders(spark, root) if n.startswith("v") and n[1:].isdigit()]


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version, or None."""
    done = [n for n in version_folders(spark, root) if committed(spark, f"{root.rstrip('/')}/{n}")]
    return f"{root.rstrip('/')}/{done[-1]}" if done else None


def next_version(spark: SparkSession, root: str) -> str:
    """Path for a new version, numbered past every folder (also uncommitted ones)."""
    folders = version_folders(spark, root)
    number = int(folders[-1][1:]) + 1 if folders else 1
    return f"{root.rstrip('/')}/v{number:06d}"


def new_attempt(folder: str) -> str:
    """A fresh attempt folder under ``folder``; names sort by creation time."""
    return f"{folder.rstrip('/')}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_attempt(spark: SparkSession, folder: str) -> str | None:
    """The newest committed ``attempt=...`` folder under ``folder``."""
    done = [n for n in subfolders(spark, folder)
            if n.startswith("attempt=") and committed(spark, f"{folder.rstrip('/')}/{n}")]
    return f"{folder.rstrip('/')}/{done[-1]}" if done else None
