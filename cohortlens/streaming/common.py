"""Stream sources and the run-to-end driver shared by the streaming jobs.

Streams read Parquet files with a fixed schema. Every job keeps its source
offsets in a checkpoint folder, so a restarted job resumes after the last
committed micro-batch. Outputs written from ``foreachBatch`` go to a folder
per batch id and are overwritten when a batch is replayed, which makes each
batch idempotent: a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from cohortlens.sources.versions import latest_attempt, new_attempt, subfolders


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_parquet(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over a Parquet folder, or over a single Parquet file.

    A single file is read through its folder with a file-name filter, since
    the file source watches folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or "/")


def run_to_end(stream: DataFrame, checkpoint: str, on_batch: Callable | None = None,
               output_mode: str = "append", name: str | None = None) -> None:
    """Process everything available now, then stop (``availableNow`` trigger)."""
    def stored_batch(batch: DataFrame, batch_id: int) -> None:
        # A job writes several outputs from a batch; read the source for the first one only.
        batch.persist()
        try:
            on_batch(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if on_batch is not None:
        writer = writer.foreachBatch(stored_batch)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def batch_path(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to a new attempt folder of its batch.

    A replayed batch writes another attempt; readers take the newest
    committed attempt of each batch, so nothing is ever deleted and no row
    is counted twice.
    """
    df.write.mode("errorifexists").parquet(new_attempt(batch_path(folder, batch_id)))


def committed_batches(spark: SparkSession, folder: str) -> dict[int, str]:
    """Batch id to the path of its newest committed attempt."""
    out = {}
    for name in subfolders(spark, folder):
        if name.startswith("batch_id="):
            path = latest_attempt(spark, f"{folder.rstrip('/')}/{name}")
            if path:
                out[int(name.split("=", 1)[1])] = path
    return out


def read_batches(spark: SparkSession, folder: str, schema: StructType, before: int | None = None) -> DataFrame:
    """Rows of every committed batch (optionally only batches before ``before``), with batch_id.

    All batches are read by one scan, which takes the batch id from the file's path.
    """
    from pyspark.sql import functions as F

    base = StructType([f for f in schema.fields if f.name != "batch_id"])
    paths = [path for batch, path in sorted(committed_batches(spark, folder).items())
             if before is None or batch < before]
    if not paths:
        return spark.createDataFrame([], StructType(base.fields + [StructField("batch_id", LongType())]))
    batch_id = F.regexp_extract(F.col("_metadata.file_path"), "batch_id=([0-9]+)/attempt=[^/]*/[^/]*$", 1).cast("long")
    return spark.read.schema(base).parquet(*paths).select("*", batch_id.alias("batch_id"))


def read_last_batch(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Rows of the newest committed batch (complete-mode results rewrite everything each batch)."""
    batches = committed_batches(spark, folder)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batches[max(batches)])
