"""Monitoring streams over the service logs.

* ``hourly_prediction_stats``: per UTC hour and model version, prediction
  volume, mean confidence and predictions of classes without a name.
* ``metric_stream_rollup``: per UTC day and metric name, counts, NaN count
  and mean/min/max of the non-NaN values.
* ``hourly_request_counts``: per UTC hour of event time, on-time requests,
  distinct requests and distinct users; requests arriving more than an hour
  after they were sent are counted as late and left out.

The first two are streaming aggregations whose whole result is rewritten
each micro-batch (complete mode); their state is one row per hour (or day)
and group, which grows with the time span, not with the number of rows.
Distinct counts are not available in streaming aggregations, so the request
counts are kept as per-batch partial aggregates (one row per hour, request
and user in the batch) and the distinct counts are taken over them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from cohortlens.functions.columns import utc_day
from cohortlens.session import new_run_dir
from cohortlens.sources.tables import (
    CLASS_NAMES_TABLE,
    METRIC_LOG_TABLE,
    PREDICTION_LOG_TABLE,
    REQUESTS_TABLE,
    read_table,
    table_path,
)
from cohortlens.streaming.common import read_batches, read_last_batch, run_to_end, stream_parquet, write_batch

log = logging.getLogger(__name__)

LATE_AFTER = "1 hour"


def _schema_of(stream: DataFrame) -> StructType:
    return StructType([StructField(f.name, f.dataType, True) for f in stream.schema.fields])


def _whole_result(folder: str):
    """foreachBatch writer of a complete-mode result: each batch stores the full result."""
    def on_batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, folder, batch_id)
    return on_batch


def hourly_prediction_stats(spark: SparkSession, root: str, source: str | None = None,
                            work_dir: str | None = None) -> DataFrame:
    folder = work_dir or new_run_dir(spark, "hourly_prediction_stats")
    path = source or table_path(root, PREDICTION_LOG_TABLE)
    schema = read_table(spark, root, PREDICTION_LOG_TABLE).schema
    names = read_table(spark, root, CLASS_NAMES_TABLE).select(
        F.col("class_id").alias("_cid"))
    stream = stream_parquet(spark, path, schema).where(F.col("timestamp").isNotNull())
    named = stream.join(F.broadcast(names), F.col("prediction") == F.col("_cid"), "left")
    stats = named.groupBy(F.window("timestamp", "1 hour").alias("w"), "model_version").agg(
        F.count(F.lit(1)).alias("n_predictions"), F.avg("confidence").alias("avg_confidence"),
        F.count_if(F.col("_cid").isNull()).alias("n_unknown"))
    result = stats.select(F.col("w.start").alias("window_start"), "model_version", "n_predictions",
                          "avg_confidence", "n_unknown")
    run_to_end(result, f"{folder}/checkpoint", _whole_result(f"{folder}/result"), output_mode="complete")
    return read_last_batch(spark, f"{folder}/result", _schema_of(result))


def metric_stream_rollup(spark: SparkSession, root: str, source: str | None = None,
                         work_dir: str | None = None) -> DataFrame:
    folder = work_dir or new_run_dir(spark, "metric_stream_rollup")
    path = source or table_path(root, METRIC_LOG_TABLE)
    schema = read_table(spark, root, METRIC_LOG_TABLE).schema
    stream = stream_parquet(spark, path, schema).where(F.col("timestamp").isNotNull())
    value = F.when(~F.isnan("metric_value"), F.col("metric_value"))
    rollup = stream.groupBy(utc_day("timestamp").alias("day"), "metric_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.isnan("metric_value")).alias("n_nan"),
        F.avg(value).alias("mean_value"), F.min(value).alias("min_value"), F.max(value).alias("max_value"))
    run_to_end(rollup, f"{folder}/checkpoint", _whole_result(f"{folder}/result"), output_mode="complete")
    return read_last_batch(spark, f"{folder}/result", _schema_of(rollup))


PARTIAL_SCHEMA = StructType([
    StructField("window_start", TimestampType()), StructField("request_id", LongType()),
    StructField("user_id", StringType()), StructField("n_rows", LongType()),
])
LATE_SCHEMA = StructType([StructField("window_start", TimestampType()), StructField("n_late", LongType())])


def hourly_request_counts(spark: SparkSession, root: str, source: str | None = None,
                          work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """On-time requests per event-time hour; late arrivals are counted and left out."""
    folder = work_dir or new_run_dir(spark, "hourly_request_counts")
    path = source or table_path(root, REQUESTS_TABLE)
    schema = read_table(spark, root, REQUESTS_TABLE).schema
    stream = stream_parquet(spark, path, schema, max_files_per_trigger)
    late = (F.col("arrived_at") - F.col("received_at")) > F.expr(f"INTERVAL {LATE_AFTER}")
    hour = F.window("received_at", "1 hour").start

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        marked = batch.select(hour.alias("window_start"), "request_id", "user_id", late.alias("_late"))
        partial = marked.where(~F.col("_late")).groupBy("window_start", "request_id", "user_id").agg(
            F.count(F.lit(1)).alias("n_rows"))
        write_batch(partial, f"{folder}/partials", batch_id)
        write_batch(marked.where("_late").groupBy("window_start").agg(F.count(F.lit(1)).alias("n_late")),
                    f"{folder}/late", batch_id)

    run_to_end(stream, f"{folder}/checkpoint", on_batch)
    late_total = read_batches(spark, f"{folder}/late", LATE_SCHEMA).agg(F.sum("n_late")).first()[0] or 0
    log.info("hourly_request_counts dropped %d late requests", late_total)
    partials = read_batches(spark, f"{folder}/partials", PARTIAL_SCHEMA)
    return partials.groupBy("window_start").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.count_distinct("request_id").alias("n_requests"),
        F.count_distinct("user_id").alias("n_users"))


# ------------------------------------------------------------ reference SQL

HOURLY_PREDICTION_STATS_SQL = """
SELECT date_trunc('hour', timestamp AT TIME ZONE 'UTC') AS window_start, model_version,
       count(*) AS n_predictions, avg(confidence) AS avg_confidence,
       count_if(class_id IS NULL) AS n_unknown
FROM prediction_log LEFT JOIN class_names ON prediction = class_id
WHERE timestamp IS NOT NULL GROUP BY ALL
"""

METRIC_STREAM_ROLLUP_SQL = """
SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, metric_name, count(*) AS n_rows,
       count_if((isnan(metric_value) OR CAST(metric_value AS VARCHAR) = 'nan')) AS n_nan,
       avg(CASE WHEN NOT (isnan(metric_value) OR CAST(metric_value AS VARCHAR) = 'nan') THEN metric_value END) AS mean_value,
       min(CASE WHEN NOT (isnan(metric_value) OR CAST(metric_value AS VARCHAR) = 'nan') THEN metric_value END) AS min_value,
       max(CASE WHEN NOT (isnan(metric_value) OR CAST(metric_value AS VARCHAR) = 'nan') THEN metric_value END) AS max_value
FROM metric_log WHERE timestamp IS NOT NULL GROUP BY ALL
"""

HOURLY_REQUEST_COUNTS_SQL = """
SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AS window_start, count(*) AS n_rows,
       count(DISTINCT request_id) AS n_requests, count(DISTINCT user_id) AS n_users
FROM prediction_requests WHERE arrived_at - received_at <= INTERVAL 1 HOUR GROUP BY ALL
"""
