"""Scoring requests as they arrive, appending to the prediction log.

Each micro-batch of requests (read in arrival order):

1. gets a reason per row: 'null_features', 'wrong_length', 'bad_value' or
   valid;
2. keeps, per request_id, its first-arrived row of the batch (smallest
   arrived_at, then row content: a partial ``min``, no per-key sort);
3. drops request_ids already seen in earlier batches (the seen-ids table);
4. scores the valid first rows with the flower classifier and appends them,
   with a timestamp, to the prediction log; quarantines everything else with
   its reason ('repeat' for later rows of a request).

Outputs are written per batch id and the seen-ids lookup only looks at
earlier batches, so a batch replayed after a restart produces the same rows
again instead of treating its own requests as repeats.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cohortlens.operators.classifiers import FEATURES, fit_model, load_model
from cohortlens.operators.scaling import apply_standardizer, fit_standardizer
from cohortlens.plans.specimens import complete_rows, specimens_by_position
from cohortlens.plans.tracking import DEFAULT_MODEL_VERSION, UNKNOWN_CLASS, request_problem
from cohortlens.session import new_run_dir
from cohortlens.sources.versions import exists
from cohortlens.sources.tables import CLASS_NAMES_TABLE, REQUESTS_TABLE, read_table, table_path
from cohortlens.streaming.common import read_batches, run_to_end, stream_parquet, write_batch

SEEN_SCHEMA = StructType([StructField("request_id", LongType())])


def serve_prediction_requests(spark: SparkSession, root: str, source: str | None = None,
                              work_dir: str | None = None, model_name: str = "logistic_regression",
                              max_files_per_trigger: int | None = None,
                              at: dt.datetime | None = None) -> DataFrame:
    """Score each new, valid request once and append it to the prediction log."""
    folder = work_dir or new_run_dir(spark, "serve_prediction_requests")
    path = source or table_path(root, REQUESTS_TABLE)
    schema = read_table(spark, root, REQUESTS_TABLE).schema

    # A restarted job keeps scoring with the model, scaler and names it started with.
    if not exists(spark, f"{folder}/model/meta/_SUCCESS"):
        train = complete_rows(specimens_by_position(spark, root))
        fit_standardizer(train, FEATURES).write.mode("errorifexists").parquet(f"{folder}/scaler")
        stats = spark.read.parquet(f"{folder}/scaler")
        fit_model(model_name, apply_standardizer(train, stats, FEATURES)).save(f"{folder}/model")
        read_table(spark, root, CLASS_NAMES_TABLE).select(
            F.col("class_id").alias("_cid"), F.col("class_name").alias("_cname")
        ).write.mode("errorifexists").parquet(f"{folder}/class_names")
    stats = spark.read.parquet(f"{folder}/scaler")
    model = load_model(spark, f"{folder}/model")
    names = spark.read.parquet(f"{folder}/class_names")
    stamp = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        order = F.struct("arrived_at", "received_at", "user_id", "model_version", "features")
        firsts = batch.groupBy("request_id").agg(F.min(order).alias("r")).select("request_id", "r.*")
        seen = read_batches(spark, f"{folder}/seen", SEEN_SCHEMA, before=batch_id).select("request_id")
        new = firsts.join(seen, "request_id", "left_anti")
        write_batch(new.select("request_id"), f"{folder}/seen", batch_id)

        reason = request_problem()
        firsts_marked = new.withColumn("reason", reason)
        later = batch.join(new.select("request_id", F.col("arrived_at").alias("_a"),
                                      F.col("received_at").alias("_r"), F.col("user_id").alias("_u"),
                                      F.col("model_version").alias("_m"), F.col("features").alias("_f")),
                           "request_id", "left")
        same_as_first = (F.col("_a").isNotNull() & (F.col("arrived_at") == F.col("_a"))
                         & F.col("received_at").eqNullSafe(F.col("_r")) & F.col("user_id").eqNullSafe(F.col("_u"))
                         & F.col("model_version").eqNullSafe(F.col("_m"))
                         & F.col("features").eqNullSafe(F.col("_f")))
        # Every row but one copy of each new first row is a repeat.
        copies = later.withColumn("_first", same_as_first)
        first_copies = copies.where("_first").groupBy(*schema.fieldNames()).agg(F.count(F.lit(1)).alias("_n"))
        repeats = copies.where(~F.col("_first")).select(*schema.fieldNames(), F.lit("repeat").alias("reason")) \
            .unionByName(first_copies.where("_n > 1").select(
                *schema.fieldNames(), F.lit("repeat").alias("reason"),
                F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_copy")).drop("_copy"))
        rejected = firsts_marked.where(F.col("reason").isNotNull()).select(*schema.fieldNames(), "reason")
        write_batch(rejected.unionByName(repeats), f"{folder}/quarantine", batch_id)

        valid = firsts_marked.where(F.col("reason").isNull()).select(
            "request_id", "received_at", "user_id",
            F.coalesce("model_version", F.lit(DEFAULT_MODEL_VERSION)).alias("model_version"),
            "features", *[F.col("features")[i].alias(f) for i, f in enumerate(FEATURES)])
        scored = model.predict(apply_standardizer(valid, stats, FEATURES))
        logged = scored.join(F.broadcast(names), F.col("prediction") == F.col("_cname"), "left").select(
            "request_id", "received_at", "user_id", "model_version",
            F.col("_cid").cast("int").alias("prediction"),
            F.coalesce("_cname", F.lit(UNKNOWN_CLASS)).alias("class_name"), "confidence",
            F.col("features").alias("input_features"), stamp.alias("timestamp"))
        write_batch(logged, f"{folder}/prediction_log", batch_id)

    stream = stream_parquet(spark, path, schema, max_files_per_trigger)
    run_to_end(stream, f"{folder}/checkpoint", on_batch)
    log_schema = StructType([
        StructField("request_id", LongType()), StructField("received_at", TimestampType()),
        StructField("user_id", StringType()), StructField("model_version", StringType()),
        StructField("prediction", IntegerType()), StructField("class_name", StringType()),
        StructField("confidence", DoubleType()), StructField("input_features", ArrayType(DoubleType())),
        StructField("timestamp", TimestampType()),
    ])
    return read_batches(spark, f"{folder}/prediction_log", log_schema).select(
        "request_id", "received_at", "user_id", "model_version", "prediction", "class_name", "confidence")
