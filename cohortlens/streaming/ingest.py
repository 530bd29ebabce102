"""Loading newly arriving release files into the salary table as a stream.

The stream carries the raw lines of release files (``file_name``,
``line_no``, ``line``) with a fixed schema. The lines of a file may arrive in
any order and over several micro-batches. Each micro-batch:

1. takes the new lines together with those held back so far, and leaves out
   lines that earlier batches have loaded or quarantined;
2. holds back lines of files whose header has not arrived;
3. parses the others exactly as the batch reader does (header per file,
   quoting, missing-value tokens, decimals) into the fixed salary schema;
4. appends the rows, the quarantined lines (with reasons), the headers and
   the held lines, each to a folder of its own batch id.

A restart replays at most the batch that was running; its folders are
rewritten, so every line appears once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cohortlens.session import new_run_dir
from cohortlens.sources.salary_csv import parse_release_lines
from cohortlens.sources.tables import SALARY_LINES_TABLE, table_path
from cohortlens.streaming.common import read_batches, run_to_end, stream_parquet, write_batch

log = logging.getLogger(__name__)

LINES_SCHEMA = StructType([
    StructField("file_name", StringType()), StructField("line_no", LongType()), StructField("line", StringType()),
])
LINE_KEY = ["file_name", "line_no"]
KEY_SCHEMA = StructType(LINES_SCHEMA.fields[:2])


def ingest_salary_releases(spark: SparkSession, root: str, source: str | None = None,
                           work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append parsed release lines to the salary table; returns the table after the run."""
    folder = work_dir or new_run_dir(spark, "ingest_salary_releases")
    path = source or table_path(root, SALARY_LINES_TABLE)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        def earlier(name: str, schema: StructType) -> DataFrame:
            return read_batches(spark, f"{folder}/{name}", schema, before=batch_id)

        held = earlier("held_lines", LINES_SCHEMA)
        held = held.where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        headers = earlier("headers", LINES_SCHEMA).drop("batch_id")
        done = earlier("salary_table", KEY_SCHEMA).unionByName(earlier("quarantine", KEY_SCHEMA)).select(*LINE_KEY)
        lines = batch.select(*LINES_SCHEMA.names).unionByName(held).dropDuplicates(LINE_KEY)
        is_header = F.col("line_no") == 1
        new_headers = lines.where(is_header).join(headers, LINE_KEY, "left_anti")
        headers = headers.unionByName(new_headers)
        body = lines.where(~is_header).join(done, LINE_KEY, "left_anti")
        ready = body.join(headers.select("file_name"), "file_name", "left_semi")
        parsed, quarantined = parse_release_lines(ready.select(*LINES_SCHEMA.names).unionByName(headers))
        write_batch(parsed, f"{folder}/salary_table", batch_id)
        write_batch(quarantined, f"{folder}/quarantine", batch_id)
        write_batch(new_headers, f"{folder}/headers", batch_id)
        write_batch(body.join(headers.select("file_name"), "file_name", "left_anti"), f"{folder}/held_lines", batch_id)

    stream = stream_parquet(spark, path, LINES_SCHEMA, max_files_per_trigger)
    run_to_end(stream, f"{folder}/checkpoint", on_batch)
    empty, _ = parse_release_lines(spark.createDataFrame([], LINES_SCHEMA))
    return read_batches(spark, f"{folder}/salary_table", empty.schema).drop("batch_id")
