"""Yearly mean salaries of every series, kept up to date as release files arrive.

Two streams work one after the other. The first parses release lines: Spark's
state stores remember the lines seen and hold those whose header has not
arrived, and its file sink writes each line once. The second adds the parsed
rows to running sums per series and year, and appends the sums that changed.

Every row counts once, so the sum over the most rows is the newest one. A batch
that is repeated after a stop appends the same sums again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.ranking import salary_facts
from cohortlens.plans.analytics import SERIES
from cohortlens.plans.ingest import READ_SALARY_CSV_SQL
from cohortlens.session import new_run_dir
from cohortlens.sources.salary_csv import parse_line_stream
from cohortlens.sources.tables import SALARY_LINES_TABLE, table_path
from cohortlens.streaming.common import run_to_end, stream_parquet
from cohortlens.streaming.ingest import LINE_KEY, LINES_SCHEMA

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MEANS_KEY = [*SERIES, "year"]
SUMS_SCHEMA = "object_name string, specialty string, university string, year int, total double, n_rows long"


def stream_series_means(spark: SparkSession, root: str, source: str | None = None, work_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the release lines that arrived since the last run; returns the mean salary per series and year.

    ``work_dir`` keeps the parsed lines (``lines``; those with a reason are quarantined), the
    sums (``sums``) and the progress of both streams, so a later run goes on from there.
    """
    folder = work_dir or new_run_dir(spark, "stream_series_means")
    # State grows with the lines, so it lives on disk; only this job's session is set to that.
    own = spark.newSession()
    own.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)

    lines = stream_parquet(own, source or table_path(root, SALARY_LINES_TABLE), LINES_SCHEMA, max_files_per_trigger)
    parsed = parse_line_stream(lines.dropDuplicates(LINE_KEY))
    parsed.writeStream.format("parquet").option("path", f"{folder}/lines").option(
        "checkpointLocation", f"{folder}/lines_checkpoint").trigger(availableNow=True).start().awaitTermination()

    own.createDataFrame([], SUMS_SCHEMA).write.mode("ignore").parquet(f"{folder}/sums")
    rows = stream_parquet(own, f"{folder}/lines", parsed.schema).where("reason IS NULL").dropna(subset=list(SERIES))
    sums = salary_facts(rows, SERIES).groupBy(*MEANS_KEY).agg(F.sum("salary").alias("total"), F.count("*").alias("n_rows"))
    run_to_end(sums, f"{folder}/sums_checkpoint", lambda changed, _: changed.write.mode("append").parquet(f"{folder}/sums"),
               output_mode="update")

    newest = spark.read.schema(SUMS_SCHEMA).parquet(f"{folder}/sums").groupBy(*MEANS_KEY).agg(
        F.max(F.struct("n_rows", "total")).alias("_s"))
    return newest.select(*MEANS_KEY, (F.col("_s.total") / F.col("_s.n_rows")).alias("salary"), "_s.n_rows")


STREAM_SERIES_MEANS_SQL = f"""
SELECT object_name, specialty, university,
       CAST(CASE WHEN year IS NULL OR CAST(year AS VARCHAR) = 'nan' THEN 0 ELSE trunc(year) END AS INTEGER) AS year,
       avg(average_salary_norm_med) AS salary, count(*) AS n_rows
FROM ({READ_SALARY_CSV_SQL})
WHERE average_salary_norm_med IS NOT NULL AND object_name IS NOT NULL AND specialty IS NOT NULL AND university IS NOT NULL
GROUP BY 1, 2, 3, 4
"""
