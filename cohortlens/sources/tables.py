"""Access to the stored Parquet tables of a data folder.

Every table lives at ``<root>/<name>.parquet``. Readers return lazy
DataFrames, so the columns and filters a job uses are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALARY_TABLE = "graduate_salaries"
SALARY_LINES_TABLE = "salary_csv_lines"
SPECIMENS_TABLE = "specimens"
CASE_FILES_TABLE = "case_files"
CLASS_NAMES_TABLE = "class_names"
REQUESTS_TABLE = "prediction_requests"
PREDICTION_LOG_TABLE = "prediction_log"
METRIC_LOG_TABLE = "metric_log"
TRAINING_ROWS_TABLE = "training_rows"
EXPERIMENTS_TABLE = "experiment_runs"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
