"""Drift of what the service is asked about, against what its classifier was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.columns import null_if_nan, utc_day
from cohortlens.operators.distributions import distribution_distance
from cohortlens.session import new_run_dir, stage_writer
from cohortlens.sources.tables import PREDICTION_LOG_TABLE, SPECIMENS_TABLE, read_table

MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")


def feature_drift_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month and measurement: how far the logged values are from those of the specimens.

    mean_shift is in deviations of the specimens; distance is the largest
    difference of the cumulative shares. Only counts per distinct value are
    sorted and compared. Missing values are left out, each measurement by itself.
    """
    stage = stage_writer(spark, new_run_dir(spark, "feature_drift"))

    def measured(values) -> Column:
        pairs = F.array(*[F.struct(F.lit(name).alias("feature"), null_if_nan(v.cast("double")).alias("value"))
                          for name, v in zip(MEASUREMENTS, values)])
        return F.inline(pairs)

    logged = read_table(spark, root, PREDICTION_LOG_TABLE).where(F.col("timestamp").isNotNull())
    month = F.trunc(utc_day("timestamp"), "month")
    logged = logged.select(month.alias("month"), measured([F.get("input_features", F.lit(i)) for i in range(4)]))
    counts = stage(logged.where("value IS NOT NULL").groupBy("month", "feature", "value").agg(F.count("*").alias("n")), "logged")
    known = read_table(spark, root, SPECIMENS_TABLE).select(measured([F.col(c) for c in MEASUREMENTS]))
    known = stage(known.where("value IS NOT NULL").groupBy("feature", "value").agg(F.count("*").alias("n")), "known")

    mean = F.sum(F.col("value") * F.col("n")) / F.sum("n")
    stats = known.groupBy("feature").agg(mean.alias("_mean"))
    squares = known.join(stats, "feature").groupBy("feature", "_mean").agg(
        F.sqrt(F.sum((F.col("value") - F.col("_mean")) ** 2 * F.col("n")) / F.sum("n")).alias("_sd"))
    shifts = counts.groupBy("month", "feature").agg(F.sum("n").alias("n_values"), mean.alias("_logged")).join(squares, "feature", "left")
    distance = distribution_distance(counts, known, ["month", "feature"], "feature", stage)
    return shifts.join(distance, ["month", "feature"]).select(
        "month", "feature", "n_values", F.try_divide(F.col("_logged") - F.col("_mean"), F.col("_sd")).alias("mean_shift"), "distance")


FEATURE_DRIFT_MONTHLY_SQL = """
WITH l AS (
  SELECT date_trunc('month', CAST(timestamp AT TIME ZONE 'UTC' AS DATE)) AS month, f.name AS feature, input_features[f.i] AS value
  FROM prediction_log, (VALUES (1, 'sepal_length'), (2, 'sepal_width'), (3, 'petal_length'), (4, 'petal_width')) f(i, name)
  WHERE timestamp IS NOT NULL),
s AS (UNPIVOT (SELECT sepal_length, sepal_width, petal_length, petal_width FROM specimens) ON COLUMNS(*) INTO NAME feature VALUE value),
lv AS (SELECT month, feature, value, count(*) AS n FROM l WHERE value IS NOT NULL AND CAST(value AS VARCHAR) <> 'nan' GROUP BY ALL),
sv AS (SELECT feature, value, count(*) AS n FROM s WHERE value IS NOT NULL AND CAST(value AS VARCHAR) <> 'nan' GROUP BY ALL),
x AS (SELECT m.month, m.feature, v.value FROM (SELECT DISTINCT month, feature FROM lv) m
      JOIN (SELECT feature, value FROM lv UNION SELECT feature, value FROM sv) v USING (feature)),
d AS (
  SELECT x.month, x.feature,
         abs((SELECT coalesce(sum(n) FILTER (lv.value <= x.value), 0) / sum(n) FROM lv WHERE lv.month = x.month AND lv.feature = x.feature)
             - (SELECT coalesce(sum(n) FILTER (sv.value <= x.value), 0) / sum(n) FROM sv WHERE sv.feature = x.feature)) AS d
  FROM x)
SELECT CAST(month AS DATE) AS month, feature, n_values, (m - sm) / nullif(sd, 0) AS mean_shift, distance
FROM (SELECT month, feature, CAST(sum(n) AS BIGINT) AS n_values, sum(value * n) / sum(n) AS m FROM lv GROUP BY ALL)
JOIN (SELECT month, feature, max(d) AS distance FROM d GROUP BY ALL) USING (month, feature)
LEFT JOIN (SELECT feature, avg(value) AS sm, stddev_pop(value) AS sd FROM s WHERE CAST(value AS VARCHAR) <> 'nan' GROUP BY ALL) USING (feature)
"""
