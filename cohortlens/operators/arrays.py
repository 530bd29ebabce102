"""Per-position statistics and scaling of feature arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import null_if_nan


def fit_position_stats(rows: DataFrame, features: str = "features") -> DataFrame:
    """One row ``(stats map<int, struct<mean, sd>>)`` over array positions.

    Mean and population standard deviation of each position, NULL and NaN
    ignored. The map has one entry per position, so its size is bounded by
    the array length, and it is safe to broadcast.
    """
    per_position = (
        rows.select(F.posexplode(features).alias("pos", "x"))
        .groupBy("pos")
        .agg(F.avg(null_if_nan("x")).alias("mean"), F.stddev_pop(null_if_nan("x")).alias("sd"))
    )
    return per_position.agg(
        F.map_from_entries(F.collect_list(F.struct("pos", F.struct("mean", "sd")))).alias("stats"))


def position_stats_table(stats: DataFrame) -> DataFrame:
    """The stats map as rows ``(position, mean, sd)``, for saving."""
    return stats.select(F.explode("stats").alias("position", "s")).select(
        "position", F.col("s.mean").alias("mean"), F.col("s.sd").alias("sd"))


def scale_arrays(rows: DataFrame, stats: DataFrame, features: str = "features") -> DataFrame:
    """Replace ``features`` by ``(x - mean_p) / sd_p`` (``x - mean_p`` where sd_p is 0).

    NULL and NaN elements, and positions without statistics, become NULL.
    """
    def scale(x, i):
        s = F.try_element_at(F.col("stats"), i)
        centred = x - s["mean"]
        return (F.when(x.isNull() | F.isnan(x), F.lit(None).cast("double"))
                .when(s["sd"] == 0, centred).otherwise(centred / s["sd"]))

    scaled = rows.crossJoin(F.broadcast(stats)).withColumn(
        features, F.transform(F.col(features), scale))
    return scaled.drop("stats")
