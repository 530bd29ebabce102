"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import new_run_dir, stage_writer


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root) for every linked node except the roots; a root is the smallest node of its component.

    ``left`` and ``right`` are columns of one orderable type. Links with a
    NULL end and links from a node to itself are ignored. Each step rewires
    links towards smaller nodes by minimum aggregates and equi-joins, so no
    task ever holds a component, and the number of steps grows with the
    logarithm of its size. Steps are stored, so lost executors cost one step.
    """
    stage = stage_writer(links.sparkSession, new_run_dir(links.sparkSession, "components"))
    pairs = links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
    edges = stage(pairs.filter(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") > F.col("root")))
                  .distinct(), "edges0")
    before, step = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        lowest = lowest.select("node", F.least("node", "low").alias("low"))
        # Large star: every larger neighbour of a node moves to the smallest node around it.
        large = both.filter(F.col("root") > F.col("node")).join(lowest, "node").select(
            F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        large = stage(large, f"large{step}")
        # Small star: a node and its smaller neighbours move to the smallest of these.
        smallest = large.groupBy("node").agg(F.min("root").alias("low"))
        moved = large.join(smallest, "node").filter(F.col("root") != F.col("low")).select(
            F.col("root").alias("node"), F.col("low").alias("root"))
        step += 1
        edges = stage(smallest.withColumnRenamed("low", "root").unionByName(moved).distinct(), f"edges{step}")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before:
            return edges
        before = now
