"""A Merkle manifest of a dataset: one digest that vouches for every row, and a short proof for each.

Rows are the leaves of one tree per source, and the sources' roots are the
leaves of the tree above. Every node is labelled with the interval of leaf
positions that it covers. So the parent of a node is the one whose interval
contains its own, and its siblings are what is left of the parent's interval
without it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.rows import with_positions
from cohortlens.session import new_run_dir, stage_writer

ARITY = 3
# Levels of a tree that are built and attached in one pass.
STEP = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NO_PROOF = "array<struct<left:string,right:string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 (hex) of a row's fields, each written as its length in bytes, a colon and its value, or ``-`` for NULL."""
    def written(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)).cast("binary"), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda own, level: F.sha2(F.concat(level["left"], own, level["right"]).cast("binary"), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 (hex) of all siblings of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), "").cast("binary"), 256)


def _parents(nodes: Column, arity: int) -> Column:
    """The parents of all nodes of one level: every ``arity`` neighbours have one, which covers their intervals."""
    def parent(n: Column) -> Column:
        members = F.slice(nodes, n * arity + 1, arity)
        return F.struct(F.array_min(members["low"]).alias("low"), F.array_max(members["high"]).alias("high"),
                        F.sha2(F.array_join(members["digest"], "").cast("binary"), 256).alias("digest"))

    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / arity).cast("int")), parent)


def _siblings(level: Column, width: int) -> Column:
    """Digests of the nodes beside the row's own interval, in the interval of ``width`` leaves that its parent covers."""
    def beside(side: Callable[[Column], Column]) -> Column:
        return F.array_join(F.filter(level, lambda m: (F.floor(m["low"] / width) == F.floor(F.col("low") / width)) & side(m))["digest"], "")

    return F.struct(beside(lambda m: m["high"] <= F.col("low")).alias("left"), beside(lambda m: m["low"] > F.col("low")).alias("right"))


def _grow(leaves: DataFrame, stage: Callable[[DataFrame, str], DataFrame], name: str, arity: int) -> list[DataFrame]:
    """The trees from their leaves up, ``STEP`` levels at a time; each table holds the top nodes of the levels it adds.

    ``leaves`` has tree, total (leaves of the tree), low, high (the covered interval) and digest. The tables above
    have the same and inner0, inner1, ...: the levels below each node, lowest first.
    """
    tables, width = [leaves], 1
    largest = leaves.agg(F.max("total")).first()[0] or 0
    while width < largest:
        nodes = tables[-1].filter(F.col("total") > width).groupBy("tree", "total", F.floor(F.col("low") / (width * arity ** STEP))).agg(
            F.sort_array(F.collect_list(F.struct("low", "high", "digest"))).alias("inner0")).select("tree", "total", "inner0")
        for n in range(1, STEP + 1):
            # A tree ends where one node covers it.
            below = F.col(f"inner{n - 1}")
            nodes = nodes.withColumn(f"inner{n}", F.when(F.col("total") > width, _parents(below, arity)).otherwise(below))
            width *= arity
        tables.append(stage(nodes.withColumn("top", F.col(f"inner{STEP}")[0]).select(
            "tree", "total", "top.*", *[f"inner{n}" for n in range(STEP)]), f"{name}{len(tables)}"))
    return tables


def _roots(tables: list[DataFrame], arity: int) -> DataFrame:
    """(tree, digest) of every tree."""
    tops = [table.filter(F.col("total") <= arity ** (n * STEP)).select("tree", "digest") for n, table in enumerate(tables)]
    out = tops[0]
    for top in tops[1:]:
        out = out.unionByName(top)
    return out


def _prove(tables: list[DataFrame], above: DataFrame, arity: int) -> DataFrame:
    """The leaves with the proof that leads to their tree's root and on from there.

    ``above`` has tree, proof and further columns for each tree, which its leaves inherit.
    """
    proven = None
    for n in range(len(tables) - 1, -1, -1):
        table, width = tables[n], arity ** (n * STEP)
        rows = table.filter(F.col("total") <= width).join(above, "tree")
        if proven is not None:
            levels = [f"inner{k}" for k in range(STEP)]
            parents = proven.select(F.struct("tree", "low", "high", *levels).alias("parent"), *[c for c in above.columns if c != "tree"])
            block = width * arity ** STEP
            inside = (F.col("tree") == F.col("parent.tree")) & (
                F.floor(F.col("low") / block) == F.floor(F.col("parent.low") / block)) & (
                F.col("low") >= F.col("parent.low")) & (F.col("high") <= F.col("parent.high"))
            steps = F.array(*[F.when(F.col("total") > width * arity ** k, _siblings(F.col(f"parent.inner{k}"), width * arity ** (k + 1)))
                              for k in range(STEP)])
            rows = rows.unionByName(table.join(parents, inside).withColumn("proof", F.concat(F.filter(
                steps, lambda step: step.isNotNull()), "proof")).drop("parent"))
        proven = rows
    return proven


def build_manifest(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                   fields: tuple[str, ...] = FIELDS, keep: tuple[str, ...] = (), arity: int = ARITY) -> DataFrame:
    """Digests that prove each row to belong to the dataset.

    Returns one row per input row: ``id_col``, leaf (digest of ``fields``), subroot (of the row's source), root (of the
    dataset), proof (per level the digests left and right of the row's own, joined) and the columns ``keep``, which
    must not be named like these. :func:`fold_proof` leads a row's digest to the root again.

    Leaves are ordered by id inside their source, those with a NULL id first, and repeated ids by digest. Every
    ``arity`` consecutive nodes have a parent. Sources are ordered by their bytes; rows without one form the first.
    Other columns don't matter. An empty table gives an empty result.
    """
    stage = stage_writer(docs.sparkSession, new_run_dir(docs.sparkSession, "manifest"))
    tree = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    rows = docs.select(tree.alias("tree"), F.col(id_col).alias("id"), row_digest(*map(F.col, fields)).alias("digest"),
                       F.struct(F.lit(0).alias("_"), *keep).alias("kept"))

    def leaves(nodes: DataFrame, order: list[str], name: str) -> DataFrame:
        placed = with_positions(nodes, "tree", order, stage, f"{name}_sorted")
        return stage(placed.withColumn("low", F.col("position")).withColumn("high", F.col("position") + 1).drop("position"), name)

    own = _grow(leaves(rows, ["id", "digest"], "leaves"), stage, "nodes", arity)
    sources = _roots(own, arity).select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    upper = _grow(leaves(sources, ["source"], "sources"), stage, "upper", arity)
    root = _roots(upper, arity).select("tree", F.col("digest").alias("root"), F.array().cast(NO_PROOF).alias("proof"))
    above = stage(_prove(upper, root, arity).select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"),
                  "subroots")
    return _prove(own, above, arity).select(F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "proof",
                                            *[F.col("kept")[c].alias(c) for c in keep])
