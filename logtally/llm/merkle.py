"""Merkle trees over a dataset, with a proof for every row, of which only every second level is stored.

Rows are leaves of one tree for each group, and the groups' roots are leaves of a last tree. Stored nodes belong to
aligned subtrees of two levels. A proof needs the level between as well: it is computed anew from the stored nodes below
it, its hashes enter the proofs, and it is dropped again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.columns import let

#: Children of a node, and stored nodes below the next stored one.
FANOUT = 16
SUBTREE = FANOUT**2


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the texts, joined."""
    return F.sha2(F.concat(*parts), 256)


def row_hash(*columns: str | Column) -> Column:
    """The hash of a row: each value as its length in UTF-8 bytes, a colon and its text, or `-` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """`rows` with `place`, counted from 0 within each `tree` by `order`, and `size`, the rows of the tree.

    Rows are sorted over all tasks by tree and order, so a tree of any size is spread over many.
    """
    sorted_ = rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()).checkpoint()
    counts = sorted_.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("tree", "part", F.coalesce(before, F.lit(0)).alias("start"), F.sum("n").over(tree).alias("size"))
    own = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return sorted_.withColumn("own", own).join(starts, ["tree", "part"]).withColumn("place", F.col("start") + F.col("own")).drop("part", "own", "start")


def _runs(nodes: Column) -> Column:
    """The parents of a subtree's stored nodes, each the hash of up to FANOUT of them."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int")), lambda k: digest(F.array_join(F.slice(nodes, k * FANOUT + 1, FANOUT), "")))


def _top(nodes: Column, size: Column) -> Column:
    """The node over a subtree in a tree with `size` nodes on this level; a lone node stays as it is."""
    return F.when(size == 1, nodes[0]).when(size <= FANOUT, digest(F.array_join(nodes, ""))).otherwise(digest(F.array_join(_runs(nodes), "")))


def _subtrees(level: DataFrame) -> DataFrame:
    """One row for each aligned subtree of a stored level, its nodes in order."""
    members = F.sort_array(F.collect_list(F.struct("place", "node", "row")))
    return level.groupBy("tree", F.floor(F.col("place") / SUBTREE).alias("place")).agg(members.alias("members"), F.first("size").alias("size"))


def _store(level: DataFrame, path: str) -> list[str]:
    """Write every second level of all trees; returns their folders, leaves first. The last one holds the roots."""
    spark, folders = level.sparkSession, []
    while True:
        folders.append(f"{path}/{2 * len(folders)}")
        level.select("tree", "place", "size", "node", "row").write.parquet(folders[-1])
        stored = spark.read.parquet(folders[-1])
        if (stored.agg(F.max("size")).first()[0] or 1) == 1:
            return folders
        tops = _subtrees(stored).withColumn("node", let(F.transform("members", lambda m: m["node"]), lambda nodes: _top(nodes, F.col("size"))))
        level = tops.select("tree", "place", F.ceil(F.col("size") / SUBTREE).alias("size"), "node", F.lit(None).cast("string").alias("row"))


@dataclass(frozen=True)
class Manifest:
    """Folders of the stored levels: of the groups' trees, and of the tree over their roots."""

    trees: list[str]
    top: list[str]


def store_manifest(rows: DataFrame, path: str, key: str, group: str, leaf: Column) -> Manifest:
    """Write the trees of `rows` under the new folder `path`.

    `leaf` is the hash of a row. Within a group, rows ascend by `key`, nulls first, and equal keys by their hash; groups
    ascend by name as UTF-8 bytes, null first. All columns of `rows` are kept beside the leaves: leave out large ones.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("-"))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("node"), F.struct("*").alias("row"))
    trees = _store(numbered(leaves, "key", "node"), f"{path}/groups")
    roots = rows.sparkSession.read.parquet(trees[-1]).select(F.lit("").alias("tree"), "node", F.col("tree").alias("row"))
    return Manifest(trees, _store(numbered(roots, "row"), f"{path}/top"))


def _steps(nodes: Column, size: Column, at: Column) -> Column:
    """What stands before and after a node in its run, and its parent in the run above, if there are such runs."""

    def step(run: Column, k: Column) -> Column:
        first = k - k % FANOUT
        return F.struct(
            F.array_join(F.slice(run, first + 1, k % FANOUT), "").alias("before"),
            F.array_join(F.slice(run, k + 2, FANOUT - 1 - k % FANOUT), "").alias("after"),
        )

    none = F.array().cast("array<struct<before:string,after:string>>")
    parent = F.floor(at / FANOUT).cast("int")
    return F.when(size == 1, none).when(size <= FANOUT, F.array(step(nodes["own"], at))).otherwise(F.array(step(nodes["own"], at), step(nodes["above"], parent)))


def _proofs(spark: SparkSession, folders: list[str], above: DataFrame) -> DataFrame:
    """(tree, row, leaf, steps) and the columns that `above` has for each tree, from the roots down; `above` holds steps that follow."""
    extra = [c for c in above.columns if c not in ("tree", "steps")]
    known = above
    for folder in reversed(folders):
        stored = spark.read.parquet(folder)
        if folder == folders[-1]:
            # Roots: one node for each tree.
            known = stored.join(above, "tree").select("tree", "place", "row", F.col("node").alias("leaf"), "steps", *extra)
            continue
        level = _subtrees(stored)
        nodes = let(F.transform("members", lambda m: m["node"]), lambda n: F.struct(n.alias("own"), _runs(n).alias("above")))
        joined = level.withColumn("nodes", nodes).join(known.select("tree", "place", "steps", *extra), ["tree", "place"])
        each = joined.select("tree", "size", "nodes", F.col("steps").alias("later"), *extra, F.posexplode("members").alias("at", "m"))
        steps = F.concat(_steps(F.col("nodes"), F.col("size"), F.col("at")), "later")
        known = each.select("tree", F.col("m.place").alias("place"), "m.row", F.col("m.node").alias("leaf"), steps.alias("steps"), *extra)
    return known.drop("place")


def proofs(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """One row for each row of the dataset: the struct `row` of its stored columns, leaf, subroot, root and steps.

    `steps` leads from the leaf to the root: the hashes before and after the own one on each level, joined.
    """
    roots = spark.read.parquet(manifest.top[-1]).select("tree", F.col("node").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("steps"))
    groups = _proofs(spark, manifest.top, roots).select(F.col("row").alias("tree"), F.col("leaf").alias("subroot"), "root", "steps")
    return _proofs(spark, manifest.trees, groups).select("row", "leaf", "subroot", "root", "steps")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to by these steps: that of the dataset, if the row is unchanged."""
    return F.aggregate(steps, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def proof_hash(steps: Column) -> Column:
    """The hash of all hashes of a proof, level by level."""
    return digest(F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), ""))
