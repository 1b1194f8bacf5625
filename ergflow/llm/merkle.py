"""A manifest of a dataset as Merkle trees, to prove later that rows are the published ones.

Every row is a leaf. The leaves of a group, in order, are hashed in runs of ``FANOUT`` until one node remains,
and these nodes of all groups, in order of the group, likewise give the root. A row is checked
with its own proof alone: the digests of its siblings on the way to the root.

On each level the nodes are joined with themselves: a node finds its siblings by their places in its run, computed
from its own. The first node of a run, then knowing all digests of the run, emits the parent. Levels
are written as Parquet, so a lost executor repeats one level at most, and no task holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ergflow.session import scratch_path

FANOUT = 3
STEPS = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """Hex SHA-256 of the values: each as its length in UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place``, from 0 in the given order within the group, and ``size``, the rows of the group.

    Rows are sorted over all partitions. The number of rows per partition and group then tells where each
    partition starts, so one group may hold any share of the rows.
    """
    ranked = (
        rows.repartitionByRange(group, *order)
        .sortWithinPartitions(group, *order)
        .checkpoint()  # fixes which row is where
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    parts = ranked.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        group, "_part", F.sum("_rows").over(whole).alias("size"),
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    return ranked.join(starts, [group, "_part"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


def hash_trees(leaves: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Hash the ``leaves(tree, place, size, digest, ...)`` of every tree up to its top.

    Returns the tops ``(tree, digest)``, and the leaves with their ``steps``: for each level up to the top the digests of the
    siblings ``before`` and ``after`` the node in its run, each as one text. Levels are written below ``path``.
    """
    spark, levels, nodes = leaves.sparkSession, [], leaves
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while True:
        slot = F.col("place") % FANOUT
        joined = nodes
        for k in range(1, FANOUT):
            siblings = nodes.select("tree", F.col("place").alias("_place"), F.col("digest").alias(f"_sibling{k}"))
            joined = joined.withColumn("_place", F.col("place") - slot + (slot + k) % FANOUT).join(siblings, ["tree", "_place"], "left")
        before, after = (
            # Going on from the node, slots past the run's last one start again at its first.
            F.concat(*[F.when((slot + k >= FANOUT) == wraps, F.coalesce(f"_sibling{k}", F.lit(""))).otherwise("") for k in range(1, FANOUT)])
            for wraps in (True, False)
        )
        step = F.when(F.col("size") > 1, F.array(F.struct(before.alias("before"), after.alias("after")))).otherwise(F.array().cast(STEPS))
        joined.select(*nodes.columns, step.alias("step")).write.parquet(f"{path}/{len(levels)}")
        levels.append(spark.read.parquet(f"{path}/{len(levels)}"))
        if largest <= 1:
            break
        largest = -(-largest // FANOUT)
        nodes = levels[-1].where((F.col("size") > 1) & (slot == 0)).select(
            "tree", F.floor(F.col("place") / FANOUT).alias("place"), F.ceil(F.col("size") / FANOUT).alias("size"),
            F.sha2(F.concat("digest", F.col("step")[0]["after"]), 256).alias("digest"),
        )
    tops, steps = None, None
    for level in reversed(levels):
        top = level.where("size = 1").select("tree", "digest")
        tops = top if tops is None else tops.union(top)
        if steps is None:
            steps = level.withColumnRenamed("step", "steps")
            continue
        above = steps.select("tree", F.col("place").alias("_parent"), F.col("steps").alias("_above"))
        steps = (
            level.withColumn("_parent", F.floor(F.col("place") / FANOUT))
            .join(above, ["tree", "_parent"], "left")
            .withColumn("steps", F.when(F.col("size") > 1, F.concat("step", "_above")).otherwise(F.col("step")))
            .drop("step", "_parent", "_above")
        )
    return tops, steps


def manifest(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Leaf, subroot, root and proof of every row of ``rows``.

    ``rows`` holds ``leaf``, the digest of each row (see ``row_digest``), the columns ``group`` and ``order``, and any others, which
    are kept (but replaced if they have the names of added ones). Adds ``subroot``, the top of the group's tree; ``root``; and ``steps``, the proof: the siblings' digests, level by
    level. Nulls are a group of their own, and come first. Rows equal in group and order are sorted by
    their digest, so the root never depends on how the table is stored. An empty table gives no rows.
    """
    path = scratch_path(rows.sparkSession, "manifest")
    groups = numbered(rows.groupBy(group).agg(F.lit(0).alias("_all")), "_all", [group]).select(
        F.col(group).alias("_group"), F.col("place").alias("tree"), F.col("size").alias("_groups")
    ).checkpoint()
    kept = [name for name in rows.columns if name not in ("leaf", "subroot", "root", "steps")]
    leaves = rows.select(F.col("leaf").alias("digest"), F.struct(*kept).alias("row"), F.col(group).alias("_group"), F.col(order).alias("_order"))
    leaves = leaves.join(groups.select("tree", F.col("_group").alias("_key")), F.col("_group").eqNullSafe(F.col("_key"))).drop("_group", "_key")
    tops, leaves = hash_trees(numbered(leaves, "tree", ["_order", "digest"]), f"{path}/leaves")
    subroots = tops.join(groups, "tree").select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.col("_groups").alias("size"), "digest")
    root, subroots = hash_trees(subroots, f"{path}/groups")
    root = root.first()
    above = subroots.select(F.col("place").alias("tree"), F.col("digest").alias("subroot"), F.col("steps").alias("_above"))
    return leaves.join(above, "tree").select(
        "row.*", F.col("digest").alias("leaf"), "subroot", F.lit(root.digest if root else None).cast("string").alias("root"),
        F.concat("steps", "_above").alias("steps"),
    )


def proof_digest(steps: str = "steps") -> Column:
    """SHA-256 of all digests of a proof."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded_root(leaf: Column, steps: str = "steps") -> Column:
    """The root that a row's digest and its proof lead to; the row is genuine if it equals the published root."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
