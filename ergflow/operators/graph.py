"""Connected components as DataFrame joins and aggregations.

Each round first hooks every node's larger neighbours onto its smallest neighbour, then does
the same for the smaller ones, until the links form one star per component. Paths shorten by
halving, so the number of rounds grows with the logarithm of the longest path. There is no
round limit: the loop ends when a round changes nothing.

Each round cuts the lineage with a reliable checkpoint (to the shared
``spark.checkpoint.dir``), so a lost executor recomputes one round, not all. No neighbour
list is ever gathered: minima are partial aggregations, and adaptive skew-join splitting
handles a node with very many links.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ergflow.session import checkpoint_root

log = logging.getLogger(__name__)


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that has a link to another node.

    ``component`` is the smallest node reachable. Nulls and links of a node with itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    pairs = (
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("component"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") != F.col("component")))
        .distinct()
        .checkpoint()
    )
    state, rounds = None, 0
    while state != (now := _state(pairs)):
        state, rounds = now, rounds + 1
        both = pairs.union(pairs.select("component", "node"))
        lowest = both.groupBy("node").agg(F.least("node", F.min("component")).alias("low"))
        hooked = both.join(lowest, "node").where("component > node").select(F.col("component").alias("node"), F.col("low").alias("component")).distinct()
        lowest = hooked.groupBy("node").agg(F.min("component").alias("low"))
        pairs = (
            hooked.join(lowest, "node")
            .select(F.explode(F.array("node", "component")).alias("node"), F.col("low").alias("component"))
            .where("node != component")
            .distinct()
            .checkpoint()
        )
    log.info("components settled after %d rounds", rounds)
    return pairs


def _state(pairs: DataFrame) -> tuple:
    """Two numbers that change when the set of pairs does."""
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first())


def component_summary(nodes: DataFrame, edges: DataFrame, left: str, right: str) -> DataFrame:
    """Per left node: its component id (smallest left id), left and right node counts.

    ``nodes`` lists every left node, including those without edges, which form
    components of their own with no right nodes. All left nodes of one right node are
    linked to the smallest of them, which connects them without listing pairs.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(left, right).where(F.col(right).isNotNull()).distinct().checkpoint()
    centres = edges.groupBy(right).agg(F.min(left).alias("_centre"))
    labels = connected_components(edges.join(centres, right), left, "_centre")
    all_left = nodes.select(left).distinct().join(labels, F.col(left) == F.col("node"), "left").select(
        left, F.coalesce("component", F.col(left)).alias("component_id")
    )
    sizes = all_left.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_athletes"))
    rights = (
        centres.join(labels, F.col("_centre") == F.col("node"), "left")
        .groupBy(F.coalesce("component", "_centre").alias("component_id"))
        .agg(F.count(F.lit(1)).alias("component_devices"))
    )
    return (
        all_left.join(sizes, "component_id")
        .join(rights, "component_id", "left")
        .select(
            left, "component_id", "component_athletes",
            F.coalesce("component_devices", F.lit(0)).cast("long").alias("component_devices"),
        )
    )
