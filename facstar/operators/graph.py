"""Connected components of a large, possibly skewed graph, as iterated DataFrame joins.

Edges come from shared attributes as stars (each member linked to the smallest member), so a
value shared by many nodes yields one edge per node instead of all pairs. Labels start as the
node itself and take the smallest label across each edge, then jump to their label's label;
labels only decrease, and at the fixed point every node holds its component's smallest node.
Each round is checkpointed, so lineage stays short however many rounds run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facstar.session import checkpoint

def star_edges(memberships: DataFrame) -> DataFrame:
    """(node, value) memberships -> edges (src, dst) linking each member to the value's minimum."""
    roots = memberships.groupBy("value").agg(F.min("node").alias("root"))
    return (
        memberships.join(roots, "value")
        .where(F.col("node") != F.col("root"))
        .select(F.col("node").alias("src"), F.col("root").alias("dst"))
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node) and (src, dst) -> (node, component) with component = smallest node in it."""
    edges = checkpoint(edges.unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).distinct())
    labels = checkpoint(nodes.select("node", F.col("node").alias("label")))
    while True:  # labels only ever decrease, so this ends
        proposals = edges.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label"
        )
        lowered = labels.unionByName(proposals).groupBy("node").agg(F.min("label").alias("label"))
        parent = lowered.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = lowered.join(parent, "label", "left").select(
            "node", F.least("label", F.coalesce("grand", "label")).alias("label")
        )
        jumped = checkpoint(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
