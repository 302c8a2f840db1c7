"""Connected components by repeated min-label propagation with pointer jumping.

A node's label is the (rank, key) of a node in its component; it starts as the
node itself.  Each round, a node (1) takes the smallest label among itself and
its neighbours, then (2) jumps: it takes the label of the node its label names,
if smaller.  Propagation alone needs as many rounds as the component's
diameter, each a full pass over the edges; jumping shortens chains of labels
geometrically, so long paths settle in far fewer rounds.  At the fixed point
every edge joins equal labels, so each component carries the label of its
smallest node.  A round is two joins and a grouped ``min`` (partial
aggregation keeps a hub's many neighbours from meeting in one task; a label
shared by many nodes is a skewed join key, which adaptive execution splits).
Labels are checkpointed every round, which cuts the lineage and survives
executor loss; the loop ends when a round changes no label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir


def connected_components(
    edges: DataFrame,
    node_a: str = "a",
    node_b: str = "b",
    label_a: str = "label_a",
    label_b: str = "label_b",
) -> DataFrame:
    """Label every node that has an edge with the smallest rank in its component.

    ``edges`` holds one row per undirected edge: node keys ``node_a``/``node_b``
    and their ranks ``label_a``/``label_b`` (ranks may repeat across nodes;
    nodes are told apart by key, and equal ranks are ordered by key).  Returns
    (node, label, root) where label is the smallest rank of the node's component and root the node that has
    it, which tells apart components whose smallest ranks are equal.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    both = (
        edges.select(F.col(node_a).alias("src"), F.col(node_b).alias("dst"))
        .unionByName(edges.select(F.col(node_b).alias("src"), F.col(node_a).alias("dst")))
        .distinct()
        .checkpoint(eager=True)
    )
    nodes = edges.select(F.col(node_a).alias("node"), F.col(label_a).alias("rank")).unionByName(
        edges.select(F.col(node_b).alias("node"), F.col(label_b).alias("rank"))
    )
    labels = (
        nodes.groupBy("node")
        .agg(F.min("rank").alias("rank"))
        .select("node", F.struct("rank", "node").alias("lab"))
        .checkpoint(eager=True)
    )
    while True:
        offered = (
            both.join(labels.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("lab").alias("offer"))
        )
        spread = labels.join(offered, "node", "left").select(
            "node", F.col("lab").alias("old"), F.least("lab", F.coalesce("offer", "lab")).alias("lab")
        )
        targets = spread.select(F.col("node").alias("target"), F.col("lab").alias("target_lab"))
        jumped = (
            spread.join(targets, F.col("lab.node") == F.col("target"), "left")
            .select(
                "node",
                F.least("lab", F.coalesce("target_lab", "lab")).alias("lab"),
                "old",
            )
            .withColumn("__changed", F.col("lab") != F.col("old"))
            .drop("old")
            .checkpoint(eager=True)
        )
        changed = jumped.where(F.col("__changed")).count()
        labels = jumped.drop("__changed")
        if changed == 0:
            return labels.select("node", F.col("lab.rank").alias("label"), F.col("lab.node").alias("root"))
