"""Connected components of an edge list, as rounds of joins and aggregations.

Each node starts labelled by itself.  In a round every node takes the smallest label among itself and its
neighbours, hands it on to the node that its old label names, and then takes the label of its label.  The
second step lets whole trees move at once, so the rounds grow with the logarithm of the longest path, in
whatever order its nodes are numbered.  Labels only decrease and always name a node of the same component;
when none changes, each node has its component's smallest node.

All minima are partial aggregations, so a node with millions of edges is combined where it is read.  Each
round's labels are checkpointed into the session's checkpoint folder: the lineage stays one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node named in ``edges``; component = smallest node in it.

    ``edges`` are undirected; self-loops are allowed and are the way to add an isolated node.  Node
    ids may be of any orderable type.  Null endpoints are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    # Both directions plus a self-loop per node, so that a node's own label takes part in its minimum.
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")),
                   F.struct("a", F.col("a").alias("b")), F.struct(F.col("b").alias("a"), "b"))
    both = pairs.select(F.inline(ends)).distinct().checkpoint(eager=True)
    labels = both.groupBy("a").agg(F.min("b").alias("label")).withColumnRenamed("a", "node").checkpoint(eager=True)
    while True:
        smallest = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("new"))
        told = smallest.join(labels, smallest["a"] == labels["node"]).select(
            F.inline(F.array(F.struct(F.col("node"), F.col("new").alias("label")), F.struct(F.col("label").alias("node"), F.col("new").alias("label"))))
        )
        told = told.groupBy("node").agg(F.min("label").alias("label"))
        jumped = (
            told.alias("n")
            .join(told.alias("p"), F.col("n.label") == F.col("p.node"))
            .join(labels.alias("old"), F.col("n.node") == F.col("old.node"))
            .select(F.col("n.node").alias("node"), F.col("p.label").alias("label"), (F.col("p.label") != F.col("old.label")).alias("moved"))
        ).checkpoint(eager=True)
        labels = jumped.select("node", "label")
        if jumped.where("moved").isEmpty():
            return labels.withColumnRenamed("label", "component")
