"""Distributed connected components, for graphs that need not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcard.cluster import checkpoint
from riskcard.llm.frames import find_hot_keys, look_up_evenly


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its component's smallest node, the ``root``.

    Roots are omitted from the output. Every edge is directed to its smaller endpoint, and a node's
    smallest target is its parent. Each iteration redirects the parent edge to the grandparent
    (pointer jumping) and moves the node's other edges to the parents of their endpoints. The edge
    count never grows, and the graph converges to one star per component.

    Joins are salted, so no task gets all edges of a high-degree node, such as a large star's root.
    """
    src, dst = (F.col(name) for name in edges.columns)
    links = edges.where(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("target")
    )
    links = checkpoint(links.distinct().withColumn("moved", F.lit(True)))
    while links.where("moved").count():
        parents = checkpoint(links.groupBy("node").agg(F.min("target").alias("parent")))
        is_parent_edge = F.col("target") == F.col("parent")
        src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        dst = F.coalesce("onward", "target")
        hot_keys = find_hot_keys(links.select(F.explode(F.array("node", "target"))))
        with_parent = look_up_evenly(links, parents, "node", hot_keys)
        links = checkpoint(
            look_up_evenly(
                with_parent, parents.toDF("target", "onward"), "target", hot_keys
            )
            .where(src != dst)
            .groupBy(
                F.greatest(src, dst).alias("node"), F.least(src, dst).alias("target")
            )
            .agg(F.bool_or(~is_parent_edge | F.isnotnull("onward")).alias("moved"))
        )
    return links.select("node", F.col("target").alias("root"))
