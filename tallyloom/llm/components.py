"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import SkewedKeys, skew_join
from tallyloom.runtime import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, identified by its minimum node id.

    The minimum node itself has no output row. Each iteration links a node's lower-id neighbors to the smallest of
    them, and links the node to that neighbor's own minimum neighbor (Liu and Tarjan, 2019). This converges in a
    logarithmic number of iterations and never increases the edge count. Each iteration is materialized.
    """
    endpoints = [
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("parent"),
    ]
    edges = materialize(
        edge_list.select(*endpoints).filter("node != parent").distinct()
    )
    while True:
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
        skewed_keys = SkewedKeys(
            edges.select(F.explode(F.array("node", "parent")).alias("node"))
        )
        other_parents = skew_join(edges, min_parents, ["node"], hot=skewed_keys).filter(
            "parent != least"
        )
        grandparents = skew_join(
            min_parents.toDF("child", "node"),
            min_parents,
            ["node"],
            "left",
            skewed_keys,
        )
        relinked_edges = other_parents.selectExpr(
            "parent AS node", "least AS parent", "true AS moved"
        ).union(
            grandparents.selectExpr(
                "child", "coalesce(least, node)", "least IS NOT NULL"
            )
        )
        next_edges = materialize(
            relinked_edges.groupBy("node", "parent").agg(F.max("moved").alias("moved"))
        )
        edges = next_edges.drop("moved")
        if next_edges.filter("moved").isEmpty():
            return edges.toDF("node", "component")
