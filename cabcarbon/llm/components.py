"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.common import broadcast_if_small, store


def _flattened(parents: DataFrame) -> DataFrame:
    """(node, parent) with every parent replaced by the root above it."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        higher = store(parents.join(broadcast_if_small(above), "parent").select("node", F.col("above").alias("parent"),
                                                            (F.col("above") != F.col("parent")).alias("moved")),
                       "component-parents")
        parents = higher.select("node", "parent")
        if higher.filter("moved").isEmpty():
            return parents


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), two long columns.

    The component is the smallest node reachable.  In each step all nodes point
    to their smallest neighbour, pointers are followed to their roots and links
    are drawn between roots, at most half as many nodes as before.  Every step
    is stored, and joins read stored tables, so that adaptive execution can
    split a node with very many links.  No links give no rows.
    """
    links = store(links.select("a", "b").filter("a != b").distinct(), "component-links")
    labels = store(links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                   .select("node", F.col("node").alias("component")), "components")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = _flattened(store(both.groupBy(F.col("a").alias("node"))
                                   .agg(F.least("a", F.min("b")).alias("parent")), "component-parents"))
        labels = store(labels.join(broadcast_if_small(parents.withColumnRenamed("node", "component")), "component", "left")
                       .select("node", F.coalesce("parent", "component").alias("component")), "components")
        roots = [broadcast_if_small(parents.select(F.col("node").alias(x), F.col("parent").alias(f"root_{x}"))) for x in ("a", "b")]
        links = store(links.join(roots[0], "a").join(roots[1], "b")
                      .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).filter("a != b").distinct(),
                      "component-links")
    return labels
