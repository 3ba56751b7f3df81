"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.sources.tables import stored_copy


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least reachable node, for all nodes that differ from it.

    ``links`` has two columns of node ids and no NULLs. Each step points every
    node's neighbours at the least node among them, first the larger neighbours
    and then the others, until all links are stars around the least node. The
    links stay in tables of the cluster throughout.
    """
    first, second = links.columns
    edges = links.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("component"))
    edges = stored_copy(edges.where("node != component").distinct(), "links")
    while True:
        both = edges.unionAll(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        centred = stored_copy(_towards_least(both).where("node > component").distinct(), "links")
        linked = stored_copy(_towards_least(centred, keep_centre=True).where("node > component").distinct(), "links")
        if linked.exceptAll(edges).isEmpty() and edges.exceptAll(linked).isEmpty():
            return linked
        edges = linked


def _towards_least(edges: DataFrame, keep_centre: bool = False) -> DataFrame:
    """Links from each node's neighbours to the least of the node and its neighbours.

    Without ``keep_centre`` only neighbours above the node are linked; with it,
    ``edges`` has only neighbours below, and the node itself is linked too.
    """
    least = edges.groupBy(F.col("node").alias("centre")).agg(F.min("component").alias("least"))
    around = edges.join(least, F.col("node") == F.col("centre"))
    to = F.least("centre", "least")
    if not keep_centre:
        return around.where("component > centre").select(F.col("component").alias("node"), to.alias("component"))
    below = around.select(F.col("component").alias("node"), to.alias("component"))
    return below.unionAll(least.select(F.col("centre").alias("node"), to.alias("component")))
