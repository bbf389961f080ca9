"""Connected components of an undirected graph of links, by alternating star steps.

Each step points nodes at the smallest node they know of, until every component
is a star around its smallest node (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014).  A step is one aggregation and one join; no
component is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biaslens.llm.tables import StepTables


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest node of its neighbourhood."""
    both = edges.union(edges.select(F.col("low"), F.col("high")).toDF("high", "low"))
    least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = both.join(least, both["high"] == least["node"]).where("low > high")
    return moved.select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    moved = edges.join(least, edges["high"] == least["node"]).where("low > least")
    rest = moved.select(F.col("low").alias("high"), F.col("least").alias("low"))
    return rest.union(least.select(F.col("node").alias("high"), F.col("least").alias("low"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % (1 << 40))).first())


def components(links: DataFrame, tables: StepTables) -> DataFrame:
    """The component of every node that has a link.

    ``links`` has two columns of node ids (long); direction, repeats and links of a
    node to itself do not matter, links with a null end are left out.  Returns
    ``node`` and ``component``, the smallest node that can be reached; an empty
    table for no links.
    """
    a, b = (links[c] for c in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = tables.write(edges.distinct(), "links")
    before, now = None, _state(edges)
    while now != before and now[0]:
        wide = tables.write(_large_star(edges), "large-star")
        tables.discard(edges)
        edges = tables.write(_small_star(wide), "small-star")
        tables.discard(wide)
        before, now = now, _state(edges)
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(edges.select("low", "low").distinct())
