"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _toward_least(edges: DataFrame, downward: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them (or to the node, if that is less).

    ``downward`` takes only neighbours below the node and links them and the node itself; otherwise
    all neighbours count and those above the node are linked. Edges have a > b.
    """
    if downward:
        least = edges.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("least"))
        moved = edges.join(least, edges["a"] == least["n"]).select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.where("a > b").unionByName(least.select(F.col("n").alias("a"), F.col("least").alias("b"))).distinct()
    both = edges.select(F.col("a").alias("n"), F.col("b").alias("other")).union(edges.select("b", "a"))
    least = both.groupBy("n").agg(F.least(F.min("other"), F.first("n")).alias("least"))
    above = edges.select(F.col("b").alias("n"), F.col("a").alias("other"))
    return above.join(least, "n").select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (two columns); a component is named by its least node.

    Alternates between linking the neighbours above a node and those below it to their least one,
    until every component is a star. Each turn is kept in the shared checkpoint folder. A node with
    very many neighbours is one row in the aggregation and an ordinary skewed key in the join. NULL
    nodes and links of a node to itself are ignored; repeated links do no harm.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    links, before = links.distinct().checkpoint(), None
    state = lambda e: e.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(hash(a, b))")).first()
    while (now := state(links)) != before:
        before = now
        links = _toward_least(_toward_least(links, False), True).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions the least label of their groups; every label is the position of a root."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != (up := labels[labels])).any():
            labels[:] = up
