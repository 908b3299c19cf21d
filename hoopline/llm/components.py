"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node on a link; the component is its smallest node.

    ``links`` has columns ``a`` and ``b`` of one type. Each pass hangs the neighbours of
    every node under the smallest node among them, first the larger neighbours, then the
    smaller ones, until all hang under the smallest of their component. Minima are
    aggregated before the shuffle, so a node with very many links costs one row a task.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = links.checkpoint(), None
    while (now := _fingerprint(links)) != before:
        if not now[0]:
            break
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = (links.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
                 .select("l.*").where("a != b").distinct().checkpoint())
    # Written out, as callers join it several times and each use would repeat this step in their plans.
    return (links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("component")),
                                           F.struct(F.col("b").alias("node"), F.col("b").alias("component")))).alias("l"))
            .select("l.*").distinct().checkpoint())


def join_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components of ``groups``, a result of ``connected_components``, joined along more links.

    Components go in as one link a node, so links found earlier are not followed again. Without new
    links ``groups`` stands as it is.
    """
    links = links.checkpoint()
    if links.isEmpty():
        return groups
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links.select("a", "b")))
