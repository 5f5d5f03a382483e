"""Connected components of a link table, computed in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactum.llm.storage import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """The components of ``links`` (``a``, ``b``): ``component``, the smallest node, for every other ``node``.

    Alternates two steps until the links no longer change: every node's
    larger neighbours are linked to its smallest neighbour, then its smaller
    ones. The links end as one star per component, after a number of passes
    that grows with the logarithm of the longest chain. Neighbourhoods are
    only aggregated, never gathered, so one node may hold any share of them.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    before = None
    while (now := _state(links)) != before:
        before = now
        near = _both_ways(links)
        smallest = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = near.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .where("a <> b").distinct()
        smallest = links.groupBy("a").agg(F.min("b").alias("m"))
        links = links.join(smallest, "a")
        links = stored(links.select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(links.select("a", F.col("m").alias("b"))).where("a <> b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
