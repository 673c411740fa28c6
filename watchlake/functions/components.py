"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b, of one type).

    ``component`` is the smallest node that can be reached. Links from a node to itself,
    repeated links and links with a NULL end are ignored; a node with no other link is
    absent from the result.

    Each pass moves the neighbours of every node to its smallest neighbour, first the
    larger ones, then the smaller ones, until each component is a star around its
    smallest node. The number of passes grows with the logarithm of a component's
    diameter. Minima are aggregated before the shuffle and no node's neighbours are
    ever gathered in one place.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                         F.least("a", "b").alias("low")).distinct()
    links, before = stage(links, "links"), None
    while (now := _fingerprint(links)) != before:
        links, before = stage(_contract(links), "links"), now
    return links.select("node", F.col("low").alias("component")).union(
        links.select("low", "low").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())


def _contract(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "node")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("low"))
    larger = (both.where("other > node").join(least, "node")
              .select(F.col("other").alias("node"), F.least("node", "low").alias("low")).distinct())
    least = larger.groupBy("node").agg(F.min("low").alias("least"))
    smaller = larger.join(least, "node").select(
        F.explode(F.array(F.struct("node", F.col("least").alias("low")),
                          F.struct(F.col("low").alias("node"), F.col("least").alias("low")))).alias("link"))
    return smaller.select("link.*").where("node <> low").distinct()
