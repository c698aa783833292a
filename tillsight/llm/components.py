"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import checkpointed


def _to_lowest(links: DataFrame) -> DataFrame:
    """Point every node and its lower neighbours at the lowest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def _higher_to_lowest(links: DataFrame) -> DataFrame:
    """Point every node's higher neighbours at the lowest node next to it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return (both.join(lowest, "a").filter("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id in the links ``(a, b)``, where the
    component is the smallest id that can be reached.

    Links are replaced, over a few passes, by links to lower ids until every
    id points straight at its component.  Each pass only groups by id and
    joins, so a component may hold any share of all ids; the number of passes
    grows with the logarithm of the longest chain.  An id's own row is
    included for the smallest id too.
    """
    links = (links.filter("a != b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links, before = checkpointed(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = checkpointed(_to_lowest(_higher_to_lowest(links)))
    members = links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return members.unionByName(roots)
