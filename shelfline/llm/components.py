"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.staging import look_up, saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns ``a``, ``b``), where
    ``root`` is the smallest node that can be reached.

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, at the smallest node it knows. The
    number of rounds grows with the logarithm of the graph's size, links never
    grow in number, and each round is saved. Nulls and self-links are left out.
    """
    links = _tidy(links)
    links = saved(links, "links")
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m"))
        links = _tidy(
            look_up(both, lowest, "a", "inner").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        )
        lowest = links.groupBy("a").agg(F.min("b").alias("m"))
        links = saved(
            _tidy(
                look_up(links, lowest, "a", "inner")
                .select(F.inline(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))
            ),
            "links",
        )
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``a`` to its smaller node ``b``."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
