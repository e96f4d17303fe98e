"""Connected components of a graph whose links live in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import stage_table


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has two bigint columns ``a`` and ``b``; order, repeats and loops
    do not matter, and links with a NULL end are ignored.  Returns ``node`` and
    ``component`` for every node that has a link to another one.

    Each pass replaces links by links to smaller neighbours (large-star, then
    small-star steps), which turns every component into a star around its
    smallest node after a number of passes that grows with the logarithm of its
    size.  Only aggregates and joins are used, and every pass is written to the
    shared folder, so no task or driver holds a component.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stage_table(links.distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stage_table(large.distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stage_table(small.union(least).distinct(), "links")
