"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialtext.llm.tables import saved


def _toward_least(links: DataFrame) -> DataFrame:
    """Point each node's neighbours, and the node itself, at the least of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return links.join(least, "u").select("u", "v", "m")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def components(links: DataFrame) -> DataFrame:
    """Label linked nodes with the least node of their component.

    ``links`` has two columns of node numbers; direction, repeats and self
    links do not matter, and a link with a null end is ignored. Returns
    ``node`` and ``root``, one row per node with a link to another node. Each
    round replaces links by links to a nearer minimum and writes them to the
    shared checkpoint folder; the number of rounds grows with the logarithm
    of the longest chain, and no step gathers a component in one place.
    """
    a, b = links.columns
    links = saved(links.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_toward_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u != v").distinct())
        small = _toward_least(large)
        ends = F.explode(F.array("u", "v")).alias("u")
        links = saved(small.select(ends, F.col("m").alias("v")).where("u != v").distinct(), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
