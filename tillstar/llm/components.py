"""Connected components of a link table, computed with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)``; the root is the smallest node.

    Each pass hangs every node's larger neighbours on its smallest one, then
    does the same with the smaller neighbours, until only stars are left.
    Passes grow with the logarithm of the longest chain. A root with very many
    members is only ever a join key, which adaptive execution splits.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("u <> v").distinct())
    mark = _checksum(edges)
    while mark[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        larger = (both.join(lowest, "u").where("v > u")
                  .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = (larger.join(lowest, "u").where("v <> low")
                   .select(F.col("v").alias("u"), F.col("low").alias("v")))
        edges = cut_lineage(smaller.union(lowest).distinct())
        before, mark = mark, _checksum(edges)
        if mark == before:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
