"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``root``, the smallest node it is connected to.

    ``links`` has columns ``a`` and ``b``.  Each pass hangs every node's
    larger neighbours, then its smaller ones, on the smallest neighbour, until
    all components are stars.  Smallest neighbours are found by aggregation,
    so a node with very many links is never gathered in one place.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = materialize(links, "components"), None
    while True:
        mark = tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
        if mark == before or not mark[0]:
            break
        before = mark
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = materialize(large, "components")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("link"))
        links = materialize(small.select("link.*").where("a <> b").distinct(), "components")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
