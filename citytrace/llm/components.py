"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytrace.llm.common import stored


def _size(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first())


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links`` (``a``, ``b``).

    Each step hangs all neighbours of an id on the smallest one among them. Links
    stay in tables; only their number reaches the driver.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while before != (now := _size(links)):
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        hung = links.join(least, "a")
        links = hung.select(F.col("b").alias("a"), "m").where("a != m").union(least).toDF("a", "b").distinct()
        links = stored(links, "links")
    return links.union(links.select("b", "b")).toDF("id", "component").distinct()
