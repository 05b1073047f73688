"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytrace.session import stored


def linked_groups(items: DataFrame, links: DataFrame) -> DataFrame:
    """``id`` and ``group``, the smallest id that can be reached, for every row of ``items`` (``id``).

    ``links`` has pairs of ids (``a``, ``b``), each in both directions. In each step an
    item takes the smallest group among its neighbours, and then the group which that
    one belongs to, so long chains close quickly. Only the number of changes reaches Spark's driver.
    """
    groups = stored(items.select("id", F.col("id").alias("group")), "groups")
    while True:
        near = links.join(groups, links["b"] == groups["id"]).groupBy("a").agg(F.min("group").alias("near"))
        taken = groups.join(near, groups["id"] == near["a"], "left").select("id", F.col("group").alias("old"), F.least("group", "near").alias("new"))
        above = groups.select(F.col("id").alias("new"), F.col("group").alias("above"))
        moved = stored(taken.join(above, "new").select("id", "old", F.least("new", "above").alias("group")), "groups")
        groups = moved.select("id", "group")
        if moved.where(F.col("group") != F.col("old")).isEmpty():
            return groups
