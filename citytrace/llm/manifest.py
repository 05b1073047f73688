"""Merkle manifest of a table: digests that prove each row's content against one root.

Rows are the leaves of one tree for each group, and the groups' top nodes are the
leaves of one tree above them. A node covers an interval of leaf ranks. Its
ancestors are the nodes whose intervals contain its own, and its siblings are
what is left of the parent's interval without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citytrace.llm.common import read_table, stored

#: Nodes that share a parent.
FAN_OUT = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def row_digest(*columns: F.Column) -> F.Column:
    """Hex SHA-256 of a row: each value as its UTF-8 length, ``:`` and its text, or ``-`` if null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _joined(nodes: F.Column) -> F.Column:
    return F.array_join(F.transform(nodes, lambda node: node.hash), "")


def ranked_leaves(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``first`` and ``last`` (the leaf's rank in its group, from 0) and ``total`` (leaves of the group).

    Rows are range-partitioned and sorted there; a rank is the place in the
    partition plus the group's rows in earlier partitions. So a group of any size
    spreads over many tasks.
    """
    by = [F.col(group), *map(F.col, order)]
    placed = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("place", F.monotonically_increasing_id())
    placed = stored(placed.withColumn("part", F.shiftright("place", 33)), "leaves")
    parts = placed.groupBy(group, "part").agg(F.count("*").alias("rows"), F.min("place").alias("start"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("start")
    parts = parts.select(group, "part", before.alias("before"), F.sum("rows").over(Window.partitionBy(group)).alias("total"))
    ranked = placed.join(parts, [group, "part"]).withColumn("first", F.col("place") + F.col("before"))
    return ranked.withColumn("last", F.col("first")).drop("place", "part", "before")


def _parents(nodes: DataFrame, group: str, level: int) -> DataFrame:
    """Nodes of the next level over those groups that still have several."""
    several = nodes.where(F.col("total") > FAN_OUT**level)
    run = F.expr(f"first div {FAN_OUT ** (level + 1)}")
    children = F.array_sort(F.collect_list(F.struct("first", "last", "hash")))
    runs = several.groupBy(group, "total", run.alias("run")).agg(F.min("first").alias("first"), F.max("last").alias("last"), children.alias("children"))
    return runs.drop("run").withColumn("hash", F.sha2(_joined(F.col("children")), 256))


def with_proofs(leaves: DataFrame, group: str) -> tuple[DataFrame, DataFrame]:
    """Ranked ``leaves`` (with ``hash``) and their ``path`` and ``top``; and each group's ``top``, the hash of its last remaining node.

    ``path`` has one entry for each ancestor, lowest first: the joined hashes of the
    siblings to the ``left`` and to the ``right`` below it.
    """
    most = leaves.agg(F.max("total")).first()[0] or 0
    levels = [leaves]
    while most > FAN_OUT ** (len(levels) - 1):
        levels.append(stored(_parents(levels[-1], group, len(levels) - 1), "nodes"))
    no_path = F.expr("cast(array() as array<struct<left: string, right: string>>)")
    above = tops = None
    for level, nodes in reversed(list(enumerate(levels))):
        top = nodes.where(F.col("total") <= FAN_OUT**level).withColumn("path", no_path).withColumn("top", F.col("hash"))
        tops = top.select(group, "top") if tops is None else tops.unionAll(top.select(group, "top"))
        if above is not None:
            top = top.unionByName(_below(nodes.where(F.col("total") > FAN_OUT**level), above, group, level))
        above = top
    return above, tops


def _below(nodes: DataFrame, above: DataFrame, group: str, level: int) -> DataFrame:
    """``nodes`` with the ancestors of the parent whose interval contains theirs; both meet in buckets as wide as a parent."""
    width = FAN_OUT ** (level + 1)
    parents = above.select(
        F.col(group).alias("_group"), F.expr(f"first div {width}").alias("_bucket"), F.col("first").alias("_first"), F.col("last").alias("_last"),
        F.col("children").alias("_children"), F.col("path").alias("_path"), "top",
    )
    contained = (F.col("_first") <= F.col("first")) & (F.col("last") <= F.col("_last"))
    found = nodes.join(parents, (F.col(group) == F.col("_group")) & (F.expr(f"first div {width}") == F.col("_bucket")) & contained)
    left = F.filter("_children", lambda node: node.last < F.col("first"))
    right = F.filter("_children", lambda node: node.first > F.col("last"))
    step = F.struct(_joined(left).alias("left"), _joined(right).alias("right"))
    return found.select(*nodes.columns, F.concat(F.array(step), F.col("_path")).alias("path"), "top")


def folded(leaf: F.Column, path: F.Column) -> F.Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256))


def manifest(rows: DataFrame, leaf: F.Column, group: str, order: str, received: F.Column | None = None) -> DataFrame:
    """``order``, ``leaf``, ``subroot``, ``root``, ``path`` and ``folded_root`` of every row.

    Each value of ``group`` has a tree of its own, with its leaves by ascending
    ``order``; null is one more group, and the first. Rows equal in ``order`` follow
    by their leaf, so that equal tables have equal roots. Null orders come first.
    An empty table gives no rows. ``folded_root`` is what the ``received`` digest of a row
    (its leaf, if not given) leads to; it equals ``root`` only for an unchanged row.
    Other columns are ignored.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))  # "-" sorts before "="
    columns = {"tree": name, "key": F.col(order), "hash": leaf, "received": leaf if received is None else received}
    leaves = ranked_leaves(rows.select(*(column.alias(label) for label, column in columns.items())), "tree", "key", "hash")
    proofs, tops = with_proofs(leaves, "tree")
    trees = ranked_leaves(tops.select("tree", F.col("top").alias("hash"), F.lit(0).alias("forest")), "forest", "tree")
    upper = with_proofs(trees, "forest")[0].select("tree", F.col("path").alias("upper"), F.col("top").alias("root"))
    found = proofs.join(upper, "tree").withColumn("path", F.concat("path", "upper"))
    return found.select(
        F.col("key").alias(order), F.col("hash").alias("leaf"), F.col("top").alias("subroot"), "root", "path",
        folded(F.col("received"), F.col("path")).alias("folded_root"),
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the manifest, with one tree for each language, and whether its received copy verifies.

    The copy to verify lacks the capital letters of each third document, by checksum of the id.
    """
    docs = read_table(spark, data_dir, "documents")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", _UPPER, _LOWER)).otherwise(F.col("text"))
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    found = manifest(docs, row_digest(*fields, F.col("text")), "lang", "doc_id", row_digest(*fields, altered))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step.left, step.right)), "")
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
