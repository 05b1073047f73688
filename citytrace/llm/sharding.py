"""Shards of bounded size by extendible hashing of the row key, with DataFrame functions only.

A directory of hash-bit prefixes says which shard a row belongs to. It starts
with one bucket; only buckets over the byte limit split, on the next bit of the
hash, until each fits. Sizes are first summed to fine prefixes, so the
directory grows with the number of shards and not with the number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytrace.llm.common import read_table, stored

MAX_BITS = 60


def _prefix(hash_column: str, bits: int) -> F.Column:
    """The first ``bits`` bits of a 64-bit hash."""
    return F.shiftrightunsigned(hash_column, 64 - bits)


def directory(sizes: DataFrame, limit: int, bits: int) -> DataFrame:
    """Buckets (``depth``, ``prefix``, ``bucket_bytes``, ``whole``) covering every row of ``sizes``.

    ``sizes`` has ``hash`` and ``n_bytes``. ``whole`` is false where even ``bits``
    bits leave a bucket too large although it holds different hashes.
    """
    leaves = sizes.groupBy(_prefix("hash", bits).alias("leaf")).agg(
        F.sum("n_bytes").alias("n_bytes"), F.min("hash").alias("low"), F.max("hash").alias("high")
    )
    up = F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")
    nodes = (
        leaves.select("*", up)
        .withColumn("prefix", F.expr(f"shiftrightunsigned(leaf, {bits} - depth)"))
        .groupBy("depth", "prefix")
        .agg(F.sum("n_bytes").alias("bucket_bytes"), F.min("low").alias("low"), F.max("high").alias("high"))
        .withColumn("fits", (F.col("bucket_bytes") <= limit) | (F.col("low") == F.col("high")))
    )
    nodes = stored(nodes, "directory")
    split = nodes.where(~F.col("fits")).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("above"))
    reached = nodes.withColumn("above", F.shiftright("prefix", 1)).join(split, ["depth", "above"], "left_semi")
    root = nodes.where("depth = 0")
    return (
        reached.select(root.columns)
        .union(root)
        .where(F.col("fits") | (F.col("depth") == bits))
        .select("depth", "prefix", "bucket_bytes", F.col("fits").alias("whole"))
    )


def assign_shards(rows: DataFrame, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8 size of the text), ``shard`` (its hash-bit prefix) and ``shard_bytes``.

    One row for each input row; a null text has 0 bytes; other columns are
    ignored. The texts of a shard have at most ``limit`` bytes together. Rows of
    one key stay together, so a shard of a single key may exceed it. An empty
    table has no shards.
    """
    sizes = stored(
        rows.select(
            F.col(key), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), F.xxhash64(key).alias("hash")
        ),
        "sizes",
    )
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    bits = min(MAX_BITS, 4 + max(0, math.ceil(math.log2(max(1, total / limit)))))
    buckets, crowded = stored(directory(sizes, limit, bits), "buckets"), sizes
    while bits < MAX_BITS and not (full := buckets.where("not whole")).isEmpty():
        # Only rows of buckets that are still too large look at further bits.
        crowded = crowded.withColumn("prefix", _prefix("hash", bits)).join(full, "prefix", "left_semi").select(sizes.columns)
        bits = min(MAX_BITS, bits + 8)
        buckets = stored(buckets.where("whole").union(directory(crowded, limit, bits)), "buckets")
    # Rows meet buckets on the bits that all buckets have, and of the few with equal ones take their own.
    shared = buckets.agg(F.min("depth")).first()[0] or 0
    named = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(prefix), depth, '0')"))
    shards = buckets.select(
        "depth", "prefix", F.expr(f"shiftrightunsigned(prefix, depth - {shared})").alias("start"),
        named.alias("shard"), F.col("bucket_bytes").alias("shard_bytes"),
    )
    leaves = sizes.withColumn("leaf", _prefix("hash", bits)).withColumn("start", F.shiftrightunsigned("leaf", bits - shared))
    own = F.expr(f"shiftrightunsigned(leaf, {bits} - depth) = prefix")
    return leaves.join(shards, (leaves["start"] == shards["start"]) & own).select(key, "n_bytes", "shard", "shard_bytes")


def write_shards(rows: DataFrame, path: str, limit: int, key: str = "doc_id", text: str = "text") -> None:
    """Write ``rows`` as Parquet below ``path``, one folder ``shard=<prefix>`` for each shard."""
    shards = assign_shards(rows, limit, key, text).select(F.col(key).alias("_key"), "shard").distinct()
    placed = rows.join(shards, rows[key].eqNullSafe(shards["_key"])).drop("_key")
    placed.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str, limit: int = 16 * 2**20) -> DataFrame:
    """Shard of every document, for shards of at most 16 MiB of text."""
    return assign_shards(read_table(spark, data_dir, "documents"), limit)
