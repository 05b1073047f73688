"""Shared steps of the vector searches: usable vectors, blocks of them, best matches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows with a key whose vector has finite components only."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    doubles = F.col(vector).cast("array<double>").alias("vector")
    return rows.select(F.col(key).alias("id"), doubles).where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows of a matrix; shorter ones are filled up with zeros."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of exactly ``size``, but for the last one."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        while count + batch.num_rows >= size:
            part = batch.slice(0, size - count)
            yield pa.concat_batches([*held, part])
            batch, held, count = batch.slice(size - count), [], 0
        held, count = [*held, batch], count + batch.num_rows
    if count:
        yield pa.concat_batches(held)


class Best:
    """The ``k`` best matches of each query among those added: highest score first, then smallest id."""

    def __init__(self, k: int, kind: type):
        self.k = k
        self.query, self.id, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, kind)

    def add(self, query: np.ndarray, id: np.ndarray, score: np.ndarray) -> None:
        query, id, score = (np.concatenate(x) for x in ((self.query, query), (self.id, id), (self.score, score)))
        order = np.lexsort((id, -score, query))
        query, id, score = query[order], id[order], score[order]
        new = np.ones(len(query), bool)
        new[1:] = (query[1:] != query[:-1]) | (id[1:] != id[:-1]) | (score[1:] != score[:-1])
        query, id, score = query[new], id[new], score[new]
        first = np.searchsorted(query, query)
        kept = np.arange(len(query)) - first < self.k
        self.query, self.id, self.score = query[kept], id[kept], score[kept]

    def batch(self, names: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self.query), pa.array(self.id), pa.array(self.score)], names=names)


def ranked(matches: DataFrame, k: int) -> DataFrame:
    """Top ``k`` of ``query_id``, ``vec_id``, ``score`` rows for each query, with ``rank`` from 1."""
    once = matches.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
