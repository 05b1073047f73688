"""Vector searches against brute force, and shards within their limit."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from citytrace.llm import neighbours, sharding, topk


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 16))
    found = centres[rng.integers(0, 12, 900)] + 0.4 * rng.normal(size=(900, 16))
    found[100:140] = found[100]
    return found


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(2000, None), (2010, [1.0, None] + [0.0] * 14), (2020, [float("nan")] * 16), (2030, [float("inf")] * 16), (2040, [])]
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>").repartition(4)


def _exact(vectors: np.ndarray, queries: range, k: int) -> list[tuple]:
    scores, ids = vectors @ vectors.T, np.arange(len(vectors))
    return [(q, int(v)) for q in queries for v in [v for v in np.lexsort((ids, -scores[q])) if v != q][:k]]


def test_largest_products_are_exact(table, vectors):
    found = topk.largest_products(table, F.col("id") % 10 == 0, k=10, block=64).orderBy("query_id", "rank").collect()
    whole = np.floor(1024 * vectors).astype(np.int64)
    assert [(r.query_id, r.vec_id) for r in found] == _exact(whole, range(0, 900, 10), 10)
    assert all(r.score == whole[r.query_id] @ whole[r.vec_id] for r in found)


def test_large_components_take_part(spark):
    # Made-up vectors: products of 2**64 that cancel out, and a score beyond 64 bits.
    big = float(2**22)
    found = [(0, [big, big, 1.0]), (1, [big, -big, 2.0]), (2, [-big, big, 5.0]), (3, [0.0, 0.0, 4.0]), (4, [200000.0, 0.0, 0.0])]
    rows = spark.createDataFrame(found, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in topk.largest_products(rows, F.col("id") == 0, scale=1024).orderBy("rank").collect()]
    scores = {i: sum(int(1024 * x) * int(1024 * y) for x, y in zip(found[0][1], vector)) for i, vector in found[1:]}
    assert scores[4] < 2**63
    assert got == [(0, rank, i, scores[i]) for rank, i in enumerate(sorted(scores, key=lambda i: (-scores[i], i)), 1)]
    with pytest.raises(Exception, match="does not fit a 64-bit integer"):
        topk.largest_products(rows.union(rows.where("vec_id = 0").selectExpr("9L", "embedding")), F.col("id") == 0).collect()


def test_neighbours_reach_the_wanted_share(table, vectors):
    found = neighbours.nearest(table, F.col("id") % 10 == 0, k=20, block=32).collect()
    want = set(_exact(vectors, range(0, 900, 10), 20))
    assert len(found) == len(want) and len({(r.query_id, r.vec_id) for r in found} & want) >= 0.9 * len(want)
    assert all(abs(r.score - vectors[r.query_id] @ vectors[r.vec_id]) < 1e-9 for r in found)


def test_searches_of_empty_tables(table):
    assert topk.largest_products(table.limit(0), F.lit(True)).count() == 0 == neighbours.nearest(table.limit(0), F.lit(True)).count()


def test_hilbert_curve_steps_to_adjacent_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_shards_fit_and_only_full_buckets_split(docs, rows, tmp_path):
    limit = 3000
    found = sharding.assign_shards(docs, limit).toPandas()
    assert sorted(found.doc_id) == [row[0] for row in rows]
    sizes = found.groupby("shard").n_bytes.agg(["sum", "count"])
    assert ((sizes["sum"] <= limit) | (sizes["count"] == 1)).all()
    for shard in sizes.index[sizes.index != ""]:  # the bucket that was split held too much
        assert found[found.shard.str.startswith(shard[:-1])].n_bytes.sum() > limit
    assert sharding.assign_shards(docs.limit(0), limit).count() == 0
    sharding.write_shards(docs, str(tmp_path / "shards"), limit)
    assert docs.sparkSession.read.parquet(str(tmp_path / "shards")).count() == len(rows)


def test_texts_above_the_limit_leave_other_shards_alone(spark):
    # Made-up texts: three above the limit among many small ones.
    texts = spark.range(3000).selectExpr("id AS doc_id", "repeat('x', IF(id % 1000 = 7, 5000, 10)) AS text")
    found = sharding.assign_shards(texts, 2000).toPandas()
    assert sorted(found.doc_id) == list(range(3000))
    sizes = found.groupby("shard").agg(total=("n_bytes", "sum"), said=("shard_bytes", "first"), largest=("n_bytes", "max"), count=("doc_id", "size"))
    assert (sizes.total == sizes.said).all() and ((sizes.total <= 2000) | (sizes["count"] == 1)).all()
    assert sizes["count"].median() > 20
    names = sorted(sizes.index)
    assert not any(later.startswith(name) for name, later in zip(names, names[1:]))
