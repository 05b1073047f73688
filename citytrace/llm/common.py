"""Shared helpers: reading tables, intermediate tables, Arrow text as numpy arrays."""

from __future__ import annotations

import ctypes
import os
import shutil
import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

import citytrace
from citytrace.session import fresh_path

_SHIPPED: set[str] = set()
#: Bits of a filter (16 MiB). A full filter lets everything pass, which costs time but no results.
FILTER_BITS = 27


def ship_package(spark: SparkSession) -> None:
    """Send this package to the application's Python workers, which need not have it installed."""
    context = spark.sparkContext
    if context.applicationId not in _SHIPPED:
        top = os.path.dirname(citytrace.__path__[0])
        context.addPyFile(shutil.make_archive(os.path.join(tempfile.mkdtemp(), "citytrace"), "zip", top, "citytrace"))
        _SHIPPED.add(context.applicationId)


def release_memory() -> None:
    """Give freed memory back to the system; a worker that waits for its next task would keep the most it ever used."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # the GNU C library has it
        trim(0)


def small_batches(batches: Iterator[pa.RecordBatch], size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes; what is made of a text can be many times its size."""
    for batch in batches:
        step = max(1, batch.num_rows * size // max(1, batch.nbytes))
        for first in range(0, batch.num_rows, step):
            yield batch.slice(first, step)


def map_batches(rows: DataFrame, function: Callable, schema: T.StructType | str) -> DataFrame:
    """``rows.mapInArrow`` in small batches, with this package at hand in the workers, which release their memory after each task."""
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(small_batches(batches))
        release_memory()

    return rows.mapInArrow(run, schema)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later jobs read the files instead of repeating the work, also when an
    executor is lost.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hashed_sample(rows: DataFrame, limit: int, salt: str, condition: str = "true", key: str = "doc_id") -> list[Row]:
    """The ``limit`` rows with the smallest hash of ``key`` among those that meet ``condition``.

    Tasks send rows below a bound on the hash only, so that what reaches the driver follows ``limit``, not the table.
    """
    order = F.xxhash64(F.col(key).cast("string"), F.lit(salt))
    share = 2 * limit / max(1, rows.count())
    while True:
        few = rows if share >= 1 else rows.where(order < F.lit(int((share - 0.5) * 2**64)))
        found = few.where(condition).orderBy(order, key).limit(limit).collect()
        if len(found) == limit or share >= 1:
            return found
        share *= 8


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each row's bounds in them (nulls are empty)."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, bounds, data = column.buffers()
    at = np.frombuffer(bounds, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], (at - at[0]).astype(np.int64)


def row_blocks(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Runs of whole rows (first, last + 1) of about ``size`` bytes each; a longer row stands alone."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last


def sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values[start:end]`` for each pair of bounds, in order and not overlapping; 0 where empty."""
    out = np.zeros(len(starts), np.float64)
    full = np.flatnonzero(ends > starts)
    if len(full):
        cuts = np.column_stack([starts[full], ends[full]]).ravel()
        padded = np.append(values, values.dtype.type(0))
        out[full] = np.add.reduceat(padded, cuts)[::2]
    return out


def bit_filter(hashes: DataFrame) -> np.ndarray:
    """Bit field of the 64-bit hashes in the only column of ``hashes``, of fixed size and so fit to broadcast."""
    rows = hashes.select(F.shiftrightunsigned(hashes.columns[0], 64 - FILTER_BITS).alias("bit"))
    words = (
        rows.groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits"))
        .toArrow()  # at most 2**(FILTER_BITS - 6) rows
    )
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out.view(np.uint64)


def passes(field: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the filter; none that is gets lost."""
    bit = hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return (field[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def filtered(rows: DataFrame, hash_column: str, hashes: DataFrame) -> DataFrame:
    """``rows`` without most of those whose hash is not in ``hashes``, so that a join need not shuffle them."""
    field = rows.sparkSession.sparkContext.broadcast(bit_filter(hashes))
    at = rows.columns.index(hash_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(field.value, batch.column(at).to_numpy())))

    return map_batches(rows, keep, rows.schema)
