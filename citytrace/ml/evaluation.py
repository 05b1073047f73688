"""Confusion counts and binary metrics, each from one aggregation pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion(df: DataFrame, label: str = "label", prediction: str = "prediction", classes=(0, 1)) -> DataFrame:
    """One row per (label, prediction) pair of ``classes``, with its row count (0 included)."""
    pairs = [(a, p) for a in classes for p in classes]
    counts = df.agg(
        *[
            F.count_if((F.col(label) == F.lit(a)) & (F.col(prediction) == F.lit(p))).alias(f"c_{i}")
            for i, (a, p) in enumerate(pairs)
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(a).cast("int").alias("label"),
                F.lit(p).cast("int").alias("prediction"),
                F.col(f"c_{i}").alias("count"),
            )
            for i, (a, p) in enumerate(pairs)
        ]
    )
    return counts.select(F.inline(rows))


def binary_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction", positive: int = 1) -> DataFrame:
    """Confusion counts, accuracy, precision and recall; a metric is NULL on a zero denominator."""
    lab = F.col(label) == F.lit(positive)
    pred = F.col(prediction) == F.lit(positive)
    counts = df.agg(
        F.count_if(~lab & ~pred).alias("tn"),
        F.count_if(~lab & pred).alias("fp"),
        F.count_if(lab & ~pred).alias("fn"),
        F.count_if(lab & pred).alias("tp"),
    )
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return counts.select(
        "tn",
        "fp",
        "fn",
        "tp",
        F.try_divide((tn + tp).cast("double"), tn + fp + fn + tp).alias("accuracy"),
        F.try_divide(tp.cast("double"), tp + fp).alias("precision"),
        F.try_divide(tp.cast("double"), tp + fn).alias("recall"),
    )
