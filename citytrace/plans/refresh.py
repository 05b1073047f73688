"""Keeping the published pollution classifier up to date as labelled telemetry comes in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytrace.ml import classifier as C
from citytrace.ml.features import complete_rows
from citytrace.ml.store import ModelStore
from citytrace.operators.prepare import binarize
from citytrace.plans.models import SEED, model_name
from citytrace.sources.telemetry import read_labelled

NAME = "pollution-by-time"


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_rows(binarize(read_labelled(spark, data_dir)))


def _time_at(rows: DataFrame, quarters: int) -> int:
    """The time before which ``quarters`` quarters of the distinct times lie (rounded down)."""
    times = rows.select("timestep_time").distinct()  # one row for each recorded second
    found = times.orderBy("timestep_time").offset(times.count() * quarters // 4).first()
    if found is None:
        raise ValueError("there is no complete labelled telemetry to learn from")
    return found[0]


def publish_pollution_model(spark: SparkSession, data_dir: str, models: str | None = None, quarters: int = 2, seed: int = SEED) -> str:
    """Train the classifier on the first ``quarters`` quarters of the recorded times, and publish it."""
    rows = _rows(spark, data_dir)
    model = C.train_binary(rows.where(F.col("timestep_time") < _time_at(rows, quarters)), seed=seed)
    return ModelStore(spark, models).publish(model_name(NAME, data_dir), model)


def refresh_pollution_model(spark: SparkSession, data_dir: str, models: str | None = None, seed: int = SEED) -> DataFrame:
    """Train on newer data, and replace the published classifier if the new one is more accurate on still later data.

    The current model is loaded from the store and never fitted again; it is taken to have learned from the first half of the
    recorded times. The new one learns from the first three quarters, and one pass over the
    last quarter tests both. Returns one row for each, with its confusion counts and whether it is the published one now.
    """
    store, name = ModelStore(spark, models), model_name(NAME, data_dir)
    current = store.load(name)
    rows = _rows(spark, data_dir)
    half, late = _time_at(rows, 2), _time_at(rows, 3)
    new = C.train_binary(rows.where(F.col("timestep_time") < late), seed=seed)
    tested = C.score(current, rows.where(F.col("timestep_time") >= late)).withColumnRenamed("prediction", "current")
    tested = C.score(new, tested).withColumnRenamed("prediction", "new")
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    counts = tested.agg(
        *(F.count_if((F.col("label") == a) & (F.col(m) == p)).alias(f"{m}_{cell}") for m in ("current", "new") for cell, (a, p) in cells.items())
    ).first()
    learned = rows.agg(F.count_if(F.col("timestep_time") < half).alias("current"), F.count_if(F.col("timestep_time") < late).alias("new")).first()
    right = {m: counts[f"{m}_tn"] + counts[f"{m}_tp"] for m in ("current", "new")}
    better = right["new"] > right["current"]
    if better:
        store.publish(name, new)
    report = []
    for model in ("current", "new"):
        found = [counts[f"{model}_{cell}"] for cell in cells]
        report.append((model, learned[model], sum(found), *found, right[model] / sum(found), better == (model == "new")))
    return spark.createDataFrame(
        report,
        "model string, train_rows long, test_rows long, tn long, fp long, fn long, tp long, accuracy double, published boolean",
    )
