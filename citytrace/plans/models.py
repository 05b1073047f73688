"""Classifier jobs: cell index, feature vectors, splits, rule baselines,
training, evaluation and batch scoring of the pollution classifier.

The binary label is ``pollution_index >= 1``. A rule baseline predicts 1 when
the pollution score reaches 2500; its confusion counts and metrics are exact
figures to compare the learned model against.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytrace import schemas
from citytrace.functions.columns import pollution_score
from citytrace.ml import classifier as C
from citytrace.ml import evaluation as EV
from citytrace.ml import features as FT
from citytrace.ml.store import ModelStore
from citytrace.operators.prepare import binarize
from citytrace.sources.telemetry import read_labelled

SEED = 1712
RULE_THRESHOLD = 2500.0


CLASSIFIER, THREE_CLASSES = "pollution-classifier", "pollution-classes"


def model_name(kind: str, data_dir: str) -> str:
    """The name under which the models of ``data_dir`` are published."""
    return f"{kind}-{hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]}"


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return binarize(read_labelled(spark, data_dir))


# ---------------------------------------------------------------- features


def cell_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells of the training table numbered by descending frequency."""
    labelled = read_labelled(spark, data_dir)
    indexer = FT.cell_indexer().fit(labelled)
    return FT.cell_frequencies(labelled, indexer)


_CELL_COUNTS_SQL = (
    "SELECT location_id, CAST(count(*) AS BIGINT) AS frequency FROM telemetry_labelled "
    "WHERE location_id IS NOT NULL GROUP BY location_id"
)
CELL_INDEX_SQL = (
    "SELECT location_id, frequency, CAST(row_number() OVER (ORDER BY frequency DESC, location_id ASC) - 1 AS INTEGER) "
    f"AS cell_index FROM ({_CELL_COUNTS_SQL}) AS c"
)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven-value feature vector (NULL as NaN) and label of every labelled row."""
    labelled = read_labelled(spark, data_dir)
    indexer = FT.cell_indexer().fit(labelled)
    vectors = FT.features_as_array(FT.feature_vectors(labelled, indexer))
    return vectors.select(
        "timestep_time", "vehicle_id", "features", F.col("pollution_index").cast("double").alias("label")
    )


FEATURE_VECTORS_SQL = (
    f"WITH idx AS ({CELL_INDEX_SQL}) "
    "SELECT l.timestep_time, l.vehicle_id, ["
    + ", ".join(f"coalesce(CAST(l.{c} AS DOUBLE), 'nan'::DOUBLE)" for c in FT.NUMERIC_FEATURES)
    + ", coalesce(CAST(idx.cell_index AS DOUBLE), (SELECT CAST(count(*) AS DOUBLE) FROM idx))] AS features, "
    "CAST(l.pollution_index AS DOUBLE) AS label "
    "FROM telemetry_labelled AS l LEFT JOIN idx ON l.location_id = idx.location_id"
)


def keyed_split(
    spark: SparkSession, data_dir: str, weights: tuple[float, float] = (0.7, 0.3), seed: int = SEED
) -> DataFrame:
    """Labelled rows tagged train/test, every vehicle entirely on one side."""
    return FT.keyed_split(read_labelled(spark, data_dir), weights, seed)


# ---------------------------------------------------------------- rule baseline


def _rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labelled(spark, data_dir).withColumn(
        "prediction", (pollution_score() >= F.lit(RULE_THRESHOLD)).cast("int")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the binary label against the score rule (four rows)."""
    return EV.confusion(_rule(spark, data_dir))


_SCORE_SQL = (
    "(coalesce(vehicle_CO2, 0) + coalesce(vehicle_CO, 0) + coalesce(vehicle_HC, 0) "
    "+ coalesce(vehicle_PMx, 0) + coalesce(vehicle_noise, 0))"
)
_RULE_SQL = (
    "SELECT CASE WHEN pollution_index >= 1 THEN 1 ELSE 0 END AS label, "
    f"CASE WHEN {_SCORE_SQL} >= 2500 THEN 1 ELSE 0 END AS prediction FROM telemetry_labelled"
)
RULE_CONFUSION_SQL = "\nUNION ALL\n".join(
    f"SELECT {a} AS label, {p} AS prediction, CAST(count(*) FILTER (WHERE label = {a} AND prediction = {p}) AS BIGINT) "
    f"AS count FROM ({_RULE_SQL}) AS r"
    for a in (0, 1)
    for p in (0, 1)
)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision and recall of the score rule against the binary label."""
    return EV.binary_metrics(_rule(spark, data_dir))


RULE_METRICS_SQL = (
    "SELECT tn, fp, fn, tp, (tn + tp) / nullif(tn + fp + fn + tp, 0) AS accuracy, "
    "tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall FROM ("
    "SELECT CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn, "
    "CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp, "
    "CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn, "
    f"CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp FROM ({_RULE_SQL}) AS r) AS c"
)


# ---------------------------------------------------------------- learned models


def train_pollution_classifier(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Train, save, reload and evaluate the binary classifier on a random 70/30 split.

    Rows with a NULL among the ten numeric features are dropped for training.
    The split is a seeded hash of the row, the same at every read. The model is published as
    the latest version in the store at ``models`` (the shared one, if not given), where other
    applications find it. Loaded from there, it scores the kept rows once: that single
    pass counts the training rows and measures the 30% test part.
    """
    store, name = ModelStore(spark, models), model_name(CLASSIFIER, data_dir)
    kept = FT.complete_rows(_labelled(spark, data_dir))
    kept = kept.withColumn("_u", FT.row_draw(kept, seed))
    model = C.train_binary(kept.filter(F.col("_u") < F.lit(0.7)), seed=seed)
    store.publish(name, model)
    scored = C.score(store.load(name), kept)
    is_test = F.col("_u") >= F.lit(0.7)
    lab, pred = F.col("label") == F.lit(1), F.col("prediction") == F.lit(1)
    counts = scored.agg(
        F.count_if(~is_test).alias("train_rows"),
        F.count_if(is_test).alias("test_rows"),
        F.count_if(is_test & ~lab & ~pred).alias("tn"),
        F.count_if(is_test & ~lab & pred).alias("fp"),
        F.count_if(is_test & lab & ~pred).alias("fn"),
        F.count_if(is_test & lab & pred).alias("tp"),
    )
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return counts.select(
        "train_rows",
        "test_rows",
        "tn",
        "fp",
        "fn",
        "tp",
        F.try_divide((tn + tp).cast("double"), F.col("test_rows")).alias("accuracy"),
        F.try_divide(tp.cast("double"), tp + fp).alias("precision"),
        F.try_divide(tp.cast("double"), tp + fn).alias("recall"),
    )


def saved_classifier(spark: SparkSession, data_dir: str, models: str | None = None) -> PipelineModel:
    """The published binary classifier of ``data_dir``.

    If the shared store has none yet, it is trained first. A store given as ``models`` must
    hold one; none is trained in its place.
    """
    store, name = ModelStore(spark, models), model_name(CLASSIFIER, data_dir)
    if models is None and store.find(name) is None:
        train_pollution_classifier(spark, data_dir).collect()
    return store.load(name)


def evaluate_saved_model(spark: SparkSession, data_dir: str, models: str | None = None) -> DataFrame:
    """Measure the saved binary classifier on the whole labelled table, without refitting."""
    return EV.binary_metrics(C.score(saved_classifier(spark, data_dir, models), _labelled(spark, data_dir)))


def batch_score(spark: SparkSession, data_dir: str, models: str | None = None) -> DataFrame:
    """Every labelled row with the saved model's prediction and class-1 probability."""
    model = saved_classifier(spark, data_dir, models)
    return C.score(model, read_labelled(spark, data_dir), with_probability=True).select(
        *schemas.LABELLED_COLUMNS, "prediction", "probability"
    )


def train_three_class_classifier(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Train and publish a one-versus-rest classifier of the three pollution levels; test confusion counts."""
    store, name = ModelStore(spark, models), model_name(THREE_CLASSES, data_dir)
    kept = FT.complete_rows(read_labelled(spark, data_dir))
    kept = kept.withColumn("_u", FT.row_draw(kept, seed)).withColumn("label", F.col("pollution_index").cast("double"))
    model = C.train_one_vs_rest(kept.filter(F.col("_u") < F.lit(0.7)), seed=seed)
    store.publish(name, model)
    test = kept.filter(F.col("_u") >= F.lit(0.7))
    scored = C.score(store.load(name), test)
    return EV.confusion(scored, label="pollution_index", classes=(0, 1, 2))
