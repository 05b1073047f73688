"""Gradient-boosted-tree pollution classifiers: train and score.

A classifier is a Spark ML ``PipelineModel`` (cell indexer, assembler,
trees), so scoring a table or a stream applies exactly the transformations
used in training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, OneVsRest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytrace.ml.features import assembler, cell_indexer

# Tree settings: 20 trees of depth 5, step 0.1, logistic loss.
GBT_PARAMS = {"maxIter": 20, "maxDepth": 5, "stepSize": 0.1}


def _max_bins(n_cells: int) -> int:
    """Bins must cover every cell category, including the extra one for unseen cells."""
    return max(32, n_cells + 1)


def train_binary(train: DataFrame, label: str = "label", seed: int = 1712, **params) -> PipelineModel:
    """Fit indexer, assembler and a binary GBT classifier on ``train``."""
    indexer = cell_indexer().fit(train)
    gbt = GBTClassifier(
        labelCol=label,
        featuresCol="features",
        lossType="logistic",
        maxBins=_max_bins(len(indexer.labelsArray[0])),
        seed=seed,
        **{**GBT_PARAMS, **params},
    )
    return Pipeline(stages=[indexer, assembler(), gbt]).fit(train)


def train_one_vs_rest(
    train: DataFrame, label: str = "label", seed: int = 1712, parallelism: int = 1, **params
) -> PipelineModel:
    """Fit a one-versus-rest GBT classifier for any number of classes.

    ``parallelism`` classes train at once, each with its own cached copy of the rows.
    """
    indexer = cell_indexer().fit(train)
    gbt = GBTClassifier(
        lossType="logistic",
        maxBins=_max_bins(len(indexer.labelsArray[0])),
        seed=seed,
        **{**GBT_PARAMS, **params},
    )
    ovr = OneVsRest(classifier=gbt, labelCol=label, featuresCol="features", parallelism=parallelism)
    return Pipeline(stages=[indexer, assembler(), ovr]).fit(train)


def score(model: PipelineModel, df: DataFrame, with_probability: bool = False) -> DataFrame:
    """Input columns plus an integer ``prediction`` (and the class-1 ``probability``).

    Works on batch and streaming DataFrames alike; scoring keeps no state.
    """
    out = model.transform(df)
    cols = [F.col(c) for c in df.columns] + [F.col("prediction").cast("int").alias("prediction")]
    if with_probability:
        cols.append(vector_to_array(F.col("probability"))[1].alias("probability"))
    return out.select(*cols)
