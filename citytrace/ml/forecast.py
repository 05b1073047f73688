"""Forecasts of a cell's pollution from its earlier periods.

Totals lie in a table without gaps: every cell has a row for every period. What
a forecast learns from are the cell's own earlier totals, never its period's.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citytrace.functions.columns import pollution_score, sim_window

#: Earlier periods that a forecast sees one by one.
LAGS = 4
HISTORY = [f"lag_{n}" for n in range(1, LAGS + 1)] + ["mean_before"]


def period_totals(telemetry: DataFrame, seconds: int = 600) -> DataFrame:
    """``location_id``, ``start_time`` and ``actual``: each cell's pollution in every period from the first to the last.

    A period without rows has 0. Rows without a cell are left out.
    """
    start, _ = sim_window("timestep_time", seconds)
    located = telemetry.where("location_id is not null").withColumn("start_time", start)
    totals = located.groupBy("location_id", "start_time").agg(F.sum(pollution_score()).alias("actual"))
    first, last = located.agg(F.min("start_time"), F.max("start_time")).first()
    if first is None:
        return totals
    periods = F.explode(F.sequence(F.lit(first), F.lit(last), F.lit(seconds).cast("bigint")))
    grid = totals.select("location_id").distinct().withColumn("start_time", periods)
    return grid.join(totals, ["location_id", "start_time"], "left").fillna(0.0, ["actual"])


def with_history(totals: DataFrame) -> DataFrame:
    """``totals`` with ``previous`` and the features in :data:`HISTORY`, all from earlier periods of the same cell.

    Before a cell's first period, earlier totals count as its earliest known one, or 0.
    """
    order = Window.partitionBy("location_id").orderBy("start_time")
    before = F.avg("actual").over(order.rowsBetween(Window.unboundedPreceding, -1))
    known = totals.withColumn("mean_before", F.coalesce(before, F.lit(0.0)))
    for n in range(1, LAGS + 1):
        nearer = F.col(f"lag_{n - 1}") if n > 1 else F.lit(0.0)
        known = known.withColumn(f"lag_{n}", F.coalesce(F.lag("actual", n).over(order), nearer))
    return known.withColumn("previous", F.col("lag_1"))


def train_forecast(rows: DataFrame) -> PipelineModel:
    """A linear model of ``actual`` on the cell's history, fitted in one pass."""
    features = VectorAssembler(inputCols=HISTORY, outputCol="features")
    return Pipeline(stages=[features, LinearRegression(labelCol="actual", regParam=1e-6, solver="normal")]).fit(rows)


def forecast(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``location_id``, ``start_time``, ``actual``, ``previous`` and ``predicted``, which is never below 0."""
    predicted = F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted")
    return model.transform(rows).select("location_id", "start_time", "actual", "previous", predicted)
