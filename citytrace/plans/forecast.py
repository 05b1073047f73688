"""Forecasting jobs: pollution of every grid cell one period ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytrace.ml import forecast as FC
from citytrace.ml.store import ModelStore
from citytrace.session import fresh_path
from citytrace.sources.telemetry import read_compact

FORECAST_MODEL = "cell-pollution-forecast"


def forecast_cell_pollution(
    spark: SparkSession, data_dir: str, seconds: int = 600, train_tenths: int = 7, store: ModelStore | None = None
) -> DataFrame:
    """Forecast every cell's pollution one period ahead, over the periods after those the model learned from.

    The first ``train_tenths`` tenths of the periods, rounded down, are for training. The
    fitted model is published in ``store`` (the shared one, if not given), loaded again and applied to the later
    periods. If the training part has no period with an earlier one, there is nothing to learn
    and the forecast is the previous total.
    """
    path = fresh_path(spark, "period-totals")
    FC.with_history(FC.period_totals(read_compact(spark, data_dir), seconds)).write.parquet(path)
    rows = spark.read.parquet(path)
    first, last = rows.agg(F.min("start_time"), F.max("start_time")).first()
    if first is None:
        return rows.select("location_id", "start_time", "actual", "previous", F.col("previous").alias("predicted"))
    split = first + seconds * (((last - first) // seconds + 1) * train_tenths // 10)
    later = rows.where(F.col("start_time") >= split)
    if split <= first + seconds:
        return later.select("location_id", "start_time", "actual", "previous", F.greatest("previous", F.lit(0.0)).alias("predicted"))
    store = store or ModelStore(spark)
    store.publish(FORECAST_MODEL, FC.train_forecast(rows.where(F.col("start_time").between(first + seconds, split - seconds))))
    return FC.forecast(store.load(FORECAST_MODEL), later)
