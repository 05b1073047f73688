"""Batch analytics over wide telemetry: summaries, lane profiles, congestion.

Every "count" counts rows (vehicle-seconds), not distinct vehicles. All
groupings use Spark's hash aggregate with a map-side partial step, so a hot
lane (one lane may carry a large share of all rows) is pre-aggregated in each
task before the shuffle and never lands on one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MEASURES = ("vehicle_speed", "vehicle_angle", "vehicle_pos")


def stored_hour(col: str = "hour") -> Column:
    """The stored simulation hour as an integer (the table keeps it as a double)."""
    return F.col(col).cast("int")


def summarize(df: DataFrame, measures: tuple[str, ...] = DEFAULT_MEASURES) -> DataFrame:
    """Max, min, mean, sample standard deviation and row count for each measure.

    One aggregation pass computes the statistics of every measure; the result
    is reshaped to one row per measure. ``row_count`` counts all selected rows,
    NULL measures included. Empty input gives NULL statistics and count 0.
    """
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, m in enumerate(measures):
        aggs += [
            F.max(m).alias(f"max{i}"),
            F.min(m).alias(f"min{i}"),
            F.avg(m).alias(f"avg{i}"),
            F.stddev_samp(m).alias(f"std{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"max{i}").cast("double").alias("max_value"),
                F.col(f"min{i}").cast("double").alias("min_value"),
                F.col(f"avg{i}").alias("mean_value"),
                F.col(f"std{i}").alias("stddev_value"),
                F.col("row_count").alias("row_count"),
            )
            for i, m in enumerate(measures)
        ]
    )
    return one.select(F.inline(rows))


def lane_profile(df: DataFrame, lane_col: str = "vehicle_lane") -> DataFrame:
    """Speed profile and position profile of every lane in one grouping pass.

    Street length is the largest position seen on the lane. A NULL lane is
    one more group.
    """
    return df.groupBy(lane_col).agg(
        F.min("vehicle_speed").alias("min_speed"),
        F.max("vehicle_speed").alias("max_speed"),
        F.avg("vehicle_speed").alias("avg_speed"),
        F.stddev_samp("vehicle_speed").alias("std_speed"),
        F.max("vehicle_pos").alias("street_length"),
        F.avg("vehicle_pos").alias("avg_pos"),
        F.stddev_samp("vehicle_pos").alias("std_pos"),
    )


def lane_speed(df: DataFrame) -> DataFrame:
    """Min, max, mean and standard deviation of speed per lane."""
    return lane_profile(df).select("vehicle_lane", "min_speed", "max_speed", "avg_speed", "std_speed")


def lane_position(df: DataFrame) -> DataFrame:
    """Street length, mean and standard deviation of position per lane."""
    return lane_profile(df).select("vehicle_lane", "street_length", "avg_pos", "std_pos")


def with_int_hour(df: DataFrame) -> DataFrame:
    """Replace the stored double ``hour`` with its integer value."""
    return df.withColumn("hour", stored_hour())


def mean_waiting(df: DataFrame, by: str | list[str]) -> DataFrame:
    """Mean waiting time per key (NULL waits skipped, zero waits included) and row count."""
    by = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*by).agg(
        F.avg("vehicle_waiting").alias("mean_waiting"),
        F.count(F.lit(1)).alias("row_count"),
    )


def lane_load(df: DataFrame) -> DataFrame:
    """Row count per (hour, lane); ``hour`` must already be the integer hour."""
    return df.groupBy("hour", "vehicle_lane").agg(F.count(F.lit(1)).alias("row_count"))


def peak_load(load: DataFrame) -> DataFrame:
    """Largest per-lane count within each hour, from :func:`lane_load`."""
    return load.groupBy("hour").agg(F.max("row_count").alias("max_count"))


def rows_at_max(df: DataFrame, keys: list[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the largest value within their ``keys`` group, ties all kept.

    One window pass with ``rank() == 1`` replaces a join of the group maxima
    back to the rows. Rows with a NULL key take no part, as in an equi-join.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(measure).desc())
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return df.filter(present).withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def busiest_lanes(load: DataFrame) -> DataFrame:
    """Every lane whose count equals its hour's largest count, ties all kept.

    The window partitions by hour over already aggregated (hour, lane)
    counts, so its groups are bounded by the number of lanes, not by traffic.
    Rows with a NULL hour take no part.
    """
    return rows_at_max(load, ["hour"], "row_count").select(
        "hour", "vehicle_lane", F.col("row_count").alias("max_count")
    )


def longest_wait(means: DataFrame, by: str, n: int = 1) -> DataFrame:
    """The ``n`` keys with the largest mean waiting time.

    NULL means rank last; equal means go to the smaller key, a NULL key
    first. Planned as ``TakeOrderedAndProject``: each task keeps its own top
    ``n`` and only those reach the final merge.
    """
    return means.orderBy(
        F.col("mean_waiting").desc_nulls_last(), F.col(by).asc_nulls_first()
    ).limit(n)
