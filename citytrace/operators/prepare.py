"""Data preparation: simulator traces to wide telemetry, compact form, labels.

The simulator writes a motion trace and an emission trace per run; the
analytics read one flat row per vehicle per second. These operators flatten
and join the traces, derive the compact form replayed as messages, and
label rows with a pollution class for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytrace import schemas
from citytrace.functions.columns import grid_cell, pollution_score
from citytrace.sources.traces import flatten_trace

MOTION_FIELDS = [f.name for f in schemas.FCD_VEHICLE.fields if f.name != "id"]
EMISSION_FIELDS = [f.name for f in schemas.EMISSION_VEHICLE.fields if f.name != "id"]
TRACE_KEYS = ["timestep_time", "id"]


def merge_traces(motion: DataFrame, emissions: DataFrame) -> DataFrame:
    """Join flattened motion and emission records into wide telemetry rows.

    Exact repeats inside a trace are dropped, then records are inner-joined
    on ``(timestep_time, id)``; every combination of distinct records sharing
    a pair is kept. De-duplication runs as an aggregate with a map-side
    partial step, so even a huge group of copies is reduced to one row per
    task before any shuffle; the join then shuffles only distinct records, on
    a time step and a vehicle, which is never a hot key.
    """
    m = flatten_trace(motion).dropDuplicates()
    e = flatten_trace(emissions).dropDuplicates()
    joined = m.join(e, on=TRACE_KEYS, how="inner")
    out = [F.col("timestep_time")]
    for name in schemas.WIDE.fieldNames()[1:]:
        if name == "hour":
            out.append(F.floor(F.col("timestep_time") / F.lit(3600)).cast("double").alias("hour"))
        else:
            out.append(F.col(name.removeprefix("vehicle_")).alias(name))
    return joined.select(*out)


def with_hour(df: DataFrame, time_col: str = "timestep_time") -> DataFrame:
    """Add the simulation hour, ``floor(time / 3600)``."""
    return df.withColumn("hour", F.floor(F.col(time_col) / F.lit(3600)).cast("double"))


def with_cell(df: DataFrame, origin: tuple[float, float] = (21.88, 43.28), size: float = 0.02) -> DataFrame:
    """Add ``location_id``, the grid cell of the vehicle's position."""
    return df.withColumn("location_id", grid_cell("vehicle_x", "vehicle_y", origin, size))


def to_compact(wide: DataFrame, origin: tuple[float, float] = (21.88, 43.28), size: float = 0.02) -> DataFrame:
    """Compact 12-column telemetry: whole seconds, km/h speeds and a grid cell."""
    return wide.select(
        F.floor("timestep_time").cast("int").alias("timestep_time"),
        "vehicle_id",
        (F.col("vehicle_speed") * F.lit(3.6)).alias("vehicle_speed"),
        "vehicle_x",
        "vehicle_y",
        "vehicle_CO",
        "vehicle_CO2",
        "vehicle_HC",
        "vehicle_PMx",
        "vehicle_noise",
        "vehicle_waiting",
        grid_cell("vehicle_x", "vehicle_y", origin, size).alias("location_id"),
    )


def with_pollution_index(df: DataFrame, thresholds: tuple[float, ...] = (2500.0, 5000.0)) -> DataFrame:
    """Add ``pollution_index``: how many thresholds the pollution score reaches (0, 1, 2...)."""
    score = pollution_score()
    index = sum((F.when(score >= F.lit(float(t)), 1).otherwise(0) for t in thresholds), start=F.lit(0))
    return df.withColumn("pollution_index", index.cast("int"))


def binarize(df: DataFrame, at_least: int = 1, col: str = "pollution_index", out: str = "label") -> DataFrame:
    """Binary label: 1 when ``col >= at_least``, else 0."""
    return df.withColumn(out, (F.col(col) >= F.lit(at_least)).cast("int"))
