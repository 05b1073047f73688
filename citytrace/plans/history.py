"""Windowed jobs over historical compact telemetry (windows on simulation time).

These replay, over a stored table, the figures the live jobs keep for each
grid cell and 10-second window: speed statistics, waiting, visits,
pollution, the extreme records and the per-window and all-time rankings.
Window bounds are bigint simulation seconds, ``[start_time, end_time)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytrace import schemas
from citytrace.functions.columns import grid_cell, pollution_score
from citytrace.operators import windows as W
from citytrace.operators.filters import in_region
from citytrace.plans.batch import REGION, _region_where
from citytrace.sources.telemetry import read_compact, read_wide

WINDOW_SECONDS = 10
TOP_N = 3


def _windowed(spark: SparkSession, data_dir: str, seconds: int) -> DataFrame:
    return W.with_sim_window(read_compact(spark, data_dir), seconds)


# SQL building blocks: the window of a row, and its pollution score.
_START = "CAST(floor(timestep_time / {s}) * {s} AS BIGINT)"
_SCORE = (
    "(coalesce(vehicle_CO2, 0) + coalesce(vehicle_CO, 0) + coalesce(vehicle_HC, 0) "
    "+ coalesce(vehicle_PMx, 0) + coalesce(vehicle_noise, 0))"
)
_WINDOWED_SQL = (
    f"(SELECT *, {_START.format(s=WINDOW_SECONDS)} AS start_time, "
    f"{_START.format(s=WINDOW_SECONDS)} + {WINDOW_SECONDS} AS end_time FROM telemetry_compact) AS w"
)


def cell_window_history(spark: SparkSession, data_dir: str, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Every per-cell, per-window figure in one grouping pass."""
    return W.cell_window_figures(_windowed(spark, data_dir, seconds)).select(
        "start_time", "end_time", "location_id", *W.ALL_FIGURES
    )


CELL_WINDOW_HISTORY_SQL = (
    "SELECT start_time, end_time, location_id, avg(vehicle_speed) AS avg_speed, min(vehicle_speed) AS min_speed, "
    "max(vehicle_speed) AS max_speed, avg(vehicle_waiting) AS avg_waiting, CAST(count(*) AS BIGINT) AS row_count, "
    f"sum({_SCORE}) AS pollution FROM {_WINDOWED_SQL} GROUP BY start_time, end_time, location_id"
)


def window_visits(spark: SparkSession, data_dir: str, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Rows (vehicle-seconds) per grid cell and window."""
    return W.window_visits(_windowed(spark, data_dir, seconds))


_VISITS_SQL = (
    "SELECT start_time, end_time, location_id, CAST(count(*) AS BIGINT) AS visited_count "
    f"FROM {_WINDOWED_SQL} GROUP BY start_time, end_time, location_id"
)
WINDOW_VISITS_SQL = _VISITS_SQL


def window_pollution(spark: SparkSession, data_dir: str, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Total pollution score per grid cell and window."""
    return W.window_pollution(_windowed(spark, data_dir, seconds))


_POLLUTION_SQL = (
    f"SELECT start_time, end_time, location_id, sum({_SCORE}) AS pollution "
    f"FROM {_WINDOWED_SQL} GROUP BY start_time, end_time, location_id"
)
WINDOW_POLLUTION_SQL = _POLLUTION_SQL


def top_visited_history(spark: SparkSession, data_dir: str, n: int = TOP_N, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """The ``n`` most visited cells of every window, rank 1 first."""
    return W.top_per_window(W.window_visits(_windowed(spark, data_dir, seconds)), "visited_count", n)


TOP_VISITED_HISTORY_SQL = (
    "SELECT start_time, end_time, CAST(r AS INTEGER) AS rank, location_id, visited_count FROM ("
    "SELECT *, row_number() OVER (PARTITION BY start_time ORDER BY visited_count DESC, "
    f"location_id ASC NULLS FIRST) AS r FROM ({_VISITS_SQL}) AS v) AS t WHERE r <= {TOP_N}"
)


def top_polluted_history(
    spark: SparkSession, data_dir: str, n: int = TOP_N, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """The ``n`` cells with the highest pollution total of every window.

    Totals are rounded to 4 decimal places before ranking, so that float
    summation order cannot reorder cells with equal totals.
    """
    totals = W.window_pollution(_windowed(spark, data_dir, seconds)).withColumn(
        "pollution", F.round("pollution", 4)
    )
    return W.top_per_window(totals, "pollution", n)


TOP_POLLUTED_HISTORY_SQL = (
    "SELECT start_time, end_time, CAST(r AS INTEGER) AS rank, location_id, pollution FROM ("
    "SELECT start_time, end_time, location_id, p AS pollution, row_number() OVER (PARTITION BY start_time "
    "ORDER BY p DESC, location_id ASC NULLS FIRST) AS r FROM ("
    f"SELECT *, round(pollution, 4) AS p FROM ({_POLLUTION_SQL}) AS q) AS v) AS t WHERE r <= {TOP_N}"
)


def top_visited_overall_history(
    spark: SparkSession, data_dir: str, n: int = TOP_N, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """The ``n`` busiest (cell, window) pairs of the whole history."""
    return W.top_overall(W.window_visits(_windowed(spark, data_dir, seconds)), "visited_count", n)


TOP_VISITED_OVERALL_HISTORY_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY visited_count DESC, start_time ASC, location_id ASC NULLS FIRST) "
    "AS INTEGER) AS rank, location_id, visited_count, start_time, end_time FROM ("
    f"SELECT * FROM ({_VISITS_SQL}) AS v ORDER BY visited_count DESC, start_time ASC, "
    f"location_id ASC NULLS FIRST LIMIT {TOP_N}) AS t"
)


def _extreme_sql(direction: str) -> str:
    rest = [c for c in schemas.COMPACT_COLUMNS if c not in ("vehicle_speed", "timestep_time", "vehicle_id")]
    order = ", ".join(
        [f"vehicle_speed {direction}", "timestep_time ASC NULLS FIRST", "vehicle_id ASC NULLS FIRST"]
        + [f"{c} ASC NULLS FIRST" for c in rest]
    )
    cols = ", ".join(schemas.COMPACT_COLUMNS)
    return (
        f"SELECT start_time, end_time, {cols} FROM (SELECT *, row_number() OVER (PARTITION BY start_time, "
        f"location_id ORDER BY {order}) AS r FROM {_WINDOWED_SQL} WHERE vehicle_speed IS NOT NULL) AS t WHERE r = 1"
    )


def slowest_vehicle_records(spark: SparkSession, data_dir: str, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """The whole record with the lowest speed of every (window, cell)."""
    return W.window_extreme(_windowed(spark, data_dir, seconds), "min")


SLOWEST_RECORDS_SQL = _extreme_sql("ASC")


def fastest_vehicle_records(spark: SparkSession, data_dir: str, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """The whole record with the highest speed of every (window, cell)."""
    return W.window_extreme(_windowed(spark, data_dir, seconds), "max")


FASTEST_RECORDS_SQL = _extreme_sql("DESC")


def region_window_speed_stats(
    spark: SparkSession,
    data_dir: str,
    x: float = REGION["x"],
    y: float = REGION["y"],
    size: str | float = REGION["size"],
    seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Per-cell windowed speed statistics of the rows inside a square region."""
    rows = W.with_sim_window(in_region(read_compact(spark, data_dir), x, y, size), seconds)
    return W.window_speed_stats(rows)


REGION_WINDOW_SPEED_STATS_SQL = (
    "SELECT start_time, end_time, location_id, avg(vehicle_speed) AS avg_speed, min(vehicle_speed) AS min_speed, "
    f"max(vehicle_speed) AS max_speed, CAST(count(*) AS BIGINT) AS row_count FROM {_WINDOWED_SQL} "
    f"WHERE {_region_where(REGION['x'], REGION['y'], REGION['size'], None, None)} "
    "GROUP BY start_time, end_time, location_id"
)


def hourly_cell_pollution(
    spark: SparkSession,
    data_dir: str,
    origin: tuple[float, float] = (21.88, 43.28),
    cell_size: float = 0.02,
) -> DataFrame:
    """Pollution total and row count per grid cell and simulation hour, from wide telemetry.

    The hour is recomputed from ``timestep_time`` and the cell from the
    coordinates, so the job does not depend on derived columns of the table.
    """
    wide = read_wide(spark, data_dir)
    return (
        wide.select(
            F.floor(F.col("timestep_time") / F.lit(3600)).cast("int").alias("hour"),
            grid_cell("vehicle_x", "vehicle_y", origin, cell_size).alias("location_id"),
            pollution_score().alias("_score"),
        )
        .groupBy("hour", "location_id")
        .agg(F.sum("_score").alias("pollution"), F.count(F.lit(1)).alias("row_count"))
    )


GRID_CELL_SQL = (
    "CAST(CAST(floor((round(vehicle_x * 1e6) - 21880000) / 20000) AS BIGINT) AS VARCHAR) || '_' || "
    "CAST(CAST(floor((round(vehicle_y * 1e6) - 43280000) / 20000) AS BIGINT) AS VARCHAR)"
)
HOURLY_CELL_POLLUTION_SQL = (
    f"SELECT CAST(floor(timestep_time / 3600) AS INTEGER) AS hour, {GRID_CELL_SQL} AS location_id, "
    f"sum({_SCORE}) AS pollution, CAST(count(*) AS BIGINT) AS row_count FROM telemetry_wide GROUP BY 1, 2"
)
