"""Per-cell tumbling-window figures and rankings.

The same operators serve historical tables (windows on simulation seconds)
and live streams (windows on message time), once a caller has given the rows
their ``start_time`` and ``end_time``, as :func:`with_sim_window` does.
A NULL ``location_id`` is one more cell. Speeds compare as numbers.

Rankings run over already aggregated (window, cell) rows, so the window
partition of a ranking holds at most one row per grid cell, whatever the
traffic; Spark plans ``row_number() <= n`` as a per-task group limit before
the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citytrace import schemas
from citytrace.functions.columns import pollution_score, sim_window

WINDOW_KEYS = ["start_time", "end_time", "location_id"]


def with_sim_window(df: DataFrame, seconds: int = 10, time_col: str = "timestep_time") -> DataFrame:
    """Add bigint ``start_time`` and ``end_time``: the tumbling window of simulation time."""
    start, end = sim_window(time_col, seconds)
    return df.withColumn("start_time", start).withColumn("end_time", end)


def figure_aggs(figures: tuple[str, ...]) -> list[Column]:
    """Aggregate expressions for the named per-cell figures."""
    exprs = {
        "avg_speed": F.avg("vehicle_speed"),
        "min_speed": F.min("vehicle_speed"),
        "max_speed": F.max("vehicle_speed"),
        "avg_waiting": F.avg("vehicle_waiting"),
        "row_count": F.count(F.lit(1)),
        "pollution": F.sum(pollution_score()),
    }
    return [exprs[f].alias(f) for f in figures]


ALL_FIGURES = ("avg_speed", "min_speed", "max_speed", "avg_waiting", "row_count", "pollution")


def cell_window_figures(windowed: DataFrame, figures: tuple[str, ...] = ALL_FIGURES) -> DataFrame:
    """Speed statistics, mean waiting, visits and pollution per (window, cell)."""
    return windowed.groupBy(*WINDOW_KEYS).agg(*figure_aggs(figures))


def window_speed_stats(windowed: DataFrame) -> DataFrame:
    """Mean, minimum and maximum speed and row count per (window, cell)."""
    return cell_window_figures(windowed, ("avg_speed", "min_speed", "max_speed", "row_count"))


def window_flow(windowed: DataFrame) -> DataFrame:
    """Mean speed, mean waiting and row count per (window, cell)."""
    return cell_window_figures(windowed, ("avg_speed", "avg_waiting", "row_count"))


def window_visits(windowed: DataFrame) -> DataFrame:
    """Rows (vehicle-seconds) per (window, cell)."""
    return windowed.groupBy(*WINDOW_KEYS).agg(F.count(F.lit(1)).alias("visited_count"))


def window_pollution(windowed: DataFrame) -> DataFrame:
    """Total pollution score per (window, cell); a total, so it grows with traffic."""
    return windowed.groupBy(*WINDOW_KEYS).agg(F.sum(pollution_score()).alias("pollution"))


def top_per_window(figures: DataFrame, value_col: str, n: int = 3) -> DataFrame:
    """The ``n`` cells with the largest ``value_col`` in each window, with their rank.

    Equal values go to the smaller ``location_id``, a NULL cell first.
    """
    w = Window.partitionBy("start_time").orderBy(
        F.col(value_col).desc_nulls_last(), F.col("location_id").asc_nulls_first()
    )
    return (
        figures.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("start_time", "end_time", "rank", "location_id", value_col)
    )


def top_overall(figures: DataFrame, value_col: str, n: int = 3) -> DataFrame:
    """The ``n`` (window, cell) pairs with the largest ``value_col`` over all windows.

    Equal values go to the earlier window, then the smaller cell (NULL first).
    Planned as ``TakeOrderedAndProject``: every task keeps only its own top
    ``n`` rows, so the final merge sees ``n`` rows per task.
    """
    order = [
        F.col(value_col).desc_nulls_last(),
        F.col("start_time").asc(),
        F.col("location_id").asc_nulls_first(),
    ]
    top = figures.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "location_id", value_col, "start_time", "end_time"
    )


def usual_peak(figures: DataFrame, value_col: str, share: float = 0.99, key: str = "location_id") -> DataFrame:
    """``key`` and ``threshold``: the smallest of a key's values that at least ``share`` of its values don't exceed.

    Equal values are counted before the shuffle, and a key's distinct values pass
    a sorted running count, so none of them has to fit into memory.
    """
    counts = figures.groupBy(key, value_col).agg(F.count("*").alias("n"))
    by_key = Window.partitionBy(key)
    running = F.sum("n").over(by_key.orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    needed = F.lit(Decimal(str(share))) * F.sum("n").over(by_key).cast("decimal(20,0)")
    enough = counts.select(key, value_col, (running.cast("decimal(20,0)") >= needed).alias("enough"))
    return enough.where("enough").groupBy(key).agg(F.min(value_col).alias("threshold"))


def window_extreme(
    windowed: DataFrame,
    kind: str = "min",
    columns: list[str] | None = None,
    carry: str = "extreme",
    order_cols: list[str] | None = None,
) -> DataFrame:
    """For each (window, cell), the whole record with the lowest or highest speed.

    ``carry="first"`` instead keeps the extreme speed with the other fields of
    the first record by ``order_cols`` (see :func:`window_carry_first`).

    Rows without a speed cannot be chosen. Remaining ties go to the smaller
    ``timestep_time``, then ``vehicle_id``, then the other columns in table
    order, NULLs first. The choice is one ``min`` over an ordered struct, a
    mergeable aggregate with a map-side partial step, so a busy cell is
    reduced inside each task instead of being shuffled row by row.
    """
    columns = columns or schemas.COMPACT_COLUMNS
    if kind not in ("min", "max"):
        raise ValueError("kind must be 'min' or 'max'")
    if carry == "first":
        return window_carry_first(windowed, kind, order_cols or ["timestep_time", "vehicle_id"], columns)
    if carry != "extreme":
        raise ValueError("carry must be 'extreme' or 'first'")
    speed_key = F.col("vehicle_speed") if kind == "min" else -F.col("vehicle_speed")
    rest = [c for c in columns if c != "vehicle_speed"]
    ordered = F.struct(speed_key.alias("_key"), *[F.col(c) for c in rest])
    best = windowed.filter(F.col("vehicle_speed").isNotNull()).groupBy("start_time", "end_time", "location_id").agg(
        F.min(ordered).alias("_best")
    )
    speed = F.col("_best._key") if kind == "min" else -F.col("_best._key")
    out = [
        (speed if c == "vehicle_speed" else F.col("_best")[c]).alias(c)
        for c in columns
    ]
    return best.select("start_time", "end_time", *out)


def window_carry_first(
    windowed: DataFrame,
    kind: str,
    order_cols: list[str],
    columns: list[str] | None = None,
) -> DataFrame:
    """Extreme speed per (window, cell) with the other fields of the window's first record.

    This mirrors a plain ``min``/``max`` on one field of a keyed stream: only
    speed is the extreme; every other field comes from the record that came
    first by ``order_cols`` (arrival order), so the result can mix two
    records. Both parts are mergeable aggregates (``min``/``max`` and
    ``min_by``), usable in streaming state.
    """
    columns = columns or schemas.COMPACT_COLUMNS
    agg = F.min if kind == "min" else F.max
    rest = [c for c in columns if c != "vehicle_speed"]
    first = F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order_cols]))
    grouped = windowed.groupBy("start_time", "end_time", "location_id").agg(
        agg("vehicle_speed").alias("vehicle_speed"), first.alias("_first")
    )
    out = [
        (F.col("vehicle_speed") if c == "vehicle_speed" else F.col("_first")[c]).alias(c) for c in columns
    ]
    return grouped.select("start_time", "end_time", *out)
