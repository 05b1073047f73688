"""Region and period selection.

Bounds are computed once on the driver and compared with bare columns, so
the predicates reach the Parquet scan as pushed filters (``abs`` or
``between`` would not: the first is not pushed down, the second is
inclusive). A NULL in a compared column drops the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytrace.functions.columns import half_width


def in_region(
    df: DataFrame,
    x: float,
    y: float,
    size: str | float = "SMALL",
    x_col: str = "vehicle_x",
    y_col: str = "vehicle_y",
) -> DataFrame:
    """Rows strictly inside the square of half-width ``size`` around ``(x, y)``."""
    h = half_width(size)
    x, y = float(x), float(y)
    return df.filter(
        (F.col(x_col) > F.lit(x - h))
        & (F.col(x_col) < F.lit(x + h))
        & (F.col(y_col) > F.lit(y - h))
        & (F.col(y_col) < F.lit(y + h))
    )


def in_period(df: DataFrame, start: float, duration: float, time_col: str = "timestep_time") -> DataFrame:
    """Rows with ``start < time < start + duration`` (both bounds strict)."""
    start, duration = float(start), float(duration)
    return df.filter((F.col(time_col) > F.lit(start)) & (F.col(time_col) < F.lit(start + duration)))


def select_area(
    df: DataFrame,
    x: float,
    y: float,
    size: str | float = "SMALL",
    start: float | None = None,
    duration: float | None = None,
) -> DataFrame:
    """Region selection, then the period only when both ``start`` and ``duration`` are given."""
    out = in_region(df, x, y, size)
    if start is not None and duration is not None:
        out = in_period(out, start, duration)
    return out
