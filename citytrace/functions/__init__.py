"""Column expressions shared by the operators; all are JVM-side built-ins."""

from citytrace.functions.columns import (
    REGION_HALF_WIDTHS,
    grid_cell,
    half_width,
    pollution_score,
    sim_window,
    text_to_double,
    text_to_int,
)

__all__ = [
    "REGION_HALF_WIDTHS",
    "grid_cell",
    "half_width",
    "pollution_score",
    "sim_window",
    "text_to_double",
    "text_to_int",
]
