"""Scalar column builders.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` so
that it stays inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Half-width in degrees of the square region for each named size.
REGION_HALF_WIDTHS = {"SMALL": 0.005, "MEDIUM": 0.01, "LARGE": 0.02, "ENORMOUS": 0.05}

# Terms of the pollution score: the four emissions and noise; NOx is not part of it.
POLLUTION_TERMS = ("vehicle_CO2", "vehicle_CO", "vehicle_HC", "vehicle_PMx", "vehicle_noise")

# White space removed from both ends of message text.
_WHITESPACE = " \t\n\r\f\u000b"


def half_width(size: str | float | int) -> float:
    """Half-width of a region: a size name, or a number of degrees.

    Names match exactly (case counts). Any other text falls back to SMALL,
    as the original tool did; a warning is logged because that is usually a
    typo.
    """
    if isinstance(size, (int, float)) and not isinstance(size, bool):
        return float(size)
    if size in REGION_HALF_WIDTHS:
        return REGION_HALF_WIDTHS[size]
    log.warning("unknown region size %r, using SMALL", size)
    return REGION_HALF_WIDTHS["SMALL"]


def pollution_score(prefix: str = "") -> Column:
    """Unweighted pollution score: CO2 + CO + HC + PMx + noise, a NULL term as 0."""
    return sum(
        (F.coalesce(F.col(prefix + name), F.lit(0.0)) for name in POLLUTION_TERMS),
        start=F.lit(0.0),
    )


def grid_cell(
    x: str | Column = "vehicle_x",
    y: str | Column = "vehicle_y",
    origin: tuple[float, float] = (21.88, 43.28),
    size: float = 0.02,
) -> Column:
    """Grid cell ``ix_iy`` of a coordinate, on a square grid from ``origin``.

    The arithmetic runs on integer micro-degrees so that a point exactly on a
    cell edge lands in the upper cell; in plain doubles (21.90 - 21.88) / 0.02
    floors to 0. NULL when either coordinate is NULL.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    ox, oy = round(origin[0] * 1e6), round(origin[1] * 1e6)
    step = round(size * 1e6)
    ix = F.floor((F.round(x * F.lit(1e6)) - F.lit(ox)) / F.lit(step))
    iy = F.floor((F.round(y * F.lit(1e6)) - F.lit(oy)) / F.lit(step))
    return F.concat(ix.cast("string"), F.lit("_"), iy.cast("string"))


def sim_window(time_col: str = "timestep_time", seconds: int = 10) -> tuple[Column, Column]:
    """Tumbling window bounds on simulation seconds, as bigint ``[start, end)``."""
    start = (F.floor(F.col(time_col) / F.lit(seconds)) * F.lit(seconds)).cast("bigint")
    return start, start + F.lit(seconds).cast("bigint")


def trimmed_text(c: Column) -> Column:
    """Text with surrounding white space removed; empty text becomes NULL."""
    t = F.btrim(c, F.lit(_WHITESPACE))
    return F.when(t == F.lit(""), F.lit(None).cast("string")).otherwise(t)


# A plain decimal number with an optional exponent: "47.052", "-3", ".5", "1e-05".
_NUMBER = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
NUMBER_PATTERN = f"^{_NUMBER}$"


def text_to_double(c: Column) -> Column:
    """The number a text denotes; NULL for anything else (never raises).

    Only plain decimal or exponent notation counts, so type suffixes such as
    ``1.5d``, words such as ``NaN`` and values beyond the double range give NULL.
    """
    d = F.when(c.rlike(rf"^\s*{_NUMBER}\s*$"), c.try_cast("double"))
    return F.nullif(F.nullif(d, F.lit(float("inf"))), F.lit(float("-inf")))


def text_to_int(c: Column) -> Column:
    """A whole number written as text; NULL for fractions, junk or overflow."""
    d = text_to_double(c)
    i = d.try_cast("int")
    return F.when(d == i, i)


def row_key(*cols: Column) -> Column:
    """Deterministic text key of the given columns: identical on every rerun and retry."""
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def with_row_key(df, keys: list[str] | None = None, name: str = "partition_key"):
    """Add a sink row key: a hash of ``keys``, or a random UUID when no keys are given.

    Hashed keys make writes idempotent (a retried batch lands on the same
    rows); a random key only suits sinks that accept duplicates on retry.
    """
    key = row_key(*[F.col(k) for k in keys]) if keys else F.expr("uuid()")
    return df.withColumn(name, key)


def coerce(df, schema, keep: tuple[str, ...] = ()):
    """Cast every column named in ``schema`` to its type with ``try_cast`` (bad values become NULL).

    Columns listed in ``keep`` and columns not in the schema pass unchanged.
    """
    types = {f.name: f.dataType for f in schema.fields}
    return df.select(
        *[
            (F.col(c).try_cast(types[c]).alias(c) if c in types and c not in keep else F.col(c))
            for c in df.columns
        ]
    )
