"""Telemetry table readers with declared schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from citytrace import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_telemetry(
    spark: SparkSession,
    path: str,
    schema: StructType | None = schemas.WIDE,
    fmt: str | None = None,
) -> DataFrame:
    """Read a telemetry table with a declared schema.

    ``fmt`` defaults to CSV for ``.csv`` paths (with a header row, as the
    simulator exports write them) and Parquet otherwise. The declared schema
    avoids an inference pass and keeps types stable across files; passing
    ``schema=None`` asks for inference (an extra pass over CSV input), for
    exploring files of unknown layout only. A CSV file whose header names other
    columns, or the same ones in another order, is an error.
    """
    fmt = fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")
    reader = spark.read.schema(schema) if schema is not None else spark.read.option("inferSchema", True)
    if fmt == "csv":
        return reader.option("header", True).option("enforceSchema", schema is None).option("mode", "PERMISSIVE").csv(path)
    return reader.format(fmt).load(path)


def read_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide 27-column telemetry table of a data folder."""
    return read_telemetry(spark, table_path(data_dir, "telemetry_wide"), schemas.WIDE)


def read_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compact 12-column telemetry table of a data folder."""
    return read_telemetry(spark, table_path(data_dir, "telemetry_compact"), schemas.COMPACT)


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled training table of a data folder."""
    return read_telemetry(spark, table_path(data_dir, "telemetry_labelled"), schemas.LABELLED)


#: How written CSV text stands for a backslash and line breaks. The backslash comes last when reading.
_ESCAPES = {"\n": "\\n", "\r": "\\r", "\\": "\\b"}
_CSV = {"header": True, "nullValue": "\\N", "escape": '"'}


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema if isinstance(f.dataType, StringType)]


def write_csv(df: DataFrame, path: str) -> None:
    r"""Write telemetry as CSV with a header, the exchange format of the simulator tools.

    Every value survives :func:`read_csv`: text keeps its white space, NULL is
    ``\N`` and differs from empty text, and a line break or backslash inside a
    text is written as ``\n``, ``\r`` or ``\b``, so files can still be split by line.
    """
    for name in _text_columns(df):
        text = F.col(name)
        for sign in reversed(_ESCAPES):
            text = F.replace(text, F.lit(sign), F.lit(_ESCAPES[sign]))
        df = df.withColumn(name, text)
    options = {**_CSV, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("errorifexists").options(**options).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType = schemas.WIDE) -> DataFrame:
    """Read what :func:`write_csv` wrote; a header that differs from ``schema`` is an error."""
    df = spark.read.schema(schema).options(**_CSV, enforceSchema=False).csv(path)
    for name in _text_columns(df):
        text = F.col(name)
        for sign, written in _ESCAPES.items():
            text = F.replace(text, F.lit(written), F.lit(sign))
        df = df.withColumn(name, text)
    return df
