"""Simulator trace readers: per-step motion (FCD) and emission traces.

The simulator writes one element per time step holding the records of every
vehicle on the map. Parquet copies keep that nesting as a list of structs;
the XML originals are read with Spark's XML source using ``timestep`` as the
row tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from citytrace import schemas


def read_trace(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a nested trace table (Parquet) with its declared nested schema."""
    return spark.read.schema(schema).parquet(path)


def read_trace_xml(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a simulator XML trace: one ``<timestep time=...>`` element per row.

    Attributes carry the prefix ``_`` in Spark's XML source; they are renamed
    to the Parquet layout (``timestep_time``, ``vehicle`` list of records) so
    both layouts feed the same flattening code.
    """
    vehicle = schema["vehicle"].dataType.elementType
    xml_vehicle = StructType([StructField("_" + f.name, f.dataType, True) for f in vehicle.fields])
    xml_schema = StructType(
        [
            StructField("_time", schema["timestep_time"].dataType, True),
            StructField("vehicle", ArrayType(xml_vehicle, True), True),
        ]
    )
    raw = spark.read.format("xml").option("rowTag", "timestep").schema(xml_schema).load(path)
    renamed = F.transform(
        "vehicle",
        lambda v: F.struct(*[v["_" + f.name].alias(f.name) for f in vehicle.fields]),
    )
    return raw.select(F.col("_time").alias("timestep_time"), renamed.alias("vehicle"))


def flatten_trace(trace: DataFrame) -> DataFrame:
    """One row per vehicle record, each carrying its step's ``timestep_time``."""
    return trace.select("timestep_time", F.inline("vehicle"))


def read_fcd(spark: SparkSession, path: str) -> DataFrame:
    """The motion trace (positions, speeds, lanes) with its declared schema."""
    return read_trace(spark, path, schemas.FCD_TRACE)


def read_emissions(spark: SparkSession, path: str) -> DataFrame:
    """The emission trace (gases, fuel, noise, waiting) with its declared schema."""
    return read_trace(spark, path, schemas.EMISSION_TRACE)
