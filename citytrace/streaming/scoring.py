"""Live scoring: every decodable message gets the saved classifier's prediction.

Scoring is stateless. Each micro-batch is written by the executors as a partition
of its own, which a retry replaces, so no message is lost or repeated. Scored
messages go to a table, or as plain-text points in line protocol to files that
time-series databases read.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from citytrace import schemas
from citytrace.ml.classifier import score
from citytrace.sources.messages import valid_messages
from citytrace.streaming.tables import BATCH, ResultTable

MEASURES = [c for c in schemas.COMPACT_COLUMNS if c not in ("vehicle_id", "location_id")]
POINT_COLUMNS = ["partition", "offset"] + [c for c in schemas.COMPACT_COLUMNS if c != "vehicle_id"] + ["prediction"]


def _quoted(c: Column) -> Column:
    """A text field: in double quotes, with inner ones and backslashes escaped, and on one line."""
    return F.concat(F.lit('"'), F.regexp_replace(F.translate(c, "\r\n", "  "), r'(["\\])', r"\\$1"), F.lit('"'))


def line_protocol(measurement: str = "vehicle_pollution", tags: tuple[str, ...] = ("partition", "offset"), time_col: str = "timestamp") -> Column:
    """One time-series point per scored row: measurement and tags, fields, and a nanosecond time.

    NULL fields are left out. A point never holds a line break; one inside a cell's name becomes a space.
    """
    head = F.concat(F.lit(measurement), *(F.concat(F.lit(f",{tag}="), F.col(tag).cast("string")) for tag in tags))
    values = {"location_id": _quoted(F.col("location_id"))} | {name: F.col(name).cast("string") for name in MEASURES}
    values["prediction"] = F.concat(F.col("prediction").cast("string"), F.lit("i"))
    fields = F.concat_ws(",", *(F.concat(F.lit(f"{name}="), value) for name, value in values.items()))
    return F.concat_ws(" ", head, fields, (F.unix_micros(F.col(time_col)) * F.lit(1000)).cast("string"))


def points_table(path: str) -> ResultTable:
    """The table of scored messages."""
    kinds = {f.name: f.dataType for f in schemas.COMPACT.fields} | {"partition": schemas.MESSAGE["partition"].dataType, "offset": LongType()}
    kinds["prediction"] = schemas.LABELLED["pollution_index"].dataType
    return ResultTable(path, StructType([StructField(name, kinds[name]) for name in POINT_COLUMNS]))


def _start(rows: DataFrame, write, checkpoint: str, trigger: dict | None, name: str | None) -> StreamingQuery:
    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    return (writer.queryName(name) if name else writer).start()


def start_scoring(
    decoded: DataFrame, model: PipelineModel, path: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Score decoded messages into :func:`points_table`, by default on a 10-second trigger."""
    return _start(score(model, valid_messages(decoded)), points_table(path).write, checkpoint, trigger, name)


def start_publishing(
    decoded: DataFrame,
    model: PipelineModel,
    path: str,
    checkpoint: str,
    measurement: str = "vehicle_pollution",
    console_rows: int = 20,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Score decoded messages and write them as plain text, one point per line; print the first rows of each batch.

    The files of a micro-batch lie in the folder ``batch_id=N`` below ``path``, which appears when they are complete.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(line_protocol(measurement).alias("line"), F.lit(batch_id).alias(BATCH))
        lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).text(path)
        if console_rows:
            print(f"batch {batch_id}")
            batch.select(*POINT_COLUMNS).show(console_rows, truncate=False)

    return _start(score(model, valid_messages(decoded)), write, checkpoint, trigger, name)


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Published points with the ``partition`` and ``offset`` that their tags name."""
    lines = spark.read.schema("value string").text(path)
    tag = lambda name, kind: F.regexp_extract("value", f"^[^ ]*,{name}=([0-9-]+)", 1).cast(kind).alias(name)
    return lines.select(tag("partition", "int"), tag("offset", "bigint"), F.col("value").alias("line"))
