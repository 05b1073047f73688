"""Lasting history of a live telemetry stream.

A streaming query decodes each message once and appends it to a table of received
messages, in two parts: those that name a vehicle and a second, and the quarantine.
It keeps no state, however late a message comes. Settling then reduces the received messages to one row per
vehicle and second, in the form that batch jobs read; it can be repeated at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citytrace import schemas
from citytrace.sources.messages import decode_messages

KEY = ["timestep_time", "vehicle_id"]
_ARRIVAL = ["timestamp", "partition", "offset"]
_RECEIVED = ", ".join(
    ["timestamp timestamp, partition int, offset long, text string"]
    + [f"{f.name} {f.dataType.simpleString()}" for f in schemas.COMPACT.fields]
    + ["usable boolean"]
)


def start_history(messages: DataFrame, received: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start appending a message source to the table ``received``, each message exactly once across restarts."""
    decoded = decode_messages(messages, keep=(*_ARRIVAL, "value"))
    usable = F.col("decoded") & F.col(KEY[0]).isNotNull() & F.col(KEY[1]).isNotNull()
    text = F.when(~usable, F.col("value").cast("string")).alias("text")
    rows = decoded.select(*_ARRIVAL, text, *schemas.COMPACT_COLUMNS, usable.alias("usable"))
    writer = rows.writeStream.outputMode("append").format("parquet").partitionBy("usable").option("path", received)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 minute"})).start()


def quarantined(spark: SparkSession, received: str) -> DataFrame:
    """Messages that give no row, with their text: undecodable, or without a vehicle or a time."""
    return spark.read.schema(_RECEIVED).parquet(received).where("not usable").select(*_ARRIVAL, "text")


def settle(spark: SparkSession, received: str, output: str) -> DataFrame:
    """Write the history as the table ``output``: for each vehicle and second, the message that was recorded first.

    That message gives the whole row, its nulls included. Each task reduces its own messages before the shuffle. Files
    are sorted by time, so that readers can skip parts of them.
    """
    values = [c for c in schemas.COMPACT_COLUMNS if c not in KEY]
    first = F.min_by(F.struct(*values), F.struct(*_ARRIVAL)).alias("first")
    rows = spark.read.schema(_RECEIVED).parquet(received).where("usable").groupBy(*KEY).agg(first)
    rows = rows.select(*(F.col(c if c in KEY else f"first.{c}").alias(c) for c in schemas.COMPACT_COLUMNS))
    rows.sortWithinPartitions(*KEY).write.mode("errorifexists").parquet(output)
    return spark.read.schema(schemas.COMPACT).parquet(output)
