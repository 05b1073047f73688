"""Starting and draining live jobs.

The first query of a job reads and parses the source once, and writes decoded and
undecodable messages apart into one table. A second one follows that table: it
aggregates the decoded messages per (window, cell) and fans each micro-batch out to the
result tables. Each query has its own checkpoint, so a restart resumes from the
last committed batch and neither loses nor double-counts messages.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StringType, StructField, StructType
from pyspark.util import inheritable_thread_target

from citytrace import schemas
from citytrace.sources.messages import CORRUPT, decode_messages, quarantined_messages
from citytrace.streaming.cells import Output, cell_window_state


def job_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A session with the settings of ``spark``, for a job whose state needs its own number of partitions.

    A live job keeps the number that its session has when its checkpoint is first
    created. Read the job's messages in this session; the caller's is left as it is.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    if state_partitions:
        own.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return own


def _decoded_schema() -> StructType:
    envelope = [StructField(n, schemas.MESSAGE[n].dataType) for n in ("partition", "offset", "timestamp")]
    fields = [StructField(f.name, f.dataType) for f in schemas.COMPACT.fields]
    return StructType(envelope + fields + [StructField(CORRUPT, StringType()), StructField("decoded", BooleanType())])


class DecodedMessages:
    """A table of the messages received so far, in two parts: ``decoded=true``, and the quarantine ``decoded=false``.

    A streaming query appends to it exactly once for each message; others follow it.
    """

    def __init__(self, path: str):
        self.path = path

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict, name: str | None = None) -> StreamingQuery:
        """Start decoding a message source into this table."""
        writer = decode_messages(messages).writeStream.outputMode("append").format("parquet").partitionBy("decoded")
        writer = writer.option("path", self.path).option("checkpointLocation", checkpoint).trigger(**trigger)
        return (writer.queryName(name) if name else writer).start()

    def follow(self, spark: SparkSession) -> DataFrame:
        """The messages as a stream; decoding must have been started."""
        return spark.readStream.schema(_decoded_schema()).parquet(self.path)

    def quarantined(self, spark: SparkSession) -> DataFrame:
        """The undecodable messages with their text."""
        return quarantined_messages(spark.read.schema(_decoded_schema()).parquet(self.path))


def finish(*queries: StreamingQuery) -> None:
    """Wait until each query, in this order, has processed what is available; then stop it and report its failure."""
    for query in queries:
        if query.isActive:
            query.processAllAvailable()
        query.stop()
        if query.exception() is not None:
            raise query.exception()


@dataclass
class CellJob:
    """A live per-cell job: its outputs, its checkpoint folder and the folder of its decoded messages.

    Without ``messages``, undecodable messages are left out and nothing but the outputs is kept.
    """

    outputs: dict[str, Output]
    checkpoint: str
    messages: str | None = None
    duration: str = "10 seconds"
    watermark: str | None = None
    clock: str = "record"
    queries: list[StreamingQuery] = field(default_factory=list)

    def quarantined(self, spark: SparkSession) -> DataFrame:
        """The undecodable messages with their text."""
        return DecodedMessages(self.messages).quarantined(spark)

    def figures(self) -> list[str]:
        """The figures the attached outputs need, each computed once."""
        wanted: list[str] = []
        for out in self.outputs.values():
            wanted += [f for f in out.figures if f not in wanted]
        return wanted

    def start(self, messages: DataFrame, trigger: dict | None = None, name: str = "cells") -> list[StreamingQuery]:
        """Start the job's queries on a streaming message source, by default on a 10-second trigger."""
        trigger = trigger or {"processingTime": "10 seconds"}
        self.queries = []
        if self.messages:
            table = DecodedMessages(self.messages)
            self.queries.append(table.start(messages, f"{self.checkpoint}/{name}-messages", trigger, f"{name}-messages"))
            if "availableNow" in trigger:
                self.queries[0].awaitTermination()
            decoded = table.follow(messages.sparkSession)
        else:
            decoded = decode_messages(messages)
        state = cell_window_state(decoded, self.figures(), self.duration, self.watermark, self.clock)

        outputs = list(self.outputs.values())
        for out in outputs:
            out.bind(messages.sparkSession)

        def fan_out(batch: DataFrame, batch_id: int) -> None:
            # The batch holds only the groups that changed; it is computed once
            # (with its state-store commit) and every output reads the cached copy.
            batch = batch.persist()
            try:
                if len(outputs) == 1:
                    outputs[0].write(batch, batch_id)
                    return
                batch.count()
                with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
                    # Each write runs with the calling thread's job properties, so
                    # stopping the query also cancels the jobs of its outputs.
                    inherit = inheritable_thread_target(batch.sparkSession)
                    writes = [pool.submit(inherit(out.write), batch, batch_id) for out in outputs]
                    for done in writes:
                        done.result()
            finally:
                batch.unpersist()

        writer = (
            state.writeStream.outputMode("update")
            .queryName(name)
            .option("checkpointLocation", f"{self.checkpoint}/{name}")
            .trigger(**trigger)
            .foreachBatch(fan_out)
        )
        self.queries.append(writer.start())
        return self.queries

    def drain(self) -> None:
        """Wait until every started query has processed all available input, then stop it."""
        finish(*self.queries)

    def run_available(self, messages: DataFrame, name: str = "cells") -> None:
        """Process everything available now and stop (a catch-up run)."""
        for query in self.start(messages, trigger={"availableNow": True}, name=name):
            query.awaitTermination()
        finish(*self.queries)
