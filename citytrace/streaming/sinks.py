"""Attach any streaming DataFrame to a result table or an external store.

``write_table`` starts a micro-batch query that hands every batch to a
:class:`~citytrace.streaming.tables.ResultTable` (the latest row of a key wins) or to any Spark data source given by format
and options, such as a wide-column store whose inserts are upserts by primary
key. Each query has its own checkpoint, so a restart resumes after the last
committed batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from citytrace.functions.columns import with_row_key
from citytrace.streaming.tables import ResultTable


@dataclass
class ExternalTable:
    """A table in an external store reached through a Spark data source."""

    format: str
    options: dict[str, str] = field(default_factory=dict)
    keys: list[str] | None = None
    key_column: str | None = None

    def write(self, batch: DataFrame, batch_id: int) -> None:
        rows = with_row_key(batch, self.keys, self.key_column) if self.key_column else batch
        rows.write.format(self.format).options(**self.options).mode("append").save()


def write_table(
    stream: DataFrame,
    target: ResultTable | ExternalTable,
    checkpoint: str,
    mode: str = "update",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start writing ``stream`` to ``target``, one micro-batch at a time.

    ``mode`` is the streaming output mode: ``update`` emits changed groups of
    an aggregation, ``complete`` the whole result, ``append`` new rows.
    The default trigger fires every 10 seconds.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        target.write(batch, batch_id)

    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .foreachBatch(write)
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()
