"""Rankings of closed windows, each emitted once, with bounded state.

With a watermark, the counts of a window's cells leave the streaming state
together, in the micro-batch that closes the window. That batch holds all of them, so they are
ranked right there and never again. Messages later than the watermark are left
out, which is the price of bounded state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from citytrace.operators.windows import top_per_window
from citytrace.streaming.cells import cell_window_state
from citytrace.streaming.tables import ResultTable


def closed_windows_table(path: str, figure: str = "count") -> ResultTable:
    """The table of closed windows' rankings: ``start_time, end_time, rank, location_id`` and the figure."""
    names = {"start_time": TimestampType(), "end_time": TimestampType(), "rank": IntegerType(), "location_id": StringType()}
    names[figure] = LongType() if figure == "count" else DoubleType()
    return ResultTable(path, StructType([StructField(name, kind) for name, kind in names.items()]))


def start_closed_ranking(
    decoded: DataFrame,
    path: str,
    checkpoint: str,
    delay: str,
    figure: str = "count",
    n: int = 3,
    duration: str = "10 seconds",
    decimals: int | None = None,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Write the ``n`` leading cells of each window to :func:`closed_windows_table` once the window is closed.

    A window closes when a message stamped ``delay`` after its end, or later, has been received. ``figure``
    is ``count`` (messages per cell) or ``pollution`` (total score). Equal values go to the smaller cell, a NULL cell first.
    """
    table = closed_windows_table(path, figure)
    closed = cell_window_state(decoded, [figure], duration, watermark=delay)
    if decimals is not None:
        closed = closed.withColumn(figure, F.round(figure, decimals))

    def rank(batch: DataFrame, batch_id: int) -> None:
        table.write(top_per_window(batch, figure, n), batch_id)

    writer = closed.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(rank)
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    return (writer.queryName(name) if name else writer).start()
