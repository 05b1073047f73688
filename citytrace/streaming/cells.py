"""Live per-cell, per-window figures from a telemetry message stream.

One streaming aggregation keyed by (10-second window of message time, cell)
keeps every figure the outputs need in a single state store: message count,
speed mean/min/max, waiting mean, pollution total and the first record of
the window. Each micro-batch (update mode: only groups that changed) is then
fanned out to the result tables inside ``foreachBatch``, so the messages are
parsed and aggregated once however many outputs are attached.

Every message counts however late: without a watermark no window is ever
closed. Pass ``watermark`` to bound state when late data may be dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from citytrace import schemas
from citytrace.functions.columns import pollution_score, row_key
from citytrace.operators import windows as W
from citytrace.sources.messages import valid_messages
from citytrace.streaming.tables import HOUR, ResultTable, hour_of

# Arrival order of messages: earliest timestamp, then lowest partition, then lowest offset.
ARRIVAL = ["timestamp", "partition", "offset"]
CARRIED = [c for c in schemas.COMPACT_COLUMNS if c != "vehicle_speed"]


def _figure(name: str) -> Column:
    exprs = {
        "count": F.count(F.lit(1)),
        "avg_speed": F.avg("vehicle_speed"),
        "min_speed": F.min("vehicle_speed"),
        "max_speed": F.max("vehicle_speed"),
        "avg_waiting": F.avg("vehicle_waiting"),
        "pollution": F.sum(pollution_score()),
        "least_pollution": F.min(pollution_score()),
        "first": F.min_by(F.struct(*[F.col(c) for c in CARRIED]), F.struct(*[F.col(c) for c in ARRIVAL])),
    }
    return exprs[name].alias(name)


def cell_window_state(
    decoded: DataFrame,
    figures: list[str],
    duration: str = "10 seconds",
    watermark: str | None = None,
    clock: str = "record",
) -> DataFrame:
    """Streaming aggregate of the requested figures per (window, cell).

    ``clock="record"`` windows on the message timestamp (results do not
    depend on when the job runs); ``clock="processing"`` windows on the time
    each micro-batch is processed, so no message is ever late but results
    depend on replay speed.
    """
    rows = valid_messages(decoded)
    time_col = "timestamp"
    if clock == "processing":
        rows = rows.withColumn("_processed", F.current_timestamp())
        time_col = "_processed"
    elif clock != "record":
        raise ValueError("clock must be 'record' or 'processing'")
    if watermark:
        rows = rows.withWatermark(time_col, watermark)
    # Grouped by the window itself, so that a watermark can remove its state.
    grouped = rows.groupBy(F.window(time_col, duration).alias("_w"), "location_id").agg(*[_figure(f) for f in figures])
    return grouped.select(F.col("_w.start").alias("start_time"), F.col("_w.end").alias("end_time"), "location_id", *figures)


def _ts(name: str) -> StructField:
    return StructField(name, TimestampType())


class Output:
    """A result table fed from the per-cell window aggregate.

    A micro-batch arrives in a session of its own in which adaptive execution
    is off (its plan carries streaming state). Outputs therefore only project
    and write the batch, and do any re-reading and re-ranking through the
    session the job was started from (``bind``), where Spark can size shuffles.
    """

    figures: list[str] = []
    table: ResultTable
    session = None

    def bind(self, session) -> None:
        """Use ``session`` for reads and rankings (the job's own session)."""
        self.session = session

    def _session(self, batch: DataFrame):
        return self.session or batch.sparkSession

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Store this output's view of one micro-batch of changed (window, cell) groups."""
        raise NotImplementedError

    def read(self, spark) -> DataFrame:
        """The output's current table."""
        return self.table.read(spark)


class Statistics(Output):
    """Speed statistics and message count per cell and window (upsert, latest wins)."""

    figures = ["avg_speed", "min_speed", "max_speed", "count"]
    SCHEMA = StructType(
        [
            StructField("location_id", StringType()),
            StructField("avg_vehicle_speed", DoubleType()),
            StructField("min_vehicle_speed", DoubleType()),
            StructField("max_vehicle_speed", DoubleType()),
            StructField("count", LongType()),
            _ts("start_time"),
            _ts("end_time"),
        ]
    )

    def __init__(self, path: str):
        self.table = ResultTable(path, self.SCHEMA, ["location_id", "start_time"])

    def write(self, batch, batch_id):
        self.table.write(
            batch.select(
                "location_id",
                F.col("avg_speed").alias("avg_vehicle_speed"),
                F.col("min_speed").alias("min_vehicle_speed"),
                F.col("max_speed").alias("max_vehicle_speed"),
                "count",
                "start_time",
                "end_time",
            ),
            batch_id,
        )


class Visits(Output):
    """Message count per cell and window (upsert)."""

    figures = ["count"]
    SCHEMA = StructType(
        [
            StructField("location_id", StringType()),
            StructField("visited_count", LongType()),
            _ts("start_time"),
            _ts("end_time"),
        ]
    )

    def __init__(self, path: str):
        self.table = ResultTable(path, self.SCHEMA, ["location_id", "start_time"])

    def write(self, batch, batch_id):
        self.table.write(batch.withColumnRenamed("count", "visited_count"), batch_id)


class Pollution(Output):
    """Pollution total and message count per cell and window (upsert)."""

    figures = ["pollution", "count"]
    SCHEMA = StructType(
        [
            StructField("location_id", StringType()),
            StructField("pollution", DoubleType()),
            StructField("count", LongType()),
            _ts("start_time"),
            _ts("end_time"),
        ]
    )

    def __init__(self, path: str):
        self.table = ResultTable(path, self.SCHEMA, ["location_id", "start_time"])

    def write(self, batch, batch_id):
        self.table.write(batch, batch_id)


class Flow(Output):
    """Mean speed, mean waiting and count per cell and window, under a stable row key."""

    figures = ["avg_speed", "avg_waiting", "count"]
    SCHEMA = StructType(
        [
            StructField("partition_key", StringType()),
            StructField("location_id", StringType()),
            StructField("avg_speed", DoubleType()),
            StructField("avg_waiting", DoubleType()),
            StructField("count", LongType()),
            _ts("start_time"),
            _ts("end_time"),
        ]
    )

    def __init__(self, path: str):
        self.table = ResultTable(path, self.SCHEMA, ["partition_key"])

    def write(self, batch, batch_id):
        key = row_key(F.col("location_id").alias("cell"), F.unix_micros("start_time").alias("start"))
        self.table.write(batch.withColumn("partition_key", key), batch_id)


class ExtremeRecord(Output):
    """Whole 12-field record per cell and window: extreme speed, other fields of the first message."""

    SCHEMA = StructType(
        [_ts("start_time"), _ts("end_time")] + [StructField(f.name, f.dataType) for f in schemas.COMPACT.fields]
    )

    def __init__(self, path: str, kind: str):
        self.kind = kind
        self.figures = [f"{kind}_speed", "first"]
        self.table = ResultTable(path, self.SCHEMA, ["location_id", "start_time"])

    def write(self, batch, batch_id):
        cols = [
            (F.col(f"{self.kind}_speed") if c == "vehicle_speed" else F.col("first")[c]).alias(c)
            for c in schemas.COMPACT_COLUMNS
            if c != "location_id"
        ]
        self.table.write(batch.select("start_time", "end_time", *cols, "location_id"), batch_id)


class TopPerWindow(Output):
    """The ``n`` leading cells of every window by a figure, kept current as windows grow.

    Each batch upserts its changed (cell, window) totals, then re-ranks the windows
    it touched, from the totals. These lie apart by hour, and only the folders of the
    batch's hours are listed and read, however late a message comes.
    """

    def __init__(self, path: str, figure: str, value_col: str, n: int = 3, decimals: int | None = None):
        self.figures = [figure]
        self.figure, self.value_col, self.n, self.decimals = figure, value_col, n, decimals
        bounds = [_ts("start_time"), _ts("end_time")]
        cell = [StructField("location_id", StringType()), StructField(value_col, LongType() if figure == "count" else DoubleType())]
        self.totals = ResultTable(f"{path}/totals", StructType(bounds + cell), ["location_id", "start_time"], hourly=True)
        ranks = StructType([*bounds, StructField("rank", IntegerType()), *cell])
        self.table = ResultTable(f"{path}/ranking", ranks, ["start_time", "rank"])

    def write(self, batch, batch_id):
        value = F.col(self.figure)
        if self.decimals is not None:
            value = F.round(value, self.decimals)
        self.totals.write(batch.select("start_time", "end_time", "location_id", value.alias(self.value_col)), batch_id)
        hours = [row.hour for row in batch.select(hour_of("start_time").alias("hour")).distinct().collect()]
        if hours:
            totals = self.totals.rows(self._session(batch), *(f"{HOUR}={hour}" for hour in hours))
            touched = totals.where(F.col("batch_id") == batch_id).select("start_time").distinct()
            current = self.totals.current(totals.join(touched, "start_time", "left_semi"))
            self.table.write(W.top_per_window(current, self.value_col, self.n), batch_id)


class TopOverall(Output):
    """The ``n`` busiest (cell, window) pairs so far.

    Counts only grow, so the new leaders are among the previous leaders and
    the groups this batch changed; merging those keeps the ranking exact
    without reading anything but the previous batch's folder.
    """

    figures = ["count"]
    SCHEMA = StructType(
        [
            StructField("rank", IntegerType()),
            StructField("location_id", StringType()),
            StructField("visited_count", LongType()),
            _ts("start_time"),
            _ts("end_time"),
        ]
    )

    def __init__(self, path: str, n: int = 3):
        self.n = n
        self.table = ResultTable(path, self.SCHEMA, ["rank"])

    def write(self, batch, batch_id):
        changed = batch.select("start_time", "end_time", "location_id", F.col("count").alias("visited_count"))
        # The previous leaders are at most n rows; they join the batch's session as literal rows.
        leaders = self.table.rows(self._session(batch), f"batch_id={batch_id - 1}").select(*changed.columns).collect()
        previous = batch.sparkSession.createDataFrame(leaders, changed.schema)
        same = (previous["start_time"] == changed["start_time"]) & previous["location_id"].eqNullSafe(
            changed["location_id"]
        )
        kept = previous.join(changed, same, "left_anti")
        self.table.write(W.top_overall(changed.unionByName(kept), "visited_count", self.n), batch_id)


class Alerts(Output):
    """(Cell, window) pairs whose pollution is above the cell's threshold.

    ``thresholds`` is a Parquet table of ``location_id`` and ``threshold``; cells without one
    give no alerts. A total that falls back (only negative measures do that) is
    stored again, and so takes its alert back.
    """

    figures = ["pollution", "least_pollution"]
    SCHEMA = StructType(
        [
            StructField("location_id", StringType()),
            _ts("start_time"),
            _ts("end_time"),
            StructField("pollution", DoubleType()),
            StructField("threshold", DoubleType()),
        ]
    )

    def __init__(self, path: str, thresholds: str, decimals: int = 4):
        self.thresholds, self.decimals = thresholds, decimals
        self.table = ResultTable(path, self.SCHEMA, ["location_id", "start_time"])

    def write(self, batch, batch_id):
        usual = batch.sparkSession.read.schema("location_id string, threshold double").parquet(self.thresholds)
        found = batch.withColumn("pollution", F.round("pollution", self.decimals)).join(usual, "location_id")
        self.table.write(found.where("pollution > threshold or least_pollution < 0"), batch_id)

    def read(self, spark):
        return self.table.read(spark).where("pollution > threshold")


class Console(Output):
    """Prints each batch's changed groups, for watching a job from a terminal."""

    def __init__(self, figures: list[str] | None = None, rows: int = 20):
        self.figures = list(figures or ["count"])
        self.rows = rows

    def write(self, batch, batch_id):
        print(f"batch {batch_id}")
        batch.orderBy("start_time", "location_id").show(self.rows, truncate=False)

    def read(self, spark):
        raise NotImplementedError("the console keeps no table")
