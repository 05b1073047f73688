"""Live jobs over the telemetry message log, run from the earliest offset to
the end of the available messages.

Each job reads the recorded log as a stream (the same code reads a live
topic with ``read_messages(..., fmt="kafka")``), keeps its figures per cell
and 10-second window of message time in result tables, and returns the final
content of its table once every message is processed. Checkpoints and tables
live in a fresh folder of the application's workspace.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytrace.ml.store import ModelStore
from citytrace.operators import windows as W
from citytrace.plans.models import CLASSIFIER, model_name, saved_classifier
from citytrace.plans.preparation import DECODED_MESSAGES_SQL
from citytrace.session import fresh_path
from citytrace.sources.messages import decode_messages, read_message_log
from citytrace.sources.telemetry import read_compact
from citytrace.streaming import cells as CE
from citytrace.streaming.closed import closed_windows_table, start_closed_ranking
from citytrace.streaming.history import settle, start_history
from citytrace.streaming.jobs import CellJob, DecodedMessages, finish, job_session
from citytrace.streaming.scoring import points_table, read_points, start_publishing, start_scoring

TOP_N = 3


def run_cell_job(
    spark: SparkSession,
    data_dir: str,
    name: str,
    outputs: Callable[[str], dict[str, CE.Output]],
    duration: str = "10 seconds",
    watermark: str | None = None,
    state_partitions: int | None = None,
    max_files_per_trigger: int | None = None,
) -> CellJob:
    """Run a per-cell job over every available message and stop.

    The state has as many partitions as the session's shuffles, or
    ``state_partitions``. ``max_files_per_trigger`` bounds a micro-batch of a long log.
    """
    root = fresh_path(spark, f"stream-{name}")
    job = CellJob(
        outputs(root),
        checkpoint=f"{root}/checkpoints",
        messages=f"{root}/messages",
        duration=duration,
        watermark=watermark,
    )
    # The run's folder name is unique, so concurrent runs never share a query name.
    source = read_message_log(job_session(spark, state_partitions), data_dir, True, max_files_per_trigger)
    job.run_available(source, name=root.rsplit("/", 1)[-1])
    return job


def _single(name: str, make: Callable[[str], CE.Output]) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        done = run_cell_job(spark, data_dir, name, lambda root: {name: make(f"{root}/{name}")})
        return done.outputs[name].read(spark)

    return job


def stream_cell_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live speed statistics and message counts per cell and window (statistics table)."""
    return _single("statistics", CE.Statistics)(spark, data_dir)


def stream_cell_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live message count per cell and window (visits table)."""
    return _single("visits", CE.Visits)(spark, data_dir)


def stream_cell_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live pollution total per cell and window (pollution totals table)."""
    return _single("pollution", CE.Pollution)(spark, data_dir)


def stream_cell_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live mean speed, mean waiting and count per cell and window, under a stable row key."""
    return _single("flow", CE.Flow)(spark, data_dir)


def stream_min_speed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live minimum-speed record per cell and window (other fields from the first message)."""
    return _single("min_speed", lambda p: CE.ExtremeRecord(p, "min"))(spark, data_dir)


def stream_max_speed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live maximum-speed record per cell and window (other fields from the first message)."""
    return _single("max_speed", lambda p: CE.ExtremeRecord(p, "max"))(spark, data_dir)


def stream_top_visited(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Live ranking of the ``n`` most visited cells of every window."""
    return _single("top_visited", lambda p: CE.TopPerWindow(p, "count", "count", n))(spark, data_dir)


def stream_top_polluted(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Live ranking of the ``n`` most polluted cells of every window (totals rounded to 4 places)."""
    return _single("top_polluted", lambda p: CE.TopPerWindow(p, "pollution", "pollution", n, decimals=4))(
        spark, data_dir
    )


def stream_top_visited_overall(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Live snapshot of the ``n`` busiest (cell, window) pairs so far."""
    return _single("top_overall", lambda p: CE.TopOverall(p, n))(spark, data_dir)


def _summary(spark: SparkSession, job: CellJob) -> DataFrame:
    """Rows held by each output table, and the number of quarantined messages."""
    tables = [(name, out.read(spark)) for name, out in job.outputs.items()]
    tables.append(("quarantine", job.quarantined(spark)))
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows") for name, df in tables
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def visits_monitor_outputs(root: str) -> dict[str, CE.Output]:
    """Tables of the record-time job: statistics and the all-time top-3 visits snapshot."""
    return {
        "statistics": CE.Statistics(f"{root}/statistics"),
        "visits_snapshot": CE.TopOverall(f"{root}/visits_snapshot", TOP_N),
    }


def city_monitor_outputs(root: str) -> dict[str, CE.Output]:
    """Tables of the five-output job: extreme records, flow, top visited, top polluted."""
    return {
        "min_data": CE.ExtremeRecord(f"{root}/min_data", "min"),
        "max_data": CE.ExtremeRecord(f"{root}/max_data", "max"),
        "avg_data": CE.Flow(f"{root}/avg_data"),
        "visits_data": CE.TopPerWindow(f"{root}/visits_data", "count", "count", TOP_N),
        "pollution_data": CE.TopPerWindow(f"{root}/pollution_data", "pollution", "pollution", TOP_N, decimals=4),
    }


def stream_visits_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record-time job: one source feeding the statistics table and the top-3 visits snapshot.

    Returns the number of rows each output table holds at the end, and the
    number of quarantined messages.
    """
    return _summary(spark, run_cell_job(spark, data_dir, "visits_monitor", visits_monitor_outputs))


def stream_city_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-output job: min and max speed records, flow averages, top visited and top polluted cells.

    All five tables are fed from one aggregation of one source. Returns the
    number of rows each output table holds at the end, and the number of
    quarantined messages.
    """
    return _summary(spark, run_cell_job(spark, data_dir, "city_monitor", city_monitor_outputs))


def _decoded(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The recorded log, decoded once into a table with its quarantine, as a stream."""
    table = DecodedMessages(f"{root}/messages")
    table.start(read_message_log(spark, data_dir, True), f"{root}/decoding", {"availableNow": True}).awaitTermination()
    return table.follow(spark)


def stream_score_pollution(spark: SparkSession, data_dir: str, models: str | None = None) -> DataFrame:
    """Score every decodable message with the saved classifier; returns the stored points.

    Uses the production 10-second trigger and stops once all available messages are scored.
    """
    model = saved_classifier(spark, data_dir, models)
    root = fresh_path(spark, "stream-scoring")
    source = decode_messages(read_message_log(spark, data_dir, streaming=True))
    finish(start_scoring(source, model, f"{root}/points", f"{root}/checkpoint", name=root.rsplit("/", 1)[-1]))
    return points_table(f"{root}/points").read(spark)


def publish_predictions(spark: SparkSession, data_dir: str, models: str | None = None, measurement: str = "vehicle_pollution") -> DataFrame:
    """Score every decodable message with the classifier that an earlier program published, and write the points as plain text.

    Fails if there is no such model. Scored rows are also printed. Returns the published
    lines with their message's ``partition`` and ``offset``.
    """
    model = ModelStore(spark, models).load(model_name(CLASSIFIER, data_dir))
    root = fresh_path(spark, "stream-publishing")
    source = decode_messages(read_message_log(spark, data_dir, streaming=True))
    finish(start_publishing(source, model, f"{root}/points", f"{root}/checkpoint", measurement, name=root.rsplit("/", 1)[-1]))
    return read_points(spark, f"{root}/points")


def stream_pollution_alerts(spark: SparkSession, data_dir: str, share: float = 0.99) -> DataFrame:
    """Live alerts for every cell and window with more pollution than at least ``share`` of the cell's historical windows had."""
    thresholds = fresh_path(spark, "thresholds")
    history = W.with_sim_window(read_compact(spark, data_dir).where("location_id is not null"))
    totals = W.window_pollution(history).withColumn("pollution", F.round("pollution", 4))
    W.usual_peak(totals, "pollution", share).write.parquet(thresholds)
    return _single("alerts", lambda path: CE.Alerts(path, thresholds))(spark, data_dir)


def top_visited_closed(spark: SparkSession, data_dir: str, delay: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` most visited cells of every window, emitted once when a message stamped ``delay`` after its end has come."""
    root = fresh_path(spark, "stream-closed")
    query = start_closed_ranking(
        _decoded(spark, data_dir, root), f"{root}/ranking", f"{root}/checkpoint", delay, n=n, trigger={"availableNow": True}
    )
    query.awaitTermination()
    finish(query)
    return closed_windows_table(f"{root}/ranking").read(spark)


def stream_top_visited_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most visited cells of every window that closed with a delay of 20 minutes."""
    return top_visited_closed(spark, data_dir, "20 minutes")


def stream_telemetry_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The message stream as lasting history, one row per vehicle and second.

    ``output`` becomes a data folder with the table ``telemetry_compact``, which batch jobs can be given in place of ``data_dir``.
    """
    root = fresh_path(spark, "stream-history")
    query = start_history(read_message_log(spark, data_dir, True), f"{root}/received", f"{root}/checkpoint", {"availableNow": True})
    query.awaitTermination()
    finish(query)
    return settle(spark, f"{root}/received", f"{output or root}/telemetry_compact.parquet")


# ---------------------------------------------------------------- SQL statements

_VALID = (
    f"WITH d AS ({DECODED_MESSAGES_SQL} WHERE \"value\" IS NOT NULL), v AS (SELECT *, "
    "make_timestamp(CAST(floor(epoch_us(\"timestamp\") / 10000000) * 10000000 AS BIGINT)) AS start_time "
    "FROM d WHERE corrupt_record IS NULL), w AS (SELECT *, start_time + INTERVAL 10 SECOND AS end_time FROM v) "
)
_SCORE = (
    "(coalesce(vehicle_CO2, 0) + coalesce(vehicle_CO, 0) + coalesce(vehicle_HC, 0) "
    "+ coalesce(vehicle_PMx, 0) + coalesce(vehicle_noise, 0))"
)
LIVE_STATISTICS_SQL = (
    _VALID + "SELECT location_id, avg(vehicle_speed) AS avg_vehicle_speed, min(vehicle_speed) AS min_vehicle_speed, "
    "max(vehicle_speed) AS max_vehicle_speed, CAST(count(*) AS BIGINT) AS count, start_time, end_time "
    "FROM w GROUP BY location_id, start_time, end_time"
)
LIVE_VISITS_SQL = (
    _VALID + "SELECT location_id, CAST(count(*) AS BIGINT) AS visited_count, start_time, end_time "
    "FROM w GROUP BY location_id, start_time, end_time"
)
# The flow table's figures; its row key is free-form text, so the statement leaves it out.
LIVE_FLOW_FIGURES_SQL = (
    _VALID + "SELECT location_id, avg(vehicle_speed) AS avg_speed, avg(vehicle_waiting) AS avg_waiting, "
    "CAST(count(*) AS BIGINT) AS count, start_time, end_time FROM w GROUP BY location_id, start_time, end_time"
)
LIVE_POLLUTION_SQL = (
    _VALID + f"SELECT location_id, sum({_SCORE}) AS pollution, CAST(count(*) AS BIGINT) AS count, start_time, end_time "
    "FROM w GROUP BY location_id, start_time, end_time"
)
TELEMETRY_HISTORY_SQL = (
    _VALID + f"SELECT {', '.join(CE.schemas.COMPACT_COLUMNS)} FROM (SELECT *, row_number() OVER (PARTITION BY timestep_time, vehicle_id "
    "ORDER BY \"timestamp\", partition, \"offset\") AS r FROM w WHERE timestep_time IS NOT NULL AND vehicle_id IS NOT NULL) AS x WHERE r = 1"
)


def _extreme_sql(fn: str) -> str:
    cols = ", ".join(
        (f"m.s AS vehicle_speed" if c == "vehicle_speed" else f"f.{c}")
        for c in CE.schemas.COMPACT_COLUMNS
    )
    return (
        _VALID
        + ", f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id, start_time "
        "ORDER BY \"timestamp\", partition, \"offset\") AS r FROM w) AS x WHERE r = 1), "
        f"m AS (SELECT location_id, start_time, {fn}(vehicle_speed) AS s FROM w GROUP BY location_id, start_time) "
        f"SELECT f.start_time, f.end_time, {cols} FROM f JOIN m ON f.start_time = m.start_time "
        "AND f.location_id IS NOT DISTINCT FROM m.location_id"
    )


LIVE_MIN_RECORDS_SQL = _extreme_sql("min")
LIVE_MAX_RECORDS_SQL = _extreme_sql("max")


def _top_sql(value: str, expr: str) -> str:
    return (
        _VALID
        + f", t AS (SELECT start_time, end_time, location_id, {expr} AS {value} FROM w "
        "GROUP BY start_time, end_time, location_id) "
        f"SELECT start_time, end_time, CAST(r AS INTEGER) AS rank, location_id, {value} FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY start_time ORDER BY {value} DESC, location_id ASC NULLS FIRST) "
        f"AS r FROM t) AS x WHERE r <= {TOP_N}"
    )


LIVE_TOP_VISITED_SQL = _top_sql("count", "CAST(count(*) AS BIGINT)")
LIVE_TOP_POLLUTED_SQL = _top_sql("pollution", f"round(sum({_SCORE}), 4)")
LIVE_TOP_VISITED_OVERALL_SQL = (
    _VALID
    + ", t AS (SELECT start_time, end_time, location_id, CAST(count(*) AS BIGINT) AS visited_count FROM w "
    "GROUP BY start_time, end_time, location_id) "
    "SELECT CAST(row_number() OVER (ORDER BY visited_count DESC, start_time, location_id ASC NULLS FIRST) AS INTEGER) "
    "AS rank, location_id, visited_count, start_time, end_time FROM (SELECT * FROM t ORDER BY visited_count DESC, "
    f"start_time, location_id ASC NULLS FIRST LIMIT {TOP_N}) AS x"
)
# With all messages in one trigger, exactly the windows that the latest message closes are emitted.
TOP_VISITED_CLOSED_SQL = (
    f"SELECT * FROM ({LIVE_TOP_VISITED_SQL}) AS ranked "
    f"WHERE end_time + INTERVAL 20 MINUTE <= ({_VALID} SELECT max(\"timestamp\") FROM w)"
)
POLLUTION_ALERTS_SQL = (
    _VALID
    + f", t AS (SELECT location_id, floor(timestep_time / 10) AS s, round(sum({_SCORE}), 4) AS p FROM telemetry_compact "
    "WHERE location_id IS NOT NULL GROUP BY 1, 2), "
    "c AS (SELECT location_id, p, count(*) OVER (PARTITION BY location_id ORDER BY p) AS n, "
    "count(*) OVER (PARTITION BY location_id) AS total FROM t), "
    "h AS (SELECT location_id, min(p) AS threshold FROM c WHERE 100 * n >= 99 * total GROUP BY location_id), "
    f"live AS (SELECT location_id, start_time, end_time, round(sum({_SCORE}), 4) AS pollution FROM w GROUP BY 1, 2, 3) "
    "SELECT location_id, start_time, end_time, pollution, threshold FROM live JOIN h USING (location_id) WHERE pollution > threshold"
)
