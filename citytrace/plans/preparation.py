"""Preparation jobs: ingest simulator traces, derive compact and labelled
tables, replay telemetry as messages and decode recorded messages.

Jobs that produce a table write it below the application's workspace (or to
``output``) and return the table as read back, so the result is a stored
table rather than a plan to recompute.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytrace import schemas
from citytrace.functions.columns import NUMBER_PATTERN
from citytrace.operators import prepare as P
from citytrace.session import fresh_path
from citytrace.sources import messages as M
from citytrace.sources.telemetry import read_compact, read_csv, read_wide, table_path, write_csv
from citytrace.sources.traces import read_emissions, read_fcd, read_trace_xml


def _write_wide(spark: SparkSession, motion: DataFrame, emissions: DataFrame, output: str | None) -> DataFrame:
    output = output or fresh_path(spark, "telemetry_wide")
    P.merge_traces(motion, emissions).write.mode("errorifexists").parquet(output)
    return spark.read.schema(schemas.WIDE).parquet(output)


def ingest_simulator_traces(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Flatten and join the motion and emission traces into the wide table, and write it."""
    motion = read_fcd(spark, table_path(data_dir, "fcd_trace"))
    emissions = read_emissions(spark, table_path(data_dir, "emission_trace"))
    return _write_wide(spark, motion, emissions, output)


def ingest_xml_traces(spark: SparkSession, fcd_path: str, emission_path: str, output: str | None = None) -> DataFrame:
    """The same ingest from the simulator's XML files (one ``timestep`` element per step)."""
    motion = read_trace_xml(spark, fcd_path, schemas.FCD_TRACE)
    emissions = read_trace_xml(spark, emission_path, schemas.EMISSION_TRACE)
    return _write_wide(spark, motion, emissions, output)


def wide_csv_roundtrip(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Export wide telemetry as CSV with a header and read it back with the declared schema.

    CSV is the exchange format of the simulator tools; reading with the
    declared schema (no inference pass) gives back every row and value.
    """
    output = output or fresh_path(spark, "telemetry_wide_csv")
    write_csv(read_wide(spark, data_dir), output)
    return read_csv(spark, output)


WIDE_ROWS_SQL = "SELECT * FROM telemetry_wide"


_MOTION_COLS = ", ".join(f"v.{c}" for c in ["id"] + P.MOTION_FIELDS)
_EMISSION_COLS = ", ".join(f"v.{c}" for c in ["id"] + P.EMISSION_FIELDS)
INGESTED_TRACES_SQL = (
    f"WITH m AS (SELECT DISTINCT timestep_time, {_MOTION_COLS} FROM "
    "(SELECT timestep_time, unnest(vehicle) AS v FROM fcd_trace) AS t), "
    f"e AS (SELECT DISTINCT timestep_time, {_EMISSION_COLS} FROM "
    "(SELECT timestep_time, unnest(vehicle) AS v FROM emission_trace) AS t) "
    "SELECT m.timestep_time, "
    + ", ".join(
        (f"m.{n.removeprefix('vehicle_')} AS {n}" if n.removeprefix("vehicle_") in ["id"] + P.MOTION_FIELDS
         else f"e.{n.removeprefix('vehicle_')} AS {n}")
        for n in schemas.WIDE.fieldNames()[1:-1]
    )
    + ", CAST(floor(m.timestep_time / 3600) AS DOUBLE) AS hour "
    "FROM m JOIN e ON m.timestep_time = e.timestep_time AND m.id = e.id"
)


def prepare_stream_input(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: tuple[float, float] = (21.88, 43.28),
    cell_size: float = 0.02,
) -> DataFrame:
    """Compact telemetry (grid cells, km/h) written in simulation-time order.

    Range partitioning on (time, vehicle, row) plus a sort inside each file
    keeps the files in time order, so a replay can read them one after
    another; the vehicle and a per-row tie-breaker let one crowded second,
    or a large group of repeated rows, spread over several files.
    """
    compact = P.to_compact(read_wide(spark, data_dir), origin, cell_size)
    output = output or fresh_path(spark, "telemetry_compact")
    order = ["timestep_time", "vehicle_id"]
    (
        compact.withColumn("_row", F.monotonically_increasing_id())
        .repartitionByRange(*order, "_row")
        .sortWithinPartitions(*order)
        .drop("_row")
        .write.mode("errorifexists")
        .parquet(output)
    )
    return spark.read.schema(schemas.COMPACT).parquet(output)


_GRID_SQL = (
    "CAST(CAST(floor((round(vehicle_x * 1e6) - 21880000) / 20000) AS BIGINT) AS VARCHAR) || '_' || "
    "CAST(CAST(floor((round(vehicle_y * 1e6) - 43280000) / 20000) AS BIGINT) AS VARCHAR)"
)
COMPACT_FROM_WIDE_SQL = (
    "SELECT CAST(floor(timestep_time) AS INTEGER) AS timestep_time, vehicle_id, vehicle_speed * 3.6 AS vehicle_speed, "
    "vehicle_x, vehicle_y, vehicle_CO, vehicle_CO2, vehicle_HC, vehicle_PMx, vehicle_noise, vehicle_waiting, "
    f"{_GRID_SQL} AS location_id FROM telemetry_wide"
)


def prepare_training_set(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    thresholds: tuple[float, ...] = (2500.0, 5000.0),
) -> DataFrame:
    """Compact telemetry labelled with a pollution class, written as the training table."""
    labelled = P.with_pollution_index(read_compact(spark, data_dir), thresholds)
    output = output or fresh_path(spark, "telemetry_labelled")
    labelled.write.mode("errorifexists").parquet(output)
    return spark.read.schema(schemas.LABELLED).parquet(output)


_SCORE_SQL = (
    "(coalesce(vehicle_CO2, 0) + coalesce(vehicle_CO, 0) + coalesce(vehicle_HC, 0) "
    "+ coalesce(vehicle_PMx, 0) + coalesce(vehicle_noise, 0))"
)
LABELLED_COMPACT_SQL = (
    f"SELECT *, CAST((CASE WHEN {_SCORE_SQL} >= 2500 THEN 1 ELSE 0 END) + "
    f"(CASE WHEN {_SCORE_SQL} >= 5000 THEN 1 ELSE 0 END) AS INTEGER) AS pollution_index FROM telemetry_compact"
)


def replay_messages(
    spark: SparkSession,
    data_dir: str,
    origin: str = "1970-01-01 00:00:00",
    target: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    step_seconds: int = 3600,
    speedup: float | None = None,
) -> DataFrame:
    """Publish compact telemetry as all-text JSON messages, paced by simulation time.

    ``event_time`` is ``origin`` (UTC) plus ``timestep_time`` seconds. The
    messages go out one ``step_seconds`` slice of event time after another
    (see :func:`~citytrace.sources.messages.replay_paced`); ``speedup`` adds
    real-time pacing. With ``fmt="kafka"`` they go to the topic named in
    ``options``; otherwise to a folder, whose messages are returned.
    """
    compact = read_compact(spark, data_dir)
    # The origin is a UTC instant whatever the session's time zone.
    origin_seconds = int(datetime.datetime.fromisoformat(origin).replace(tzinfo=datetime.timezone.utc).timestamp())
    event_time = F.timestamp_seconds(F.lit(origin_seconds).cast("bigint") + F.col("timestep_time"))
    messages = compact.select(M.encode_messages(compact).alias("value"), event_time.alias("event_time"))
    if fmt == "kafka":
        M.replay_paced(messages, "", step_seconds, speedup, fmt="kafka", options=options)
        return messages
    target = target or fresh_path(spark, "telemetry_replay")
    M.replay_paced(messages, target, step_seconds, speedup, fmt=fmt, options=options)
    return spark.read.schema("value string, event_time timestamp").format(fmt).load(target)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed compact rows of the recorded message log; bad messages keep their text."""
    return M.decode_messages(M.read_message_log(spark, data_dir)).drop("decoded")


def _decoded_sql() -> str:
    def num(name: str) -> str:
        t = f"NULLIF(trim(json_extract_string(j, '$.{name}'), ' \t\n\r'), '')"
        d = f"TRY_CAST({t} AS DOUBLE)"
        return f"CASE WHEN regexp_full_match({t}, '{NUMBER_PATTERN}') AND isfinite({d}) THEN {d} END"

    cols = []
    for name in schemas.COMPACT_COLUMNS:
        if name == "timestep_time":
            d = num(name)
            cols.append(
                f"CASE WHEN {d} = floor({d}) AND {d} BETWEEN -2147483648 AND 2147483647 "
                f"THEN CAST({d} AS INTEGER) END AS timestep_time"
            )
        elif name in ("vehicle_id", "location_id"):
            cols.append(f"NULLIF(trim(json_extract_string(j, '$.{name}'), ' \t\n\r'), '') AS {name}")
        else:
            cols.append(f"{num(name)} AS {name}")
    is_object = "coalesce(json_type(j) = 'OBJECT', false)"
    body = ", ".join(cols)
    return (
        f"SELECT partition, \"offset\", \"timestamp\", {body}, CASE WHEN NOT {is_object} THEN t END AS corrupt_record "
        "FROM (SELECT *, CASE WHEN json_valid(t) THEN t END AS j FROM "
        "(SELECT *, decode(value) AS t FROM telemetry_messages) AS r) AS m"
    )


DECODED_MESSAGES_SQL = _decoded_sql()
