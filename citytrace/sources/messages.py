"""Telemetry messages: JSON records as a broker delivers them.

A message carries one compact telemetry row as a flat JSON object whose
values are normally all JSON strings. Decoding reads every field as text
first and converts afterwards, so quoted numbers, bare numbers, padded text
and junk all behave predictably; messages that are not JSON objects are kept
aside with their text instead of failing the job.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from citytrace import schemas
from citytrace.functions.columns import text_to_double, text_to_int, trimmed_text
from citytrace.session import fresh_path

CORRUPT = "corrupt_record"

#: A message is parsed as the first of two array items. Only a text that is one whole object leaves this one second and last.
_END = "end of message 7c1f0b52"


def _single_file_glob(path: str) -> str:
    """A one-file glob for a path, since the file stream source wants a folder or a glob."""
    path = path.rstrip("/")
    name = path.rsplit("/", 1)[-1]
    if "." in name and not any(ch in name for ch in "*?[{"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_messages(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a message log or live topic with the broker envelope columns.

    ``fmt="kafka"`` passes ``options`` (``kafka.bootstrap.servers``,
    ``subscribe``, ``startingOffsets``...) straight to Spark's Kafka source;
    a file format reads a recorded log with the same columns. With
    ``streaming=True`` the result is a streaming DataFrame starting from the
    earliest data.
    """
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("startingOffsets", "earliest")
        reader = spark.readStream if streaming else spark.read
        return reader.format("kafka").options(**options).load()
    if streaming:
        reader = spark.readStream.schema(schemas.MESSAGE).format(fmt).options(**options)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(_single_file_glob(path) if path.endswith("." + fmt) else path)
    return spark.read.schema(schemas.MESSAGE).format(fmt).options(**options).load(path)


def read_message_log(
    spark: SparkSession, data_dir: str, streaming: bool = False, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The recorded message log ``telemetry_messages`` of a data folder, as a table or a stream."""
    path = f"{data_dir.rstrip('/')}/telemetry_messages.parquet"
    return read_messages(spark, path, streaming=streaming, max_files_per_trigger=max_files_per_trigger)


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Decode message values into typed compact rows.

    Every field is parsed as text with a declared all-text schema, trimmed,
    and converted with ``try_cast`` (NULL for junk, never an exception).
    ``corrupt_record`` holds the text of values that are not JSON objects;
    their fields are NULL. ``decoded`` tells whether a message was an object; one
    without a value was not, and has no text. Columns in ``keep`` are copied from the envelope.
    """
    text = F.col("value").cast("string")
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"vehicle_id":"{_END}"}}]')),
        ArrayType(schemas.MESSAGE_TEXT),
        {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    # A JSON array, string or number is not a record, even where the parser would accept it.
    is_object = F.col("text").rlike(r"^[ \t\r\n]*\{") & ~F.contains("text", F.lit(_END))
    whole = is_object & (F.size("m") == 2) & F.get("m", F.lit(0)).isNotNull() & (F.get("m", F.lit(1))["vehicle_id"] == _END)
    # Checked once, before the fields: repeated in each of them, the check makes code too long for the JVM to compile.
    records = messages.select(*keep, text.alias("text"), parsed.alias("m")).select(
        *keep, "text", F.coalesce(whole, F.lit(False)).alias("decoded"), F.when(whole, F.get("m", F.lit(0))).alias("record")
    )

    def field(name: str) -> Column:
        raw = F.col("record")[name]
        if name == "timestep_time":
            value = text_to_int(raw)
        elif name in ("vehicle_id", "location_id"):
            value = trimmed_text(raw)
        else:
            value = text_to_double(raw)
        return value.alias(name)

    return records.select(
        *keep, *[field(n) for n in schemas.COMPACT_COLUMNS], F.when(~F.col("decoded"), F.col("text")).alias(CORRUPT), "decoded"
    )


def valid_messages(decoded: DataFrame) -> DataFrame:
    """Decoded rows of well-formed messages (the quarantine keeps the others)."""
    return decoded.filter("decoded").drop("decoded", CORRUPT)


def quarantined_messages(decoded: DataFrame) -> DataFrame:
    """Messages that could not be decoded, with their text (NULL where there was none)."""
    return decoded.filter("not decoded").drop("decoded")


def encode_messages(rows: DataFrame, columns: list[str] | None = None) -> Column:
    """JSON value of a compact row with every value a JSON string (NULL as empty text).

    Numbers are written with Spark's shortest round-trip form, so decoding
    gives back the same double.
    """
    columns = columns or schemas.COMPACT_COLUMNS
    as_text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in columns]
    return F.to_json(F.struct(*as_text))


def write_messages(
    messages: DataFrame,
    target: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    time_col: str = "event_time",
    files: int | None = None,
) -> None:
    """Publish messages in event-time order to a topic or a folder, in one job.

    For Kafka the rows go through Spark's Kafka sink (``topic`` in options).
    For a folder the rows are range-partitioned by ``time_col`` and sorted in
    each file, so file ``part-00000`` holds the earliest messages.
    """
    options = dict(options or {})
    if fmt == "kafka":
        messages.select(F.col("value").cast("binary").alias("value")).write.format("kafka").options(
            **options
        ).mode("append").save()
        return
    ordered = in_time_order(messages, time_col, files)
    ordered.write.mode("append").format(fmt).options(**options).save(target)


def in_time_order(messages: DataFrame, time_col: str, partitions: int | None = None) -> DataFrame:
    """Messages sorted so that no partition begins before the previous one ends.

    The text and a per-row tie-breaker are further range keys, so one crowded
    second or a large group of repeated messages can span several partitions.
    """
    order = [time_col, "value"]
    keyed = messages.withColumn("_row", F.monotonically_increasing_id())
    ranged = keyed.repartitionByRange(partitions, *order, "_row") if partitions else keyed.repartitionByRange(*order, "_row")
    return ranged.sortWithinPartitions(*order).drop("_row")


def replay_paced(
    messages: DataFrame,
    target: str,
    step_seconds: int = 3600,
    speedup: float | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    time_col: str = "event_time",
) -> int:
    """Publish messages step by step in event time, like a live feed.

    The messages are staged once, partitioned by ``step_seconds`` of event
    time, and the staged copy is removed at the end. Each step is published as its
    own job, in time order (messages without a time first), and within a step no
    file begins before the previous one ends. The tasks of a step write at the
    same time: a topic keeps the order of the steps, and inside a step the order
    of each task's messages. With ``speedup`` the replay also waits between steps so
    that ``speedup`` seconds of event time pass per second of wall time.
    The step list is ``span / step_seconds`` long, a bound the caller sets.
    Returns the number of steps published.
    """
    spark = messages.sparkSession
    options = dict(options or {})
    staging = fresh_path(spark, "replay_staging")
    step = F.floor(F.unix_seconds(F.col(time_col)) / F.lit(step_seconds)).cast("bigint")
    in_time_order(messages, time_col).withColumn("replay_step", step).write.partitionBy("replay_step").parquet(staging)
    staged = spark.read.schema(
        StructType(messages.schema.fields + [StructField("replay_step", LongType())])
    ).parquet(staging)
    step_list = staged.select("replay_step").distinct().orderBy(F.col("replay_step").asc_nulls_first())
    steps = [r.replay_step for r in step_list.collect()]
    started = time.monotonic()
    first = next((s for s in steps if s is not None), None)
    for s in steps:
        if speedup and s is not None and first is not None:
            due = (s - first) * step_seconds / speedup
            time.sleep(max(0.0, due - (time.monotonic() - started)))
        part = staged.filter(F.col("replay_step").isNull() if s is None else F.col("replay_step") == F.lit(s))
        part = in_time_order(part.drop("replay_step"), time_col)
        if fmt == "kafka":
            part.select(F.col("value").cast("binary").alias("value")).write.format("kafka").options(
                **options
            ).mode("append").save()
        else:
            part.write.mode("append").format(fmt).options(**options).save(target)
    staged_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staging)
    staged_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(staged_path, True)
    return len(steps)
