"""Preparation jobs: trace ingest, compact form, labels, message replay and decoding."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from citytrace import schemas
from citytrace.plans import preparation as PR
from citytrace.sources import messages as M
from tests.conftest import assert_same_rows, rows_of

CASES = [
    (PR.ingest_simulator_traces, PR.INGESTED_TRACES_SQL),
    (PR.prepare_stream_input, PR.COMPACT_FROM_WIDE_SQL),
    (PR.prepare_training_set, PR.LABELLED_COMPACT_SQL),
    (PR.decode_messages, PR.DECODED_MESSAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_preparation_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_replay_round_trip(spark, request, which):
    data_dir = request.getfixturevalue(which)
    replayed = PR.replay_messages(spark, data_dir, origin="2026-05-04 06:00:00")
    decoded = M.decode_messages(replayed, keep=("event_time",))
    assert decoded.filter(F.col(M.CORRUPT).isNotNull()).count() == 0
    compact = spark.read.schema(schemas.COMPACT).parquet(f"{data_dir}/telemetry_compact.parquet")
    assert rows_of(decoded.select(*schemas.COMPACT_COLUMNS).collect()) == rows_of(compact.collect())
    origin = datetime.datetime(2026, 5, 4, 6, 0, 0)
    bad = decoded.filter(
        F.col("event_time") != F.lit(origin) + F.make_interval(secs=F.col("timestep_time"))
    ).count()
    assert bad == 0


def test_replayed_files_follow_each_other(spark, sf001, tmp_path):
    # Small partitions stay apart, so that every step has several files.
    apart = spark.newSession()
    apart.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    apart.conf.set("spark.sql.shuffle.partitions", "4")
    replayed = PR.replay_messages(apart, sf001, target=str(tmp_path / "replay")).where("event_time IS NOT NULL")
    files = replayed.groupBy(F.input_file_name().alias("f")).agg(
        F.min("event_time").alias("lo"), F.max("event_time").alias("hi")
    ).collect()
    # Files of one step are numbered in order; the steps are hours.
    ordered = sorted(files, key=lambda r: (r.lo.timestamp() // 3600, os.path.basename(r.f).split("-")[1]))
    assert len(files) > 2 * len({r.lo.timestamp() // 3600 for r in files})
    assert all(before.hi <= after.lo for before, after in zip(ordered, ordered[1:]))


def test_csv_keeps_every_text(spark, tmp_path):
    from citytrace.sources.telemetry import read_csv, write_csv

    # Made-up texts that a CSV file could lose or misread.
    texts = ["", None, " a ", "x\ny", "x\r\ny", 'say "hi", then', "back\\slash", "\\n", "\\N", "\\b", "\\\n", ","]
    rows = spark.createDataFrame([(float(i), t) for i, t in enumerate(texts)], "vehicle_speed double, vehicle_id string")
    path = str(tmp_path / "t")
    write_csv(rows, path)
    assert [r.vehicle_id for r in read_csv(spark, path, rows.schema).orderBy("vehicle_speed").collect()] == texts
    swapped = rows.select("vehicle_id", "vehicle_speed").schema
    with pytest.raises(Exception):
        read_csv(spark, path, swapped).collect()


def test_decode_handles_bad_messages(spark):
    # Messages made up for the test: junk, empty object, bad and padded numbers.
    values = [
        "{oops",
        "{}",
        '{"vehicle_speed": "x"}',
        '{"vehicle_speed": "1.5"}',
        '{"vehicle_speed": 1.5, "timestep_time": 7}',
        '{"vehicle_speed": " 2.5 ", "timestep_time": "7.5", "vehicle_id": " veh1 ", "location_id": ""}',
        '{"timestep_time": "1e3", "unknown": "z"}',
        '[{"vehicle_speed": "3"}]',
        "null",
        '{"vehicle_speed": "1.5d", "vehicle_x": "NaN", "vehicle_y": "1e999", "vehicle_CO": "-.5", "vehicle_HC": "+2E3"}',
    ]
    df = spark.createDataFrame([(i, 0, bytearray(v.encode())) for i, v in enumerate(values)], "offset long, partition int, value binary")
    df = df.withColumn("timestamp", F.current_timestamp())
    out = {r.offset: r for r in M.decode_messages(df).collect()}
    assert out[0].corrupt_record == "{oops" and out[0].vehicle_speed is None
    assert out[1].corrupt_record is None and out[1].vehicle_speed is None
    assert out[2].vehicle_speed is None and out[2].corrupt_record is None
    assert out[3].vehicle_speed == 1.5
    assert out[4].vehicle_speed == 1.5 and out[4].timestep_time == 7
    assert out[5].vehicle_speed == 2.5 and out[5].timestep_time is None
    assert out[5].vehicle_id == "veh1" and out[5].location_id is None
    assert out[6].timestep_time == 1000
    assert out[7].corrupt_record is not None and out[7].vehicle_speed is None
    assert out[8].corrupt_record == "null"
    assert out[9].vehicle_speed is None and out[9].vehicle_x is None and out[9].vehicle_y is None
    assert out[9].vehicle_CO == -0.5 and out[9].vehicle_HC == 2000.0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_csv_roundtrip(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(PR.wide_csv_roundtrip(spark, data_dir), PR.WIDE_ROWS_SQL, data_dir)


def test_replay_origin_is_utc_in_any_session_zone(spark, sf001):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        replayed = PR.replay_messages(spark, sf001, origin="2026-05-04 06:00:00")
        first = replayed.select(F.min(F.unix_seconds("event_time"))).first()[0]
        least = spark.read.parquet(f"{sf001}/telemetry_compact.parquet").select(F.min("timestep_time")).first()[0]
        origin = int(datetime.datetime(2026, 5, 4, 6, tzinfo=datetime.timezone.utc).timestamp())
        assert first == origin + least
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_repeated_messages_spread_over_files(spark, tmp_path):
    # Made-up log: one message repeated 4,000 times plus a few others.
    rows = [('{"vehicle_id": "veh1"}', datetime.datetime(2026, 5, 4, 6, 0, 0))] * 4000
    rows += [(f'{{"vehicle_id": "veh{i}"}}', datetime.datetime(2026, 5, 4, 6, 0, i)) for i in range(2, 10)]
    df = spark.createDataFrame(rows, "value string, event_time timestamp")
    M.write_messages(df, str(tmp_path / "out"), files=4)
    out = spark.read.parquet(str(tmp_path / "out"))
    per_file = out.groupBy(F.input_file_name()).count().collect()
    assert out.count() == 4008
    assert len(per_file) >= 3 and max(r["count"] for r in per_file) < 4000


def test_only_whole_json_objects_are_records(spark):
    # Messages made up for the test.
    texts = {
        '\n\t {"vehicle_speed": "1.5"} ': True,
        "{}": True,
        '{"vehicle_speed": "1.5"} junk': False,
        '{"vehicle_speed": "1.5"} {"vehicle_speed": "2"}': False,
        "{'vehicle_speed': '1.5'}": False,
        '["a"]': False,
        "": False,
        None: False,
    }
    rows = spark.createDataFrame([(bytearray(t.encode()) if t is not None else None,) for t in texts], "value binary")
    decoded = M.decode_messages(rows, keep=("value",))
    assert {r.value and bytes(r.value).decode(): r.decoded for r in decoded.collect() if r.value} == {t: ok for t, ok in texts.items() if t}
    assert M.valid_messages(decoded).count() == 2 and M.quarantined_messages(decoded).count() == 6


def test_text_that_closes_or_extends_its_record_is_quarantined(spark):
    # Messages made up for the test.
    end = M._END
    speed = '{"vehicle_speed":"1.5"}'
    bad = [speed + rest for rest in ("}", "} junk", ', "z": 1', ', "record": {"vehicle_speed":"9"}', "]", "] junk", "," + speed, f',{{"vehicle_id":"{end}"}}]', ",", "\n" + speed)]
    good = [speed, f" \n{speed}\t", '{"vehicle_speed":1.5, "record": {"a": [1, "]"]}}']
    rows = [(0, i, text.encode()) for i, text in enumerate(bad + good)]
    messages = spark.createDataFrame(rows, "partition int, offset long, value binary").withColumn("timestamp", F.lit("2026-05-04").cast("timestamp"))
    found = M.decode_messages(messages).orderBy("offset").collect()
    assert [row.corrupt_record for row in found] == bad + [None] * len(good)
    assert [row.vehicle_speed for row in found] == [None] * len(bad) + [1.5] * len(good)
