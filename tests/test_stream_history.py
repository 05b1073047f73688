"""History of a live stream: equal to its SQL statement, whole after a restart, and fit for batch jobs."""

from __future__ import annotations

import datetime

import pytest

from citytrace import schemas
from citytrace.plans import history, streams
from citytrace.sources.messages import read_messages
from citytrace.streaming.history import quarantined, settle, start_history
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_matches_sql(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(streams.stream_telemetry_history(spark, data_dir, str(tmp_path)), streams.TELEMETRY_HISTORY_SQL, data_dir)
    assert history.window_visits(spark, str(tmp_path)).count() > 0


def _message(offset: int, second: int, text: str) -> tuple:
    return (offset, 0, datetime.datetime(2026, 5, 4, 6, 0, second), None, text.encode(), "t", 0)


def test_restart_and_resent_messages_change_nothing(spark, tmp_path):
    # Made-up messages: b's first record comes last, without a speed; the others are re-sent, broken, or name no vehicle or time.
    parts = [
        [_message(1, 5, '{"timestep_time":"1","vehicle_id":"a","vehicle_speed":"3"}'), _message(2, 9, '{"timestep_time":"1","vehicle_id":"b","vehicle_speed":"7"}')],
        [_message(3, 6, '{"timestep_time":"1","vehicle_id":"a","vehicle_speed":"4"}'), _message(4, 1, '{"timestep_time":"1","vehicle_id":"b"}')],
        [_message(5, 7, '{"timestep_time"'), _message(6, 7, '{"timestep_time":"x","vehicle_id":"c"}'), _message(7, 8, "{}")],
    ]
    log, received = str(tmp_path / "log"), str(tmp_path / "received")
    for part in parts:  # each part arrives after the query was stopped
        spark.createDataFrame(part, schemas.MESSAGE).coalesce(1).write.mode("append").parquet(log)
        source = read_messages(spark, log, streaming=True)
        start_history(source, received, str(tmp_path / "checkpoint"), {"availableNow": True}).awaitTermination()
    rows = settle(spark, received, str(tmp_path / "history")).collect()
    assert sorted((r.timestep_time, r.vehicle_id, r.vehicle_speed) for r in rows) == [(1, "a", 3.0), (1, "b", None)]
    assert sorted((r.offset, r.text) for r in quarantined(spark, received).collect()) == [(m[0], m[4].decode()) for m in parts[2]]
