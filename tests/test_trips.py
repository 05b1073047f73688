"""Vehicle and congestion jobs equal their SQL statement, and hand-worked cases."""

from __future__ import annotations

import pytest

from citytrace import schemas
from citytrace.plans import trips
from tests.conftest import assert_same_rows

CASES = [
    (trips.clean_telemetry, trips.CLEAN_TELEMETRY_SQL),
    (trips.vehicle_trips, trips.VEHICLE_TRIPS_SQL),
    (trips.trip_demand, trips.TRIP_DEMAND_SQL),
    (trips.fleet_emissions, trips.FLEET_EMISSIONS_SQL),
    (trips.congestion_episodes, trips.CONGESTION_EPISODES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def _folder(spark, tmp_path, rows: list[dict]) -> str:
    names = schemas.WIDE.fieldNames()
    table = spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], schemas.WIDE)
    table.write.parquet(str(tmp_path / "telemetry_wide.parquet"))
    return str(tmp_path)


def test_contradictions_go_to_quarantine_as_they_came(spark, tmp_path):
    # Made-up rows: a repeat that fills a gap, and two speeds for one second.
    first = {"timestep_time": 3600.0, "vehicle_id": "a", "vehicle_type": " Bus ", "vehicle_x": 0.0, "vehicle_y": 0.0}
    data_dir = _folder(
        spark,
        tmp_path,
        [first, {**first, "vehicle_speed": 2.0, "vehicle_type": "bus"}]
        + [{"timestep_time": 1.0, "vehicle_id": "b", "vehicle_type": "CAR", "vehicle_speed": s} for s in (1.0, 2.0)],
    )
    aside = str(tmp_path / "aside")
    (row,) = trips.clean_telemetry(spark, data_dir, quarantine=aside).collect()
    assert (row.vehicle_id, row.vehicle_type, row.vehicle_speed, row.vehicle_x, row.hour) == ("a", "bus", 2.0, None, 1.0)
    assert sorted((r.vehicle_type, r.vehicle_speed) for r in spark.read.parquet(aside).collect()) == [("CAR", 1.0), ("CAR", 2.0)]


def test_odd_rows_are_cleaned_alike(spark):
    # Made-up rows: a repeat with another hour, gaps that fill each other, two lanes for one second, and rows without a vehicle or a time.
    def row(time, vehicle, **values):
        return tuple({"timestep_time": time, "vehicle_id": vehicle, **values}.get(n) for n in schemas.WIDE.fieldNames())

    rows = [
        row(7200.0, "a", vehicle_lane="l", hour=5.0), row(7200.0, "a", vehicle_lane="l", hour=None),
        row(1.0, "a", vehicle_speed=2.0), row(1.0, "a", vehicle_lane="m"),
        row(1.0, "b", vehicle_lane="l"), row(1.0, "b", vehicle_lane="m"),
        row(1.0, None, vehicle_lane="l"), row(None, "a", hour=3.0), row(None, "a", hour=4.0),
    ]
    clean = trips.clean_rows(spark.createDataFrame(rows, schemas.WIDE))
    assert clean.schema == schemas.WIDE
    found = {(r.timestep_time, r.vehicle_id, r.vehicle_lane, r.vehicle_speed, r.hour) for r in clean.collect()}
    assert found == {(7200.0, "a", "l", None, 2.0), (1.0, "a", "m", 2.0, 0.0), (1.0, None, "l", None, 0.0), (None, "a", None, None, None)}
    assert not trips.clean_rows(spark.createDataFrame([], schemas.WIDE)).collect()


def test_episodes_end_where_traffic_flows(spark, tmp_path):
    # Made-up waits: minutes 0, 1 and 3 are jammed, minute 2 is not.
    waits = [(0.0, "a", 10.0), (60.0, "a", 30.0), (61.0, "b", 20.0), (120.0, "c", 1.0), (180.0, "a", 12.0), (181.0, "d", None)]
    data_dir = _folder(
        spark, tmp_path, [{"timestep_time": t, "vehicle_id": v, "vehicle_lane": "l", "vehicle_waiting": w} for t, v, w in waits]
    )
    got = sorted(tuple(r) for r in trips.congestion_episodes(spark, data_dir).collect())
    assert got == [("l", 0, 120, 25.0, 2), ("l", 180, 240, 12.0, 2)]
