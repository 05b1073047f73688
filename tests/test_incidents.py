"""Near-collisions and spreading jams: equal to their SQL statement, and hand-worked cases."""

from __future__ import annotations

import pytest

from citytrace.operators.groups import linked_groups
from citytrace.plans import incidents
from tests.conftest import assert_same_rows
from tests.test_trips import _folder

CASES = [(incidents.near_collisions, incidents.NEAR_COLLISIONS_SQL), (incidents.jam_spread, incidents.JAM_SPREAD_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_the_nearest_vehicle_ahead_is_the_one_to_hit(spark, tmp_path):
    # Made-up positions and speeds: a and b stand side by side behind c and d, which share a position; e is on another lane.
    cars = [(1.0, "a", "l", 0.0, 20.0), (1.0, "b", "l", 0.0, 12.0), (1.0, "d", "l", 20.0, 0.0), (1.0, "c", "l", 20.0, 10.0), (1.0, "e", "k", 1.0, 0.0)]
    cars += [(2.0, "a", "l", 10.0, 20.0), (2.0, "c", "l", 30.0, 0.0), (3.0, "a", "l", 10.0, None), (3.0, "c", "l", 10.5, 0.0)]
    names = ("timestep_time", "vehicle_id", "vehicle_lane", "vehicle_pos", "vehicle_speed")
    data_dir = _folder(spark, tmp_path, [dict(zip(names, car)) for car in cars * 2])
    got = [tuple(r) for r in incidents.near_collisions(spark, data_dir).collect()]
    assert got == [("a", "c", "l", 1.0, 2, 1.0)]
    assert sorted(r.vehicle_id for r in incidents.near_collisions(spark, data_dir, seconds=10).collect()) == ["a", "b"]


def test_jams_spread_along_driven_lanes(spark, tmp_path):
    # Made-up waits: vehicle m drives k, l, n. Jams on k and l meet in time, the one on n comes an hour later, and no one drives to z.
    seen = [(0.0, "w", "k", 50.0), (60.0, "w", "k", 60.0), (120.0, "x", "l", 20.0), (130.0, "y", "z", 30.0), (3780.0, "q", "n", 40.0)]
    seen += [(200.0, "m", "k", 0.0), (201.0, "m", None, 0.0), (202.0, "m", "l", 0.0), (203.0, "m", "n", 0.0)]
    names = ("timestep_time", "vehicle_id", "vehicle_lane", "vehicle_waiting")
    data_dir = _folder(spark, tmp_path, [dict(zip(names, row)) for row in seen])
    got = sorted(tuple(r) for r in incidents.jam_spread(spark, data_dir).collect())
    assert got == [("k", 0, 180, 2, 2, 180, 60.0), ("n", 3780, 3840, 1, 1, 60, 40.0), ("z", 120, 180, 1, 1, 60, 30.0)]


def test_long_chains_form_one_group(spark):
    chain = [(i, (i * 37) % 101) for i in range(101)]
    order = [new for _, new in chain]
    links = [(a, b) for a, b in zip(order, order[1:]) if 50 not in (a, b)]
    both = spark.createDataFrame(links + [(b, a) for a, b in links], "a long, b long")
    cut = order.index(50)
    want = {**{i: min(order[:cut]) for i in order[:cut]}, 50: 50, **{i: min(order[cut + 1 :]) for i in order[cut + 1 :]}}
    assert dict(linked_groups(spark.range(101), both).collect()) == want


def test_no_telemetry_no_incidents(spark, tmp_path):
    data_dir = _folder(spark, tmp_path, [])
    assert incidents.near_collisions(spark, data_dir).count() == 0 == incidents.jam_spread(spark, data_dir).count()
