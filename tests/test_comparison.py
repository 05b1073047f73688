"""Comparison of runs and drift of features: equal to their SQL statement, and the laws that they keep."""

from __future__ import annotations

import pytest

from citytrace import schemas
from citytrace.plans import comparison
from citytrace.sources.telemetry import read_labelled, read_wide
from tests.conftest import assert_same_rows

CASES = [
    (comparison.compare_simulation_runs, comparison.COMPARED_RUNS_SQL),
    (comparison.feature_drift, comparison.FEATURE_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_a_run_equals_itself(spark, odd):
    wide = read_wide(spark, odd)
    rows = comparison.compare_runs(wide, wide.union(wide)).collect()
    assert rows and all(r.baseline_vehicles == r.changed_vehicles and not r.speed_change and not r.waiting_change and not r.co2_change for r in rows)


def test_drift_is_symmetric_and_zero_against_itself(spark, odd):
    rows = read_labelled(spark, odd)
    some, others = rows.where("vehicle_speed > 30"), rows.where("vehicle_speed <= 30 or vehicle_speed is null")
    there, back = ({r.feature: r.distance for r in comparison.drift(*pair).collect()} for pair in ((some, others), (others, some)))
    assert there == back and there["vehicle_speed"] == 1.0
    same = comparison.drift(rows, rows.repartition(5)).collect()
    assert len(same) == 11 and all(r.distance == 0 and r.training_missing == r.live_missing for r in same)


def test_drift_against_nothing_is_unknown(spark, odd):
    empty = spark.createDataFrame([], schemas.LABELLED)
    rows = comparison.drift(read_labelled(spark, odd), empty).collect()
    assert len(rows) == 11 and all(r.distance is None and r.live_missing is None and r.training_missing is not None for r in rows)
    assert len(comparison.drift(empty, empty).collect()) == 11
