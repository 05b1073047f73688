"""Batch analytics jobs equal their SQL statement on the small and the odd tables."""

from __future__ import annotations

import pytest

from citytrace.plans import batch
from tests.conftest import assert_same_rows

CASES = [
    (batch.region_filter, batch.REGION_ROWS_SQL),
    (batch.region_report, batch.REGION_SUMMARY_SQL),
    (batch.lane_report, batch.LANE_PROFILE_SQL),
    (batch.region_lane_profile, batch.REGION_LANE_PROFILE_SQL),
    (batch.mean_waiting_by_lane, batch.MEAN_WAITING_BY_LANE_SQL),
    (batch.mean_waiting_by_hour, batch.MEAN_WAITING_BY_HOUR_SQL),
    (batch.lane_hour_waiting, batch.LANE_HOUR_WAITING_SQL),
    (batch.lane_load, batch.LANE_LOAD_SQL),
    (batch.peak_load, batch.PEAK_LOAD_SQL),
    (batch.busiest_lanes, batch.BUSIEST_LANES_SQL),
    (batch.region_busiest_lanes, batch.REGION_BUSIEST_LANES_SQL),
    (batch.congestion_report, batch.CONGESTION_REPORT_SQL),
    (batch.region_congestion_report, batch.REGION_CONGESTION_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_batch_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)
