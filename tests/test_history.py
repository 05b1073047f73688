"""Windowed history jobs equal their SQL statement on the small and the odd tables."""

from __future__ import annotations

import pytest

from citytrace.plans import history as H
from tests.conftest import assert_same_rows

CASES = [
    (H.cell_window_history, H.CELL_WINDOW_HISTORY_SQL),
    (H.window_visits, H.WINDOW_VISITS_SQL),
    (H.window_pollution, H.WINDOW_POLLUTION_SQL),
    (H.top_visited_history, H.TOP_VISITED_HISTORY_SQL),
    (H.top_polluted_history, H.TOP_POLLUTED_HISTORY_SQL),
    (H.top_visited_overall_history, H.TOP_VISITED_OVERALL_HISTORY_SQL),
    (H.slowest_vehicle_records, H.SLOWEST_RECORDS_SQL),
    (H.fastest_vehicle_records, H.FASTEST_RECORDS_SQL),
    (H.region_window_speed_stats, H.REGION_WINDOW_SPEED_STATS_SQL),
    (H.hourly_cell_pollution, H.HOURLY_CELL_POLLUTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)
