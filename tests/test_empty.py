"""Every table job on empty tables: no rows, except the region summary's three empty measures."""

from __future__ import annotations

import pytest

from citytrace import schemas
from citytrace.plans import batch, history, models


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    for name, schema in [
        ("telemetry_wide", schemas.WIDE),
        ("telemetry_compact", schemas.COMPACT),
        ("telemetry_labelled", schemas.LABELLED),
    ]:
        spark.createDataFrame([], schema).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


JOBS = [
    batch.region_filter,
    batch.lane_report,
    batch.region_lane_profile,
    batch.mean_waiting_by_lane,
    batch.mean_waiting_by_hour,
    batch.lane_hour_waiting,
    batch.lane_load,
    batch.peak_load,
    batch.busiest_lanes,
    batch.region_busiest_lanes,
    batch.congestion_report,
    batch.region_congestion_report,
    history.cell_window_history,
    history.window_visits,
    history.window_pollution,
    history.top_visited_history,
    history.top_polluted_history,
    history.top_visited_overall_history,
    history.slowest_vehicle_records,
    history.fastest_vehicle_records,
    history.region_window_speed_stats,
    history.hourly_cell_pollution,
    models.cell_index,
    models.keyed_split,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_empty_tables_give_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_empty_region_summary(spark, empty_dir):
    rows = batch.region_report(spark, empty_dir).collect()
    assert sorted(r.measure for r in rows) == ["vehicle_angle", "vehicle_pos", "vehicle_speed"]
    assert all(r.row_count == 0 and r.max_value is None and r.stddev_value is None for r in rows)


def test_empty_rule_metrics(spark, empty_dir):
    r = models.binary_metrics(spark, empty_dir).first()
    assert (r.tn, r.fp, r.fn, r.tp) == (0, 0, 0, 0) and r.accuracy is None and r.precision is None
    assert sorted((x.label, x.prediction, x["count"]) for x in models.confusion_matrix(spark, empty_dir).collect()) == [
        (0, 0, 0), (0, 1, 0), (1, 0, 0), (1, 1, 0)
    ]
