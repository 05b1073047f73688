"""Operators on small hand-built rows: strict bounds, ties, one-row groups, empty input, window edges.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from citytrace.operators import analytics as A
from citytrace.operators import windows as W
from citytrace.operators.filters import in_region, select_area
from citytrace.operators.prepare import with_pollution_index

BATCH_ROWS = [
    (0.0, "a", "L1", 10.000, 50.000, 4.0, 350.0, 10.0, 0.0, 0.0),
    (1.0, "a", "L1", 10.001, 50.001, 8.0, 10.0, 18.0, 0.0, 0.0),
    (2.0, "b", "L2", 10.002, 49.999, 0.0, 90.0, 5.0, 6.0, 0.0),
    (3.0, "b", "L2", 10.002, 49.999, 0.0, 90.0, 5.0, 7.0, 0.0),
    (4.0, "c", "L3", 10.030, 50.000, 12.0, 180.0, 40.0, 0.0, 0.0),
    (3600.0, "a", "L1", 10.003, 50.002, 6.0, 20.0, 30.0, 0.0, 1.0),
    (3601.0, "d", "L2", 10.015, 50.000, 0.0, 90.0, 9.0, 2.0, 1.0),
    (3602.0, "d", "L2", 10.015, 50.000, 2.0, 90.0, 11.0, 0.0, 1.0),
]
BATCH_SCHEMA = (
    "timestep_time double, vehicle_id string, vehicle_lane string, vehicle_x double, vehicle_y double, "
    "vehicle_speed double, vehicle_angle double, vehicle_pos double, vehicle_waiting double, hour double"
)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(BATCH_ROWS, BATCH_SCHEMA)


@pytest.mark.parametrize("size,count", [("SMALL", 5), ("MEDIUM", 5), ("LARGE", 7), ("ENORMOUS", 8), ("small", 5)])
def test_region_sizes(rows, size, count):
    assert in_region(rows, 10.0, 50.0, size).count() == count


def test_region_bounds_are_strict(spark):
    df = spark.createDataFrame([(10.005, 50.0), (10.004, 50.0), (None, 50.0)], "vehicle_x double, vehicle_y double")
    assert in_region(df, 10.0, 50.0, "SMALL").count() == 1


def test_summary_on_small_region(rows):
    got = {r.measure: r for r in A.summarize(in_region(rows, 10.0, 50.0, "SMALL")).collect()}
    s = got["vehicle_speed"]
    assert (s.min_value, s.max_value, s.row_count) == (0.0, 8.0, 5)
    assert s.mean_value == pytest.approx(3.6) and s.stddev_value == pytest.approx(3.577709)
    a = got["vehicle_angle"]
    assert a.mean_value == pytest.approx(112.0) and a.stddev_value == pytest.approx(138.275088)
    p = got["vehicle_pos"]
    assert p.max_value == 30.0 and p.stddev_value == pytest.approx(10.597169)


def test_summary_with_period_and_empty(rows):
    got = {r.measure: r for r in A.summarize(select_area(rows, 10.0, 50.0, "SMALL", 0, 3)).collect()}
    assert got["vehicle_speed"].row_count == 2
    assert got["vehicle_speed"].mean_value == pytest.approx(4.0)
    assert got["vehicle_speed"].stddev_value == pytest.approx(5.656854)
    empty = A.summarize(select_area(rows, 0.0, 0.0, "SMALL")).collect()
    assert len(empty) == 3 and all(r.row_count == 0 and r.mean_value is None for r in empty)


def test_lane_profile(rows):
    got = {r.vehicle_lane: r for r in A.lane_profile(rows).collect()}
    assert (got["L1"].min_speed, got["L1"].max_speed, got["L1"].avg_speed, got["L1"].std_speed) == (4.0, 8.0, 6.0, 2.0)
    assert got["L2"].avg_speed == pytest.approx(0.5) and got["L2"].std_speed == pytest.approx(1.0)
    assert got["L3"].std_speed is None and got["L3"].street_length == 40.0
    assert got["L1"].avg_pos == pytest.approx(19.333333) and got["L1"].std_pos == pytest.approx(10.066446)
    assert (got["L2"].street_length, got["L2"].avg_pos, got["L2"].std_pos) == (11.0, 7.5, 3.0)


def test_longest_wait_and_busiest(rows):
    lane = A.longest_wait(A.mean_waiting(rows, "vehicle_lane"), "vehicle_lane").collect()
    assert [(r.vehicle_lane, r.mean_waiting) for r in lane] == [("L2", 3.75)]
    hourly = A.longest_wait(A.mean_waiting(A.with_int_hour(rows), "hour"), "hour").collect()
    assert [(r.hour, r.mean_waiting) for r in hourly] == [(0, pytest.approx(2.6))]
    busiest = A.busiest_lanes(A.lane_load(A.with_int_hour(rows))).collect()
    assert sorted((r.hour, r.vehicle_lane, r.max_count) for r in busiest) == [(0, "L1", 2), (0, "L2", 2), (1, "L2", 2)]


def test_longest_wait_ties_and_nulls(spark):
    means = spark.createDataFrame([("b", 2.0), ("a", 2.0), (None, 2.0), ("c", None)], "vehicle_lane string, mean_waiting double")
    assert A.longest_wait(means, "vehicle_lane").first().vehicle_lane is None
    assert A.longest_wait(means.filter("vehicle_lane IS NOT NULL"), "vehicle_lane").first().vehicle_lane == "a"
    assert A.longest_wait(means.limit(0), "vehicle_lane").count() == 0


WINDOW_ROWS = [
    (0, "a", "0_0", 9.5, 0.0, 10.0, 1000.0, 1.0, 0.5, 60.0),
    (3, "b", "0_0", 10.5, 0.0, 20.0, 2000.0, 1.0, 0.5, 60.0),
    (9, "c", "0_0", 100.0, 0.0, 0.0, 500.0, 0.0, 0.0, 70.0),
    (2, "d", "0_1", 0.0, 4.0, 100.0, 2600.0, 1.0, 0.0, 55.0),
    (5, "d", "0_1", 0.0, 7.0, 100.0, 2600.0, 1.0, 0.0, 55.0),
    (4, "e", "1_0", 30.0, 0.0, 50.0, 7000.0, 2.0, 1.0, 68.0),
    (6, "f", "1_1", 20.0, 0.0, 0.0, 0.0, 0.0, 0.0, 62.0),
    (10, "a", "0_0", 40.0, 0.0, 5.0, 3000.0, 0.0, 0.0, 65.0),
    (15, "e", "1_0", 50.0, 0.0, 5.0, 4000.0, 0.0, 0.0, 66.0),
]
WINDOW_SCHEMA = (
    "timestep_time int, vehicle_id string, location_id string, vehicle_speed double, vehicle_waiting double, "
    "vehicle_CO double, vehicle_CO2 double, vehicle_HC double, vehicle_PMx double, vehicle_noise double"
)


@pytest.fixture(scope="module")
def windowed(spark):
    df = spark.createDataFrame(WINDOW_ROWS, WINDOW_SCHEMA)
    return W.with_sim_window(df.withColumn("vehicle_x", F.lit(21.9)).withColumn("vehicle_y", F.lit(43.3)), 10)


def test_window_figures(windowed):
    got = {(r.start_time, r.location_id): r for r in W.cell_window_figures(windowed).collect()}
    r = got[(0, "0_0")]
    assert (r.row_count, r.min_speed, r.max_speed, r.avg_speed) == (3, 9.5, 100.0, 40.0)
    assert r.pollution == pytest.approx(3723.0)
    assert got[(0, "0_1")].avg_waiting == pytest.approx(5.5) and got[(0, "0_1")].pollution == pytest.approx(5512.0)
    assert got[(0, "1_0")].pollution == pytest.approx(7121.0) and got[(0, "1_1")].pollution == pytest.approx(62.0)
    assert got[(10, "0_0")].end_time == 20 and got[(10, "1_0")].pollution == pytest.approx(4071.0)
    assert len(got) == 6


def test_window_rankings(windowed):
    visits = W.window_visits(windowed)
    top = W.top_per_window(visits, "visited_count", 3).collect()
    by_window = {}
    for r in sorted(top, key=lambda r: (r.start_time, r.rank)):
        by_window.setdefault(r.start_time, []).append(r.location_id)
    assert by_window == {0: ["0_0", "0_1", "1_0"], 10: ["0_0", "1_0"]}
    polluted = W.top_per_window(W.window_pollution(windowed), "pollution", 3).collect()
    by_window = {}
    for r in sorted(polluted, key=lambda r: (r.start_time, r.rank)):
        by_window.setdefault(r.start_time, []).append(r.location_id)
    assert by_window == {0: ["1_0", "0_1", "0_0"], 10: ["1_0", "0_0"]}
    overall = W.top_overall(visits, "visited_count", 3).collect()
    assert [(r.rank, r.location_id, r.start_time) for r in overall] == [(1, "0_0", 0), (2, "0_1", 0), (3, "1_0", 0)]


def test_extreme_records(windowed):
    fastest = {(r.start_time, r.location_id): r for r in W.window_extreme(windowed, "max").collect()}
    assert fastest[(0, "0_0")].vehicle_id == "c" and fastest[(0, "0_0")].vehicle_speed == 100.0
    first = {
        (r.start_time, r.location_id): r
        for r in W.window_carry_first(windowed, "max", ["timestep_time", "vehicle_id"]).collect()
    }
    assert first[(0, "0_0")].vehicle_id == "a" and first[(0, "0_0")].vehicle_speed == 100.0
    slowest = {(r.start_time, r.location_id): r for r in W.window_extreme(windowed, "min").collect()}
    assert slowest[(0, "0_1")].timestep_time == 2


def test_speeds_compare_as_numbers(windowed):
    r = [x for x in W.cell_window_figures(windowed).collect() if x.start_time == 0 and x.location_id == "0_0"][0]
    assert r.min_speed == 9.5 and r.max_speed == 100.0


def test_pollution_index(spark):
    df = spark.createDataFrame(WINDOW_ROWS, WINDOW_SCHEMA)
    got = [r.pollution_index for r in with_pollution_index(df).orderBy("timestep_time", "vehicle_id").collect()]
    by_time = sorted(zip([r[0] for r in WINDOW_ROWS], [r[1] for r in WINDOW_ROWS], [0, 0, 0, 1, 1, 2, 0, 1, 1]))
    assert got == [x[2] for x in by_time]


def test_rows_at_max_keeps_ties_and_skips_null_keys(spark):
    df = spark.createDataFrame([(1, "a", 3), (1, "b", 3), (1, "c", 1), (None, "d", 9), (2, None, 4)], "h int, lane string, n int")
    got = sorted(tuple(r) for r in A.rows_at_max(df, ["h"], "n").collect())
    assert got == [(1, "a", 3), (1, "b", 3), (2, None, 4)]


def test_extreme_carry_switch(windowed):
    first = {(r.start_time, r.location_id): r for r in W.window_extreme(windowed, "max", carry="first").collect()}
    assert first[(0, "0_0")].vehicle_id == "a" and first[(0, "0_0")].vehicle_speed == 100.0
    with pytest.raises(ValueError):
        W.window_extreme(windowed, "max", carry="last")


def test_speed_stats_and_flow(windowed):
    stats = {(r.start_time, r.location_id): r for r in W.window_speed_stats(windowed).collect()}
    assert (stats[(0, "0_0")].min_speed, stats[(0, "0_0")].row_count) == (9.5, 3)
    flow = {(r.start_time, r.location_id): r for r in W.window_flow(windowed).collect()}
    assert flow[(0, "0_1")].avg_waiting == pytest.approx(5.5)


def test_time_series_points(spark):
    from citytrace import schemas
    from citytrace.streaming.scoring import line_protocol

    # A cell name made up for the test: quotes, a backslash and line breaks.
    row = dict.fromkeys(schemas.COMPACT.names) | {"timestep_time": 7, "vehicle_speed": 2.5e-7, "vehicle_x": 1e12, "location_id": 'a "b"\\\r\nc'}
    df = spark.createDataFrame([tuple(row.values())], schemas.COMPACT).withColumn("timestamp", F.timestamp_micros(F.lit(1500001)))
    df = df.withColumn("partition", F.lit(3)).withColumn("offset", F.lit(12)).withColumn("prediction", F.lit(1))
    line = df.select(line_protocol("pollution")).first()[0]
    assert line == 'pollution,partition=3,offset=12 location_id="a \\"b\\"\\\\  c",timestep_time=7,vehicle_speed=2.5E-7,vehicle_x=1.0E12,prediction=1i 1500001000'
