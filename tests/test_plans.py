"""Physical plans: pushed filters, pruned columns, single scans, group limits, no Python evaluation."""

from __future__ import annotations

import re

import pytest

from citytrace.operators import analytics as A
from citytrace.plans import batch, history, models, preparation, trips
from citytrace.sources.messages import decode_messages, read_message_log
from citytrace.sources.telemetry import read_wide


def plan(df) -> str:
    """The formatted physical plan (full pushed-filter lists, unlike the one-line tree)."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def scans(formatted: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", formatted, flags=re.M))


def test_region_bounds_reach_the_scan(spark, sf001):
    p = plan(batch.region_report(spark, sf001))
    assert "PushedFilters: [IsNotNull(vehicle_x), IsNotNull(vehicle_y), IsNotNull(timestep_time), GreaterThan(vehicle_x" in p
    assert "LessThan(timestep_time" in p
    read_schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "vehicle_route" not in read_schema and "vehicle_speed" in read_schema


def test_summary_scans_once(spark, sf001):
    assert scans(plan(batch.region_report(spark, sf001))) == 1


def test_congestion_report_scans_and_shuffles_raw_rows_once(spark, sf001):
    p = plan(batch.congestion_report(spark, sf001))
    assert len(set(re.findall(r"ReadSchema: .*", p))) == 1
    report = batch.congestion_report(spark, sf001)
    report.collect()
    assert "ReusedExchange" in plan(report)


def test_congestion_report_is_not_sorted_in_one_task(spark, sf001):
    for job in (batch.congestion_report, batch.region_congestion_report):
        windows = re.findall(r"windowspecdefinition\(([a-z_]+)#", plan(job(spark, sf001)))
        assert "report" not in windows


def test_rankings_use_group_limits(spark, sf001):
    assert "WindowGroupLimit" in plan(history.top_visited_history(spark, sf001))
    assert "TakeOrderedAndProject" in plan(history.top_visited_overall_history(spark, sf001))
    means = A.mean_waiting(read_wide(spark, sf001), "vehicle_lane")
    assert "TakeOrderedAndProject" in plan(A.longest_wait(means, "vehicle_lane"))


def test_cleaning_shuffles_compressible_rows(spark, sf001):
    p = plan(trips.clean_rows(read_wide(spark, sf001)))
    assert re.search(r"^Arguments: hashpartitioning\(vehicle_id#\d+, timestep_time#\d+", p, flags=re.M)
    lowest = re.findall(r"partial_min\((\w+)#", p)
    assert len(lowest) == 24 and "hour" not in lowest
    assert sorted(lowest[-4:]) == ["vehicle_eclass", "vehicle_lane", "vehicle_route", "vehicle_type"]


def test_decoding_is_compiled(spark, sf001):
    executed = decode_messages(read_message_log(spark, sf001))._jdf.queryExecution().executedPlan()
    stages = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenStringSeq(executed)
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert sizes and max(sizes) <= 8000  # the JVM only interprets longer methods


JOBS = [
    batch.region_filter,
    batch.lane_report,
    batch.congestion_report,
    batch.busiest_lanes,
    history.cell_window_history,
    history.top_polluted_history,
    history.fastest_vehicle_records,
    history.hourly_cell_pollution,
    preparation.decode_messages,
    models.feature_vectors,
    models.binary_metrics,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "EvalPython" not in p and "PythonUDF" not in p and "FlatMapGroupsInPandas" not in p
