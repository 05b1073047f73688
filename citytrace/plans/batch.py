"""Batch analytics jobs over wide telemetry: regions, lanes, congestion.

These answer the questions a traffic analyst asks of a whole day of
simulated traffic: what happens inside a map region, how each lane behaves,
and where and when vehicles wait longest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytrace.functions.columns import half_width
from citytrace.operators import analytics as A
from citytrace.operators.filters import select_area
from citytrace.sources.telemetry import read_wide

# Default region: the small square at (21.91, 43.32) in the city centre, from the
# first to the ninth simulated hour.
REGION = {"x": 21.91, "y": 43.32, "size": "SMALL", "start": 3600.0, "duration": 28800.0}


def _region_where(x: float, y: float, size: str, start: float | None, duration: float | None) -> str:
    """SQL predicate equal to :func:`select_area` (double arithmetic on the bounds)."""
    h = half_width(size)
    cond = (
        f"vehicle_x > CAST({x!r} AS DOUBLE) - CAST({h!r} AS DOUBLE) "
        f"AND vehicle_x < CAST({x!r} AS DOUBLE) + CAST({h!r} AS DOUBLE) "
        f"AND vehicle_y > CAST({y!r} AS DOUBLE) - CAST({h!r} AS DOUBLE) "
        f"AND vehicle_y < CAST({y!r} AS DOUBLE) + CAST({h!r} AS DOUBLE)"
    )
    if start is not None and duration is not None:
        cond += (
            f" AND timestep_time > CAST({start!r} AS DOUBLE)"
            f" AND timestep_time < CAST({start!r} AS DOUBLE) + CAST({duration!r} AS DOUBLE)"
        )
    return cond


_SELECTED = f"(SELECT * FROM telemetry_wide WHERE {_region_where(**REGION)})"


# ---------------------------------------------------------------- region filter


def region_filter(spark: SparkSession, data_dir: str, **region) -> DataFrame:
    """Raw wide rows inside a square region and optional period, all 27 columns unchanged."""
    p = {**REGION, **region}
    return select_area(read_wide(spark, data_dir), **p)


REGION_ROWS_SQL = f"SELECT * FROM {_SELECTED} AS s"


# ---------------------------------------------------------------- region summary


def region_report(spark: SparkSession, data_dir: str, **region) -> DataFrame:
    """Speed, heading and lane-position summary of the rows in a region and period.

    One row per measure with max, min, mean, sample standard deviation and
    the number of selected rows; all three measures come from one pass.
    """
    p = {**REGION, **region}
    return A.summarize(select_area(read_wide(spark, data_dir), **p))


REGION_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, CAST(max({m}) AS DOUBLE) AS max_value, CAST(min({m}) AS DOUBLE) AS min_value, "
    f"avg({m}) AS mean_value, stddev_samp({m}) AS stddev_value, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM {_SELECTED} AS s"
    for m in A.DEFAULT_MEASURES
)


# ---------------------------------------------------------------- lane profiles


def lane_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed and position profile of every lane, from one grouping pass."""
    return A.lane_profile(read_wide(spark, data_dir))


def _lane_profile_sql(source: str) -> str:
    return (
        "SELECT vehicle_lane, min(vehicle_speed) AS min_speed, max(vehicle_speed) AS max_speed, "
        "avg(vehicle_speed) AS avg_speed, stddev_samp(vehicle_speed) AS std_speed, "
        "max(vehicle_pos) AS street_length, avg(vehicle_pos) AS avg_pos, stddev_samp(vehicle_pos) AS std_pos "
        f"FROM {source} AS s GROUP BY vehicle_lane"
    )


LANE_PROFILE_SQL = _lane_profile_sql("telemetry_wide")


def region_lane_profile(spark: SparkSession, data_dir: str, **region) -> DataFrame:
    """Lane profiles restricted to a region and optional period."""
    p = {**REGION, **region}
    return A.lane_profile(select_area(read_wide(spark, data_dir), **p))


REGION_LANE_PROFILE_SQL = _lane_profile_sql(_SELECTED)


# ---------------------------------------------------------------- waiting and load


def mean_waiting_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean waiting time of every lane (the table behind the most congested lane)."""
    return A.mean_waiting(read_wide(spark, data_dir), "vehicle_lane").drop("row_count")


MEAN_WAITING_BY_LANE_SQL = (
    "SELECT vehicle_lane, avg(vehicle_waiting) AS mean_waiting FROM telemetry_wide GROUP BY vehicle_lane"
)


def mean_waiting_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean waiting time of every stored simulation hour."""
    wide = A.with_int_hour(read_wide(spark, data_dir))
    return A.mean_waiting(wide, "hour").drop("row_count")


# The stored hour is a double; Spark's cast to int truncates, so the SQL truncates too.
MEAN_WAITING_BY_HOUR_SQL = (
    "SELECT CAST(trunc(hour) AS INTEGER) AS hour, avg(vehicle_waiting) AS mean_waiting "
    "FROM telemetry_wide GROUP BY 1"
)


def lane_hour_waiting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean waiting time and row count per lane in each hour."""
    wide = A.with_int_hour(read_wide(spark, data_dir))
    return A.mean_waiting(wide, ["hour", "vehicle_lane"])


LANE_HOUR_WAITING_SQL = (
    "SELECT CAST(trunc(hour) AS INTEGER) AS hour, vehicle_lane, avg(vehicle_waiting) AS mean_waiting, "
    "CAST(count(*) AS BIGINT) AS row_count FROM telemetry_wide GROUP BY 1, 2"
)


def lane_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (vehicle-seconds) per hour and lane."""
    return A.lane_load(A.with_int_hour(read_wide(spark, data_dir)))


_LANE_LOAD = (
    "SELECT CAST(trunc(hour) AS INTEGER) AS hour, vehicle_lane, CAST(count(*) AS BIGINT) AS row_count "
    "FROM {source} AS s GROUP BY 1, 2"
)
LANE_LOAD_SQL = _LANE_LOAD.format(source="telemetry_wide")


def peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest per-lane row count within each hour."""
    return A.peak_load(A.lane_load(A.with_int_hour(read_wide(spark, data_dir))))


PEAK_LOAD_SQL = f"SELECT hour, max(row_count) AS max_count FROM ({LANE_LOAD_SQL}) AS l GROUP BY hour"


def _busiest_sql(source: str) -> str:
    return (
        "SELECT hour, vehicle_lane, row_count AS max_count FROM ("
        "SELECT *, rank() OVER (PARTITION BY hour ORDER BY row_count DESC) AS r "
        f"FROM ({_LANE_LOAD.format(source=source)}) AS l WHERE hour IS NOT NULL) AS ranked WHERE r = 1"
    )


def busiest_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest lane or lanes (ties kept) of every hour."""
    return A.busiest_lanes(A.lane_load(A.with_int_hour(read_wide(spark, data_dir))))


BUSIEST_LANES_SQL = _busiest_sql("telemetry_wide")


def region_busiest_lanes(spark: SparkSession, data_dir: str, **region) -> DataFrame:
    """Busiest lane or lanes of every hour, counting only rows in a region and period."""
    p = {**REGION, **region}
    selected = select_area(read_wide(spark, data_dir), **p)
    return A.busiest_lanes(A.lane_load(A.with_int_hour(selected)))


REGION_BUSIEST_LANES_SQL = _busiest_sql(_SELECTED)


# ---------------------------------------------------------------- congestion reports


def _congestion(rows: DataFrame, with_busiest: bool) -> DataFrame:
    """Longest mean wait by lane and by hour, plus (optionally) the busiest lanes.

    The raw rows are scanned and shuffled once: a single (hour, lane)
    aggregate keeps the waiting sum, the waiting count and the row count.
    Each aggregate row is then fanned out to the report parts it feeds
    (its lane, its hour, its hour-and-lane) and re-aggregated per part. The
    longest waits are a mergeable minimum and the busiest lanes are ranked
    hour by hour, so no task sorts the whole report.
    """
    base = A.with_int_hour(rows).groupBy("hour", "vehicle_lane").agg(
        F.sum("vehicle_waiting").alias("wait_sum"),
        F.count("vehicle_waiting").alias("wait_n"),
        F.count(F.lit(1)).alias("row_count"),
    )
    null_int, null_str, null_long = F.lit(None).cast("int"), F.lit(None).cast("string"), F.lit(None).cast("bigint")

    def part(report, hour, lane, with_wait: bool, count):
        return F.struct(
            F.lit(report).alias("report"),
            hour.alias("hour"),
            lane.alias("vehicle_lane"),
            (F.col("wait_sum") if with_wait else F.lit(None).cast("double")).alias("wait_sum"),
            (F.col("wait_n") if with_wait else null_long).alias("wait_n"),
            count.alias("lane_count"),
        )

    parts = [
        part("longest_wait_lane", null_int, F.col("vehicle_lane"), True, null_long),
        part("longest_wait_hour", F.col("hour"), null_str, True, null_long),
    ]
    if with_busiest:
        busy = part("busiest_lane", F.col("hour"), F.col("vehicle_lane"), False, F.col("row_count"))
        busy = F.when(F.col("hour").isNotNull(), busy)
        parts.append(busy)
    fanned = base.select(F.inline(F.filter(F.array(*parts), lambda p: p.isNotNull())))
    figures = fanned.groupBy("report", "hour", "vehicle_lane").agg(
        F.try_divide(F.sum("wait_sum"), F.sum("wait_n")).alias("mean_waiting"),
        F.sum("lane_count").alias("lane_count"),
    )
    # The longest wait is the least of these structs, so each task passes on one row per report.
    mean = F.col("mean_waiting")
    order = F.struct(mean.isNull().alias("missing"), F.coalesce(~F.isnan(mean), F.lit(True)).alias("number"), (-mean).alias("rank"), "hour", "vehicle_lane")
    longest = (
        figures.where(F.col("report") != F.lit("busiest_lane"))
        .groupBy("report")
        .agg(F.min_by(F.struct("hour", "vehicle_lane", "mean_waiting"), order).alias("first"))
        .select("report", "first.*")
    )
    if not with_busiest:
        return longest
    busiest = A.rows_at_max(figures.where(F.col("report") == F.lit("busiest_lane")), ["hour"], "lane_count")
    return longest.withColumn("lane_count", null_long).unionByName(
        busiest.withColumn("mean_waiting", F.lit(None).cast("double"))
    )


def congestion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most congested lane and hour (longest mean wait) and busiest lanes per hour."""
    return _congestion(read_wide(spark, data_dir), with_busiest=True)


def region_congestion_report(spark: SparkSession, data_dir: str, **region) -> DataFrame:
    """Most congested lane and hour inside a region and period."""
    p = {**REGION, **region}
    return _congestion(select_area(read_wide(spark, data_dir), **p), with_busiest=False)


def _longest_sql(source: str, lane_count: bool) -> str:
    extra = ", CAST(NULL AS BIGINT) AS lane_count" if lane_count else ""
    return (
        "SELECT * FROM (SELECT 'longest_wait_lane' AS report, CAST(NULL AS INTEGER) AS hour, vehicle_lane, "
        f"avg(vehicle_waiting) AS mean_waiting{extra} FROM {source} AS s GROUP BY vehicle_lane "
        "ORDER BY mean_waiting DESC NULLS LAST, vehicle_lane ASC NULLS FIRST LIMIT 1) AS a\n"
        "UNION ALL\n"
        "SELECT * FROM (SELECT 'longest_wait_hour' AS report, CAST(trunc(hour) AS INTEGER) AS h, "
        f"CAST(NULL AS VARCHAR) AS vehicle_lane, avg(vehicle_waiting) AS mean_waiting{extra} "
        f"FROM {source} AS s GROUP BY h ORDER BY mean_waiting DESC NULLS LAST, h ASC NULLS FIRST LIMIT 1) AS b"
    )


CONGESTION_REPORT_SQL = (
    _longest_sql("telemetry_wide", lane_count=True)
    + "\nUNION ALL\n"
    + "SELECT 'busiest_lane' AS report, hour, vehicle_lane, CAST(NULL AS DOUBLE) AS mean_waiting, "
    + f"max_count AS lane_count FROM ({BUSIEST_LANES_SQL}) AS c"
)
REGION_CONGESTION_REPORT_SQL = _longest_sql(_SELECTED, lane_count=False)
