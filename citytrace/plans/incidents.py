"""Jobs that trace incidents in wide telemetry: near-collisions, and jams that spread from lane to lane."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citytrace.operators.groups import linked_groups
from citytrace.plans.trips import CLEAN_TELEMETRY_SQL, CONGESTION_EPISODES_SQL, clean_rows, congestion_episodes
from citytrace.session import stored
from citytrace.sources.telemetry import read_wide

# ---------------------------------------------------------------- near-collisions


def with_leader(rows: DataFrame) -> DataFrame:
    """Add ``leader``: id, position and speed of the next vehicle ahead on the lane in the same second.

    Vehicles at one position don't lead each other; of several at the next position ahead, the one with the
    smallest id leads. One sort per lane and second finds all leaders; a lane holds few vehicles at a time.
    """
    from_front = Window.partitionBy("vehicle_lane", "timestep_time").orderBy(F.desc("vehicle_pos"), F.desc("vehicle_id"))
    ahead = F.lag(F.struct("vehicle_id", "vehicle_pos", "vehicle_speed")).over(from_front)
    behind_it = F.when(F.col("ahead.vehicle_pos") > F.col("vehicle_pos"), F.col("ahead"))
    return (
        rows.withColumn("ahead", ahead)
        .withColumn("leader", F.last(behind_it, ignorenulls=True).over(from_front.rowsBetween(Window.unboundedPreceding, 0)))
        .drop("ahead")
    )


def near_collisions(spark: SparkSession, data_dir: str, seconds: float = 3.0) -> DataFrame:
    """Pairs of vehicles of which one closed in on its leader so fast that it was at most ``seconds`` from hitting it."""
    needed = ["vehicle_lane", "vehicle_pos", "vehicle_speed"]
    rows = clean_rows(read_wide(spark, data_dir)).select("timestep_time", "vehicle_id", *needed).dropna(subset=needed)
    closing = F.when(
        F.col("vehicle_speed") > F.col("leader.vehicle_speed"),
        (F.col("leader.vehicle_pos") - F.col("vehicle_pos")) / (F.col("vehicle_speed") - F.col("leader.vehicle_speed")),
    )
    critical = with_leader(rows).withColumn("time_to_collision", closing).where(F.round("time_to_collision", 4) <= seconds)
    return critical.groupBy("vehicle_id", F.col("leader.vehicle_id").alias("leader_id"), "vehicle_lane").agg(
        F.min("timestep_time").alias("first_time"),
        F.count(F.lit(1)).alias("moments"),
        F.min("time_to_collision").alias("time_to_collision"),
    )


NEAR_COLLISIONS_SQL = (
    f"WITH c AS (SELECT * FROM ({CLEAN_TELEMETRY_SQL}) AS x "
    "WHERE vehicle_lane IS NOT NULL AND vehicle_pos IS NOT NULL AND vehicle_speed IS NOT NULL), "
    "p AS (SELECT a.vehicle_id, b.vehicle_id AS leader_id, a.vehicle_lane, a.timestep_time, "
    "CASE WHEN a.vehicle_speed > b.vehicle_speed "
    "THEN (b.vehicle_pos - a.vehicle_pos) / (a.vehicle_speed - b.vehicle_speed) END AS ttc, "
    "row_number() OVER (PARTITION BY a.vehicle_id, a.timestep_time ORDER BY b.vehicle_pos, b.vehicle_id) AS r "
    "FROM c AS a JOIN c AS b ON a.vehicle_lane = b.vehicle_lane AND a.timestep_time = b.timestep_time AND b.vehicle_pos > a.vehicle_pos) "
    "SELECT vehicle_id, leader_id, vehicle_lane, min(timestep_time) AS first_time, CAST(count(*) AS BIGINT) AS moments, "
    "min(ttc) AS time_to_collision FROM p WHERE r = 1 AND round(ttc, 4) <= 3 GROUP BY ALL"
)


# ---------------------------------------------------------------- spread of jams


def neighbouring_lanes(wide: DataFrame) -> DataFrame:
    """Pairs of lanes (``lane``, ``next_lane``, in both directions) that some vehicle was seen on one right after the other."""
    seen = wide.where(F.col("vehicle_lane").isNotNull()).groupBy("vehicle_id", "timestep_time").agg(F.collect_set("vehicle_lane").alias("lanes"))
    before = F.lag("lanes").over(Window.partitionBy("vehicle_id").orderBy("timestep_time"))
    moves = (
        seen.select("lanes", F.array_union("lanes", F.coalesce(before, F.array())).alias("around"))
        .where(F.size("around") > 1)
        .distinct()
        .select(F.explode("lanes").alias("lane"), "around")
        .select("lane", F.explode("around").alias("next_lane"))
        .where("lane != next_lane")
    )
    return moves.union(moves.select("next_lane", "lane")).distinct()


def jam_spread(spark: SparkSession, data_dir: str, least_waiting: float = 10.0) -> DataFrame:
    """Groups of traffic jams that touch: where and when each group began, how long it lasted and how far it reached.

    Jams touch if their lanes are neighbours and neither starts after the other has ended. They
    are matched by lane and hour, so a lane's jams of one day are not all compared with each other.
    A jam is known by its start and lane, and a group by its first jam.
    """
    jams = congestion_episodes(spark, data_dir, least_waiting).withColumn("id", F.struct("start_time", "vehicle_lane"))
    jams = stored(jams, "jams")
    hours = F.explode(F.expr("sequence(start_time div 3600, end_time div 3600)")).alias("hour")
    timed = jams.select("id", "end_time", hours)
    near = neighbouring_lanes(read_wide(spark, data_dir))
    one = timed.select(F.col("id").alias("a"), F.col("end_time").alias("a_end"), "hour", F.col("id.vehicle_lane").alias("lane"))
    other = timed.select(F.col("id").alias("b"), F.col("end_time").alias("b_end"), "hour", F.col("id.vehicle_lane").alias("next_lane"))
    touching = one.join(near, "lane").join(other, ["next_lane", "hour"]).where("a.start_time <= b_end AND b.start_time <= a_end")
    groups = linked_groups(jams, stored(touching.select("a", "b").distinct(), "touching_jams"))
    return (
        jams.join(groups, "id")
        .groupBy("group")
        .agg(
            F.max("end_time").alias("end_time"),
            F.count(F.lit(1)).alias("jams"),
            F.countDistinct("vehicle_lane").alias("lanes"),
            F.sum(F.col("end_time") - F.col("start_time")).alias("jam_seconds"),
            F.max("peak_waiting").alias("peak_waiting"),
        )
        .select(
            F.col("group.vehicle_lane").alias("first_lane"), F.col("group.start_time").alias("start_time"),
            "end_time", "jams", "lanes", "jam_seconds", "peak_waiting",
        )
    )


JAM_SPREAD_SQL = (
    f"WITH RECURSIVE j AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY start_time, vehicle_lane) AS id FROM ({CONGESTION_EPISODES_SQL}) AS x), "
    "s AS MATERIALIZED (SELECT DISTINCT vehicle_id, vehicle_lane, dense_rank() OVER (PARTITION BY vehicle_id ORDER BY timestep_time) AS n "
    "FROM telemetry_wide WHERE vehicle_lane IS NOT NULL), "
    "near AS MATERIALIZED (SELECT DISTINCT a.vehicle_lane AS x, b.vehicle_lane AS y FROM s AS a JOIN s AS b "
    "ON a.vehicle_id = b.vehicle_id AND abs(a.n - b.n) <= 1 AND a.vehicle_lane <> b.vehicle_lane), "
    "touch AS MATERIALIZED (SELECT a.id AS a, b.id AS b FROM j AS a JOIN near ON a.vehicle_lane = x JOIN j AS b ON b.vehicle_lane = y "
    "WHERE a.start_time <= b.end_time AND b.start_time <= a.end_time), "
    "reach AS (SELECT id, id AS other FROM j UNION SELECT reach.id, touch.b FROM reach JOIN touch ON other = touch.a), "
    "g AS (SELECT id, min(other) AS first FROM reach GROUP BY id) "
    "SELECT any_value(f.vehicle_lane) AS first_lane, min(j.start_time) AS start_time, max(j.end_time) AS end_time, "
    "CAST(count(*) AS BIGINT) AS jams, CAST(count(DISTINCT j.vehicle_lane) AS BIGINT) AS lanes, "
    "CAST(sum(j.end_time - j.start_time) AS BIGINT) AS jam_seconds, max(j.peak_waiting) AS peak_waiting "
    "FROM g JOIN j USING (id) JOIN j AS f ON f.id = g.first GROUP BY g.first"
)
