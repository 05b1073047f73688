"""Jobs about vehicles and jams over wide telemetry: clean rows, trips, demand, emissions, congestion.

A vehicle may have several rows for one second: repeats, or rows that contradict
each other. Every job first reduces them to one row per vehicle and second, so
repeated rows never count twice (congestion severity, which weighs rows, is the
exception).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from citytrace import schemas
from citytrace.functions.columns import grid_cell, trimmed_text
from citytrace.session import fresh_path
from citytrace.sources.telemetry import read_wide

SECOND = ["timestep_time", "vehicle_id"]
ORIGIN, CELL_SIZE = (21.88, 43.28), 0.02


def _vehicle_type() -> Column:
    """Vehicle type without white space at both ends, in lower case; empty text is NULL."""
    return F.lower(trimmed_text(F.col("vehicle_type")))


def _second_value(name: str) -> Column:
    """Mean of the distinct values that a vehicle's rows of one second hold; 0 without any."""
    values = F.collect_set(name)
    total = F.aggregate(F.array_sort(values), F.lit(0.0), lambda a, x: a + x)
    return F.when(F.size(values) > 0, total / F.size(values)).otherwise(F.lit(0.0)).alias(name)


# ---------------------------------------------------------------- clean telemetry


def _hour() -> Column:
    """The hour that ``timestep_time`` lies in."""
    return F.floor(F.col("timestep_time") / 3600).cast("double")


def repaired(wide: DataFrame) -> DataFrame:
    """Rows with tidy vehicle types, no position at (0, 0), and the hour taken from the time."""
    nowhere = (F.col("vehicle_x") == 0) & (F.col("vehicle_y") == 0)
    placed = {c: F.when(F.coalesce(nowhere, F.lit(False)), F.lit(None)).otherwise(F.col(c)) for c in ("vehicle_x", "vehicle_y")}
    return wide.withColumns({"vehicle_type": _vehicle_type(), **placed, "hour": _hour()})


def _seconds(wide: DataFrame) -> tuple[DataFrame, Column]:
    """Lowest and highest value of every column but the hour for each vehicle and second, and whether they agree.

    Nearly all vehicles have one row a second, so this shuffles the whole table, and its order decides how well that
    compresses. Grouped by vehicle first, rows lie next to similar ones. With texts last, the lowest and the highest
    numbers of a lone row are two equal runs, of which the second takes next to no space.
    """
    texts = [f.name for f in wide.schema if isinstance(f.dataType, StringType)]
    measures = [c for c in wide.columns if c not in [*SECOND, "hour", *texts]] + [c for c in texts if c not in SECOND]
    agree = F.lit(True)
    for c in measures:
        agree = agree & F.col(f"low.{c}").eqNullSafe(F.col(f"high.{c}"))
    groups = repaired(wide).groupBy("vehicle_id", "timestep_time").agg(
        F.struct(*(F.min(c).alias(c) for c in measures)).alias("low"),
        F.struct(*(F.max(c).alias(c) for c in measures)).alias("high"),
    )
    return groups, agree


def clean_rows(wide: DataFrame) -> DataFrame:
    """One row per vehicle and second, without those whose rows contradict each other.

    Rows of one vehicle and second agree if no column holds two different values
    among them; a value that only some of them have is kept.
    """
    groups, agree = _seconds(wide)
    known = {**{c: F.col(c) for c in SECOND}, "hour": _hour()}
    return groups.where(agree).select(*(known.get(c, F.col(f"low.{c}")).alias(c) for c in wide.columns))


def clean_telemetry(
    spark: SparkSession, data_dir: str, output: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """The clean rows, written as a table; contradictory rows go to a second table as they came.

    Both tables come from aggregates with a map-side step, so a large group of
    repeats shrinks before it is shuffled.
    """
    wide = read_wide(spark, data_dir)
    output, quarantine = output or fresh_path(spark, "telemetry_clean"), quarantine or fresh_path(spark, "telemetry_contradictory")
    clean_rows(wide).write.mode("errorifexists").parquet(output)
    groups, agree = _seconds(wide)
    wide.join(groups.where(~agree).select(*SECOND), SECOND, "left_semi").select(wide.columns).write.mode(
        "errorifexists"
    ).parquet(quarantine)
    return spark.read.schema(schemas.WIDE).parquet(output)


_TYPE_SQL = "nullif(lower(trim(vehicle_type, ' \t\n\r\x0b\x0c')), '')"
_MEASURES = [c for c in schemas.WIDE.fieldNames() if c not in SECOND]
CLEAN_TELEMETRY_SQL = (
    "WITH r AS (SELECT * REPLACE ("
    f"{_TYPE_SQL} AS vehicle_type, CAST(floor(timestep_time / 3600) AS DOUBLE) AS hour, "
    "CASE WHEN vehicle_x = 0 AND vehicle_y = 0 THEN NULL ELSE vehicle_x END AS vehicle_x, "
    "CASE WHEN vehicle_x = 0 AND vehicle_y = 0 THEN NULL ELSE vehicle_y END AS vehicle_y) FROM telemetry_wide) SELECT "
    + ", ".join(c if c in SECOND else f"any_value({c}) AS {c}" for c in schemas.WIDE.fieldNames())
    + " FROM r GROUP BY timestep_time, vehicle_id HAVING "
    + " AND ".join(f"count(DISTINCT {c}) <= 1" for c in _MEASURES)
)


# ---------------------------------------------------------------- trips


def trips(wide: DataFrame) -> DataFrame:
    """One row per vehicle: first and last second and cell, distance, standing time, CO2 and fuel."""
    nowhere = (F.col("vehicle_x") == 0) & (F.col("vehicle_y") == 0)
    cell = F.when(~nowhere, grid_cell("vehicle_x", "vehicle_y", ORIGIN, CELL_SIZE))
    seconds = wide.withColumn("cell", cell).groupBy("vehicle_id", "timestep_time").agg(
        F.min("cell").alias("cell"),
        F.min("vehicle_odometer").alias("odometer_low"),
        F.max("vehicle_odometer").alias("odometer_high"),
        F.max(F.coalesce(F.col("vehicle_waiting") > 0, F.lit(False)).cast("long")).alias("stopped"),
        _second_value("vehicle_CO2"),
        _second_value("vehicle_fuel"),
    )
    placed = F.when(F.col("cell").isNotNull(), F.col("timestep_time"))
    return seconds.groupBy("vehicle_id").agg(
        F.min("timestep_time").alias("depart_time"),
        F.max("timestep_time").alias("arrive_time"),
        F.min_by("cell", placed).alias("from_cell"),
        F.max_by("cell", placed).alias("to_cell"),
        (F.max("odometer_high") - F.min("odometer_low")).alias("distance_m"),
        F.sum("stopped").alias("stopped_seconds"),
        (F.sum("vehicle_CO2") / 1000).alias("co2_g"),
        (F.sum("vehicle_fuel") / 1000).alias("fuel_g"),
    )


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip report: when and where each vehicle started and ended, how far it drove and what it emitted."""
    return trips(read_wide(spark, data_dir))


_CELL_SQL = (
    "CASE WHEN NOT (vehicle_x = 0 AND vehicle_y = 0) THEN "
    "CAST(CAST(floor((round(vehicle_x * 1e6) - 21880000) / 20000) AS BIGINT) AS VARCHAR) || '_' || "
    "CAST(CAST(floor((round(vehicle_y * 1e6) - 43280000) / 20000) AS BIGINT) AS VARCHAR) END"
)


def _mean_sql(name: str) -> str:
    return f"coalesce(list_avg(list_distinct(list({name}))), 0) AS {name}"


VEHICLE_TRIPS_SQL = (
    f"WITH s AS (SELECT vehicle_id, timestep_time, min({_CELL_SQL}) AS cell, min(vehicle_odometer) AS lo, "
    "max(vehicle_odometer) AS hi, coalesce(bool_or(vehicle_waiting > 0), false) AS stopped, "
    f"{_mean_sql('vehicle_CO2')}, {_mean_sql('vehicle_fuel')} FROM telemetry_wide GROUP BY ALL) "
    "SELECT vehicle_id, min(timestep_time) AS depart_time, max(timestep_time) AS arrive_time, "
    "first(cell ORDER BY timestep_time) FILTER (cell IS NOT NULL) AS from_cell, "
    "last(cell ORDER BY timestep_time) FILTER (cell IS NOT NULL) AS to_cell, "
    "max(hi) - min(lo) AS distance_m, CAST(count(*) FILTER (stopped) AS BIGINT) AS stopped_seconds, "
    "sum(vehicle_CO2) / 1000 AS co2_g, sum(vehicle_fuel) / 1000 AS fuel_g FROM s GROUP BY vehicle_id"
)


def trip_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between each pair of grid cells in each departure hour, with their mean duration and length."""
    hour = F.floor(F.col("depart_time") / 3600).cast("int").alias("hour")
    return trips(read_wide(spark, data_dir)).groupBy(hour, "from_cell", "to_cell").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.col("arrive_time") - F.col("depart_time")).alias("mean_travel_seconds"),
        F.avg("distance_m").alias("mean_distance_m"),
    )


TRIP_DEMAND_SQL = (
    "SELECT CAST(floor(depart_time / 3600) AS INTEGER) AS hour, from_cell, to_cell, CAST(count(*) AS BIGINT) AS trips, "
    "avg(arrive_time - depart_time) AS mean_travel_seconds, avg(distance_m) AS mean_distance_m "
    f"FROM ({VEHICLE_TRIPS_SQL}) AS t GROUP BY ALL"
)


# ---------------------------------------------------------------- emissions

_EMITTED = {
    "distance_km": "vehicle_speed",
    "fuel_g": "vehicle_fuel",
    "co2_g": "vehicle_CO2",
    "co_g": "vehicle_CO",
    "hc_g": "vehicle_HC",
    "nox_g": "vehicle_NOx",
    "pmx_g": "vehicle_PMx",
}


def fleet_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kilometres, fuel and pollutants per vehicle type and hour.

    A vehicle has the type that most of its seconds show. Its figures are summed
    per hour before its type is joined to them, so the join sees a few rows per
    vehicle.
    """
    wide = read_wide(spark, data_dir)
    seen = (
        wide.select("vehicle_id", "timestep_time", _vehicle_type().alias("vehicle_type"))
        .where(F.col("vehicle_type").isNotNull())
        .distinct()
        .groupBy("vehicle_id", "vehicle_type")
        .count()
    )
    types = seen.groupBy("vehicle_id").agg(F.min_by("vehicle_type", F.struct(-F.col("count"), "vehicle_type")).alias("vehicle_type"))
    seconds = wide.groupBy("vehicle_id", "timestep_time").agg(*(_second_value(c) for c in _EMITTED.values()))
    hours = seconds.groupBy("vehicle_id", F.floor(F.col("timestep_time") / 3600).cast("int").alias("hour")).agg(
        *(F.sum(c).alias(name) for name, c in _EMITTED.items())
    )
    totals = hours.join(types, "vehicle_id", "left").groupBy("hour", "vehicle_type").agg(
        F.count(F.lit(1)).alias("vehicles"), *((F.sum(name) / 1000).alias(name) for name in _EMITTED)
    )
    return totals.withColumn("co2_g_per_km", F.try_divide("co2_g", "distance_km"))


FLEET_EMISSIONS_SQL = (
    f"WITH k AS (SELECT vehicle_id, {_TYPE_SQL} AS t, count(DISTINCT timestep_time) AS n FROM telemetry_wide GROUP BY ALL), "
    "types AS (SELECT vehicle_id, first(t ORDER BY n DESC, t) AS vehicle_type FROM k WHERE t IS NOT NULL GROUP BY vehicle_id), "
    f"s AS (SELECT vehicle_id, timestep_time, {', '.join(map(_mean_sql, _EMITTED.values()))} FROM telemetry_wide GROUP BY ALL), "
    "f AS (SELECT CAST(floor(timestep_time / 3600) AS INTEGER) AS hour, vehicle_type, "
    "CAST(count(DISTINCT s.vehicle_id) AS BIGINT) AS vehicles, "
    + ", ".join(f"sum({c}) / 1000 AS {name}" for name, c in _EMITTED.items())
    + " FROM s LEFT JOIN types ON s.vehicle_id = types.vehicle_id GROUP BY ALL) "
    "SELECT *, CASE WHEN distance_km <> 0 THEN co2_g / distance_km END AS co2_g_per_km FROM f"
)


# ---------------------------------------------------------------- congestion episodes


def congestion_episodes(spark: SparkSession, data_dir: str, least_waiting: float = 10.0) -> DataFrame:
    """Unbroken runs of minutes in which the mean waiting time on a lane was at least ``least_waiting`` seconds.

    Rows are reduced to lanes and minutes before runs are found, so the window
    over a busy lane sees one row per minute. Vehicles are counted on distinct
    (lane, minute, vehicle) rows of congested minutes only.
    """
    minute = F.floor(F.col("timestep_time") / 60).alias("minute")
    rows = read_wide(spark, data_dir).where(F.col("vehicle_lane").isNotNull())
    minutes = rows.groupBy("vehicle_lane", minute).agg(F.avg("vehicle_waiting").alias("waiting"))
    by_time = Window.partitionBy("vehicle_lane").orderBy("minute")
    runs = minutes.where(F.col("waiting") >= least_waiting).withColumn("run", F.col("minute") - F.row_number().over(by_time))
    present = rows.select("vehicle_lane", minute, "vehicle_id").distinct()
    vehicles = (
        present.join(runs.select("vehicle_lane", "minute", "run"), ["vehicle_lane", "minute"])
        .select("vehicle_lane", "run", "vehicle_id")
        .distinct()
        .groupBy("vehicle_lane", "run")
        .agg(F.count(F.lit(1)).alias("vehicles"))
    )
    episodes = runs.groupBy("vehicle_lane", "run").agg(
        (F.min("minute") * 60).alias("start_time"),
        ((F.max("minute") + 1) * 60).alias("end_time"),
        F.max("waiting").alias("peak_waiting"),
    )
    return episodes.join(vehicles, ["vehicle_lane", "run"]).drop("run")


CONGESTION_EPISODES_SQL = (
    "WITH m AS (SELECT vehicle_lane, CAST(floor(timestep_time / 60) AS BIGINT) AS minute, avg(vehicle_waiting) AS waiting "
    "FROM telemetry_wide WHERE vehicle_lane IS NOT NULL GROUP BY ALL), "
    "r AS (SELECT *, minute - row_number() OVER (PARTITION BY vehicle_lane ORDER BY minute) AS run FROM m WHERE waiting >= 10) "
    "SELECT r.vehicle_lane, 60 * min(minute) AS start_time, 60 * (max(minute) + 1) AS end_time, max(waiting) AS peak_waiting, "
    "CAST(count(DISTINCT vehicle_id) AS BIGINT) AS vehicles FROM r JOIN telemetry_wide AS w "
    "ON w.vehicle_lane = r.vehicle_lane AND floor(w.timestep_time / 60) = r.minute GROUP BY r.vehicle_lane, run"
)
