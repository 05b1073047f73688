"""Jobs that compare two sets of telemetry: two simulation runs, or live messages with training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citytrace.ml.features import NUMERIC_FEATURES
from citytrace.plans.preparation import DECODED_MESSAGES_SQL, INGESTED_TRACES_SQL, ingest_simulator_traces
from citytrace.plans.trips import CLEAN_TELEMETRY_SQL, clean_rows
from citytrace.session import stored
from citytrace.sources.messages import decode_messages, read_message_log, valid_messages
from citytrace.sources.telemetry import read_labelled, read_wide

# ---------------------------------------------------------------- simulation runs

_MEANS = {"speed": "vehicle_speed", "waiting": "vehicle_waiting", "co2": "vehicle_CO2"}


def compare_runs(baseline: DataFrame, changed: DataFrame) -> DataFrame:
    """Vehicles, mean speed, waiting and CO2 of every lane in two runs of wide telemetry, and how the means changed.

    A lane that one run lacks has no vehicles and no means there. Contradictory rows are left out.
    """

    def lanes(run: DataFrame, name: str) -> DataFrame:
        return clean_rows(run).groupBy(F.col("vehicle_lane").alias(f"{name}_lane")).agg(
            F.countDistinct("vehicle_id").alias(f"{name}_vehicles"), *(F.avg(c).alias(f"{name}_{mean}") for mean, c in _MEANS.items())
        )

    both = lanes(baseline, "baseline").join(
        lanes(changed, "changed"), F.col("baseline_lane").eqNullSafe(F.col("changed_lane")), "full_outer"
    )
    vehicles = [F.coalesce(name, F.lit(0)).alias(name) for name in ("baseline_vehicles", "changed_vehicles")]
    means = []
    for mean in _MEANS:
        before, after = F.col(f"baseline_{mean}"), F.col(f"changed_{mean}")
        means += [before, after, F.round(after - before, 6).alias(f"{mean}_change")]
    return both.select(F.coalesce("baseline_lane", "changed_lane").alias("vehicle_lane"), *vehicles, *means)


def compare_simulation_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lane by lane, the run in ``telemetry_wide`` against the one in the simulator's traces."""
    return compare_runs(read_wide(spark, data_dir), ingest_simulator_traces(spark, data_dir))


def _lanes_sql(clean: str) -> str:
    means = ", ".join(f"avg({c}) AS {mean}" for mean, c in _MEANS.items())
    return f"SELECT vehicle_lane, CAST(count(DISTINCT vehicle_id) AS BIGINT) AS vehicles, {means} FROM ({clean}) AS c GROUP BY vehicle_lane"


COMPARED_RUNS_SQL = (
    f"WITH a AS ({_lanes_sql(CLEAN_TELEMETRY_SQL)}), "
    f"b AS ({_lanes_sql(CLEAN_TELEMETRY_SQL.replace('FROM telemetry_wide', f'FROM ({INGESTED_TRACES_SQL}) AS t'))}) "
    "SELECT coalesce(a.vehicle_lane, b.vehicle_lane) AS vehicle_lane, coalesce(a.vehicles, 0) AS baseline_vehicles, "
    "coalesce(b.vehicles, 0) AS changed_vehicles, "
    + ", ".join(f"a.{m} AS baseline_{m}, b.{m} AS changed_{m}, round(b.{m} - a.{m}, 6) AS {m}_change" for m in _MEANS)
    + " FROM a FULL JOIN b ON a.vehicle_lane IS NOT DISTINCT FROM b.vehicle_lane"
)


# ---------------------------------------------------------------- drift of features

_CELL = "location_id"


def _counted_values(rows: DataFrame, side: str) -> DataFrame:
    """Each feature's values, one row each, marked as ``side``; NaN counts as missing. Cells are text, all else numbers."""
    numbers = [
        F.struct(F.lit(c).alias("feature"), F.nanvl(F.col(c).cast("double"), F.lit(None)).alias("number"), F.lit(None).cast("string").alias("cell"))
        for c in NUMERIC_FEATURES
    ]
    cell = F.struct(F.lit(_CELL).alias("feature"), F.lit(None).cast("double").alias("number"), F.col(_CELL).alias("cell"))
    marks = [F.lit(int(side == name)).cast("long").alias(name) for name in ("training", "live")]
    return rows.select(F.inline(F.array(*numbers, cell)), *marks)


def drift(training: DataFrame, live: DataFrame) -> DataFrame:
    """How far the classifier's features in ``live`` have moved from those in ``training``, one row per feature.

    ``distance`` is the largest gap between the two distribution functions of a number
    (Kolmogorov-Smirnov), and half the summed gaps between the shares of the cells (total variation).
    Values are counted first. The running counts then go through ranges of values in parallel: each range starts
    from the sum of those before it, so no feature has to pass through one task.
    """
    values = _counted_values(training, "training").union(_counted_values(live, "live"))
    counts = values.groupBy("feature", "number", "cell").agg(F.sum("training").alias("training"), F.sum("live").alias("live"))
    ranges = counts.repartitionByRange("feature", "number", "cell").withColumn("range", F.spark_partition_id())
    known = F.col("number").isNotNull() | F.col("cell").isNotNull()
    ranges = stored(ranges.withColumn("known", known), "feature_values")

    sides, by_range = ("training", "live"), Window.partitionBy("feature").orderBy("range")
    whole, earlier = Window.partitionBy("feature"), by_range.rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy("feature", "range").agg(
        *(F.sum(F.when(F.col("known"), F.col(s)).otherwise(0)).alias(f"{s}_known") for s in sides), *(F.sum(s).alias(f"{s}_rows") for s in sides)
    )
    starts = sums.select(
        "feature", "range",
        *(F.coalesce(F.sum(f"{s}_known").over(earlier), F.lit(0)).alias(f"{s}_before") for s in sides),
        *(F.sum(f"{s}_{what}").over(whole).alias(f"{s}_{what}") for s in sides for what in ("known", "rows")),
    )  # one row for each feature and range
    upwards = Window.partitionBy("feature", "range").orderBy("number", "cell").rowsBetween(Window.unboundedPreceding, 0)
    running = ranges.where("known").select("*", *(F.sum(s).over(upwards).alias(f"{s}_running") for s in sides)).join(starts, ["feature", "range"])

    def gap(training: F.Column, live: F.Column) -> F.Column:
        return F.abs(F.try_divide(training, F.col("training_known")) - F.try_divide(live, F.col("live_known")))

    below = gap(*(F.col(f"{s}_before") + F.col(f"{s}_running") for s in sides))
    distances = running.groupBy("feature").agg(
        F.when(F.col("feature") == _CELL, F.sum(gap(F.col("training"), F.col("live"))) / 2).otherwise(F.max(below)).alias("distance")
    )
    missing = sums.groupBy("feature").agg(
        *(F.try_divide(F.sum(f"{s}_rows") - F.sum(f"{s}_known"), F.sum(f"{s}_rows")).alias(f"{s}_missing") for s in sides)
    )
    features = training.sparkSession.createDataFrame([(c,) for c in [*NUMERIC_FEATURES, _CELL]], "feature string")
    found = features.join(missing, "feature", "left").join(distances, "feature", "left")
    return found.select("feature", "training_missing", "live_missing", "distance")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the recorded live messages from the labelled telemetry that the pollution classifier learns from."""
    return drift(read_labelled(spark, data_dir), valid_messages(decode_messages(read_message_log(spark, data_dir))))


def _drift_sql(feature: str) -> str:
    value = f"{feature}" if feature == _CELL else f"nullif(CAST({feature} AS DOUBLE), 'nan'::DOUBLE)"
    shares = "sum(t) OVER w / sum(t) OVER () AS a, sum(l) OVER w / sum(l) OVER () AS b"
    window, distance = ("PARTITION BY x", "sum(abs(a - b)) / 2") if feature == _CELL else ("ORDER BY x", "max(abs(a - b))")
    return (
        f"SELECT '{feature}' AS feature, (SELECT avg(CAST({value} IS NULL AS INTEGER)) FROM telemetry_labelled) AS training_missing, "
        f"(SELECT avg(CAST({value} IS NULL AS INTEGER)) FROM live) AS live_missing, "
        f"(SELECT {distance} FROM (SELECT DISTINCT x, {shares} FROM (SELECT {value} AS x, 1 AS t, 0 AS l FROM telemetry_labelled "
        f"UNION ALL SELECT {value}, 0, 1 FROM live) AS u WHERE x IS NOT NULL WINDOW w AS ({window})) AS s) AS distance"
    )


FEATURE_DRIFT_SQL = (
    f"WITH live AS MATERIALIZED (SELECT * FROM ({DECODED_MESSAGES_SQL} WHERE \"value\" IS NOT NULL) AS d WHERE corrupt_record IS NULL) "
    + " UNION ALL ".join(map(_drift_sql, [*NUMERIC_FEATURES, _CELL]))
)
