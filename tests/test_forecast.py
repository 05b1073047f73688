"""Forecasts: totals without gaps, no look ahead, better than the previous total, published models."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from citytrace.ml.forecast import period_totals
from citytrace.ml.store import ModelStore
from citytrace.plans.forecast import FORECAST_MODEL, forecast_cell_pollution
from tests.conftest import data_root, duck


@pytest.fixture(scope="module")
def found(spark):
    return forecast_cell_pollution(spark, f"{data_root()}/sf0.1").toPandas()


def test_forecasts_beat_the_previous_total(found):
    assert not found.isna().any().any() and (found.predicted >= 0).all()
    error = lambda column: ((found[column] - found.actual) ** 2).mean() ** 0.5
    assert error("predicted") < 0.95 * error("previous")


def test_totals_equal_those_of_sql(found):
    score = " + ".join(f"coalesce(vehicle_{name}, 0)" for name in ("CO2", "CO", "HC", "PMx", "noise"))
    totals = duck(f"{data_root()}/sf0.1").execute(
        f"SELECT location_id, 600 * floor(timestep_time / 600), sum({score}) FROM telemetry_compact WHERE location_id IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    totals = {(cell, int(start)): total for cell, start, total in totals}
    starts = sorted(range(0, 43200, 600))[50:]  # 72 periods, 50 of them for training
    cells = {cell for cell, _ in totals}
    assert {(r.location_id, r.start_time) for r in found.itertuples()} == {(cell, start) for cell in cells for start in starts}
    for row in found.itertuples():
        assert row.actual == pytest.approx(totals.get((row.location_id, row.start_time), 0))
        assert row.previous == pytest.approx(totals.get((row.location_id, row.start_time - 600), 0))


def test_later_measures_change_no_forecast(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/telemetry_compact.parquet")
    rows.withColumn("vehicle_CO2", F.when(F.col("timestep_time") < 36000, F.col("vehicle_CO2")).otherwise(9e6)).write.parquet(
        str(tmp_path / "telemetry_compact.parquet")
    )
    before, after = (
        {(r.location_id, r.start_time): r.predicted for r in forecast_cell_pollution(spark, folder).where("start_time <= 36000").collect()}
        for folder in (sf001, str(tmp_path))
    )
    assert before and before.keys() == after.keys() and all(after[key] == pytest.approx(before[key]) for key in before)


def test_short_and_empty_histories(spark, tmp_path):
    schema = spark.read.parquet(f"{data_root()}/sf0.001/telemetry_compact.parquet").schema
    row = dict.fromkeys(schema.names)
    made = {"empty": [], "one": [(5, "0_0")], "few": [(5, "0_0"), (1900, "0_0"), (700, "1_0"), (9000, None)]}
    for name, times in made.items():
        rows = [tuple((row | {"timestep_time": t, "vehicle_id": "v", "location_id": cell, "vehicle_noise": 3.0}).values()) for t, cell in times]
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name / "telemetry_compact.parquet"))
    got = {name: forecast_cell_pollution(spark, str(tmp_path / name)).collect() for name in made}
    assert got["empty"] == [] and [(r.actual, r.previous, r.predicted) for r in got["one"]] == [(3, 0, 0)]
    assert sorted((r.location_id, r.start_time, r.actual) for r in got["few"]) == [("0_0", 1200, 0), ("0_0", 1800, 3), ("1_0", 1200, 0), ("1_0", 1800, 0)]
    assert period_totals(spark.read.parquet(str(tmp_path / "few" / "telemetry_compact.parquet"))).count() == 8


def test_another_application_finds_the_whole_model_or_none(spark, found, tmp_path):
    model = ModelStore(spark).load(FORECAST_MODEL)
    store = ModelStore(spark, str(tmp_path))
    assert store.find("m") is None
    with pytest.raises(FileNotFoundError):
        store.load("m")
    path = store.publish("m", model)
    model.save(str(tmp_path / "m" / "99999999999999999999-unfinished"))  # complete files, but never marked
    assert store.find("m") == path
    code = (
        "import sys; from pyspark.sql import SparkSession; from citytrace.ml.store import ModelStore\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "print(len(ModelStore(spark, sys.argv[1]).load('m').stages), spark.sparkContext.applicationId)"
    )
    root = Path(__file__).resolve().parent.parent
    said = subprocess.run([sys.executable, "-c", code, str(tmp_path)], cwd=root, capture_output=True, text=True, timeout=300).stdout.split()
    assert said[0] == "2" and said[1] != spark.sparkContext.applicationId
