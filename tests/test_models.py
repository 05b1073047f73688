"""Classifier jobs: exact checks where SQL can state the result, laws elsewhere."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from citytrace.ml import features as FT
from citytrace.plans import models as MD
from citytrace.sources.telemetry import read_labelled
from tests.conftest import assert_same_rows, data_root

CASES = [
    (MD.cell_index, MD.CELL_INDEX_SQL),
    (MD.feature_vectors, MD.FEATURE_VECTORS_SQL),
    (MD.confusion_matrix, MD.RULE_CONFUSION_SQL),
    (MD.binary_metrics, MD.RULE_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_model_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_keyed_split_laws(spark, odd):
    out = MD.keyed_split(spark, odd)
    n_in = spark.read.parquet(f"{odd}/telemetry_labelled.parquet").count()
    assert out.count() == n_in
    sides = out.groupBy("vehicle_id").agg(F.countDistinct("split").alias("n")).filter("n > 1").count()
    assert sides == 0
    again = MD.keyed_split(spark, odd).repartition(7).groupBy("vehicle_id", "split").count()
    first = out.groupBy("vehicle_id", "split").count()
    assert first.exceptAll(again).count() == 0


def test_keyed_split_share(spark):
    # Made-up vehicle ids: 5,000 of them.
    ids = spark.range(5000).select(F.concat(F.lit("veh"), F.col("id").cast("string")).alias("vehicle_id"))
    share = FT.keyed_split(ids).filter("split = 'train'").count() / 5000
    assert 0.65 <= share <= 0.75


def test_metrics_fixture(spark):
    # Made-up counts: TN 3, FP 1, FN 2, TP 4.
    rows = [(0, 0)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 4
    df = spark.createDataFrame(rows, "label int, prediction int")
    from citytrace.ml.evaluation import binary_metrics

    r = binary_metrics(df).first()
    assert (r.tn, r.fp, r.fn, r.tp) == (3, 1, 2, 4)
    assert r.accuracy == pytest.approx(0.7) and r.precision == pytest.approx(0.8)
    assert r.recall == pytest.approx(4 / 6)
    none = binary_metrics(spark.createDataFrame([(1, 0), (0, 0)], "label int, prediction int")).first()
    assert none.precision is None and none.recall == 0.0


def test_train_evaluate_and_score(spark, sf001, tmp_path):
    model_path = str(tmp_path)
    r = MD.train_pollution_classifier(spark, sf001, model_path).first()
    assert r.tn + r.fp + r.fn + r.tp == r.test_rows
    kept = FT.complete_rows(spark.read.parquet(f"{sf001}/telemetry_labelled.parquet")).count()
    assert r.train_rows + r.test_rows == kept
    assert r.accuracy > max(r.tn + r.fp, r.fn + r.tp) / r.test_rows
    ev = MD.evaluate_saved_model(spark, sf001, model_path).first()
    total = spark.read.parquet(f"{sf001}/telemetry_labelled.parquet").count()
    assert ev.tn + ev.fp + ev.fn + ev.tp == total
    scored = MD.batch_score(spark, sf001, model_path)
    assert scored.count() == total
    assert scored.filter("prediction IS NULL").count() == 0
    assert scored.filter("(probability > 0.5) != (prediction = 1)").count() == 0
    counts = scored.agg(
        F.count_if((F.col("pollution_index") >= 1) & (F.col("prediction") == 1)).alias("tp")
    ).first()
    assert counts.tp == ev.tp
    # Majority baseline on the whole table: the model must beat it.
    pos = scored.filter("pollution_index >= 1").count()
    assert ev.accuracy > max(pos, total - pos) / total


def test_three_class_laws(spark, sf001):
    rows = MD.train_three_class_classifier(spark, sf001).collect()
    assert len(rows) == 9 and {(r.label, r.prediction) for r in rows} == {(a, p) for a in range(3) for p in range(3)}
    test_rows = sum(r["count"] for r in rows)
    kept = FT.complete_rows(spark.read.parquet(f"{sf001}/telemetry_labelled.parquet")).count()
    assert 0 < test_rows < kept
    diagonal = sum(r["count"] for r in rows if r.label == r.prediction) / test_rows
    majority = max(sum(r["count"] for r in rows if r.label == a) for a in range(3)) / test_rows
    assert diagonal > majority


def test_training_handles_many_cells(spark):
    from citytrace import schemas
    from citytrace.ml import classifier as C

    # Made-up rows over 40 grid cells, more than the default 32 tree bins.
    rows = [
        (t, f"veh{t % 7}", float(t % 50), 21.9, 43.3, 1.0, float(1000 + 100 * (t % 40)), 0.1, 0.01, 60.0, 0.0, f"{t % 40}_0", int(t % 40 >= 20))
        for t in range(800)
    ]
    df = spark.createDataFrame(rows, schemas.LABELLED).withColumnRenamed("pollution_index", "label")
    model = C.train_binary(df, maxIter=2)
    assert len(model.stages[0].labelsArray[0]) == 40
    scored = C.score(model, df.limit(10))
    assert scored.filter("prediction IS NULL").count() == 0


def test_scoring_unseen_cells_and_null_fields(spark, sf001):
    from citytrace import schemas
    from citytrace.ml import classifier as C

    model = MD.saved_classifier(spark, sf001)
    # Made-up rows: a cell the model never saw, a NULL cell, and every measure NULL.
    rows = [
        (10, "vehX", 30.0, 21.9, 43.3, 1.0, 3000.0, 0.1, 0.01, 60.0, 0.0, "99_99", 1),
        (11, "vehY", None, None, None, None, None, None, None, None, None, None, 0),
        (None, None, None, None, None, None, None, None, None, None, None, "1_1", 0),
    ]
    scored = C.score(model, spark.createDataFrame(rows, schemas.LABELLED), with_probability=True).collect()
    assert len(scored) == 3
    assert all(r.prediction in (0, 1) and 0.0 <= r.probability <= 1.0 for r in scored)
    assert all((r.probability > 0.5) == (r.prediction == 1) for r in scored)


def test_split_helper(spark, odd):
    labelled = spark.read.parquet(f"{odd}/telemetry_labelled.parquet")
    train, test = FT.split(labelled, keys=["vehicle_id"])
    assert train.count() + test.count() == labelled.count()
    assert train.select("vehicle_id").intersect(test.select("vehicle_id")).count() == 0
    train2, test2 = FT.split(labelled, keys=["vehicle_id", "location_id"])
    assert train2.count() + test2.count() == labelled.count() and "_split_key" not in train2.columns
    a, b = FT.split(labelled)
    assert a.count() + b.count() == labelled.count()


def test_read_with_inference(spark, tmp_path):
    from citytrace.sources.telemetry import read_telemetry

    path = str(tmp_path / "t.csv")
    spark.createDataFrame([(1.5, "veh1")], "vehicle_speed double, vehicle_id string").write.option("header", True).csv(path)
    inferred = read_telemetry(spark, path, schema=None, fmt="csv")
    assert dict(inferred.dtypes) == {"vehicle_speed": "double", "vehicle_id": "string"}


def test_test_part_of_a_large_table_is_three_tenths(spark):
    labelled = FT.complete_rows(read_labelled(spark, f"{data_root()}/sf0.1"))
    share = labelled.select(F.avg((FT.row_draw(labelled, MD.SEED) >= 0.7).cast("int"))).first()[0]
    assert labelled.count() > 10_000 and abs(share - 0.3) < 0.02


def test_hold_out_does_not_depend_on_file_splits(spark, sf001):
    labelled = read_labelled(spark, sf001)
    sides = [{tuple(r) for r in FT.split(rows)[0].select("timestep_time", "vehicle_id", "vehicle_speed").collect()} for rows in (labelled, labelled.repartition(7))]
    assert sides[0] == sides[1]


def test_a_given_store_must_hold_a_model(spark, sf001, tmp_path):
    for job in (MD.evaluate_saved_model, MD.batch_score):
        with pytest.raises(FileNotFoundError):
            job(spark, sf001, str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()
