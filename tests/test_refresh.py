"""Refreshing the published classifier: what it learns from, what it is tested on, and when it is replaced."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from citytrace.ml import classifier as C
from citytrace.ml.store import ModelStore
from citytrace.plans import refresh
from citytrace.plans.models import model_name


def test_only_a_better_model_is_published(spark, sf001, tmp_path):
    with pytest.raises(FileNotFoundError):
        refresh.refresh_pollution_model(spark, sf001, str(tmp_path))
    first = refresh.publish_pollution_model(spark, sf001, str(tmp_path))
    current, new = refresh.refresh_pollution_model(spark, sf001, str(tmp_path)).collect()

    rows = refresh._rows(spark, sf001)
    times = sorted(r[0] for r in rows.select("timestep_time").distinct().collect())
    half, late = times[len(times) // 2], times[3 * len(times) // 4]
    assert (current.model, new.model) == ("current", "new") and current.published != new.published
    assert current.train_rows == rows.where(F.col("timestep_time") < half).count()
    assert new.train_rows == rows.where(F.col("timestep_time") < late).count()
    assert current.test_rows == new.test_rows == rows.count() - new.train_rows
    assert new.published == (new.accuracy > current.accuracy)

    store = ModelStore(spark, str(tmp_path))
    assert (store.find(model_name(refresh.NAME, sf001)) == first) == current.published
    published = new if new.published else current
    scored = C.score(store.load(model_name(refresh.NAME, sf001)), rows.where(F.col("timestep_time") >= late))
    assert scored.where("label = prediction").count() == published.tn + published.tp
