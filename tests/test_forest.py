"""Forest invariants on the smallest table set: scores, decoding, persistence and accuracy."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tixforest.operators.forest import DEFAULT_SETTINGS, class_probabilities, predict
from tixforest.operators.metrics import error_rate
from tixforest.plans import forests


@pytest.fixture(scope="module")
def fitted(spark, small):
    data = forests.prepare(spark, small, "plate_type")
    return data, forests.fit_target(data, DEFAULT_SETTINGS)


def test_probabilities_and_prediction(fitted):
    data, model = fitted
    scored = predict(model, data.test, keep_vectors=True).withColumn("p", vector_to_array("probability"))
    rows = scored.select("p", "prediction", "predicted_label", "confidence").collect()
    assert rows
    for r in rows:
        assert sum(r["p"]) == pytest.approx(1.0, abs=1e-9)
        assert r["p"].index(max(r["p"])) == int(r["prediction"])
        assert r["confidence"] == pytest.approx(max(r["p"]))
        assert r["predicted_label"] in model.label_ids


def test_forest_shape(fitted):
    _, model = fitted
    assert len(model.forest.trees) == DEFAULT_SETTINGS.num_trees
    assert 1 <= model.depth_reached() <= DEFAULT_SETTINGS.max_depth
    assert model.n_classes == len(model.labels) > 1


def test_labels_ordered_by_frequency(fitted):
    data, model = fitted
    counts = {float(r["label"]): r["n"] for r in data.train.groupBy("label").agg(F.count("*").alias("n")).collect()}
    order = sorted(counts, key=lambda k: (-counts[k], str(k)))
    assert model.label_ids == order


def test_beats_majority_class(fitted):
    data, model = fitted
    acc = error_rate(predict(model, data.test)).head()["accuracy"]
    assert acc > forests._majority_accuracy(data)


def test_class_probabilities_leave_out_unseen_class(fitted):
    data, model = fitted
    scored = predict(model, data.test.limit(20), keep_vectors=True)
    rows = class_probabilities(model, scored, ["summons_number"]).groupBy("summons_number").agg(
        F.count("*").alias("n"), F.sum("probability").alias("s"))
    for r in rows.collect():
        assert r["n"] % model.n_classes == 0
        assert r["s"] / (r["n"] // model.n_classes) == pytest.approx(1.0, abs=1e-9)


def test_confidence_buckets_cover_every_prediction(spark, small, fitted):
    data, model = fitted
    out = forests.error_by_confidence(spark, small).collect()
    assert sum(r["n_rows"] for r in out) == data.test.count()
    for r in out:
        assert r["confidence_from"] <= r["mean_confidence"] <= r["confidence_to"]
        assert 0.0 <= r["accuracy"] <= 1.0


def test_evaluate_all_targets_resumes(spark, small, scratch_dir):
    from tixforest.operators.forest import ForestSettings

    tiny = ForestSettings(num_trees=3, max_depth=3, max_bins=32)
    run = f"{scratch_dir}/run"
    first = forests.evaluate_all_targets(spark, small, targets=("issuing_agency",), run_dir=run, k=3,
                                         settings=tiny).collect()
    both = forests.evaluate_all_targets(spark, small, targets=("issuing_agency", "plate_type"), run_dir=run, k=3,
                                        settings=tiny).collect()
    assert [r["target"] for r in first] == ["issuing_agency"]
    assert sorted(r["target"] for r in both) == ["issuing_agency", "plate_type"]
    again = {r["target"]: r for r in both}["issuing_agency"]
    assert again == first[0]
    assert spark.read.parquet(f"{run}/metrics").count() == 2
    for r in both:
        assert r["n_train"] > 0 and r["n_test"] > 0 and 0 <= r["best_fold"] < 3
        assert r["error_2023"] == pytest.approx(1 - r["accuracy_2023"])


def test_group_errors_add_up(spark, small):
    groups = forests.error_by_group(spark, small).collect()
    overall = forests.target_report(spark, small).head()
    assert sum(r["share"] for r in groups) == pytest.approx(1.0)
    assert sum(r["n_rows"] for r in groups) == overall["n_test"]
    assert sum(r["n_correct"] for r in groups) == overall["n_correct"]
    assert len({r["group_value"] for r in groups}) == len(groups)
