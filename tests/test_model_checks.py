"""Checks of forests on examples with known answers, and laws of the jobs on the smallest tables."""

from __future__ import annotations

import os
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from tixforest.operators.forest import ForestSettings
from tixforest.operators.metrics import is_correct
from tixforest.operators.resampling import group_gaps
from tixforest.plans import forests

SMALL = ForestSettings(num_trees=5, max_depth=4, max_bins=32)


@pytest.fixture(scope="module")
def examples(spark):
    """The label follows the first feature; the second is noise with many values, the third constant."""
    rng = random.Random(1)
    rows = [(float(x > 40), [float(x), rng.random() * 1e6, 7.0]) for x in (rng.randrange(100) for _ in range(3000))]
    return spark.createDataFrame(rows, "label double, features array<double>").repartition(3).cache()


def test_intervals_cover_the_true_gap(spark):
    # Groups with known error rates; vehicles of two rows that are right or wrong together.
    rng = random.Random(3)
    truth = {"a": 0.1, "b": 0.3, None: 0.1}
    hits = 0
    rows = []
    for trial in range(12):
        for group, n in (("a", 300), ("b", 100), (None, 60)):
            wrong = [rng.random() < truth[group] for _ in range(n)]
            rows += [(trial, f"{trial}-{group}-{i}", group, w) for i, w in enumerate(wrong) for _ in range(2)]
    table = spark.createDataFrame(rows, "trial int, cluster string, group_value string, is_wrong boolean").cache()
    for trial in range(12):
        found = group_gaps(table.where(F.col("trial") == trial), resamples=200).collect()
        r = next(r for r in found if r["group_value"] == "b")
        hits += r["gap_low"] <= 0.2 <= r["gap_high"]
        assert sum(r["n_rows"] for r in found) == 920 and {r["n_vehicles"] for r in found} == {300, 100, 60}
        # The standard error of two independent shares, with vehicles as the unit.
        width = 2 * 1.96 * (r["error"] * (1 - r["error"]) / 100 + 0.1 * 0.9 / 360) ** 0.5
        assert r["gap_high"] - r["gap_low"] == pytest.approx(width, rel=0.35)
    assert hits >= 9


def test_groups_of_one_vehicle_have_no_interval(spark):
    rows = [("x", "one", True), ("x", "one", False), ("y", "two", False), ("z", "two", True)]
    schema = "cluster string, group_value string, is_wrong boolean"
    found = {r["group_value"]: r for r in group_gaps(spark.createDataFrame(rows, schema), resamples=50).collect()}
    assert found["one"]["gap"] == 0.0 and found["one"]["gap_low"] is None and found["two"]["gap_low"] is not None
    alone = group_gaps(spark.createDataFrame(rows[:1], schema), resamples=5).head()
    assert alone["gap"] is None and alone["gap_high"] is None
    assert group_gaps(spark.createDataFrame([], schema), resamples=5).count() == 0


def test_fit_summaries(spark, small):
    row = forests.fit_forest_default_settings(spark, small).head()
    assert (row["n_features"], row["n_trees"]) == (9, 20) and 0 < row["train_accuracy"] <= 1 and row["depth_reached"] <= 5
    slots = forests.saved_model_summary(spark, small).orderBy("slot").collect()
    assert [r["slot"] for r in slots] == list(range(1, 10)) and {r["n_classes"] for r in slots} == {row["n_classes"]}
    assert "issuing_agency" not in {r["attribute"] for r in slots}


def test_predictions_confusions_and_unseen_dictionaries(spark, small):
    report = forests.target_report(spark, small).head()
    scored = forests.predict_tickets(spark, small).cache()
    assert scored.count() == report["n_test"] and scored.where(is_correct()).count() == report["n_correct"]
    assert scored.where("predicted_value is null").count() in (0, scored.where("predicted_label = 0").count())
    cells = forests.confusion_matrix_out_of_time(spark, small).collect()
    assert sum(r["n_rows"] for r in cells) == report["n_test"]
    assert sum(r["n_rows"] for r in cells if r["label"] == r["predicted_label"]) == report["n_correct"]
    unseen = forests.evaluate_with_training_dictionaries(spark, small).head()
    assert unseen["n_test"] == report["n_test"] and unseen["n_correct"] <= unseen["n_test"] - unseen["n_unseen_label"]


def test_rankings_and_generic_example(spark, small):
    shares = forests.feature_importance_by_attribute(spark, small, settings=SMALL).collect()
    assert sum(r["importance"] for r in shares) == pytest.approx(1.0) and sorted(r["rank"] for r in shares) == list(range(1, 10))
    targets = ("plate_type", "issuing_agency")
    ranked = forests.target_predictability_ranking(spark, small, targets, SMALL).orderBy("rank").collect()
    assert {r["target"] for r in ranked} == set(targets) and ranked[0]["lift"] >= ranked[1]["lift"]
    assert all(r["lift"] == pytest.approx(r["accuracy"] - r["baseline_accuracy"]) for r in ranked)
    generic = forests.example_forest_holdout(spark, small).head()
    assert generic["accuracy"] > 0.4 and generic["n_train"] > generic["n_test"] > 0
