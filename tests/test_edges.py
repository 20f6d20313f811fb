"""Edge cases of the dictionary, casting, split and metric operators on small built tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tixforest.attributes import resolve_target
from tixforest.functions.columns import fold_of, row_hash
from tixforest.operators.dictionary import build_dictionaries, decode, encode, lookup
from tixforest.operators.examples import cast_features, cast_label
from tixforest.operators.metrics import best_fold, error_rate, error_report
from tixforest.operators.ranking import number_rows
from tixforest.sources.dictionary_store import DictionaryConflict, read_dictionary, write_dictionary


def test_byte_order_with_null_first(spark):
    df = spark.createDataFrame([("b",), ("B",), (None,), ("9",), ("10",), ("b",)], "vehicle_make string")
    d = build_dictionaries(df, ["vehicle_make"]).orderBy("id").collect()
    assert [(r["value"], r["id"]) for r in d] == [(None, 0), ("10", 1), ("9", 2), ("B", 3), ("b", 4)]


@pytest.mark.parametrize("parts", [1, 7])
def test_dense_ids_do_not_depend_on_partitioning(spark, parts):
    values = [f"v{i % 37:03d}" if i % 5 else None for i in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "value string").repartition(parts).distinct()
    df = df.withColumn("attribute", F.lit("a"))
    got = number_rows(df, [F.col("value").asc_nulls_first()], ["attribute"], num_partitions=parts + 2)
    expected = sorted(set(values), key=lambda v: (v is not None, v or ""))
    assert [r["value"] for r in got.orderBy("id").collect()] == expected
    assert [r["id"] for r in got.orderBy("id").collect()] == list(range(len(expected)))


def test_null_uses_its_entry_or_minus_one(spark):
    d = spark.createDataFrame([("a", None, 0), ("a", "x", 1), ("b", "x", 0)], "attribute string, value string, id long")
    rows = spark.createDataFrame([(None, None), ("x", "x"), ("y", None)], "a string, b string")
    got = encode(rows, d, ["a", "b"], suffix="_id").collect()
    assert sorted((r["a_id"], r["b_id"]) for r in got) == [(-1, -1), (0, -1), (1, 0)]


def test_padded_values_survive_a_stored_dictionary(spark, scratch_dir):
    # Values made up for the test: a padded copy, an empty text and a large imported id.
    d = spark.createDataFrame(
        [("vehicle_color", " b ", 0), ("vehicle_color", "b", 1), ("vehicle_color", "", 2),
         ("vehicle_color", None, 8589934592)], "attribute string, value string, id long")
    write_dictionary(d, f"{scratch_dir}/d")
    back = read_dictionary(spark, f"{scratch_dir}/d")
    assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(d.collect(), key=lambda r: r["id"])
    with pytest.raises(AnalysisException):
        write_dictionary(d, f"{scratch_dir}/d")


def test_repeated_value_is_rejected_before_use(spark, scratch_dir):
    d = spark.createDataFrame([("street_name", "MAIN ST", 3), ("street_name", "MAIN ST", 9)],
                              "attribute string, value string, id long")
    write_dictionary(d, f"{scratch_dir}/d")
    with pytest.raises(DictionaryConflict):
        read_dictionary(spark, f"{scratch_dir}/d")


def test_feature_cast_never_fails(spark):
    df = spark.createDataFrame([("x",), (None,), (" 1.5 ",), ("12-05",), ("88888888",), ("",), ("NaN",)], "v string")
    assert [r["v"] for r in cast_features(df, ["v"]).collect()] == [-1.0, -1.0, 1.5, -1.0, 88888888.0, -1.0, -1.0]


@pytest.mark.parametrize("bad", ["x", None])
def test_label_cast_fails_the_job(spark, bad):
    df = spark.createDataFrame([("2",), (bad,), ("-1",)], "v string")
    with pytest.raises(Exception, match="label column v"):
        cast_label(df, "v").collect()


def test_minus_one_is_a_legal_label(spark):
    df = spark.createDataFrame([("-1",), (" 0 ",)], "v string")
    assert [r["label"] for r in cast_label(df, "v").collect()] == [-1.0, 0.0]


def test_unknown_target_fails_early():
    with pytest.raises(ValueError):
        resolve_target("VEHICLE MAKE")
    assert resolve_target("Vehicle Make") == resolve_target("Vehicle_Make") == "vehicle_make"


def test_row_hash_matches_known_value(spark):
    row = spark.range(1).select(row_hash(F.lit("abc")).alias("h")).head()
    assert row["h"] == 1719694833


def test_folds_ignore_layout(spark):
    df = spark.range(2000).withColumn("summons_number", F.col("id") * 7919 + 4_000_000_000)
    a = {r["summons_number"]: r["f"] for r in df.select("summons_number", fold_of("summons_number").alias("f")).collect()}
    b = {r["summons_number"]: r["f"] for r in df.repartition(13).select(
        "summons_number", fold_of("summons_number").alias("f")).collect()}
    assert a == b and set(a.values()) == set(range(8))


@pytest.mark.parametrize("accs,best", [([0.5, 0.7, 0.7], 1), ([0.0, 0.0, 0.0], 0), ([None, 0.2, 0.1], 1)])
def test_best_fold_first_wins(spark, accs, best):
    df = spark.createDataFrame(list(enumerate(accs)), "fold int, accuracy double")
    row = best_fold(df).head()
    assert row["best_fold"] == best
    usable = [a for a in accs if a is not None]
    assert row["mean_accuracy"] == pytest.approx(sum(usable) / len(usable))
    assert row["n_folds"] == len(accs)


def test_no_predictions_give_null_ratios(spark):
    empty = spark.createDataFrame([], "label double, predicted_label double")
    row = error_rate(empty).head()
    assert (row["n_rows"], row["n_correct"], row["accuracy"], row["error"]) == (0, 0, None, None)
    assert error_report(empty, "plate_type", 2023).head()["error_text"] is None


def test_error_text_has_six_decimals(spark):
    preds = spark.createDataFrame([(1.0, 1.0)] * 7 + [(1.0, 2.0)], "label double, predicted_label double")
    assert error_report(preds, "plate_type", 2023).head()["error_text"] == "0.125000"


def test_lookup_keeps_row_count(spark):
    d = spark.createDataFrame([("c", "GY", 0), ("c", "WH", 1)], "attribute string, value string, id long")
    rows = spark.createDataFrame([("GY",)] * 5 + [("gy",), (None,)], "c string")
    got = lookup(rows, "c", d, out="id").collect()
    assert len(got) == 7 and sorted(r["id"] for r in got) == [-1, -1, 0, 0, 0, 0, 0]


def test_error_rate_agrees_with_spark_evaluator(spark):
    from tixforest.operators.metrics import evaluator_accuracy

    preds = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (3.0, 3.0), (0.0, 0.0)], "label double, predicted_label double")
    assert error_rate(preds).head()["accuracy"] == pytest.approx(evaluator_accuracy(preds))


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_shuffle_and_broadcast_lookups_agree(spark, limit):
    d = spark.createDataFrame([("a", None, 0), ("a", "x", 1), ("a", "y", 2), ("b", "x", 0)],
                              "attribute string, value string, id long")
    rows = spark.createDataFrame([(None, None), ("x", "x"), ("y", None), ("z", "q")] * 3, "a string, b string")
    got = sorted((r["a_id"], r["b_id"]) for r in encode(rows, d, ["a", "b"], suffix="_id", broadcast_limit=limit).collect())
    assert got == sorted([(0, -1), (1, 0), (2, -1), (-1, -1)] * 3)


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_decoding_gives_back_known_values_only(spark, limit):
    d = spark.createDataFrame([("a", None, 0), ("a", "x", 1)], "attribute string, value string, id long")
    rows = spark.createDataFrame([(i, a) for i, a in enumerate([0, 1, -1, None, 7] * 4)], "n int, a long")
    got = {r["n"]: r["a"] for r in decode(rows, d, ["a"], broadcast_limit=limit).collect()}
    assert got == {i: "x" if i % 5 == 1 else None for i in range(20)}


def test_a_value_held_twice_stops_the_encoding(spark):
    d = spark.createDataFrame([("a", "x", 0), ("a", "x", 1)], "attribute string, value string, id long")
    with pytest.raises(DictionaryConflict):
        encode(spark.createDataFrame([("x",)], "a string"), d, ["a"])
