"""Golden results on eight hand-written tickets."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.fixtures import EXPECTED_DICTIONARIES, EXPECTED_PLATE_TYPE_EXAMPLES, write_eight_tickets
from tixforest.attributes import ATTRIBUTES
from tixforest.operators.dictionary import build_dictionaries, encode
from tixforest.operators.examples import labelled_examples
from tixforest.plans.inputs import tickets
from tixforest.sources.libsvm import read_libsvm, write_libsvm


def _dictionary_lists(df):
    out = {}
    for r in df.orderBy("attribute", "id").collect():
        out.setdefault(r["attribute"], []).append(r["value"])
    return out


def test_dictionaries_over_all_years(spark, scratch_dir):
    write_eight_tickets(spark, scratch_dir)
    d = build_dictionaries(tickets(spark, scratch_dir).select(*ATTRIBUTES))
    assert _dictionary_lists(d) == EXPECTED_DICTIONARIES
    ids = d.groupBy("attribute").agg(F.min("id").alias("lo"), F.max("id").alias("hi"), F.count("*").alias("n"))
    for r in ids.collect():
        assert r["lo"] == 0 and r["hi"] == r["n"] - 1


def test_plate_type_examples_and_libsvm(spark, scratch_dir):
    write_eight_tickets(spark, f"{scratch_dir}/in")
    rows = tickets(spark, f"{scratch_dir}/in").select("summons_number", "fiscal_year", *ATTRIBUTES)
    d = build_dictionaries(rows.select(*ATTRIBUTES))
    ex = labelled_examples(encode(rows, d), "plate_type").orderBy("summons_number")
    got = [(r["label"], list(r["features"])) for r in ex.collect()]
    assert got == EXPECTED_PLATE_TYPE_EXAMPLES
    write_libsvm(ex, f"{scratch_dir}/libsvm")
    back = read_libsvm(spark, f"{scratch_dir}/libsvm", 9)
    assert sorted((r["label"], list(r["features"])) for r in back.collect()) == sorted(EXPECTED_PLATE_TYPE_EXAMPLES)


def test_reordered_columns_align_by_name(spark, scratch_dir):
    write_eight_tickets(spark, scratch_dir, reorder=True)
    got = tickets(spark, scratch_dir).where(F.col("fiscal_year") == 2022).orderBy("summons_number")
    assert [r["vehicle_body_type"] for r in got.collect()] == ["SUBN", "VAN", "4DSD"]
    assert got.where(F.col("meter_number").isNull()).count() == 0
    assert tickets(spark, scratch_dir).where("fiscal_year = 2021 AND meter_number IS NOT NULL").count() == 0


def test_ingest_rerun_replaces_partitions(spark, scratch_dir):
    from tixforest.sources.extracts import ingest_extracts

    write_eight_tickets(spark, f"{scratch_dir}/in")
    table = f"{scratch_dir}/table"
    first, _ = ingest_extracts(spark, f"{scratch_dir}/in", table)
    assert first.count() == 8
    again, quarantine = ingest_extracts(spark, f"{scratch_dir}/in", table, years=(2022,))
    assert again.count() == 8 and quarantine.count() == 0
    assert [r["fiscal_year"] for r in again.groupBy("fiscal_year").count().orderBy("fiscal_year").collect()] == [
        2021, 2022, 2023]


def test_missing_attribute_fails_before_writing(spark, scratch_dir):
    import pytest

    from tixforest.sources.extracts import ingest_extracts

    write_eight_tickets(spark, f"{scratch_dir}/in")
    spark.read.parquet(f"{scratch_dir}/in/summons_fy2023.parquet").drop("vehicle_color").write.parquet(
        f"{scratch_dir}/bad/summons_fy2023.parquet")
    for y in (2021, 2022):
        spark.read.parquet(f"{scratch_dir}/in/summons_fy{y}.parquet").write.parquet(
            f"{scratch_dir}/bad/summons_fy{y}.parquet")
    with pytest.raises(ValueError, match="vehicle_color"):
        ingest_extracts(spark, f"{scratch_dir}/bad", f"{scratch_dir}/table")
    import os

    assert not os.path.exists(f"{scratch_dir}/table")


def test_extending_a_dictionary_twice_changes_nothing(spark, scratch_dir):
    from tests.helpers import rows_of
    from tixforest.plans.dictionaries import merge_new_year, write_dictionary_versioned
    from tixforest.plans.inputs import training_dictionary

    write_eight_tickets(spark, f"{scratch_dir}/in")
    store = f"{scratch_dir}/store"
    base = training_dictionary(spark, f"{scratch_dir}/in").withColumn("added_in", F.lit(2022))
    write_dictionary_versioned(base, store, version=1)
    holdout = tickets(spark, f"{scratch_dir}/in", (2023,))
    once = rows_of(merge_new_year(spark, store, holdout, 2023))
    twice = rows_of(merge_new_year(spark, store, holdout, 2023))
    assert once == twice
    added = {(a, v): i for a, v, i, y in once if y == 2023}
    assert added == {("vehicle_make", "TESLA"): 4, ("vehicle_expiration_date", "20240630"): 5,
                     ("plate_type", "SRF"): 3, ("vehicle_year", "2022"): 4}
    kept = {(a, v): i for a, v, i, y in once if y == 2022}
    assert kept == {(a, v): i for a, v, i, y in rows_of(base)}


def test_a_half_written_dictionary_is_replaced_and_a_finished_one_reused(spark, scratch_dir):
    from tests.helpers import rows_of
    from tixforest.plans.dictionaries import extend_dictionary_with_new_year
    from tixforest.plans.inputs import training_dictionary
    from tixforest.streaming.encode_arrivals import stream_encode_arrivals

    folder, run, store = (f"{scratch_dir}/{name}" for name in ("in", "run", "store"))
    write_eight_tickets(spark, folder)
    # What a stop between a dictionary's first files and its log entry leaves behind.
    partial = training_dictionary(spark, folder).withColumn("added_in", F.lit(2022)).limit(3)
    for path in (f"{run}/dictionary", store):
        partial.write.parquet(f"{path}/v000001-stopped")
    whole = rows_of(stream_encode_arrivals(spark, folder))
    assert rows_of(stream_encode_arrivals(spark, folder, run)) == whole
    assert rows_of(stream_encode_arrivals(spark, folder, run)) == whole
    extended = rows_of(extend_dictionary_with_new_year(spark, folder))
    assert rows_of(extend_dictionary_with_new_year(spark, folder, store)) == extended
    assert rows_of(extend_dictionary_with_new_year(spark, folder, store)) == extended
