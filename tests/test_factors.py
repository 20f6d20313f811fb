"""Versions over time, misspelt names and weekly drift against brute force on small tables."""

from __future__ import annotations

import datetime as dt
import random
import shutil
from collections import Counter
from itertools import combinations
from pathlib import Path

from pyspark.sql import functions as F

from tests.helpers import rows_of
from tests.test_versions import _rows as delivered_rows
from tixforest.attributes import ATTRIBUTES
from tixforest.operators.misspelling import fold_name, one_error_apart
from tixforest.operators.versions import current_versions, join_as_of, known_at, version_history
from tixforest.plans.factors import pair_counts
from tixforest.plans.inputs import holdout_tickets, training_tickets
from tixforest.streaming.attribute_drift import read_drift, start_watching, training_shares, weekly_drift
from tixforest.streaming.sources import run_to_end

START = dt.datetime(2022, 1, 1)


def test_any_past_state_can_be_restored(spark):
    rows = delivered_rows(spark).cache()
    history = version_history(rows.union(rows)).cache()
    for minute in range(11):
        when = START + dt.timedelta(minutes=minute)
        known = known_at(history, when).withColumnsRenamed({"valid_from": "extracted_at", "version": "n_versions"})
        expected = current_versions(rows.where(F.col("extracted_at") <= F.lit(when).cast("timestamp_ntz")))
        assert rows_of(known.select(*expected.columns)) == rows_of(expected)


def test_rows_meet_the_version_of_their_time(spark):
    history = version_history(delivered_rows(spark)).select("summons_number", "valid_from", "valid_to", "version")
    asked = [(n, START + dt.timedelta(minutes=m)) for n in (1, 2, 4) for m in (0, 1, 2, 5, 60)] * 2
    found = join_as_of(spark.createDataFrame(asked, "summons_number long, at timestamp_ntz"), history, "at").collect()
    deliveries = {1: [1, 3, 5], 2: [7], 4: []}
    assert len(found) == len(asked)
    for r in found:
        known = sum(START + dt.timedelta(minutes=m) <= r["at"] for m in deliveries[r["summons_number"]])
        assert (r["version"] or 0) == known


def test_pairs_are_counted_by_value_number(spark):
    rng = random.Random(7)
    rows = [(rng.random() < 0.3, *(rng.randrange(3) for _ in ATTRIBUTES)) for _ in range(200)]
    table = spark.createDataFrame(rows, ", ".join(["late boolean", *(f"{a} long" for a in ATTRIBUTES)]))
    expected = Counter()
    for late, *values in rows:
        for (a, x), (b, y) in combinations(zip(ATTRIBUTES, values), 2):
            expected[a, b, x, y, late] += 1
    found = pair_counts(table, F.col("late")).collect()
    assert len(found) == len({key[:4] for key in expected})
    for r in found:
        assert [r["n_before"], r["n_after"]] == [expected[(*r[:4], late)] for late in (False, True)]


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_misspelt_names_equal_brute_force(spark):
    rng = random.Random(6)
    # Made-up names: repeated letters, digits, one-letter words, letters beyond ASCII and odd white space.
    names = {"".join(rng.choices("AB Ñ1日", weights=[5, 5, 2, 1, 1, 1], k=rng.randint(0, 7))) for _ in range(500)}
    names |= {"E 12 ST", "W 12 ST", "E 13 ST", "MAIN ST", "MAINE ST", "MAIN SST", "𐐀LM ST", "ELM ST", "X" * 400, "X" * 401}
    names = {" ".join(n.split()): rng.randint(1, 4) for n in names}
    table = spark.createDataFrame(list(names.items()), "name string, n long")
    found = [tuple(r) for r in one_error_apart(table).collect()]

    def kept(name: str) -> tuple:
        return [c for c in name if c in "0123456789"], [w for w in name.split(" ") if len(w) == 1]

    expected = set()
    for a, b in combinations(names, 2):
        if one_edit(a, b) and kept(a) == kept(b):
            rare, common = sorted((a, b), key=lambda x: (names[x], [-c for c in x.encode()] + [1]))
            expected.add((rare, common, names[rare], names[common]))
    assert len(found) == len(set(found)) and set(found) == expected


def test_folded_names(spark):
    raw = ["  main   st\t", "Straße", "", " "]
    folded = spark.createDataFrame([(x,) for x in raw], "name string").select(fold_name(F.col("name"))).collect()
    assert [r[0] for r in folded] == ["MAIN ST", "STRASSE", "", ""]


def test_late_weeks_and_restarts_change_no_drift(spark, small, scratch_dir):
    rows = holdout_tickets(spark, small).drop("fiscal_year").cache()
    shares = training_shares(training_tickets(spark, small)).checkpoint()
    landing = f"{scratch_dir}/in/summons_fy2023"
    # Every file holds rows of every week, so each start finds late rows for weeks already reported.
    for i, part in enumerate(rows.randomSplit([1.0, 1.0, 1.0], seed=1)):
        part.coalesce(1).write.parquet(f"{scratch_dir}/parts/{i}")
        shutil.copytree(f"{scratch_dir}/parts/{i}", f"{landing}_{i}.parquet")
        run_to_end(start_watching(spark, f"{landing}*.parquet", shares, f"{scratch_dir}/run", fiscal_year=2023))
    run_to_end(start_watching(spark, f"{landing}*.parquet", shares, f"{scratch_dir}/run", fiscal_year=2023))
    weeks = rows.withColumn("week_start", F.date_trunc("week", "extracted_at").cast("date"))
    counts = weeks.selectExpr("week_start", "'vehicle_make' attribute", "vehicle_make value").groupBy(
        "week_start", "attribute", "value").agg(F.count(F.lit(1)).alias("n"))
    found = read_drift(spark, f"{scratch_dir}/run")
    assert rows_of(found.where("attribute = 'vehicle_make'")) == rows_of(weekly_drift(counts, shares))
    assert {r[0] for r in found.groupBy("attribute").agg(F.sum("n_rows").alias("n")).select("n").collect()} == {rows.count()}


def test_small_files_are_compared_in_one_batch(spark, small, scratch_dir):
    rows = holdout_tickets(spark, small).drop("fiscal_year")
    shares = training_shares(training_tickets(spark, small)).checkpoint()
    rows.repartition(4).write.parquet(f"{scratch_dir}/in")
    run_to_end(start_watching(spark, f"{scratch_dir}/in", shares, f"{scratch_dir}/run", fiscal_year=2023))
    totals = read_drift(spark, f"{scratch_dir}/run").groupBy("attribute").agg(F.sum("n_rows").alias("n"))
    assert {r["n"] for r in totals.collect()} == {rows.count()}
    assert len(list(Path(f"{scratch_dir}/run/reports").glob("epoch=*"))) == 1
