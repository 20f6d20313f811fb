"""Trees depend on the examples alone, and reports can start from published CSV files."""

from __future__ import annotations

import pytest

from tixforest.attributes import ATTRIBUTES
from tixforest.operators import forest
from tixforest.operators.forest import (
    MAX_ROWS_PER_FIT_PARTITION,
    ForestSettings,
    fit_forest,
    fit_parallelism,
    fit_partitions,
    placed_examples,
)
from tixforest.plans import forests

TINY = ForestSettings(num_trees=3, max_depth=3, max_bins=16)


def test_partitions_follow_the_row_count():
    assert [fit_partitions(n) for n in (0, 1, 50_000, 50_001, 4_000_000)] == [1, 1, 1, 2, 8]
    n = 10**10
    assert fit_partitions(n) * MAX_ROWS_PER_FIT_PARTITION >= n


def test_large_forests_are_fitted_two_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(forest, "executor_memory_mb", lambda _: 16 << 10)
    assert [fit_parallelism(spark, 8, n) for n in (0, 50_000, 10**9)] == [8, 8, 2]


def test_persisted_examples_are_not_stored_again_to_count_them(spark, small, monkeypatch):
    counts = []
    monkeypatch.setattr(forests, "fit_forest", lambda *_, n_rows=None, **__: counts.append(n_rows))
    data = forests.prepare(spark, small, "plate_type").persisted()
    forests.fit_target(data, TINY)
    assert counts == [data.train.count()]
    data.release()


def test_same_trees_for_any_input_layout(spark):
    rows = [(i, float(i * 7 % 3), [float(i % 5), float(i * 11 % 17)]) for i in range(400)]
    examples = spark.createDataFrame(rows, "key int, label double, features array<double>")
    trees = {
        fit_forest(given, TINY).forest.toDebugString.split("\n", 1)[1]
        for given in (examples.repartition(1), examples.repartition(7), examples.orderBy("features"))
    }
    assert len(trees) == 1


def test_keys_spread_equal_examples(spark):
    examples = spark.createDataFrame([(i, 1.0, [2.0]) for i in range(50)], "key int, label double, features array<double>")
    assert placed_examples(examples).select("place").distinct().count() == 50


def _publish(spark, folder, out, backwards):
    """Yearly files as a city would publish them; one street name with a line break is made up."""
    files = {}
    for year in (2021, 2022, 2023):
        rows = spark.read.parquet(f"{folder}/summons_fy{year}.parquet").select("summons_number", *ATTRIBUTES).limit(300)
        rows = rows.replace({"T": "T\nX"}, subset=["issuing_agency"])
        columns = rows.columns[::-1] if backwards else rows.columns
        renamed = rows.select(*[rows[c].alias(c.replace("_", " ").title()) for c in columns])
        files[year] = f"{out}/{year}"
        renamed.coalesce(1).write.options(header="true", quoteAll="true", escape='"').csv(files[year])
    return files


def test_report_from_published_files_ignores_column_order(spark, small, scratch_dir):
    reports = []
    for backwards in (False, True):
        out = f"{scratch_dir}/{backwards}"
        files = _publish(spark, small, f"{out}/csv", backwards)
        report = forests.report_from_published_files(spark, files, "issuing_agency", 2022, TINY, k=2, out=f"{out}/run")
        reports.append(report.head())
        stored = spark.read.parquet(f"{out}/run/tickets")
        assert stored.where("issuing_agency = 'T\nX'").count() > 0
    assert reports[0] == reports[1]
    row = reports[0]
    assert (row["target"], row["period"], row["n_train"], row["n_test"]) == ("issuing_agency", 2022, 300, 300)
    assert row["error"] == pytest.approx(1 - row["n_correct"] / 300)


def test_rankings_and_precinct_errors_add_up(spark, small):
    ranked = forests.importance_all_targets(spark, small, ("issuing_agency", "plate_type"), TINY).collect()
    for target in ("issuing_agency", "plate_type"):
        own = [r for r in ranked if r["target"] == target]
        assert sorted(r["rank"] for r in own) == list(range(1, 10))
        assert sum(r["importance"] for r in own) == pytest.approx(1.0)
    errors = forests.error_by_precinct_and_year(spark, small).collect()
    for year in (2022, 2023):
        own = [r for r in errors if r["fiscal_year"] == year]
        assert sum(r["n_rows"] for r in own) == spark.read.parquet(f"{small}/summons_fy{year}.parquet").count()
        assert sum(r["share"] for r in own) == pytest.approx(1.0)
    assert {r["fiscal_year"] for r in errors} == {2022, 2023}
