"""Frequent sets of values against brute force."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tixforest.operators import frequent_sets as module
from tixforest.operators.frequent_sets import frequent_sets


@pytest.mark.parametrize("needed", [1, 12])
def test_frequent_sets_equal_brute_force(spark, monkeypatch, needed):
    monkeypatch.setattr(module, "MAX_ROWS_PER_BLOCK", 70)
    # Many repeated rows and columns without a value.
    rows = [tuple(r) for r in np.random.default_rng(5).geometric(0.5, (300, 4)).clip(max=5).tolist()]
    rows = [tuple(x - 2 for x in r) for r in rows]
    expected = Counter()
    for row in rows:
        given = [i for i, x in enumerate(row) if x >= 0]
        for size in range(1, len(given) + 1):
            for chosen in combinations(given, size):
                expected[tuple(x if i in chosen else -1 for i, x in enumerate(row))] += 1
    found = frequent_sets(spark.createDataFrame(rows, "a int, b int, c int, d int"), len(rows), needed).collect()
    assert len(found) == len({tuple(r)[:4] for r in found})
    assert {tuple(r)[:4]: r["n"] for r in found} == {k: n for k, n in expected.items() if n >= needed}


def test_rows_without_values_have_no_sets(spark, scratch_dir):
    for rows in ([], [(-1, -1)] * 3):
        assert frequent_sets(spark.createDataFrame(rows, "a int, b int"), len(rows), 1).collect() == []
