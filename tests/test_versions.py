"""The current-ticket table: order of merging, repeated merges and batches do not matter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import rows_of
from tixforest.attributes import ATTRIBUTES
from tixforest.operators.versions import current_versions
from tixforest.sources.ticket_table import merge_into, read_current


def _rows(spark):
    base = {a: "x" for a in ATTRIBUTES}

    def row(summons, year, minute, **changes):
        values = dict(base, **changes)
        return (summons, year, dt.datetime(2022, 1, 1, 0, minute), *[values[a] for a in ATTRIBUTES])

    # Deliveries made up for the test: repeats, corrections, a late older version and ties.
    data = [
        row(1, 2021, 1), row(1, 2021, 1), row(1, 2022, 5, vehicle_color="GRY"), row(1, 2021, 3, vehicle_color="old"),
        row(2, 2022, 7, plate_type="PAS"), row(2, 2023, 7, plate_type="COM"),
        row(3, 2023, 9, vehicle_make="B"), row(3, 2023, 9, vehicle_make="A"), row(3, 2023, 9, vehicle_make=None),
    ]
    schema = "summons_number long, fiscal_year int, extracted_at timestamp_ntz, " + ", ".join(
        f"{a} string" for a in ATTRIBUTES)
    return spark.createDataFrame(data, schema)


def test_current_version_rules(spark):
    cur = {r["summons_number"]: r for r in current_versions(_rows(spark)).collect()}
    assert cur[1]["vehicle_color"] == "GRY" and cur[1]["n_versions"] == 3
    assert cur[2]["plate_type"] == "COM" and cur[2]["fiscal_year"] == 2023 and cur[2]["n_versions"] == 1
    assert cur[3]["vehicle_make"] is None


def test_merge_order_and_repeats_do_not_matter(spark, scratch_dir):
    rows = _rows(spark)
    by_year = {y: rows.where(f"fiscal_year = {y}") for y in (2021, 2022, 2023)}
    for order, path in [((2021, 2022, 2023), "a"), ((2023, 2021, 2022), "b")]:
        for y in order:
            merge_into(spark, f"{scratch_dir}/{path}", by_year[y])
    merge_into(spark, f"{scratch_dir}/a", rows)
    merge_into(spark, f"{scratch_dir}/a", rows)
    a, b = rows_of(read_current(spark, f"{scratch_dir}/a")), rows_of(read_current(spark, f"{scratch_dir}/b"))
    assert a == b == rows_of(current_versions(rows))


def test_merge_rewrites_only_touched_ranges(spark, scratch_dir):
    import glob
    import os

    from tixforest.sources.ticket_table import RANGE_WIDTH

    rows = _rows(spark).withColumn("summons_number", F.col("summons_number") * RANGE_WIDTH)
    path = f"{scratch_dir}/t"
    merge_into(spark, path, rows)
    one = rows.where(F.col("summons_number") == 2 * RANGE_WIDTH).limit(1).withColumn("vehicle_color", F.lit("NEW"))
    v = merge_into(spark, path, one)
    written = sorted(d for d in os.listdir(glob.glob(f"{path}/current/v{v:06d}-*")[0]) if d.startswith("range_id="))
    assert written == ["range_id=2"]
    cur = {r["summons_number"]: r for r in read_current(spark, path).collect()}
    assert len(cur) == 3 and cur[RANGE_WIDTH]["vehicle_color"] == "GRY"


def test_a_half_written_merge_does_not_block_the_next(spark, scratch_dir, monkeypatch):
    from tixforest.sources import ticket_table

    rows, path = _rows(spark), f"{scratch_dir}/t"
    merge_into(spark, path, rows.where("fiscal_year = 2021"))
    with monkeypatch.context() as stopped:
        # Fails between the table's files and its manifest, as a stop there would.
        stopped.setattr(ticket_table, "_MANIFEST_SCHEMA", ticket_table._MANIFEST_SCHEMA["version"])
        try:
            merge_into(spark, path, rows)
        except Exception:
            pass
    merge_into(spark, path, rows)
    assert rows_of(read_current(spark, path)) == rows_of(current_versions(rows))
