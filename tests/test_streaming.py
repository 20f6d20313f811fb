"""Streams resume after a stop without losing or repeating rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.helpers import rows_of
from tixforest.attributes import ATTRIBUTES
from tixforest.operators.dictionary import build_dictionaries, encode
from tixforest.plans.inputs import tickets
from tixforest.sources.extracts import read_extract
from tixforest.streaming.current_tickets import start_merging
from tixforest.streaming.encode_arrivals import OUTPUT_COLUMNS, start_encoding
from tixforest.streaming.sources import run_to_end
from tixforest.sources.ticket_table import read_current
from tixforest.operators.versions import current_versions


def _land(df, path):
    df.drop("fiscal_year").write.mode("errorifexists").parquet(path)


def _batches(checkpoint):
    """How many micro-batches a stream has finished."""
    return sum(name.isdigit() for name in os.listdir(f"{checkpoint}/commits"))


def test_encode_stream_restarts_exactly_once(spark, small, scratch_dir):
    rows = read_extract(spark, small, 2023)
    dictionary = build_dictionaries(tickets(spark, small, (2021, 2022)).select(*ATTRIBUTES))
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    first, second = rows.where(F.col("summons_number") % 2 == 0), rows.where(F.col("summons_number") % 2 == 1)
    _land(first, f"{landing}/part1")
    run_to_end(start_encoding(spark, f"{landing}/*", dictionary, out, ckpt, fiscal_year=2023))
    run_to_end(start_encoding(spark, f"{landing}/*", dictionary, out, ckpt, fiscal_year=2023))  # nothing new
    _land(second, f"{landing}/part2")
    run_to_end(start_encoding(spark, f"{landing}/*", dictionary, out, ckpt, fiscal_year=2023))
    got = rows_of(spark.read.parquet(out).select(*OUTPUT_COLUMNS))
    expected = rows_of(encode(rows.select("summons_number", "extracted_at", *ATTRIBUTES), dictionary,
                              ATTRIBUTES, suffix="_id").select(*OUTPUT_COLUMNS))
    assert got == expected


def test_current_ticket_stream_matches_batch(spark, small, scratch_dir):
    landing, table, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    for year in (2023, 2021):
        _land(read_extract(spark, small, year), f"{landing}/summons_fy{year}")
    run_to_end(start_merging(spark, f"{landing}/*", table, ckpt))
    _land(read_extract(spark, small, 2022), f"{landing}/summons_fy2022")
    run_to_end(start_merging(spark, f"{landing}/*", table, ckpt))
    assert rows_of(read_current(spark, table)) == rows_of(current_versions(tickets(spark, small)))


def test_small_files_are_encoded_in_one_batch(spark, small, scratch_dir):
    rows = read_extract(spark, small, 2023)
    dictionary = build_dictionaries(rows.select(*ATTRIBUTES))
    _land(rows.repartition(4), f"{scratch_dir}/landing")
    run_to_end(start_encoding(spark, f"{scratch_dir}/landing", dictionary, f"{scratch_dir}/out", f"{scratch_dir}/ckpt", 2023))
    assert _batches(f"{scratch_dir}/ckpt") == 1
    assert spark.read.parquet(f"{scratch_dir}/out").count() == rows.count()


def test_small_files_are_merged_in_one_batch(spark, small, scratch_dir):
    rows = read_extract(spark, small, 2023)
    _land(rows.repartition(4), f"{scratch_dir}/summons_fy2023")
    run_to_end(start_merging(spark, f"{scratch_dir}/summons_fy2023", f"{scratch_dir}/table", f"{scratch_dir}/ckpt"))
    assert _batches(f"{scratch_dir}/ckpt") == 1
    assert rows_of(read_current(spark, f"{scratch_dir}/table")) == rows_of(current_versions(rows))
