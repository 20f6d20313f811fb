"""Current versions of tickets that are delivered more than once.

A ticket (summons number) can arrive as exact repeats and as later corrections. Its current
version is the row with the latest delivery time; on a tie the row from the later fiscal year;
if still tied, the row whose ten attribute values come first (list order, null first, byte
order). That choice is an associative, commutative minimum over a sort key, so it is computed
with ``min_by`` and map-side partial aggregation: a ticket with very many rows is reduced
before the shuffle, and merging batches in any order, or twice, gives the same table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tixforest.attributes import ATTRIBUTES

CURRENT_COLUMNS: tuple[str, ...] = ("summons_number", "fiscal_year", "extracted_at", "n_versions") + ATTRIBUTES


def delivery_micros(ts: str = "extracted_at") -> Column:
    """Microseconds since 1970 of a zone-less delivery time, independent of the session zone."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {ts})")


def version_order(attributes: Sequence[str] = ATTRIBUTES) -> Column:
    """Sort key whose minimum is the current version."""
    return F.struct(
        (-delivery_micros()).alias("_newest"),
        (-F.col("fiscal_year")).alias("_latest_year"),
        *[F.col(a).alias(f"_{i}") for i, a in enumerate(attributes)],
    )


def current_versions(rows: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """One row per summons number: its current version plus ``n_versions`` (distinct delivery
    times, so exact repeats count once)."""
    payload = F.struct(*[F.col(c) for c in ("fiscal_year", "extracted_at", *attributes)])
    agg = rows.groupBy("summons_number").agg(
        F.min_by(payload, version_order(attributes)).alias("_cur"),
        F.count_distinct("extracted_at").cast("bigint").alias("n_versions"),
    )
    return agg.select(
        "summons_number",
        F.col("_cur.fiscal_year").alias("fiscal_year"),
        F.col("_cur.extracted_at").alias("extracted_at"),
        "n_versions",
        *[F.col(f"_cur.{a}").alias(a) for a in attributes],
    )


def reduce_current(rows: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Like ``current_versions`` without the version count: the per-ticket minimum only."""
    payload = F.struct(*[F.col(c) for c in ("fiscal_year", "extracted_at", *attributes)])
    agg = rows.groupBy("summons_number").agg(F.min_by(payload, version_order(attributes)).alias("_cur"))
    return agg.select(
        "summons_number",
        F.col("_cur.fiscal_year").alias("fiscal_year"),
        F.col("_cur.extracted_at").alias("extracted_at"),
        *[F.col(f"_cur.{a}").alias(a) for a in attributes],
    )


def version_history(rows: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Every delivered version of each ticket with the time span in which it was the current one.

    A version is a summons number with a delivery time; rows that share both are one version, chosen
    as in ``current_versions``. It holds from ``valid_from`` until just before ``valid_to``, the next
    delivery, which is null for the latest version. Rows without a number or time are left out."""
    keyed = rows.where(F.col("summons_number").isNotNull() & F.col("extracted_at").isNotNull())
    payload = F.struct(*[F.col(c) for c in ("fiscal_year", *attributes)])
    versions = keyed.groupBy("summons_number", F.col("extracted_at").alias("valid_from")).agg(
        F.min_by(payload, version_order(attributes)).alias("_row"))
    in_time = Window.partitionBy("summons_number").orderBy("valid_from")
    return versions.select(
        "summons_number",
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
        F.row_number().over(in_time).cast("bigint").alias("version"),
        "_row.*",
    )


def _holds_at(when: Column) -> Column:
    return (F.col("valid_from") <= when) & (F.col("valid_to").isNull() | (F.col("valid_to") > when))


def known_at(history: DataFrame, when: dt.datetime) -> DataFrame:
    """The tickets as they were known at one time: one version per ticket delivered by then."""
    return history.where(_holds_at(F.lit(when).cast("timestamp_ntz")))


def join_as_of(rows: DataFrame, history: DataFrame, time_col: str) -> DataFrame:
    """Each row with the version of its ticket (``summons_number``) that held at its own time; the
    version's columns are null if the ticket was not known yet. Row counts never change, as the spans
    of a ticket don't overlap."""
    versions = history.withColumnRenamed("summons_number", "_ticket")
    clash = set(versions.columns) & set(rows.columns)
    if clash:
        raise ValueError(f"rows and history share columns: {', '.join(sorted(clash))}")
    on = (F.col("summons_number") == F.col("_ticket")) & _holds_at(F.col(time_col))
    return rows.join(versions, on, "left").drop("_ticket")
