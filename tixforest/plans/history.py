"""Jobs about how tickets are delivered: ingest, CSV export, repeats, corrections, lateness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixforest.attributes import ATTRIBUTES
from tixforest.operators.versions import current_versions, known_at, version_history
from tixforest.plans.inputs import tickets
from tixforest.session import fresh_dir
from tixforest.sources.csv_files import read_csv_extracts, write_csv_extracts
from tixforest.sources.extracts import ALL_YEARS, TICKET_COLUMNS, ingest_extracts
from tixforest.sources.ticket_table import merge_into, read_current


def ingest_yearly_extracts(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Load the three yearly extracts into one ticket table partitioned by fiscal year. Rows
    without a summons number or delivery time are quarantined with a reason."""
    table = table or fresh_dir(spark, "tickets")
    stored, _quarantine = ingest_extracts(spark, folder, table, ALL_YEARS)
    return stored.select(*TICKET_COLUMNS)


def extract_csv_round_trip(spark: SparkSession, folder: str, out: str | None = None,
                           overwrite: bool = False) -> DataFrame:
    """Export the tickets as headed CSV (one folder per fiscal year) and read them back as text."""
    out = out or fresh_dir(spark, "extract-csv")
    write_csv_extracts(tickets(spark, folder), out, "overwrite" if overwrite else "errorifexists")
    back = read_csv_extracts(spark, out, same_header=True)
    return back.select("fiscal_year", "summons_number", "extracted_at", *ATTRIBUTES)


def merge_extract_corrections(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Upsert the rows of all yearly extracts into a ticket table keyed by summons number (created
    when absent); the latest delivered version of every ticket wins and older versions never
    replace newer ones. Merging the same rows again, or the years one at a time and in any
    order, gives the same table."""
    table = table or fresh_dir(spark, "current-tickets")
    merge_into(spark, table, tickets(spark, folder))
    return read_current(spark, table)


def current_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every ticket computed in one aggregation over all extracts."""
    return current_versions(tickets(spark, folder))


def ticket_version_history(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Every delivered version of each ticket with the time span in which it was current. With
    ``as_of`` only the versions that were current at that time, so any past state can be restored."""
    history = version_history(tickets(spark, folder))
    return history if as_of is None else known_at(history, as_of)


def duplicate_ticket_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summons numbers held by more than one row: rows, versions, exact copies, years, and the
    first and last delivery time."""
    rows = tickets(spark, folder)
    # Step 1: distinct rows (summons, delivery time, ten attributes) with their multiplicity and
    # the set of fiscal years as a bit mask; partial aggregation collapses copies early.
    distinct_rows = rows.groupBy("summons_number", "extracted_at", *ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("_n"),
        F.bit_or(F.expr("shiftleft(1L, fiscal_year - 2000)")).alias("_years"),
    )
    per_ticket = distinct_rows.groupBy("summons_number").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count_distinct("extracted_at").cast("bigint").alias("n_versions"),
        F.count(F.lit(1)).cast("bigint").alias("_n_distinct"),
        F.bit_or("_years").alias("_years"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
    )
    return per_ticket.where(F.col("n_rows") > 1).select(
        "summons_number",
        "n_rows",
        "n_versions",
        (F.col("n_rows") - F.col("_n_distinct")).alias("n_copies"),
        F.bit_count("_years").cast("bigint").alias("n_years"),
        "first_extracted_at",
        "last_extracted_at",
    )


def fiscal_year_bounds(year: int) -> tuple[dt.date, dt.date]:
    """Fiscal year ``year`` runs from July 1 of the year before to June 30."""
    return dt.date(year - 1, 7, 1), dt.date(year, 6, 30)


def issue_date(col: str = "issue_date"):
    """The issue date when the text is ``MM/DD/YYYY`` naming a real calendar date, else null."""
    text = F.col(col)
    return F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(text, "MM/dd/yyyy"))


def late_ticket_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per fiscal year: tickets issued before the year (late deliveries), in the year, after it,
    or with an invalid date, with row and ticket counts and the date range."""
    rows = tickets(spark, folder).withColumn("_date", issue_date())
    start = F.make_date(F.col("fiscal_year") - 1, F.lit(7), F.lit(1))
    end = F.make_date(F.col("fiscal_year"), F.lit(6), F.lit(30))
    kind = (
        F.when(F.col("_date").isNull(), "invalid")
        .when(F.col("_date") < start, "early")
        .when(F.col("_date") > end, "after")
        .otherwise("in_year")
    )
    return rows.withColumn("kind", kind).groupBy("fiscal_year", "kind").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("summons_number").cast("bigint").alias("n_tickets"),
        F.min("_date").alias("min_issue_date"),
        F.max("_date").alias("max_issue_date"),
    ).select(F.col("fiscal_year").cast("int"), "kind", "n_rows", "n_tickets", "min_issue_date", "max_issue_date")
