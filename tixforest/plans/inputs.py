"""Shared inputs of the jobs: ticket rows by period and the dictionaries built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixforest.attributes import ATTRIBUTES
from tixforest.operators.dictionary import build_dictionaries
from tixforest.sources.extracts import ALL_YEARS, HOLDOUT_YEARS, TRAINING_YEARS, read_extracts


def tickets(spark: SparkSession, folder: str, years: tuple[int, ...] = ALL_YEARS) -> DataFrame:
    return read_extracts(spark, folder, years)


def training_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return read_extracts(spark, folder, TRAINING_YEARS)


def holdout_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return read_extracts(spark, folder, HOLDOUT_YEARS)


def all_year_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionaries of the ten attributes over all three years."""
    return build_dictionaries(tickets(spark, folder).select(*ATTRIBUTES))


def training_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionaries of the ten attributes over the training years only."""
    return build_dictionaries(training_tickets(spark, folder).select(*ATTRIBUTES))


def year_totals(rows: DataFrame, all_years_key: int | None = 0) -> DataFrame:
    """Rows per ``fiscal_year`` (a handful of rows), plus one row for all years together under
    ``all_years_key``. Joined by key to turn counts into shares."""
    per_year = rows.groupBy("fiscal_year").agg(F.count(F.lit(1)).alias("n_total"))
    if all_years_key is None:
        return per_year
    everything = per_year.agg(F.sum("n_total").alias("n_total")).select(
        F.lit(int(all_years_key)).alias("fiscal_year"), "n_total"
    )
    return per_year.unionByName(everything)
