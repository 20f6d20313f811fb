"""Watch arriving tickets week by week for attributes that drift from the training years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixforest.attributes import ATTRIBUTES
from tixforest.operators.profile import long_values, value_counts
from tixforest.plans.inputs import training_tickets
from tixforest.session import ensure_checkpoint_dir, fresh_dir
from tixforest.sources.extracts import extract_files
from tixforest.streaming.sources import extract_stream, run_to_end

COUNT_SCHEMA = "week_start date, attribute string, value string, n bigint, epoch bigint"
REPORT_SCHEMA = "week_start date, attribute string, n_rows bigint, total_variation double, unseen_share double, epoch bigint"


def training_shares(tickets: DataFrame) -> DataFrame:
    """``attribute, value, expected``: each value's share of the given rows."""
    counts = value_counts(tickets, ids=())
    totals = counts.groupBy("attribute").agg(F.sum("n_rows").alias("total"))
    return counts.join(F.broadcast(totals), "attribute").select(
        "attribute", "value", (F.col("n_rows") / F.col("total")).alias("expected"))


def weekly_drift(counts: DataFrame, shares: DataFrame) -> DataFrame:
    """``week_start, attribute, n_rows, total_variation, unseen_share`` from counts per week and value.

    Values that a week lacks differ by their whole expected share, so the distance follows from the
    values it has: half of 1 + the sum of (|p - q| - p)."""
    totals = counts.groupBy("week_start", "attribute").agg(F.sum("n").alias("n_rows"))
    known = shares.select(F.col("attribute").alias("of"), F.col("value").alias("known"), "expected")
    joined = counts.join(F.broadcast(totals), ["week_start", "attribute"]).join(
        known, (F.col("attribute") == F.col("of")) & F.col("value").eqNullSafe(F.col("known")), "left")
    q, p = F.col("n") / F.col("n_rows"), F.coalesce("expected", F.lit(0.0))
    unseen = F.sum(F.when(F.col("expected").isNull(), q).otherwise(0.0))
    distance = (1 + F.sum(F.abs(p - q) - p)) / 2
    return joined.groupBy("week_start", "attribute").agg(
        F.max("n_rows").alias("n_rows"),
        F.greatest(unseen, F.least(distance, F.lit(1.0))).alias("total_variation"),  # but for rounding, in between
        unseen.alias("unseen_share"),
    )


def start_watching(spark: SparkSession, source: str, shares: DataFrame, run_dir: str, fiscal_year: int | None = None,
                   files_per_batch: int | None = None, available_now: bool = True):
    """Start a stream that reports drift per week of delivery under ``run_dir``.

    The stream keeps the counts of every week and value as its state, without a watermark, so a row
    counts in its own week however late it arrives. Each batch stores the counts that it changed and
    reports its weeks anew. Both go to a folder named after the batch, which a replay overwrites."""
    rows = extract_stream(spark, source, files_per_batch, fiscal_year)
    day = F.to_date("extracted_at")
    weeks = rows.withColumn("week_start", F.date_sub(day, F.weekday(day)))
    counts = long_values(weeks, ATTRIBUTES, ("week_start",)).groupBy("week_start", "attribute", "value").agg(
        F.count(F.lit(1)).alias("n"))

    def report(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{run_dir}/counts/epoch={epoch}")
        stored = session.read.schema(COUNT_SCHEMA).parquet(f"{run_dir}/counts")
        touched = stored.where(F.col("epoch") == epoch).select("week_start").distinct()
        # A count only ever grows, so its latest state is the highest one.
        latest = stored.where(F.col("epoch") <= epoch).join(F.broadcast(touched), "week_start").groupBy(
            "week_start", "attribute", "value").agg(F.max("n").alias("n"))
        weekly_drift(latest, shares).write.mode("overwrite").parquet(f"{run_dir}/reports/epoch={epoch}")

    writer = counts.writeStream.outputMode("update").foreachBatch(report).option("checkpointLocation", f"{run_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_drift(spark: SparkSession, run_dir: str) -> DataFrame:
    """The latest report of every week and attribute."""
    reports = spark.read.schema(REPORT_SCHEMA).parquet(f"{run_dir}/reports")
    row = F.struct("n_rows", "total_variation", "unseen_share")
    return reports.groupBy("week_start", "attribute").agg(F.max_by(row, "epoch").alias("r")).select("week_start", "attribute", "r.*")


def stream_attribute_drift(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Compare each week's arriving FY2023 tickets with FY2021-22, attribute by attribute: rows, total
    variation distance and share of rows with a value never seen before. A call with the ``run_dir``
    of an earlier one goes on where that stopped."""
    ensure_checkpoint_dir(spark)
    run_dir = run_dir or fresh_dir(spark, "stream-drift")
    shares = training_shares(training_tickets(spark, folder)).checkpoint()
    run_to_end(start_watching(spark, extract_files(folder, 2023), shares, run_dir, fiscal_year=2023))
    return read_drift(spark, run_dir)
