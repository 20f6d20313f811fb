"""Keep the current version of every ticket while extract rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tixforest.session import fresh_dir
from tixforest.sources.ticket_table import merge_into, read_current
from tixforest.streaming.sources import extract_stream, run_to_end


def start_merging(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None,
                  available_now: bool = True):
    """Start a stream that upserts each micro-batch into the ticket table at ``table``.

    The merge keeps the latest delivered version per summons number, so batches may arrive in
    any order, and a micro-batch replayed after a restart changes nothing.
    """
    rows = extract_stream(spark, source, files_per_batch)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        merge_into(batch.sparkSession, table, batch)

    writer = rows.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_current_tickets(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Stream the three yearly extracts into the current-ticket table and return it."""
    run_dir = run_dir or fresh_dir(spark, "stream-current")
    source = f"{folder.rstrip('/')}/summons_fy*.parquet"
    query = start_merging(spark, source, f"{run_dir}/tickets", f"{run_dir}/checkpoint")
    run_to_end(query)
    return read_current(spark, f"{run_dir}/tickets")
