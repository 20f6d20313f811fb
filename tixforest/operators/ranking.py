"""Dense row numbers in a global order without sending a whole group to one task.

``Window.orderBy`` without a partition, or partitioned by a group that holds most rows, runs in
a single task. Here the rows are range-partitioned on the sort key instead, each partition is
sorted and numbered locally, the partitioning is frozen with a reliable checkpoint, and the
per-partition row counts (a table of partitions x groups, small by construction) give each
partition its starting offset. The numbers are the same for any number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tixforest.session import ensure_checkpoint_dir

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits
MATERIALIZED_ROWS_PER_PARTITION = 1_000_000


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    groups: Sequence[str] = (),
    out: str = "id",
    start: int = 0,
    num_partitions: int | None = None,
    materialize: bool = False,
) -> DataFrame:
    """Add ``out`` = start, start+1, ... within each group, following ``order``.

    ``groups`` must be a non-null, low-cardinality key (such as an attribute name): the offset
    table has one row per partition and group and is broadcast. Rows that tie on every ordering column
    get distinct consecutive numbers in an unspecified order. With ``materialize`` the numbered
    rows are checkpointed as well, for small results (such as dictionaries) that many later
    joins read.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    # Without an explicit count, adaptive execution may merge neighbouring range partitions,
    # which keeps them in key order, so small inputs do not spread over many tiny tasks.
    ranged_input = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    ranged = (
        ranged_input
        .sortWithinPartitions(*keys)
        .withColumn("_rowpos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pid = F.shiftright(F.col("_rowpos"), _PARTITION_BITS)
    local = F.col("_rowpos") - F.shiftleft(pid, _PARTITION_BITS)
    ranged = ranged.withColumn("_pid", pid).withColumn("_local", local)
    counts = ranged.groupBy("_pid", *groups).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    running = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = counts.withColumn("_offset", F.sum("_n").over(running) - F.col("_n")).drop("_n")
    on = ["_pid", *groups]
    numbered = ranged.join(F.broadcast(offsets), on=on, how="inner").withColumn(
        out, (F.col("_offset") + F.col("_local") - F.col("_first") + F.lit(start)).cast("bigint")
    )
    numbered = numbered.select(*df.columns, out)
    if not materialize:
        return numbered
    # A small result read by many later joins is stored in few partitions: each broadcast of it
    # then reads one or two files instead of one per range partition.
    total = counts.agg(F.sum("_n")).head()[0] or 0
    parts = max(1, -(-int(total) // MATERIALIZED_ROWS_PER_PARTITION))
    return numbered.coalesce(parts).checkpoint(eager=True)
