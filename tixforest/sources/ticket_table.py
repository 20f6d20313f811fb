"""A stored table of current ticket versions that batches are merged into.

Without a transactional table format the table is kept copy-on-write, by ranges of summons
numbers. Summons numbers are issued in sequence, so new tickets land in the newest ranges and
only corrections and repeats reach back into older ones; a merge therefore rewrites just the
ranges its batch touches. Each merge writes, for those ranges only, a new version of the current
rows and of the distinct ``(summons_number, extracted_at)`` pairs seen so far (from which the
version count follows), and then appends one manifest row per rewritten range plus one commit
row. Readers take, per range, the latest committed version. A merge that fails half way leaves
the previous versions in place: every attempt writes to folders of its own, which count only once
the manifest names them. Merging the same rows again changes nothing, so a replay is harmless.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tixforest.attributes import ATTRIBUTES
from tixforest.operators.versions import CURRENT_COLUMNS, reduce_current

# Width of one summons-number range (one rewrite unit of the table).
RANGE_WIDTH = 1_000_000

_ROW_COLUMNS = ["summons_number", "fiscal_year", "extracted_at", *ATTRIBUTES]
_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.IntegerType()),
        T.StructField("range_id", T.LongType()),
        T.StructField("folder", T.StringType()),
    ]
)


def range_of(summons: str = "summons_number"):
    """The summons-number range a ticket belongs to."""
    return F.floor(F.col(summons) / F.lit(RANGE_WIDTH)).cast("bigint")


def _manifest(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/_manifest")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def latest_version(spark: SparkSession, path: str) -> int:
    log = _manifest(spark, path)
    if log is None:
        return 0
    v = log.agg(F.max("version")).head()[0]
    return int(v or 0)


def _live_ranges(spark: SparkSession, path: str) -> dict[int, str]:
    """Range id -> folder of the latest version holding it (one row per range; the range count is bounded by
    the span of summons numbers over the range width)."""
    log = _manifest(spark, path)
    if log is None:
        return {}
    rows = log.where(F.col("range_id").isNotNull()).groupBy("range_id").agg(
        F.max_by("folder", "version").alias("folder")
    ).collect()
    return {int(r["range_id"]): r["folder"] for r in rows}


def _paths(path: str, kind: str, ranges: dict[int, str]) -> list[str]:
    return [f"{path}/{kind}/{folder}/range_id={r}" for r, folder in sorted(ranges.items())]


_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("summons_number", T.LongType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]
    + [T.StructField(a, T.StringType()) for a in ATTRIBUTES]
)


_PAIRS_SCHEMA = T.StructType(
    [T.StructField("summons_number", T.LongType()), T.StructField("extracted_at", T.TimestampNTZType())]
)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current ticket table: one row per summons number with ``n_versions``."""
    ranges = _live_ranges(spark, path)
    if not ranges:
        if latest_version(spark, path) == 0:
            raise FileNotFoundError(f"no committed ticket table at {path}")
        return spark.createDataFrame([], _ROWS_SCHEMA).withColumn(
            "n_versions", F.lit(0).cast("bigint")).select(*CURRENT_COLUMNS)
    rows = spark.read.schema(_ROWS_SCHEMA).parquet(*_paths(path, "current", ranges))
    versions = spark.read.schema(_PAIRS_SCHEMA).parquet(*_paths(path, "versions", ranges)).groupBy(
        "summons_number").agg(F.count(F.lit(1)).cast("bigint").alias("n_versions"))
    return rows.join(versions, "summons_number").select(*CURRENT_COLUMNS)


def merge_into(spark: SparkSession, path: str, batch: DataFrame) -> int:
    """Merge ticket rows into the table at ``path`` (created on first use) and return its new
    version. Only the summons ranges the batch touches are rewritten. The batch is read once for its
    ranges, once for its delivery times and once whole, which takes less than storing its rows."""
    nxt = latest_version(spark, path) + 1
    folder = f"v{nxt:06d}-{uuid.uuid4().hex[:12]}"
    incoming = batch.select(*_ROW_COLUMNS).where(F.col("summons_number").isNotNull())
    _write_ranges(spark, path, incoming, nxt, folder)
    return nxt


def _write_ranges(spark: SparkSession, path: str, incoming: DataFrame, version: int, folder: str) -> None:
    """Write the new version of every range that the rows touch, then commit it."""
    touched = sorted(int(r[0]) for r in incoming.select(range_of()).distinct().collect())
    live = {r: f for r, f in _live_ranges(spark, path).items() if r in set(touched)}
    rows, pairs = incoming, incoming.select("summons_number", "extracted_at")
    if live:
        rows = spark.read.schema(_ROWS_SCHEMA).parquet(*_paths(path, "current", live)).unionByName(rows)
        pairs = spark.read.schema(_PAIRS_SCHEMA).parquet(*_paths(path, "versions", live)).unionByName(pairs)
    if touched:
        # One writer per range (a range holds at most RANGE_WIDTH tickets), so each range version
        # is one file of bounded size rather than a file per task.
        current = reduce_current(rows).withColumn("range_id", range_of()).repartition("range_id")
        current.write.mode("errorifexists").partitionBy("range_id").parquet(f"{path}/current/{folder}")
        seen = pairs.distinct().withColumn("range_id", range_of()).repartition("range_id")
        seen.write.mode("errorifexists").partitionBy("range_id").parquet(f"{path}/versions/{folder}")
    manifest = [(version, r, folder) for r in touched] + [(version, None, None)]
    spark.createDataFrame(manifest, _MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/_manifest")
