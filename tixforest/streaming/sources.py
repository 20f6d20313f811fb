"""File streams of ticket extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tixforest.sources.extracts import SOURCE_COLUMNS

SOURCE_SCHEMA = T.StructType([T.StructField(c, t) for c, t in SOURCE_COLUMNS])

# Every micro-batch costs a fixed time, and some jobs look at earlier results again in each. So a batch
# takes files up to this size together, however many small files a delivery consists of.
BYTES_PER_BATCH = 1 << 30


def extract_stream(spark: SparkSession, path: str, files_per_batch: int | None = None,
                   fiscal_year: int | None = None) -> DataFrame:
    """Stream the extract files under ``path`` (a folder or a glob), aligned by column name.

    A column missing from a file arrives as null. The fiscal year is ``fiscal_year`` when given,
    otherwise read from the file name (the last ``summons_fy2023`` in its path). A micro-batch takes
    ``files_per_batch`` files when given, otherwise as many as ``BYTES_PER_BATCH`` allows.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMA)
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", str(BYTES_PER_BATCH))
    else:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    stream = reader.parquet(path)
    if fiscal_year is not None:
        year = F.lit(int(fiscal_year))
    else:
        year = F.regexp_extract(F.col("_metadata.file_path"), r"^.*summons_fy(\d{4})", 1).cast("int")
    return stream.select(year.cast("int").alias("fiscal_year"), *[F.col(c) for c, _ in SOURCE_COLUMNS])


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
