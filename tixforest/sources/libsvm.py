"""LibSVM text: ``label index:value index:value ...`` with 1-based, rising indices.

Spark reads and writes the format natively (``format("libsvm")``); vectors are written dense so
every slot, zeros included, is present and the width survives a round trip. Raw text lines from
elsewhere are parsed here with built-in string functions so that malformed lines can be set
aside with a reason instead of failing the read.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tixforest.functions.columns import DECIMAL_PATTERN, trim_space

_NUMBER = DECIMAL_PATTERN[1:-1]  # the decimal-number pattern without its anchors
# A whole well-formed line: a numeric label, then index:value pairs separated by blanks or tabs.
_LINE_PATTERN = rf"^{_NUMBER}([ \t]+[0-9]+:{_NUMBER})*$"


def parse_lines(lines: DataFrame, num_features: int = 40, line_col: str = "line") -> DataFrame:
    """Classify and parse raw lines. Adds ``status`` ('valid', 'skipped' for blank and '#'
    comment lines, 'quarantined'), ``reason`` (why a line was quarantined), ``label`` and
    ``features`` (``num_features`` doubles, absent slots 0.0) for valid lines.

    Everything is a native expression (regular expressions, array and map functions) with no
    per-element lambda, so the parse runs in generated code with common parts computed once."""
    text = trim_space(F.col(line_col))
    label_tok = F.split(text, r"[ \t]+").getItem(0)
    idx = F.regexp_extract_all(text, F.lit(r"[ \t]([0-9]+):"), 1).try_cast("array<int>")
    vals = F.regexp_extract_all(text, F.lit(r":([^ \t]+)"), 1).try_cast("array<double>")
    skipped = text.isNull() | (text == "") | text.startswith("#")
    well_formed = text.rlike(_LINE_PATTERN)
    in_range = F.coalesce(F.array_min(idx) >= 1, F.lit(True)) & F.coalesce(F.array_max(idx) <= num_features, F.lit(True))
    rising = (F.array_sort(idx) == idx) & (F.size(F.array_distinct(idx)) == F.size(idx))
    reason = (
        F.when(skipped, F.lit(None))
        .when(~label_tok.rlike(DECIMAL_PATTERN), F.lit("label is not a number"))
        .when(~well_formed, F.lit("feature is not index:number"))
        .when(idx.isNull() | (F.size(F.array_compact(idx)) != F.size(idx)) | ~in_range,
              F.lit(f"index outside 1..{num_features}"))
        .when(~rising, F.lit("indices not strictly rising"))
    )
    parsed = lines.withColumn("_idx", idx).withColumn("_vals", vals).withColumn("reason", reason)
    status = F.when(skipped, "skipped").when(F.col("reason").isNotNull(), "quarantined").otherwise("valid")
    # Scatter the pairs into a dense vector: the given slots plus zeros for the missing ones,
    # sorted by slot.
    missing = F.array_except(F.sequence(F.lit(1), F.lit(num_features)), F.col("_idx"))
    full = F.map_concat(
        F.map_from_arrays(F.col("_idx"), F.col("_vals")),
        F.map_from_arrays(missing, F.array_repeat(F.lit(0.0), F.size(missing))),
    )
    dense = F.array_sort(F.map_entries(full)).getField("value")
    ok = status == "valid"
    return parsed.select(
        *lines.columns,
        status.alias("status"),
        "reason",
        F.when(ok, label_tok.cast("double")).alias("label"),
        F.when(ok, dense).alias("features"),
    )


def valid_points(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "valid")


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "quarantined")


def write_libsvm(examples: DataFrame, path: str, mode: str = "errorifexists",
                 label: str = "label", features: str = "features") -> None:
    """Write ``label`` and an ``array<double>`` or vector ``features`` column as LibSVM with
    dense vectors, so every slot is written. Fails if ``path`` exists unless overwriting."""
    vec = _as_vector(examples, features)
    examples.select(F.col(label).cast("double").alias("label"), vec.alias("features")).write.mode(mode).format(
        "libsvm"
    ).save(path)


def _as_vector(df: DataFrame, features: str) -> Column:
    dtype = df.schema[features].dataType.simpleString()
    return array_to_vector(F.col(features)) if dtype.startswith("array") else F.col(features)


def libsvm_line(label: Column, features: Column) -> Column:
    """The LibSVM text of one dense example: every slot written, indices from 1."""
    pairs = F.transform(features, lambda x, i: F.concat((i + 1).cast("string"), F.lit(":"), x.cast("string")))
    return F.concat_ws(" ", label.cast("string"), F.array_join(pairs, " "))


OPEN_FOLDERS = 64


def write_libsvm_partitioned(examples: DataFrame, path: str, partition_by: list[str],
                             mode: str = "errorifexists") -> None:
    """Write dense LibSVM lines in one job, one folder per value of ``partition_by`` (for
    example one per target and period). Each folder is readable with ``read_libsvm``.

    A task keeps the files of up to ``OPEN_FOLDERS`` folders open, so that its lines need no sorting.
    The files are compressed, as such text takes far more room than the tickets behind it."""
    lines = examples.select(*partition_by, libsvm_line(F.col("label"), F.col("features")).alias("value"))
    conf, setting = examples.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, str(OPEN_FOLDERS))
    try:
        writer = lines.write.mode(mode).partitionBy(*partition_by).option("zlib.compress.level", "BEST_SPEED")
        writer.text(path, compression="gzip")
    finally:
        conf.set(setting, before)


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Read LibSVM as ``label`` and ``features`` (``array<double>``, zeros in place)."""
    df = spark.read.format("libsvm").option("numFeatures", str(num_features)).load(path)
    return df.select("label", vector_to_array("features").alias("features"))
