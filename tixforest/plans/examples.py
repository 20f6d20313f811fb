"""Jobs that turn tickets into labelled examples and move them through LibSVM files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.storagelevel import StorageLevel
from pyspark.sql import functions as F

from tixforest.attributes import ATTRIBUTES, feature_order, resolve_target
from tixforest.functions.columns import holdout_part
from tixforest.operators.dictionary import encode
from tixforest.operators.examples import all_target_examples, cast_features, cast_label, labelled_examples, select_target
from tixforest.operators.ranking import number_rows
from tixforest.plans.inputs import all_year_dictionary, tickets
from tixforest.session import fresh_dir
from tixforest.sources.extracts import ALL_YEARS, HOLDOUT_YEARS, TRAINING_YEARS, read_extracts
from tixforest.sources.libsvm import (
    parse_lines,
    quarantined_lines,
    read_libsvm,
    valid_points,
    write_libsvm,
    write_libsvm_partitioned,
)

KEEP = ("summons_number", "fiscal_year")


def encoded_tickets(spark: SparkSession, folder: str, years: tuple[int, ...],
                    dictionary: DataFrame | None = None,
                    keep: tuple[str, ...] = KEEP) -> DataFrame:
    """Rows of ``years`` with the ten attributes replaced by their ids (all-year dictionaries
    unless another dictionary is given); only ``keep`` columns ride along."""
    dictionary = dictionary if dictionary is not None else all_year_dictionary(spark, folder)
    rows = read_extracts(spark, folder, years).select(*keep, *ATTRIBUTES)
    return encode(rows, dictionary, ATTRIBUTES)


def examples_for(spark: SparkSession, folder: str, target: str, years: tuple[int, ...],
                 dictionary: DataFrame | None = None, keep: tuple[str, ...] = KEEP) -> DataFrame:
    """Labelled examples of ``target`` for the rows of ``years``: ``keep`` columns, ``label``
    and the nine feature ids."""
    target = resolve_target(target)
    return labelled_examples(encoded_tickets(spark, folder, years, dictionary, keep), target, ATTRIBUTES, keep)


def select_target_columns(spark: SparkSession, folder: str, target: str = "plate_type") -> DataFrame:
    """Each ticket as ``label_value`` (the raw target) plus the nine other raw attributes."""
    target = resolve_target(target)
    return select_target(tickets(spark, folder), target)


def cast_feature_values(spark: SparkSession, folder: str,
                        columns: tuple[str, ...] = ("vehicle_year", "vehicle_expiration_date", "violation_precinct",
                                                    "violation_code", "house_number")) -> DataFrame:
    """Numeric text columns as doubles, -1.0 for anything missing or not a number."""
    rows = tickets(spark, folder).select("summons_number", *columns)
    return cast_features(rows, columns)


def cast_label_values(spark: SparkSession, folder: str, column: str = "violation_code") -> DataFrame:
    """A text column as a numeric label; a null or non-numeric label fails the whole job."""
    rows = tickets(spark, folder).select("summons_number", "fiscal_year", column)
    return cast_label(rows, column).select("summons_number", "fiscal_year", "label")


def assemble_feature_vectors(spark: SparkSession, folder: str, target: str = "plate_type") -> DataFrame:
    """FY2021-22 examples with the nine feature ids packed into one dense vector."""
    return examples_for(spark, folder, target, TRAINING_YEARS)


def _stored(encoded: DataFrame) -> DataFrame:
    """The same rows from storage, so that writing and returning examples doesn't encode them twice."""
    path = fresh_dir(encoded.sparkSession, "encoded-tickets")
    encoded.write.parquet(path)
    return encoded.sparkSession.read.schema(encoded.schema).parquet(path)


def _encode_and_write(spark: SparkSession, folder: str, target: str, years: tuple[int, ...],
                      out: str | None, overwrite: bool, name: str) -> DataFrame:
    target = resolve_target(target)  # before any Spark work
    examples = labelled_examples(_stored(encoded_tickets(spark, folder, years)), target, ATTRIBUTES, KEEP)
    out = out or fresh_dir(spark, name)
    write_libsvm(examples, out, "overwrite" if overwrite else "errorifexists")
    return examples


def encode_training_examples(spark: SparkSession, folder: str, target: str = "vehicle_make",
                             out: str | None = None, overwrite: bool = False) -> DataFrame:
    """FY2021-22 tickets as labelled examples of ``target``, also written as dense LibSVM."""
    return _encode_and_write(spark, folder, target, TRAINING_YEARS, out, overwrite, f"examples-{target}")


def encode_holdout_examples(spark: SparkSession, folder: str, target: str = "vehicle_make",
                            out: str | None = None, overwrite: bool = False) -> DataFrame:
    """FY2023 tickets as labelled examples of ``target`` for out-of-time testing, also written
    as dense LibSVM."""
    return _encode_and_write(spark, folder, target, HOLDOUT_YEARS, out, overwrite, f"examples-{target}-2023")


def encode_examples_all_targets(spark: SparkSession, folder: str, out: str | None = None,
                                overwrite: bool = False) -> DataFrame:
    """Examples for every attribute as target and both periods from one encoding pass; written
    as one LibSVM folder per target and period."""
    encoded = _stored(encoded_tickets(spark, folder, ALL_YEARS))
    examples = all_target_examples(encoded, ATTRIBUTES, KEEP).withColumn(
        "period", F.when(F.col("fiscal_year") == F.lit(HOLDOUT_YEARS[0]), "holdout").otherwise("train")
    )
    out = out or fresh_dir(spark, "examples-all-targets")
    write_libsvm_partitioned(examples, out, ["target", "period"], "overwrite" if overwrite else "errorifexists")
    return examples.select("target", "period", "summons_number", "fiscal_year", "label", "features")


def libsvm_round_trip(spark: SparkSession, folder: str, target: str = "plate_type") -> DataFrame:
    """Write the FY2021-22 examples of ``target`` as LibSVM and read them back with 9 slots."""
    out = fresh_dir(spark, f"libsvm-{target}")
    write_libsvm(examples_for(spark, folder, target, TRAINING_YEARS), out)
    return read_libsvm(spark, out, num_features=len(feature_order(target)))


def index_labels_by_frequency(spark: SparkSession, folder: str, target: str = "plate_type") -> DataFrame:
    """Label ids of the FY2021-22 examples numbered by falling frequency, ties by the label's
    text ('10.0' before '2.0'), which is how the label indexer numbers classes."""
    examples = examples_for(spark, folder, target, TRAINING_YEARS)
    counts = examples.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).withColumn(
        "label_text", F.col("label").cast("string")
    )
    numbered = number_rows(counts, order=[F.col("n_rows").desc(), F.col("label_text").asc()], out="label_index")
    return numbered.select("label", "label_text", "n_rows", F.col("label_index").cast("int").alias("label_index"))


def _lines(spark: SparkSession, folder: str, table: str = "libsvm_lines") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def parse_libsvm_lines(spark: SparkSession, folder: str, quarantine_out: str | None = None) -> DataFrame:
    """Valid LibSVM lines as ``label`` and 40 dense feature slots. Malformed lines are written
    to a quarantine table with a reason; blank and comment lines are skipped."""
    parsed = parse_lines(_lines(spark, folder), 40)
    quarantined_lines(parsed).select("line_no", "line", "reason").write.parquet(
        quarantine_out or fresh_dir(spark, "libsvm-quarantine")
    )
    return valid_points(parsed).select("line_no", "label", "features")


def valid_libsvm_points(spark: SparkSession, folder: str) -> DataFrame:
    """The well-formed lines of the LibSVM line table as ``line_no``, ``label``, ``features``."""
    return valid_points(parse_lines(_lines(spark, folder), 40)).select("line_no", "label", "features")


def holdout_split(spark: SparkSession, folder: str, train_fraction: float = 0.7, seed: int = 12345) -> DataFrame:
    """Each valid LibSVM line assigned to 'train' or 'test' by a hash of its line number."""
    points = valid_libsvm_points(spark, folder)
    return points.select("line_no", holdout_part("line_no", train_fraction, seed).alias("part"))


def index_categorical_features(spark: SparkSession, folder: str, max_categories: int = 4) -> DataFrame:
    """Which of the 40 slots are categorical (at most ``max_categories`` distinct values, absent
    zeros included) and the index of each of their values: 0.0 first, the rest ascending.

    The parsed points are persisted once for the two passes; the answer has at most a handful of
    rows per slot, so it is computed here and returned as a small table."""
    points = valid_libsvm_points(spark, folder).select("features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        points.count()  # parse once, before the branches below read the cached rows
        cells = points.select(F.posexplode("features").alias("pos", "value")).select(
            (F.col("pos") + 1).cast("int").alias("slot"), "value"
        )
        # A cheap sketch first: a slot far above the limit is continuous without an exact count.
        sketch = cells.groupBy("slot").agg(F.approx_count_distinct("value", 0.01).alias("approx"))
        maybe = sketch.where(F.col("approx") <= 10 * max_categories + 10).select("slot")
        exact = cells.join(F.broadcast(maybe), "slot").distinct()
        per_slot = exact.groupBy("slot").agg(F.count(F.lit(1)).alias("n_values"))
        categorical = per_slot.where(F.col("n_values") <= max_categories).select("slot")
        cat_values = exact.join(F.broadcast(categorical), "slot")
        w = Window.partitionBy("slot").orderBy((F.col("value") != 0.0).asc(), F.col("value").asc())
        cat_rows = cat_values.select(
            "slot",
            F.lit(True).alias("categorical"),
            "value",
            (F.row_number().over(w) - 1).cast("int").alias("category_index"),
        )
        cont_rows = sketch.select("slot").join(F.broadcast(categorical), "slot", "left_anti").select(
            "slot", F.lit(False).alias("categorical"), F.lit(None).cast("double").alias("value"),
            F.lit(None).cast("int").alias("category_index"),
        )
        result = cat_rows.unionByName(cont_rows)
        rows = result.collect()
    finally:
        points.unpersist()
    return spark.createDataFrame(rows, result.schema)
