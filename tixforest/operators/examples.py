"""Labelled examples: a target attribute as the label, the other nine as features.

The feature vector is the attribute list without the target, order kept, so the meaning of a
slot depends on the target. Vectors are dense: every slot is present even when it holds 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tixforest.attributes import ATTRIBUTES, feature_order, resolve_target
from tixforest.functions.columns import parse_decimal, strict_decimal, trim_space


def select_target(
    tickets: DataFrame,
    target: str,
    attributes: Sequence[str] = ATTRIBUTES,
    keep: Sequence[str] = ("summons_number", "fiscal_year"),
) -> DataFrame:
    """``keep`` columns, ``label_value`` (the raw target) and the nine other raw attributes."""
    target = resolve_target(target, tuple(attributes))
    others = feature_order(target, tuple(attributes))
    return tickets.select(*keep, F.col(target).alias("label_value"), *others)


def cast_features(df: DataFrame, columns: Sequence[str], default: float = -1.0) -> DataFrame:
    """Each column as a double: the trimmed text read as a decimal number, ``default`` for
    null, empty or non-numeric text. Never raises."""
    return df.withColumns({c: parse_decimal(c, default) for c in columns})


def strict_label(column: str) -> Column:
    """The trimmed text of ``column`` as a double; a null or non-numeric value fails the job
    with an error that names the column."""
    text = F.col(column).cast("string")
    return F.when(strict_decimal(text), trim_space(text).cast("double")).otherwise(
        F.raise_error(
            F.concat(F.lit(f"label column {column} holds a null or non-numeric value: "),
                     F.coalesce(text, F.lit("null")))
        )
    )


def cast_label(df: DataFrame, column: str, out: str = "label") -> DataFrame:
    """Add ``out``: the label text of ``column`` as a double, failing the job on a bad label."""
    return df.withColumn(out, strict_label(column))


def feature_array(columns: Sequence[str]) -> Column:
    """Dense ``array<double>`` of the given id columns, in order."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def labelled_examples(
    encoded: DataFrame,
    target: str,
    attributes: Sequence[str] = ATTRIBUTES,
    keep: Sequence[str] = ("summons_number", "fiscal_year"),
) -> DataFrame:
    """From an encoded ticket table: ``keep`` columns, ``label`` (the target id as double) and
    ``features`` (the other nine ids as ``array<double>``)."""
    target = resolve_target(target, tuple(attributes))
    others = feature_order(target, tuple(attributes))
    return encoded.select(
        *keep,
        F.col(target).cast("double").alias("label"),
        feature_array(others).alias("features"),
    )


def all_target_examples(
    encoded: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    keep: Sequence[str] = ("summons_number", "fiscal_year"),
) -> DataFrame:
    """Examples for every attribute as target from one pass: one output row per input row and
    target, with a ``target`` column."""
    attrs = list(attributes)
    per_target = [
        F.struct(
            F.lit(t).alias("target"),
            F.col(t).cast("double").alias("label"),
            feature_array([a for a in attrs if a != t]).alias("features"),
        )
        for t in attrs
    ]
    exploded = encoded.select(*keep, F.explode(F.array(*per_target)).alias("_ex"))
    return exploded.select("_ex.target", *keep, "_ex.label", "_ex.features")


def with_vector(df: DataFrame, array_col: str = "features", vector_col: str = "feature_vector") -> DataFrame:
    """Add a dense ML vector built from an ``array<double>`` column."""
    return df.withColumn(vector_col, array_to_vector(F.col(array_col)))


def with_array(df: DataFrame, vector_col: str, array_col: str) -> DataFrame:
    """Add an ``array<double>`` copy of an ML vector column (sparse slots become 0.0)."""
    return df.withColumn(array_col, vector_to_array(F.col(vector_col)))
