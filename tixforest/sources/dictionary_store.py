"""Stored value dictionaries: one folder per attribute holding ``(value, id)`` rows.

Parquet keeps every byte of a value (spaces, empty text, Unicode) and keeps null apart from the
empty string, which CSV cannot do without a marker. A dictionary is read back by position,
so a file written by another tool with other column names still loads, and it is checked for
repeated values before use, because a repeated value would duplicate ticket rows in a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixforest.attributes import ATTRIBUTES


class DictionaryConflict(ValueError):
    """A dictionary holds some attribute value more than once, or an unknown attribute."""


def write_dictionary(dictionary: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``(attribute, value, id)`` as one folder per attribute. Fails if ``path`` exists
    unless ``mode='overwrite'``."""
    dictionary.select("value", "id", "attribute").write.mode(mode).partitionBy("attribute").parquet(path)


def read_dictionary(spark: SparkSession, path: str, check: bool = True) -> DataFrame:
    """Read a stored dictionary back as ``(attribute, value, id)``, value and id by position."""
    raw = spark.read.parquet(path)
    data_cols = [c for c in raw.columns if c != "attribute"]
    if len(data_cols) < 2:
        raise DictionaryConflict(f"dictionary at {path} needs a value and an id column")
    df = raw.select(
        F.col("attribute").cast("string").alias("attribute"),
        F.col(data_cols[0]).cast("string").alias("value"),
        F.col(data_cols[1]).cast("bigint").alias("id"),
    )
    if check:
        check_unique(df)
    return df


def repeated_entries(dictionary: DataFrame) -> DataFrame:
    """Every ``(attribute, value)`` held by two or more rows, null equal to null, with
    ``n_entries``, ``min_id`` and ``max_id``. Empty when the dictionary is usable."""
    return (
        dictionary.groupBy("attribute", "value")
        .agg(
            F.count(F.lit(1)).alias("n_entries"),
            F.min("id").cast("bigint").alias("min_id"),
            F.max("id").cast("bigint").alias("max_id"),
        )
        .where(F.col("n_entries") > 1)
    )


def check_unique(dictionary: DataFrame) -> None:
    """Raise ``DictionaryConflict`` if any attribute value occurs twice."""
    conflicts = repeated_entries(dictionary).limit(5).collect()
    if conflicts:
        listed = "; ".join(f"{r['attribute']}={r['value']!r} x{r['n_entries']}" for r in conflicts)
        raise DictionaryConflict(f"dictionary holds repeated values: {listed}")


def check_attributes(dictionary: DataFrame, attributes: tuple[str, ...] = ATTRIBUTES) -> None:
    """Raise ``DictionaryConflict`` if the dictionary names an attribute outside ``attributes``."""
    unknown = (
        dictionary.select("attribute").distinct().where(~F.col("attribute").isin(list(attributes))
                                                       | F.col("attribute").isNull())
        .limit(5).collect()
    )
    if unknown:
        raise DictionaryConflict(f"dictionary has unknown attributes: {[r['attribute'] for r in unknown]}")


def split_conflicts(dictionary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable entries, quarantined entries): every row of a repeated (attribute, value) is set
    aside, so none of its ids is used."""
    reps = repeated_entries(dictionary).select(
        F.col("attribute").alias("_ra"), F.col("value").alias("_rv")
    )
    cond = (dictionary["attribute"] == reps["_ra"]) & dictionary["value"].eqNullSafe(reps["_rv"])
    usable = dictionary.join(reps, cond, "left_anti")
    quarantined = dictionary.join(reps, cond, "left_semi").withColumn(
        "reason", F.lit("value held more than once")
    )
    return usable, quarantined
