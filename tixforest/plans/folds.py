"""Cross-validation folds over the training years, by a hash of the summons number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tixforest.functions.columns import fold_of
from tixforest.plans.inputs import training_tickets


def assign_folds(spark: SparkSession, folder: str, k: int = 8, seed: int = 12345) -> DataFrame:
    """Every FY2021-22 row with its fold; all rows of one ticket share a fold."""
    rows = training_tickets(spark, folder)
    return rows.select("summons_number", "fiscal_year", "extracted_at", fold_of("summons_number", k, seed).alias("fold"))


def fold_training_sets(spark: SparkSession, folder: str, k: int = 8, seed: int = 12345) -> DataFrame:
    """Per fold: test rows, training rows (all other folds) and the tickets found in both sets,
    which must be none."""
    rows = assign_folds(spark, folder, k, seed)
    per_fold = rows.groupBy("fold").agg(F.count(F.lit(1)).alias("n_test"))
    # A ticket is shared by fold i's sets when it has rows in fold i and in another fold.
    per_ticket = rows.groupBy("summons_number").agg(
        F.count_distinct("fold").alias("_folds"), F.min("fold").alias("_fmin"), F.max("fold").alias("_fmax")
    )
    spread = rows.select("summons_number", "fold").distinct().join(
        per_ticket.where(F.col("_folds") > 1).select("summons_number"), "summons_number"
    )
    shared = spread.groupBy("fold").agg(F.count(F.lit(1)).alias("n_shared_tickets"))
    all_folds = rows.sparkSession.range(k).select(F.col("id").cast("int").alias("fold"))
    out = all_folds.join(per_fold, "fold", "left").join(shared, "fold", "left").select(
        "fold",
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        F.coalesce("n_shared_tickets", F.lit(0)).cast("bigint").alias("n_shared_tickets"),
    )
    # The window spans the k fold rows only.
    everything = Window.partitionBy()
    return out.select(
        "fold",
        "n_test",
        (F.sum("n_test").over(everything) - F.col("n_test")).cast("bigint").alias("n_train"),
        "n_shared_tickets",
    )


def fold_label_counts(spark: SparkSession, folder: str, target: str = "plate_type", k: int = 8,
                      seed: int = 12345) -> DataFrame:
    """How the raw target values spread over the folds, and which appear in one fold only."""
    rows = training_tickets(spark, folder).select(fold_of("summons_number", k, seed).alias("fold"), F.col(target))
    counts = rows.groupBy("fold", target).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    fold_sizes = counts.groupBy("fold").agg(F.sum("n_rows").alias("_fold_rows"))
    spread = counts.groupBy(target).agg(F.count(F.lit(1)).alias("_n_folds"))
    joined = counts.join(F.broadcast(fold_sizes), "fold").join(
        spread, counts[target].eqNullSafe(spread[target]), "left"
    ).drop(spread[target])
    return joined.select(
        F.col("fold").cast("int"),
        F.col(target).alias(target),
        "n_rows",
        (F.col("n_rows") / F.col("_fold_rows")).alias("share"),
        (F.col("_n_folds") == 1).alias("missing_elsewhere"),
    )
