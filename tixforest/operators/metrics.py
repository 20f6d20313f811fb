"""Scoring metrics over tables of predictions.

A prediction table has a ``label`` and a ``predicted_label`` in the same numbering (dictionary
ids). Comparisons are exact on doubles; a null on either side never counts as correct.
Every metric is one aggregate, so counts and ratios come from a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_correct(label: str = "label", predicted: str = "predicted_label") -> Column:
    return F.coalesce(F.col(label) == F.col(predicted), F.lit(False))


def filter_correct(preds: DataFrame, label: str = "label", predicted: str = "predicted_label") -> DataFrame:
    """Only the rows whose prediction equals the label."""
    return preds.where(is_correct(label, predicted))


def error_rate(preds: DataFrame, label: str = "label", predicted: str = "predicted_label") -> DataFrame:
    """One row: ``n_rows``, ``n_correct``, ``accuracy``, ``error``; ratios are null for no rows."""
    agg = preds.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(is_correct(label, predicted)).cast("bigint").alias("n_correct"),
    )
    accuracy = F.try_divide(F.col("n_correct").cast("double"), F.col("n_rows").cast("double"))
    return agg.withColumn("accuracy", accuracy).withColumn("error", F.lit(1.0) - F.col("accuracy"))


def evaluator_accuracy(preds: DataFrame, label: str = "label", predicted: str = "predicted_label") -> float | None:
    """Accuracy from Spark's multiclass evaluator, as a cross-check of ``error_rate``; None for
    no rows."""
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    if preds.isEmpty():
        return None
    evaluator = MulticlassClassificationEvaluator(labelCol=label, predictionCol=predicted, metricName="accuracy")
    return evaluator.evaluate(preds.select(F.col(label).cast("double"), F.col(predicted).cast("double")))


def error_text(error: Column, digits: int = 6) -> Column:
    """The error rounded half-up and written with exactly ``digits`` decimals; null stays null."""
    rounded = F.round(error.cast("decimal(38,18)"), digits).cast(f"decimal(38,{digits})")
    return rounded.cast("string")


def error_report(preds: DataFrame, target: str, period: int, label: str = "label",
                 predicted: str = "predicted_label") -> DataFrame:
    """One row: target, period, n_rows, error and the error as six-decimal text."""
    m = error_rate(preds, label, predicted)
    return m.select(
        F.lit(target).alias("target"),
        F.lit(int(period)).alias("period"),
        "n_rows",
        "error",
        error_text(F.col("error")).alias("error_text"),
    )


def top_correct(
    preds: DataFrame,
    n: int = 20,
    tie_breakers: Sequence[str] = ("summons_number", "extracted_at", "label"),
    label: str = "label",
    predicted: str = "predicted_label",
) -> DataFrame:
    """The ``n`` correct rows with the highest predicted id (not the highest confidence), with
    ``rank`` 1..n. Spark plans this as a per-partition top-n followed by a merge."""
    order = [F.col(predicted).desc()] + [F.col(c).asc() for c in tie_breakers]
    top = filter_correct(preds, label, predicted).orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def preview(preds: DataFrame, order: Sequence[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a total, repeatable order."""
    return preds.orderBy(*order).limit(n)


def best_fold(fold_metrics: DataFrame, fold: str = "fold", accuracy: str = "accuracy") -> DataFrame:
    """One row: the fold with the highest accuracy (lowest fold on ties; fold 0 when all are
    zero or null), its accuracy, the mean over non-null accuracies and the fold count."""
    ranked = fold_metrics.select(
        F.col(fold).cast("int").alias("fold"), F.col(accuracy).cast("double").alias("accuracy")
    )
    usable = F.when(F.col("accuracy") > 0, F.col("accuracy"))
    agg = ranked.agg(
        F.min_by(F.col("fold"), F.struct((-F.coalesce(usable, F.lit(0.0))).alias("a"), F.col("fold"))).alias("_best"),
        F.max(usable).alias("_best_acc"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.count(F.lit(1)).cast("int").alias("n_folds"),
    )
    best = F.when(F.col("_best_acc").isNull(), F.lit(0)).otherwise(F.col("_best"))
    chosen = agg.select(best.cast("int").alias("best_fold"), "mean_accuracy", "n_folds")
    return chosen.join(ranked, chosen["best_fold"] == ranked["fold"], "left").select(
        "best_fold", F.col("accuracy").alias("best_accuracy"), "mean_accuracy", "n_folds"
    )


def confusion_matrix(
    preds: DataFrame,
    label: str = "label",
    predicted: str = "predicted_label",
) -> DataFrame:
    """One row per (label, predicted_label) pair that occurs, with ``n_rows`` and
    ``share_of_label`` = n_rows / rows with that label."""
    counts = preds.groupBy(F.col(label).alias("label"), F.col(predicted).alias("predicted_label")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows")
    )
    per_label = Window.partitionBy("label")
    return counts.withColumn("share_of_label", F.col("n_rows") / F.sum("n_rows").over(per_label))
