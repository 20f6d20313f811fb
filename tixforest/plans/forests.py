"""Forest jobs: fit, score, explain and evaluate random forests for a target attribute.

Training rows are FY2021-22, test rows FY2023, repeats included. Examples are encoded with the
all-year dictionaries unless a job says otherwise, labels are dictionary ids, and predictions
are decoded back to dictionary ids before they are compared with the label. A label never seen
in training cannot be predicted and counts as wrong.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from tixforest.attributes import ATTRIBUTES, MODELLED_TARGETS, feature_order, resolve_target
from tixforest.functions.columns import fold_of, holdout_part
from tixforest.operators.crossval import RunningFolds, cross_validate, start_folds
from tixforest.operators.dictionary import build_dictionaries, encode
from tixforest.operators.examples import labelled_examples
from tixforest.operators.forest import (
    DEFAULT_SETTINGS,
    MAX_CONCURRENT_FITS,
    PROJECT_SETTINGS,
    FittedForest,
    ForestSettings,
    class_probabilities as class_probability_rows,
    fit_forest,
    fit_parallelism,
    predict,
)
from tixforest.operators.metrics import confusion_matrix, error_rate, error_text, is_correct, top_correct
from tixforest.plans.examples import valid_libsvm_points
from tixforest.plans.inputs import all_year_dictionary, tickets
from tixforest.session import fresh_dir
from tixforest.sources.csv_files import read_published_extract
from tixforest.sources.dictionary_store import read_dictionary, write_dictionary
from tixforest.sources.extracts import ALL_YEARS, HOLDOUT_YEARS, TRAINING_YEARS
from tixforest.sources.model_store import forest_node_table, load_forest, save_forest

KEEP = ("summons_number", "fiscal_year", "extracted_at")


@dataclass
class TargetData:
    """Encoded examples of one target, split into training (FY2021-22) and test (FY2023)."""

    target: str
    dictionary: DataFrame
    train: DataFrame
    test: DataFrame
    examples: DataFrame | None = None
    input_partitions: int | None = None
    tickets: DataFrame | None = None

    @property
    def features(self) -> list[str]:
        return feature_order(self.target)

    def persisted(self) -> "TargetData":
        """The same data with the encoded examples of both periods persisted once, so a fit and a
        scoring pass do not encode the tickets twice. Call ``release`` when done."""
        if self.examples is None:
            return self
        examples = self.examples
        cores = examples.sparkSession.sparkContext.defaultParallelism
        if self.input_partitions is not None and self.input_partitions < cores:
            # Few large input files: spread the rows so scoring and fitting use every core.
            examples = examples.repartition(cores)
        cached = examples.persist(StorageLevel.MEMORY_AND_DISK)
        return TargetData(self.target, self.dictionary, _period(cached, TRAINING_YEARS),
                          _period(cached, HOLDOUT_YEARS), cached, self.input_partitions, self.tickets)

    def release(self) -> None:
        if self.examples is not None:
            self.examples.unpersist()


def _period(examples: DataFrame, years: tuple[int, ...]) -> DataFrame:
    return examples.where(F.col("fiscal_year").isin(list(years)))


def prepare(spark: SparkSession, folder: str, target: str, dictionary: DataFrame | None = None,
            keep: tuple[str, ...] = KEEP) -> TargetData:
    """Encode all three years once and split the examples by period."""
    target = resolve_target(target)
    dictionary = dictionary if dictionary is not None else all_year_dictionary(spark, folder)
    keep = tuple(dict.fromkeys(keep))
    raw = {f"raw_{a}": F.col(a) for a in ATTRIBUTES}  # encoding replaces the attributes themselves
    rows = tickets(spark, folder).withColumns(raw).select(*keep, *[a for a in ATTRIBUTES if a not in keep])
    encoded = encode(rows, dictionary, ATTRIBUTES)
    examples = labelled_examples(encoded, target, ATTRIBUTES, keep)
    # Partitions of the file scan (planning only, no job): tells whether the input is spread.
    n_in = rows.rdd.getNumPartitions()
    return TargetData(target, dictionary, _period(examples, TRAINING_YEARS), _period(examples, HOLDOUT_YEARS),
                      examples, n_in, rows)


def fit_target(data: TargetData, settings: ForestSettings, n_rows: int | None = None) -> FittedForest:
    """Fit the forest pipeline on the training examples; the result keeps the dictionaries."""
    # Every ticket gives one example, and counting tickets reads none of their attributes.
    if n_rows is None and data.tickets is not None:
        n_rows = _period(data.tickets, TRAINING_YEARS).count()
    return fit_forest(data.train, settings, target=data.target, feature_names=data.features,
                      dictionary=data.dictionary, n_rows=n_rows)


def _label_values(dictionary: DataFrame, target: str, id_col: str, value_col: str) -> DataFrame:
    """The target's dictionary as ``(id_col, value_col)``, for decoding ids to raw text. Joins
    with it carry no broadcast hint: Spark broadcasts it only when its statistics are small."""
    return dictionary.where(F.col("attribute") == target).select(
        F.col("id").cast("double").alias(id_col), F.col("value").alias(value_col)
    )


def target_report(spark: SparkSession, folder: str, target: str = "plate_type",
                  settings: ForestSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Fit a forest for ``target`` on FY2021-22 and measure it on FY2023 in one job. The encoded
    examples are persisted once for the fit and the scoring pass, and released afterwards."""
    data = prepare(spark, folder, target).persisted()
    try:
        fitted = fit_target(data, settings)
        m = error_rate(predict(fitted, data.test)).head()
    finally:
        data.release()
    row = (data.target, fitted.n_train, m["n_rows"], m["n_correct"], m["accuracy"], m["error"])
    return spark.createDataFrame([row], REPORT_SCHEMA)


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("n_correct", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("error", T.DoubleType()),
    ]
)


def _fit_summary(spark: SparkSession, folder: str, target: str, settings: ForestSettings,
                 model_out: str | None, overwrite: bool) -> DataFrame:
    data = prepare(spark, folder, target).persisted()
    try:
        fitted = fit_target(data, settings)
        save_forest(spark, fitted, model_out or fresh_dir(spark, f"forest-{data.target}"), overwrite=overwrite)
        m = error_rate(predict(fitted, data.train)).head()
    finally:
        data.release()
    row = (data.target, m["n_rows"], fitted.n_classes, len(fitted.feature_names), settings.num_trees,
           fitted.depth_reached(), m["accuracy"])
    schema = ("target string, n_train bigint, n_classes bigint, n_features int, n_trees int, depth_reached int, "
              "train_accuracy double")
    return spark.createDataFrame([row], schema)


def fit_forest_default_settings(spark: SparkSession, folder: str, target: str = "issuing_agency",
                                model_out: str | None = None, overwrite: bool = False) -> DataFrame:
    """Fit a default forest (20 trees, depth 5, 32 bins) on all FY2021-22 examples, save it with
    its dictionaries, and summarise the fit."""
    return _fit_summary(spark, folder, target, DEFAULT_SETTINGS, model_out, overwrite)


def fit_forest_project_settings(spark: SparkSession, folder: str, target: str = "vehicle_make",
                                  model_out: str | None = None, overwrite: bool = False) -> DataFrame:
    """Fit a forest with the project's settings (96 trees, depth 5, 128 bins) on all FY2021-22
    examples, save it with its dictionaries, and summarise the fit."""
    return _fit_summary(spark, folder, target, PROJECT_SETTINGS, model_out, overwrite)


def scored_plate_types(spark: SparkSession, folder: str, keep_vectors: bool = False,
                       keep: tuple[str, ...] = KEEP) -> tuple[TargetData, FittedForest, DataFrame]:
    """FY2023 tickets scored by a default forest for the plate type, with the data and the forest."""
    data = prepare(spark, folder, "plate_type", keep=keep)
    fitted = fit_target(data, DEFAULT_SETTINGS)
    return data, fitted, predict(fitted, data.test, keep_vectors=keep_vectors)


def predict_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Every FY2023 ticket with the plate type a forest trained on FY2021-22 predicts for it,
    as dictionary id and raw text, and the forest's confidence."""
    data, _, scored = scored_plate_types(spark, folder)
    values = _label_values(data.dictionary, "plate_type", "_pid", "predicted_value")
    return scored.join(values, scored["predicted_label"] == values["_pid"], "left").select(
        "summons_number", "extracted_at", "label", "predicted_label", "predicted_value", "confidence"
    )


def class_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """For each FY2023 ticket, the probability of every plate type seen in training."""
    _, fitted, scored = scored_plate_types(spark, folder, keep_vectors=True)
    rows = class_probability_rows(fitted, scored, ["summons_number", "extracted_at"])
    return rows.select("summons_number", "extracted_at", F.col("class_label").alias("label"), "probability")


def confusion_matrix_out_of_time(spark: SparkSession, folder: str) -> DataFrame:
    """True against predicted plate types of FY2023 tickets, with raw texts and counts."""
    data, _, scored = scored_plate_types(spark, folder)
    cm = confusion_matrix(scored)
    truth = _label_values(data.dictionary, "plate_type", "_lid", "label_value")
    guess = _label_values(data.dictionary, "plate_type", "_pid", "predicted_value")
    return (
        cm.join(truth, cm["label"] == truth["_lid"], "left")
        .join(guess, cm["predicted_label"] == guess["_pid"], "left")
        .select("label", "predicted_label", "label_value", "predicted_value", "n_rows")
    )


def error_by_group(spark: SparkSession, folder: str, group: str = "registration_state") -> DataFrame:
    """FY2023 error rate and ticket share per raw value of a grouping column."""
    group = f"raw_{group}" if group in ATTRIBUTES else group
    keep = tuple(dict.fromkeys(KEEP + (group,)))
    _, _, scored = scored_plate_types(spark, folder, keep=keep)
    grouped = scored.groupBy(F.col(group).cast("string").alias("group_value")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(is_correct()).cast("bigint").alias("n_correct"),
    ).checkpoint()
    total = grouped.agg(F.sum("n_rows")).head()[0]
    return grouped.select(
        "group_value",
        "n_rows",
        (F.col("n_rows") / F.lit(total)).alias("share"),
        "n_correct",
        (F.lit(1.0) - F.col("n_correct") / F.col("n_rows")).alias("error"),
    )


def error_by_confidence(spark: SparkSession, folder: str, buckets: int = 10) -> DataFrame:
    """FY2023 plate-type predictions grouped by the forest's confidence (equal-width buckets over
    [0, 1]): rows, mean confidence and accuracy per bucket, to see whether confident predictions
    can be trusted more than the others."""
    _, _, scored = scored_plate_types(spark, folder)
    bucket = F.least(F.floor(F.col("confidence") * buckets), F.lit(buckets - 1)).cast("int")
    return scored.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.avg("confidence").alias("mean_confidence"),
        F.count_if(is_correct()).cast("bigint").alias("n_correct"),
    ).select(
        "bucket",
        (F.col("bucket") / F.lit(float(buckets))).alias("confidence_from"),
        ((F.col("bucket") + 1) / F.lit(float(buckets))).alias("confidence_to"),
        "n_rows",
        "mean_confidence",
        "n_correct",
        (F.col("n_correct") / F.col("n_rows")).alias("accuracy"),
    )


def error_by_precinct_and_year(spark: SparkSession, folder: str) -> DataFrame:
    """Plate-type error per raw violation precinct and fiscal year. Each year is scored by a default
    forest trained on all earlier years, so the first year has no rows."""
    data = prepare(spark, folder, "plate_type", keep=KEEP + ("violation_precinct",)).persisted()
    results = []
    try:
        for year in ALL_YEARS[1:]:
            train = _period(data.examples, tuple(y for y in ALL_YEARS if y < year))
            fitted = fit_forest(train, DEFAULT_SETTINGS, target=data.target, feature_names=data.features, n_rows=train.count())
            scored = predict(fitted, _period(data.examples, (year,)))
            results.append(scored.groupBy("fiscal_year", "violation_precinct").agg(
                F.count(F.lit(1)).alias("n_rows"), F.count_if(is_correct()).alias("n_correct")
            ).checkpoint())
    finally:
        data.release()
    of_year = Window.partitionBy("fiscal_year")  # one row per precinct
    return reduce(DataFrame.unionByName, results).select(
        "fiscal_year",
        "violation_precinct",
        "n_rows",
        (F.col("n_rows") / F.sum("n_rows").over(of_year)).alias("share"),
        "n_correct",
        (F.lit(1.0) - F.col("n_correct") / F.col("n_rows")).alias("error"),
    )


def _ranked_importances(fitted: FittedForest) -> list[tuple[str, float, int]]:
    """(attribute, share of the impurity decrease, rank) of each feature; ties by name."""
    found = fitted.importances()
    total = sum(found)
    shares = [(a, float(v / total) if total > 0 else 0.0) for a, v in zip(fitted.feature_names, found)]
    return [(a, v, i + 1) for i, (a, v) in enumerate(sorted(shares, key=lambda r: (-r[1], r[0])))]


def feature_importance_by_attribute(spark: SparkSession, folder: str, target: str = "plate_type",
                                    settings: ForestSettings = PROJECT_SETTINGS) -> DataFrame:
    """The nine predicting attributes ranked by their share of the forest's impurity decrease."""
    fitted = fit_target(prepare(spark, folder, target), settings)
    return spark.createDataFrame(_ranked_importances(fitted), "attribute string, importance double, rank int")


def importance_all_targets(spark: SparkSession, folder: str, targets: tuple[str, ...] = MODELLED_TARGETS,
                           settings: ForestSettings = PROJECT_SETTINGS,
                           parallelism: int = MAX_CONCURRENT_FITS) -> DataFrame:
    """The ranking of ``feature_importance_by_attribute`` for several targets. Tickets are encoded
    once, and the forests are fitted side by side."""
    rows = tickets(spark, folder, TRAINING_YEARS).select(*KEEP, *ATTRIBUTES)
    encoded = encode(rows, all_year_dictionary(spark, folder), ATTRIBUTES).persist(StorageLevel.MEMORY_AND_DISK)

    def rank(target: str) -> list[tuple[str, str, float, int]]:
        fitted = fit_forest(labelled_examples(encoded, target, ATTRIBUTES, KEEP), settings, target=target,
                            feature_names=feature_order(target), n_rows=n_rows)
        return [(target, *row) for row in _ranked_importances(fitted)]

    try:
        n_rows = encoded.count()
        with ThreadPoolExecutor(max_workers=fit_parallelism(spark, parallelism, n_rows)) as pool:
            ranked = [row for rows in pool.map(rank, targets) for row in rows]
    finally:
        encoded.unpersist()
    return spark.createDataFrame(ranked, "target string, attribute string, importance double, rank int")


def describe_forest_nodes(spark: SparkSession, folder: str, target: str = "plate_type",
                          settings: ForestSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every split and leaf of a fitted forest as a table: tree, node, attribute, threshold or
    categories, children, decoded prediction, impurity and gain."""
    data = prepare(spark, folder, target)
    fitted = fit_target(data, settings)
    path = fresh_dir(spark, f"forest-{data.target}")
    save_forest(spark, fitted, path)
    return forest_node_table(spark, path, fitted)


def model_round_trip(spark: SparkSession, folder: str, target: str = "plate_type",
                     model_out: str | None = None, overwrite: bool = False) -> DataFrame:
    """Save a fitted forest with its dictionaries, load it back, and score the raw FY2023 rows
    with both: each row is encoded once with the original dictionaries and once with the
    reloaded ones, then scored by the original and by the reloaded model."""
    data = prepare(spark, folder, target)
    fitted = fit_target(data, DEFAULT_SETTINGS)
    path = model_out or fresh_dir(spark, f"forest-{data.target}")
    save_forest(spark, fitted, path, overwrite=overwrite)
    loaded = load_forest(spark, path)
    raw = tickets(spark, folder, HOLDOUT_YEARS).select("summons_number", *ATTRIBUTES)
    both = encode(encode(raw, fitted.dictionary, ATTRIBUTES, suffix="_a"), loaded.dictionary, ATTRIBUTES, suffix="_b")
    feats = feature_order(data.target)
    both = both.select(
        "summons_number",
        F.col(f"{data.target}_a").cast("double").alias("label"),
        F.array(*[F.col(f"{a}_a").cast("double") for a in feats]).alias("features"),
        F.array(*[F.col(f"{a}_b").cast("double") for a in loaded.feature_names]).alias("features_b"),
    )
    before = predict(fitted, both).select("summons_number", "label", "features_b",
                                          F.col("predicted_label").alias("predicted_before"))
    after = predict(loaded, before.withColumnRenamed("features_b", "features"))
    return after.select(
        "summons_number",
        "predicted_before",
        F.col("predicted_label").alias("predicted_after"),
        F.coalesce(F.col("predicted_before") == F.col("predicted_label"), F.lit(False)).alias("same"),
    )


def saved_model_summary(spark: SparkSession, folder: str, target: str = "issuing_agency") -> DataFrame:
    """Fit and save a default forest, then describe it from storage: feature order, class count
    and forest settings, one row per feature slot."""
    data = prepare(spark, folder, target)
    path = fresh_dir(spark, f"forest-{data.target}")
    save_forest(spark, fit_target(data, DEFAULT_SETTINGS), path)
    loaded = load_forest(spark, path)
    forest = loaded.forest
    rows = [
        (loaded.target, i + 1, name, loaded.n_classes, forest.getNumTrees, forest.getMaxDepth(),
         forest.getMaxBins(), int(forest.getSeed()))
        for i, name in enumerate(loaded.feature_names)
    ]
    schema = ("target string, slot int, attribute string, n_classes bigint, n_trees int, max_depth int, "
              "max_bins int, seed bigint")
    return spark.createDataFrame(rows, schema)


def evaluate_with_training_dictionaries(spark: SparkSession, folder: str, target: str = "plate_type") -> DataFrame:
    """Train and test with dictionaries built from FY2021-22 only, so FY2023 values stay unseen
    (encoded as -1); an unseen label counts as wrong."""
    target = resolve_target(target)
    train_rows = tickets(spark, folder, TRAINING_YEARS).select(*ATTRIBUTES)
    data = prepare(spark, folder, target, dictionary=build_dictionaries(train_rows)).persisted()
    try:
        fitted = fit_target(data, DEFAULT_SETTINGS)
        m = predict(fitted, data.test).agg(
            F.count(F.lit(1)).cast("bigint").alias("n_test"),
            F.count_if(F.col("label") == -1.0).cast("bigint").alias("n_unseen_label"),
            F.count_if(is_correct()).cast("bigint").alias("n_correct"),
        ).head()
    finally:
        data.release()
    acc = m["n_correct"] / m["n_test"] if m["n_test"] else None
    row = (target, fitted.n_train, m["n_test"], m["n_unseen_label"], m["n_correct"], acc,
           None if acc is None else 1.0 - acc)
    schema = ("target string, n_train bigint, n_test bigint, n_unseen_label bigint, n_correct bigint, "
              "accuracy double, error double")
    return spark.createDataFrame([row], schema)


def target_predictability_ranking(spark: SparkSession, folder: str, targets: tuple[str, ...] = ATTRIBUTES,
                                  settings: ForestSettings = DEFAULT_SETTINGS, parallelism: int = MAX_CONCURRENT_FITS) -> DataFrame:
    """Every attribute as target: forest accuracy on FY2023 against the majority-value baseline,
    ranked by the lift. Tickets are encoded once; the per-target fits run a few at a time."""
    dictionary = all_year_dictionary(spark, folder)
    rows = tickets(spark, folder).select(*KEEP, *ATTRIBUTES)
    encoded = encode(rows, dictionary, ATTRIBUTES).persist(StorageLevel.MEMORY_AND_DISK)

    def measure(t: str):
        examples = labelled_examples(encoded, t, ATTRIBUTES, KEEP)
        data = TargetData(t, dictionary, _period(examples, TRAINING_YEARS), _period(examples, HOLDOUT_YEARS))
        fitted = fit_target(data, settings, n_rows)
        acc = error_rate(predict(fitted, data.test)).head()["accuracy"]
        return t, fitted.n_classes, _majority_accuracy(data), acc

    try:
        n_rows = _period(encoded, TRAINING_YEARS).count()
        with ThreadPoolExecutor(max_workers=fit_parallelism(spark, parallelism, n_rows)) as pool:
            out = list(pool.map(measure, targets))
    finally:
        encoded.unpersist()
    scored = [(t, n, b, a, (a - b) if a is not None and b is not None else None) for t, n, b, a in out]
    ranked = sorted(scored, key=lambda r: (-(r[4] if r[4] is not None else float("-inf")), r[0]))
    final = [(t, n, b, a, lift, i + 1) for i, (t, n, b, a, lift) in enumerate(ranked)]
    return spark.createDataFrame(
        final, "target string, n_classes bigint, baseline_accuracy double, accuracy double, lift double, rank int"
    )


def _majority_accuracy(data: TargetData) -> float | None:
    """FY2023 share of the most frequent FY2021-22 label (ties: lowest id, i.e. null first then
    byte order of the raw value)."""
    counts = data.train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("label").asc()).head()
    if top is None:
        return None
    m = data.test.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == top["label"]).alias("hit")).head()
    return (m["hit"] / m["n"]) if m["n"] else None


def example_forest_holdout(spark: SparkSession, folder: str, train_fraction: float = 0.7,
                           seed: int = 12345) -> DataFrame:
    """Default forest on 70% of the valid LibSVM lines (by a hash of the line number), error on
    the other 30%."""
    points = valid_libsvm_points(spark, folder).withColumn("part", holdout_part("line_no", train_fraction, seed))
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = fit_forest(points.where(F.col("part") == "train"), DEFAULT_SETTINGS, target="label",
                            feature_names=[f"slot_{i}" for i in range(1, 41)])
        m = error_rate(predict(fitted, points.where(F.col("part") == "test"))).head()
    finally:
        points.unpersist()
    row = (fitted.n_train, m["n_rows"], m["n_correct"], m["accuracy"], m["error"])
    return spark.createDataFrame([row], "n_train bigint, n_test bigint, n_correct bigint, accuracy double, error double")


def train_best_forest(spark: SparkSession, folder: str, target: str = "vehicle_make", k: int = 8,
                      seed: int = 12345, settings: ForestSettings = PROJECT_SETTINGS,
                      model_out: str | None = None, overwrite: bool = False, parallelism: int = MAX_CONCURRENT_FITS) -> DataFrame:
    """Cross-validate a forest over FY2021-22 in ``k`` hash folds of the summons number, save the
    most accurate fold's model (not refitted) and return every fold's accuracy."""
    result, _ = _train_best(spark, folder, target, k, seed, settings, model_out, overwrite, parallelism)
    return result


def _train_best(spark, folder, target, k, seed, settings, model_out, overwrite, parallelism, data=None):
    target = resolve_target(target)
    data = data or prepare(spark, folder, target)
    examples = data.train.withColumn("fold", fold_of("summons_number", k, seed)).select(
        "summons_number", "label", "features", "fold")
    examples = examples.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cv = cross_validate(spark, examples, k, settings, parallelism=parallelism, target=target,
                            feature_names=data.features, dictionary=data.dictionary)
        path = model_out or fresh_dir(spark, f"forest-{target}")
        save_forest(spark, cv.best_model, path, overwrite=overwrite)
        folds = cv.folds.select("fold", "n_train", "n_test", "accuracy", "error", "is_best")
    finally:
        examples.unpersist()
    return folds, path


def score_out_of_time(spark: SparkSession, folder: str, model_path: str, period: int = 2023,
                      top_out: str | None = None) -> DataFrame:
    """Score the tickets of fiscal year ``period`` with a saved forest bundle and report the error.
    The twenty correct rows with the highest predicted id are written to ``top_out``, by default
    a new folder next to the model, so a model can be tested any number of times."""
    bundle = load_forest(spark, model_path)
    top_out = top_out or f"{model_path}_top_correct_{period}_{uuid.uuid4().hex[:12]}"
    return _scored_period(bundle, tickets(spark, folder, (period,)), period, top_out).select(
        "target", "period", "n_test", "n_correct", "accuracy", "error", "error_text")


def _scored_period(bundle: FittedForest, rows: DataFrame, period: int, top_out: str) -> DataFrame:
    """Score raw tickets once, keep the top correct rows and return the error as one row."""
    examples = labelled_examples(encode(rows, bundle.dictionary, ATTRIBUTES), bundle.target, ATTRIBUTES, KEEP)
    scored = predict(bundle, examples).select("summons_number", "extracted_at", "label", "predicted_label")
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        top_correct(scored).write.parquet(top_out)
        m = error_rate(scored).head()
    finally:
        scored.unpersist()
    row = (bundle.target, int(period), m["n_rows"], m["n_correct"], m["accuracy"], m["error"])
    result = rows.sparkSession.createDataFrame(
        [row], "target string, period int, n_test bigint, n_correct bigint, accuracy double, error double")
    return result.withColumn("error_text", error_text(F.col("error")))


def test_forest_out_of_time(spark: SparkSession, folder: str, target: str = "vehicle_make",
                            model_path: str | None = None) -> DataFrame:
    """Score FY2023 with the saved best-fold model of ``target`` (trained first when no model path
    is given) and report its error rate."""
    if model_path is None:
        _, model_path = _train_best(spark, folder, target, 8, 12345, PROJECT_SETTINGS, None, False,
                                    MAX_CONCURRENT_FITS)
    return score_out_of_time(spark, folder, model_path)


def evaluate_all_targets(spark: SparkSession, folder: str, targets: tuple[str, ...] = MODELLED_TARGETS,
                         run_dir: str | None = None, k: int = 8, seed: int = 12345,
                         settings: ForestSettings = PROJECT_SETTINGS, parallelism: int = MAX_CONCURRENT_FITS) -> DataFrame:
    """Cross-validate, save and test out of time one forest per target.

    Tickets are encoded once for all targets, and the folds of all targets share one queue, targets
    with most classes first, since their fits take longest. Each finished target appends its metric
    row, with the folder of its model, to ``run_dir/metrics``, so a rerun with the same ``run_dir``
    resumes with the targets not yet done."""
    run_dir = run_dir or fresh_dir(spark, "evaluate-all-targets")
    done = _finished_targets(spark, f"{run_dir}/metrics")
    todo = [t for t in targets if t not in done]
    if todo:
        dictionary = all_year_dictionary(spark, folder)
        rows = tickets(spark, folder).select(*KEEP, *ATTRIBUTES)
        encoded = encode(rows, dictionary, ATTRIBUTES).withColumn("fold", fold_of("summons_number", k, seed))
        encoded = encoded.persist(StorageLevel.MEMORY_AND_DISK)
        running: dict[str, RunningFolds] = {}
        pool = ThreadPoolExecutor(max_workers=fit_parallelism(spark, parallelism))
        try:
            train = encoded.where(F.col("fiscal_year").isin(list(TRAINING_YEARS)))
            classes = train.agg(*[F.count_distinct(F.col(t)).alias(t) for t in todo]).head().asDict()
            todo.sort(key=lambda t: -classes[t])
            for t in todo:
                examples = labelled_examples(train, t, ATTRIBUTES, KEEP + ("fold",))
                running[t] = start_folds(pool, examples, k, settings, target=t, feature_names=feature_order(t),
                                         dictionary=dictionary)
            test = encoded.where(F.col("fiscal_year").isin(list(HOLDOUT_YEARS)))
            for t in todo:
                cv = running.pop(t).result(spark)
                path = f"{run_dir}/models/{t}-{uuid.uuid4().hex[:12]}"
                save_forest(spark, cv.best_model, path)
                folds = cv.folds.collect()
                accuracies = [r["accuracy"] for r in folds if r["accuracy"] is not None]
                m = error_rate(predict(cv.best_model, labelled_examples(test, t, ATTRIBUTES, KEEP))).head()
                row = (t, classes[t], sum(r["n_test"] for r in folds), m["n_rows"], cv.best_fold,
                       next(r["accuracy"] for r in folds if r["is_best"]),
                       sum(accuracies) / len(accuracies) if accuracies else None, m["accuracy"], m["error"], path)
                spark.createDataFrame([row], METRIC_SCHEMA).write.mode("append").parquet(f"{run_dir}/metrics")
        finally:
            for folds_left in running.values():
                folds_left.cancel()
            pool.shutdown()
            encoded.unpersist()
    metrics = spark.read.schema(METRIC_SCHEMA).parquet(f"{run_dir}/metrics")
    return metrics.where(F.col("target").isin(list(targets))).drop("model")


METRIC_SCHEMA = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("n_classes", T.LongType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("best_fold", T.IntegerType()),
        T.StructField("cv_accuracy_best", T.DoubleType()),
        T.StructField("cv_accuracy_mean", T.DoubleType()),
        T.StructField("accuracy_2023", T.DoubleType()),
        T.StructField("error_2023", T.DoubleType()),
        T.StructField("model", T.StringType()),
    ]
)


def _finished_targets(spark: SparkSession, path: str) -> set[str]:
    try:
        return {r["target"] for r in spark.read.schema(METRIC_SCHEMA).parquet(path).select("target").collect()}
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return set()
        raise


def report_from_published_files(spark: SparkSession, files: dict[int, str], target: str = "vehicle_make",
                                period: int = 2023, settings: ForestSettings = PROJECT_SETTINGS, k: int = 8,
                                seed: int = 12345, out: str | None = None) -> DataFrame:
    """From published CSV files, one path per fiscal year, to a forest's error in year ``period``.

    All earlier years train: dictionaries are built and stored, the best of ``k`` folds' models is
    saved with them, and the tickets of ``period`` are scored. ``out`` receives the tickets,
    dictionaries and model; the order of the files' columns doesn't matter."""
    target = resolve_target(target)
    out = out or fresh_dir(spark, "published-report")
    published = reduce(DataFrame.unionByName, [read_published_extract(spark, p, y) for y, p in sorted(files.items())])
    published.write.parquet(f"{out}/tickets")
    rows = spark.read.parquet(f"{out}/tickets").select(*KEEP, *ATTRIBUTES)
    write_dictionary(build_dictionaries(rows.select(*ATTRIBUTES)), f"{out}/dictionaries")
    dictionary = read_dictionary(spark, f"{out}/dictionaries")

    encoded = encode(rows.where(F.col("fiscal_year") < period), dictionary, ATTRIBUTES)
    train = labelled_examples(encoded, target, ATTRIBUTES, KEEP)
    data = TargetData(target, dictionary, train, train.limit(0))
    folds, path = _train_best(spark, out, target, k, seed, settings, f"{out}/model", False, MAX_CONCURRENT_FITS, data)
    size = train.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("label").alias("classes")).head()
    best = folds.where("is_best").head()["fold"]
    scored = _scored_period(load_forest(spark, path), rows.where(F.col("fiscal_year") == period), period,
                            f"{out}/top_correct")
    return scored.select(
        "target", "period", F.lit(size["classes"]).cast("bigint").alias("n_classes"),
        F.lit(size["n"]).cast("bigint").alias("n_train"), "n_test", F.lit(best).cast("int").alias("best_fold"),
        "n_correct", "accuracy", "error", "error_text",
    )
