"""Random-forest pipelines over labelled examples.

A fitted forest is a ``pyspark.ml`` ``PipelineModel`` of four stages:

1. a label indexer that numbers the label ids by falling frequency (ties by their text, so
   ``"10.0"`` comes before ``"2.0"``); unseen labels map to an extra index that is never
   predicted, so they always count as wrong;
2. a feature indexer that treats a slot with at most ``max_categories`` distinct values as
   categorical (0.0 first if present, the rest ascending) and leaves the others continuous;
3. the random forest classifier itself;
4. a decoder from class index back to the label id.

Predictions therefore come back in the same numbering as the label (dictionary ids), and are
compared only within it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorIndexer, VectorIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tixforest.operators.examples import with_vector
from tixforest.operators.tree_growing import grow_forest
from tixforest.operators.tree_scoring import winning_class


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyper-parameters. Defaults are the project's own settings."""

    num_trees: int = 96
    max_depth: int = 5
    max_bins: int = 128
    impurity: str = "gini"
    feature_subset: str = "auto"
    seed: int = 12345
    max_categories: int = 4
    bootstrap: bool = True
    subsampling_rate: float = 1.0
    max_memory_mb: int = 256
    cache_node_ids: bool = False

    def as_dict(self) -> dict:
        return asdict(self)


# The project's settings: 96 trees of depth 5 with 128 bins.
PROJECT_SETTINGS = ForestSettings()
# Spark's defaults for a forest: 20 trees of depth 5 with 32 bins.
DEFAULT_SETTINGS = ForestSettings(num_trees=20, max_bins=32)


@dataclass
class FittedForest:
    """A fitted pipeline plus what is needed to score raw tickets with it again."""

    model: PipelineModel
    labels: list[str]
    target: str
    feature_names: list[str]
    settings: ForestSettings
    dictionary: DataFrame | None = field(default=None, repr=False)
    n_train: int | None = None
    winning_class: Callable | None = field(default=None, repr=False)

    @property
    def forest(self) -> RandomForestClassificationModel:
        return self.model.stages[2]

    @property
    def feature_indexer(self) -> VectorIndexerModel:
        return self.model.stages[1]

    @property
    def label_ids(self) -> list[float]:
        return [float(x) for x in self.labels]

    @property
    def n_classes(self) -> int:
        """Distinct labels seen in training (the extra unseen-label class is not counted)."""
        return len(self.labels)

    def depth_reached(self) -> int:
        return max((t.depth for t in self.forest.trees), default=0)

    def importances(self) -> list[float]:
        return list(self.forest.featureImportances.toArray())


# A forest pass emits statistics for every node it grows (bins x classes x sampled features) from
# each partition, so few and large partitions keep that shuffle small. The layout follows the row
# count alone: the same tickets give the same trees on every machine.
ROWS_PER_FIT_PARTITION = 50_000
MAX_ROWS_PER_FIT_PARTITION = 500_000
SPREAD_PARTITIONS = 8

# Up to so many counts per node and feature, and so many rows, Spark's own forest classifier is used.
MAX_DENSE_COUNTS = 1 << 15
MAX_DENSE_ROWS = 1_000_000
# With more classes, scoring adds up only those that can win.
MAX_SUMMED_CLASSES = 256

# Heap of an executor that one fit may count on while others run beside it.
HEAP_MB_PER_FIT = 1024
MAX_CONCURRENT_FITS = 8


def _memory_mb(text: str) -> int:
    """Size in MiB of a Spark memory setting such as '512m', '4g' or '1024' (MiB)."""
    text = text.strip().lower().rstrip("b")
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    if text and text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(float(text))


def executor_memory_mb(spark) -> int:
    """Heap of one executor. In local mode that is the running JVM's own limit, which may come from
    the command line or the machine rather than from the session's settings."""
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        return sc._jvm.java.lang.Runtime.getRuntime().maxMemory() >> 20
    return _memory_mb(sc.getConf().get("spark.executor.memory", "1g"))


def fit_parallelism(spark, requested: int = MAX_CONCURRENT_FITS, n_rows: int = 0) -> int:
    """How many forests to fit at once: ``requested``, or fewer on small executors. Where a forest over
    ``n_rows`` keeps every core busy, only a second one fills the gaps between its jobs; more would
    just hold more rows in memory. It changes only how long the fits take, never their trees."""
    if fit_partitions(n_rows) > spark.sparkContext.defaultParallelism:
        requested = min(requested, 2)
    return int(max(1, min(requested, executor_memory_mb(spark) // HEAP_MB_PER_FIT)))


def fit_partitions(n_rows: int) -> int:
    """Partitions of a training table: one for a small table, eight for a middling one, and then
    as many as keep each of them within ``MAX_ROWS_PER_FIT_PARTITION`` rows."""
    spread = min(-(-n_rows // ROWS_PER_FIT_PARTITION), SPREAD_PARTITIONS)
    return max(1, spread, -(-n_rows // MAX_ROWS_PER_FIT_PARTITION))


def needs_sparse_counts(settings: ForestSettings, n_classes: int, n_rows: int) -> bool:
    """Whether Spark's own classifier would send mostly zeros between tasks, or hold too much beside each row."""
    usual = (settings.impurity, settings.feature_subset, settings.bootstrap) == ("gini", "auto", True)
    small_bins = settings.max_bins <= 256 and settings.max_categories <= 8
    return usual and small_bins and (n_classes * settings.max_bins > MAX_DENSE_COUNTS or n_rows > MAX_DENSE_ROWS)


def placed_examples(examples: DataFrame) -> DataFrame:
    """``label``, ``features`` and ``place``, a hash of the whole row. Keys that the examples carry
    spread equal examples over the partitions."""
    return examples.select(
        F.col("label").cast("double").alias("label"), "features", F.xxhash64(*examples.columns).alias("place")
    )


def fit_forest(
    examples: DataFrame,
    settings: ForestSettings = PROJECT_SETTINGS,
    target: str = "label",
    feature_names: list[str] | None = None,
    dictionary: DataFrame | None = None,
    n_rows: int | None = None,
) -> FittedForest:
    """Fit the four-stage pipeline on examples with ``label`` (double) and ``features``
    (``array<double>``).

    The rows are dealt by ``placed_examples`` and sorted within partitions, so the trees depend on
    neither the input's order nor the machine. The table is persisted for the passes of the
    indexers and the forest. Callers that know ``n_rows`` save the count."""
    placed = placed_examples(examples)
    if n_rows is None:
        placed = placed.persist(StorageLevel.MEMORY_AND_DISK)
        n_rows = placed.count()
    # Many rows are sorted by their hash, which takes a fraction of the time.
    order = ["place"] if n_rows > MAX_DENSE_ROWS else ["label", "features"]
    laid_out = placed.repartition(fit_partitions(n_rows), "place").sortWithinPartitions(*order).drop("place")
    # Vectors would take as much room again as the features they are made from.
    laid_out = laid_out.persist(StorageLevel.MEMORY_AND_DISK)
    train = with_vector(laid_out)
    try:
        label_indexer = StringIndexer(
            inputCol="label",
            outputCol="label_index",
            stringOrderType="frequencyDesc",
            handleInvalid="keep",
        ).fit(train)
        labels = list(label_indexer.labelsArray[0])
        forest = RandomForestClassifier(
            labelCol="label_index",
            featuresCol="indexed_features",
            numTrees=settings.num_trees,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            impurity=settings.impurity,
            featureSubsetStrategy=settings.feature_subset,
            seed=settings.seed,
            bootstrap=settings.bootstrap,
            subsamplingRate=settings.subsampling_rate,
            maxMemoryInMB=settings.max_memory_mb,
            cacheNodeIds=settings.cache_node_ids,
        )
        feature_indexer = VectorIndexer(
            inputCol="feature_vector",
            outputCol="indexed_features",
            maxCategories=settings.max_categories,
            handleInvalid="keep",
        ).fit(train)
        indexed = feature_indexer.transform(label_indexer.transform(train))
        if needs_sparse_counts(settings, len(labels), n_rows):
            # One more value and class than seen, for those met only after training.
            categories = {int(i): len(m) + 1 for i, m in feature_indexer.categoryMaps.items()}
            grown = grow_forest(indexed, forest, n_rows, len(labels) + 1, categories)
        else:
            grown = forest.fit(indexed)
        decoder = IndexToString(inputCol="prediction", outputCol="predicted_text", labels=labels)
        model = PipelineModel([label_indexer, feature_indexer, grown, decoder])
    finally:
        laid_out.unpersist()
        placed.unpersist()
    names = feature_names or [f"f{i + 1}" for i in range(_width(examples))]
    return FittedForest(model, labels, target, names, settings, dictionary, n_rows)


def _width(examples: DataFrame) -> int:
    row = examples.select(F.size("features").alias("n")).head()
    return int(row["n"]) if row else 0


def predict(fitted: FittedForest | PipelineModel, examples: DataFrame, keep_vectors: bool = False) -> DataFrame:
    """Score examples: adds ``prediction`` (class index), ``predicted_label`` (decoded label id)
    and ``confidence`` (highest class probability). The wide score vectors are dropped unless
    ``keep_vectors``, so they are never cached or shuffled by accident."""
    if isinstance(fitted, FittedForest) and fitted.n_classes > MAX_SUMMED_CLASSES and not keep_vectors:
        return _predict_many_classes(fitted, examples)
    model = fitted.model if isinstance(fitted, FittedForest) else fitted
    scored = model.transform(with_vector(examples))
    scored = scored.withColumn("predicted_label", F.col("predicted_text").cast("double")).withColumn(
        "confidence", F.array_max(vector_to_array(F.col("probability")))
    )
    drop = ["feature_vector", "indexed_features", "label_index", "predicted_text"]
    if not keep_vectors:
        drop += ["rawPrediction", "probability"]
    return scored.drop(*drop)


def _predict_many_classes(fitted: FittedForest, examples: DataFrame) -> DataFrame:
    if fitted.winning_class is None:
        fitted.winning_class = winning_class(fitted.forest, examples.sparkSession)
    indexed = fitted.feature_indexer.transform(with_vector(examples))
    scored = indexed.withColumn("_won", fitted.winning_class(vector_to_array("indexed_features")))
    label = F.get(F.array(*[F.lit(x) for x in fitted.label_ids]), F.col("_won.prediction").cast("int"))
    return scored.select(*examples.columns, "_won.prediction", label.alias("predicted_label"), "_won.confidence")


def class_probabilities(fitted: FittedForest, scored: DataFrame, keep: list[str]) -> DataFrame:
    """One row per scored row and label seen in training: ``keep`` columns, ``class_label``
    (the class's label id) and ``probability``. ``scored`` must come from ``predict(...,
    keep_vectors=True)``. The extra unseen-label class is left out."""
    labels = F.array(*[F.lit(x) for x in fitted.label_ids])
    n = len(fitted.labels)
    exploded = scored.select(*keep, F.posexplode(vector_to_array(F.col("probability"))).alias("_pos", "probability"))
    return exploded.where(F.col("_pos") < n).select(
        *keep, F.element_at(labels, F.col("_pos") + 1).alias("class_label"), "probability"
    )

