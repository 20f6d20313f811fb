"""Score ticket rows with a saved forest as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixforest.attributes import ATTRIBUTES
from tixforest.operators.dictionary import encode
from tixforest.operators.examples import labelled_examples
from tixforest.operators.forest import DEFAULT_SETTINGS, FittedForest, predict
from tixforest.plans.forests import fit_target, prepare
from tixforest.session import fresh_dir
from tixforest.sources.extracts import extract_files
from tixforest.sources.model_store import is_complete, load_forest, save_forest
from tixforest.streaming.sources import extract_stream, run_to_end

OUTPUT_COLUMNS = ("summons_number", "extracted_at", "label", "predicted_label")


def start_scoring(spark: SparkSession, source: str, bundle: FittedForest, out: str, checkpoint: str,
                  fiscal_year: int | None = None, files_per_batch: int | None = None, available_now: bool = True):
    """Start a stream that encodes arriving rows with the bundle's own dictionaries, scores them
    with its pipeline and appends ``label`` and ``predicted_label`` to the Parquet table ``out``."""
    keep = ("summons_number", "extracted_at", "fiscal_year")
    rows = extract_stream(spark, source, files_per_batch, fiscal_year).select(*keep, *ATTRIBUTES)
    encoded = encode(rows, bundle.dictionary, ATTRIBUTES)
    scored = predict(bundle, labelled_examples(encoded, bundle.target, ATTRIBUTES, keep))
    writer = scored.select(*OUTPUT_COLUMNS).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.outputMode("append").start(out)


def stream_score_arrivals(spark: SparkSession, folder: str, run_dir: str | None = None,
                          target: str = "plate_type") -> DataFrame:
    """Fit and save a default forest on FY2021-22, load it once, then score the FY2023 extract as
    a stream and return the scored table. A restart with the same ``run_dir`` reuses the saved model."""
    run_dir = run_dir or fresh_dir(spark, "stream-score")
    model_path = f"{run_dir}/model"
    if not is_complete(spark, model_path):
        data = prepare(spark, folder, target)
        save_forest(spark, fit_target(data, DEFAULT_SETTINGS), model_path, overwrite=True)
    bundle = load_forest(spark, model_path)
    query = start_scoring(spark, extract_files(folder, 2023), bundle, f"{run_dir}/scored", f"{run_dir}/checkpoint",
                          fiscal_year=2023)
    run_to_end(query)
    return spark.read.parquet(f"{run_dir}/scored").select(*[F.col(c) for c in OUTPUT_COLUMNS])
