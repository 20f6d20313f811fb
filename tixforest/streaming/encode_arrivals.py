"""Encode ticket rows as they arrive, against dictionaries fixed beforehand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixforest.attributes import ATTRIBUTES
from tixforest.operators.dictionary import encode
from tixforest.plans.dictionaries import latest_dictionary, write_dictionary_versioned
from tixforest.plans.inputs import training_dictionary
from tixforest.session import fresh_dir
from tixforest.sources.extracts import extract_files
from tixforest.streaming.sources import extract_stream, run_to_end

OUTPUT_COLUMNS = ("summons_number", "extracted_at") + tuple(f"{a}_id" for a in ATTRIBUTES)


def start_encoding(spark: SparkSession, source: str, dictionary: DataFrame, out: str, checkpoint: str,
                   fiscal_year: int | None = None, files_per_batch: int | None = None, available_now: bool = True):
    """Start a stream that appends encoded rows to the Parquet table ``out``. The dictionary is
    the static side of broadcast joins; the file sink and ``checkpoint`` make output exactly
    once across restarts."""
    rows = extract_stream(spark, source, files_per_batch, fiscal_year)
    encoded = encode(rows.select("summons_number", "extracted_at", *ATTRIBUTES), dictionary, ATTRIBUTES, suffix="_id")
    writer = encoded.select(*OUTPUT_COLUMNS).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.outputMode("append").start(out)


def stream_encode_arrivals(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Fix dictionaries from FY2021-22, then encode the FY2023 extract as a stream and return
    the encoded table once everything that has arrived is processed. A call with the ``run_dir`` of
    an earlier one goes on where that stopped, with the same dictionaries."""
    run_dir = run_dir or fresh_dir(spark, "stream-encode")
    store = f"{run_dir}/dictionary"
    if latest_dictionary(spark, store) is None:
        trained = training_dictionary(spark, folder).withColumn("added_in", F.lit(2022))
        write_dictionary_versioned(trained, store, version=1)
    dictionary = latest_dictionary(spark, store)[0].drop("added_in")
    query = start_encoding(spark, extract_files(folder, 2023), dictionary, f"{run_dir}/encoded",
                           f"{run_dir}/checkpoint", fiscal_year=2023)
    run_to_end(query)
    return spark.read.parquet(f"{run_dir}/encoded").select(*[F.col(c) for c in OUTPUT_COLUMNS])
