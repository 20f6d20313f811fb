"""Ready-made jobs over a folder of tables (``documents``, ``pages``, ``embeddings``, ``labels``).

Each takes the session and the folder, runs one operator of this package over the whole table and
returns a row per document, page, vector or piece. Vocabulary files are looked for in the folder
that ``TOKENIZER_DIR`` names unless another one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixforest.llm.language_model import score_documents
from tixforest.llm.languages import identify_languages
from tixforest.llm.lines import remove_shared_lines
from tixforest.llm.near_duplicates import link_rows, store_with_row_keys
from tixforest.llm.packing import pack_documents
from tixforest.llm.quality import judge_quality
from tixforest.llm.ranked_search import search_documents
from tixforest.llm.sharding import shard_records
from tixforest.llm.similar_vectors import link_similar_vectors
from tixforest.llm.subwords import encode_documents
from tixforest.llm.templates import extract_main_text
from tixforest.llm.urls import judge_urls
from tixforest.llm.whitening import whiten_vectors
from tixforest.session import ensure_checkpoint_dir

BYTE_VOCABULARY = "byte_bpe_50k.json"
SUBWORD_MODEL = "piece_bpe_32k.model"

# Verdict, host and path; the longest fitting rule decides.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies; the first of a group is kept."""
    linked = link_rows(store_with_row_keys(table(spark, folder, "documents").select("doc_id", "text")))
    return linked.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return pack_documents(table(spark, folder, "documents"), vocabulary_file(BYTE_VOCABULARY, tokenizers))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page and its length."""
    texts = extract_main_text(table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal size in bytes, with equal texts next to each other."""
    ensure_checkpoint_dir(spark)
    text = F.coalesce("text", F.lit(""))
    records = table(spark, folder, "documents").select(
        F.col("doc_id").alias("id"),
        F.xxhash64(text).alias("key"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ).checkpoint()
    return shard_records(records).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's links to near copies with its label; the first of a group is kept."""
    linked = link_similar_vectors(table(spark, folder, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule or terms that decided it."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def document_subwords(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and checksums of each document's subword ids and of the text they decode to."""
    model = vocabulary_file(SUBWORD_MODEL, tokenizers)
    return encode_documents(table(spark, folder, "documents"), model, with_ids=False)


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the lines that ten or more sources share."""
    cleaned = remove_shared_lines(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "source", "text", "removed_lines")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line measures of each document and whether it reads like running text."""
    return judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document under a byte model and under word frequencies."""
    return score_documents(table(spark, folder, "documents"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return search_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from two thirds of those whose language is known."""
    return identify_languages(table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector along the eight components of largest variance, scaled to variance one."""
    return whiten_vectors(table(spark, folder, "embeddings"))
