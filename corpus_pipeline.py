"""From raw documents to packed training sequences.

Four stages run one after the other, each over everything that the one before has kept: turn away
documents that don't read like running text, take out lines that many sources share, keep one
document of each group of near copies, and pack the rest into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixforest.llm.lines import remove_shared_lines
from tixforest.llm.near_duplicates import link_rows, store_with_row_keys
from tixforest.llm.packing import pack_documents
from tixforest.llm.quality import keep_readable
from tixforest.llm.queries import BYTE_VOCABULARY, table, vocabulary_file
from tixforest.session import fresh_dir

# Up to this many keys of copies (about 50 MB) go to every task, so that no text has to move to meet them.
MAX_BROADCAST_KEYS = 2_000_000


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose lines are mostly content; null and very short texts go."""
    return keep_readable(docs, table(spark, sf_dir, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that ten or more sources share; ``n_chars`` follows the text."""
    # The row travels as one column, so that none of its names can clash with the operator's.
    cleaned = remove_shared_lines(docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("doc")))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return cleaned.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without near copies of an earlier one."""
    rows = store_with_row_keys(docs.select(F.struct(*docs.columns).alias("doc")))
    linked = link_rows(rows.select("row_key", "doc.doc_id", "doc.text"))
    copies = linked.where(~F.col("kept")).select("row_key").checkpoint()
    if copies.count() <= MAX_BROADCAST_KEYS:
        copies = F.broadcast(copies)
    return rows.join(copies, "row_key", "left_anti").select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return pack_documents(docs, vocabulary_file(BYTE_VOCABULARY))


STAGES = [
    ("quality rules", keep_good_text),
    ("line deduplication", drop_shared_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``, storing each one's result for the next.

    A stored result is removed as soon as the next stage has written its own; the last one stays,
    as the returned rows are read from it.
    """
    docs, read_from = table(spark, sf_dir, "documents"), None
    for _, stage in STAGES:
        stored = fresh_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
        if read_from:
            made_here = spark._jvm.org.apache.hadoop.fs.Path(read_from)
            made_here.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made_here, True)
        read_from = stored
    return docs
