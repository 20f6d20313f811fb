"""Removing boilerplate lines: those that many different sites carry.

A line's spread is the number of distinct sites with it. Sites are counted by HyperLogLog
sketches, one per line, which merge in the shuffle's partial aggregates, so a line on very many
documents stays small. Only lines whose estimate is near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tixforest.session import ensure_checkpoint_dir

MIN_SITES = 10
SKETCH_BITS = 8
# Three standard errors of a sketch with 2^8 registers.
MARGIN = 0.2


def remove_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The documents without lines that at least ``min_sites`` distinct sources carry.

    Lines end at a line feed and are compared without white space at their ends. All other lines
    stay as they are, in order; blank lines always stay. ``removed_lines`` is added; every row
    stays, even when nothing is left of its text. A null text stays null, and rows without a
    source don't add to any line's spread. Ids may be null or repeat. A column that is already called
    ``removed_lines`` is replaced; all others are carried along.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    columns = [c for c in docs.columns if c != "removed_lines"]
    # Rows meet their shared lines by a hash. Should two rows have the same one, each also sees the other's
    # shared lines, which changes nothing: a shared line goes wherever it is.
    row = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text"))
    docs = docs.select(row.alias("row"), F.struct(*columns).alias("doc"))
    lines = docs.select(
        "row", "doc.source", F.explode(F.transform(F.split("doc.text", "\n"), _key)).alias("line")
    ).where("line is not null")
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("source", F.lit(SKETCH_BITS))).alias("sites")
    ).where(F.col("sites") >= (1 - MARGIN) * min_sites).checkpoint()
    clear = F.col("sites") > (1 + MARGIN) * min_sites
    counted = (
        lines.join(spread.where(~clear), "line", "left_semi")
        .groupBy("line").agg(F.count_distinct("source").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    shared = spread.where(clear).select("line").union(counted.select("line"))
    found = lines.join(shared, "line", "left_semi").groupBy("row").agg(
        F.collect_set("line").alias("shared")
    ).checkpoint()
    kept = F.filter(F.split("doc.text", "\n"), lambda x: ~F.coalesce(F.array_contains("shared", _key(x)), F.lit(False)))
    cleaned = docs.join(found, "row", "left").withColumn("kept_lines", F.when(F.col("shared").isNotNull(), kept))
    removed = F.size(F.split("doc.text", "\n")) - F.size("kept_lines")
    return cleaned.select(
        *(F.coalesce(F.array_join("kept_lines", "\n"), "doc.text").alias("text") if c == "text" else F.col("doc")[c].alias(c)
          for c in columns),
        F.when(F.col("shared").isNotNull(), removed).otherwise(0).alias("removed_lines"),
    )


def _key(line: Column) -> Column:
    """A hash of the line without white space at its ends; null for a blank one."""
    bare = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(bare != "", F.xxhash64(bare))
