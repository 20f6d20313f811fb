"""Names that are one typing error apart, found without comparing all pairs.

Leaving out one character of each name gives its neighbourhood. Two names of equal length that differ
in one character agree once that character is left out of both; if one has a character more, leaving
it out gives the other. So near names meet in an equality join on what is left, and names
that share nothing are never compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_name(name: Column) -> Column:
    """Without white space at the ends, inner runs of it as one space, in upper case. White space is
    Unicode's, which includes the no-break space."""
    spaced = F.regexp_replace(name, r"\p{IsWhite_Space}+", " ")
    return F.upper(F.btrim(spaced, F.lit(" ")))


def _digits(name: Column) -> Column:
    return F.regexp_replace(name, "[^0-9]", "")


def _initials(name: Column) -> Column:
    """A name's words of one character, in order."""
    return F.array_join(F.filter(F.split(name, " "), lambda word: F.length(word) == 1), " ")


def one_error_apart(names: DataFrame) -> DataFrame:
    """``rare_name, common_name, n_rare, n_common`` for each pair of distinct names, given as ``name`` and
    ``n``, that inserting, deleting or replacing one character makes equal.

    Names that differ in their digits or one-character words mean different places (12 ST, 13 ST) and
    are no pair. The rarer name comes first; on a tie the later one in byte order."""
    # What must agree is part of the join key, so buckets of numbered streets don't multiply.
    keyed = names.select("name", "n", F.xxhash64(_digits(F.col("name")), _initials(F.col("name"))).alias("same"))

    def without(i: Column) -> Column:
        name = F.col("name")
        return F.xxhash64(F.concat(F.substring(name, F.lit(1), i), F.substring(name, i + 2, F.length(name))))

    # An empty name has no character to leave out.
    places = F.when(F.length("name") > 0, F.sequence(F.lit(0), F.length("name") - 1)).otherwise(F.array().cast("array<int>"))
    left = keyed.withColumn("left", F.transform(places, without))
    replaced = left.select("name", "n", "same", F.posexplode("left").alias("place", "rest"))
    shorter = keyed.select("name", "n", "same", F.xxhash64("name").alias("rest"))
    longer = left.select("name", "n", "same", F.explode(F.array_distinct("left")).alias("rest"))

    def pairs(a: DataFrame, b: DataFrame, on: list[str]) -> DataFrame:
        b = b.withColumnsRenamed({"name": "other", "n": "n_other"})
        return a.join(b, on).select("name", "n", "other", "n_other")

    found = pairs(replaced, replaced, ["same", "place", "rest"]).where(F.col("name") < F.col("other"))
    found = found.unionByName(pairs(longer, shorter, ["same", "rest"]))
    # Equal hashes of different texts are possible, so the distance decides.
    found = found.where(F.levenshtein("name", "other", 1) == 1)
    rare_first = (F.col("n") < F.col("n_other")) | ((F.col("n") == F.col("n_other")) & (F.col("name") > F.col("other")))
    one, two = F.struct(F.col("name"), F.col("n")), F.struct(F.col("other").alias("name"), F.col("n_other").alias("n"))
    return found.select(
        F.when(rare_first, one).otherwise(two).alias("rare"), F.when(rare_first, two).otherwise(one).alias("common")
    ).select(F.col("rare.name").alias("rare_name"), F.col("common.name").alias("common_name"),
             F.col("rare.n").alias("n_rare"), F.col("common.n").alias("n_common"))
