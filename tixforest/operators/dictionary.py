"""Value dictionaries: one dense id per distinct raw value of each attribute.

A dictionary is a long table ``(attribute, value, id)``. Values are compared byte for byte
(case, spaces and Unicode are kept) and null is an entry of its own. Ids run from 0 without gaps
per attribute: null first, then ascending binary (UTF-8 byte) order, which is Spark's default
string order. Encoding is a left join of each attribute column on its dictionary with null-safe
equality; values the dictionary lacks get -1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tixforest.attributes import ATTRIBUTES
from tixforest.operators.ranking import number_rows
from tixforest.sources.dictionary_store import DictionaryConflict

MISSING_ID = -1

# Broadcast dictionaries of one job may take this many bytes together; the others are joined with a
# shuffle, where adaptive execution splits skewed values.
BROADCAST_BYTES = 256 << 20
ENTRY_BYTES = 64  # what an entry takes in a hash table besides its text


def attribute_values(tickets: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """One row per ticket and attribute: ``(attribute, value)``, all rows and nulls kept."""
    stacked = tickets.select(*[F.col(a).cast("string").alias(a) for a in attributes])
    return stacked.unpivot([], list(attributes), "attribute", "value")


def distinct_values(tickets: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Distinct ``(attribute, value)`` pairs; partial aggregation runs before the shuffle."""
    return attribute_values(tickets, attributes).distinct()


def number_values(values: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Give distinct ``(attribute, value)`` rows dense ids: null first, then byte order."""
    return number_rows(
        values,
        order=[F.col("value").asc_nulls_first()],
        groups=["attribute"],
        out="id",
        num_partitions=num_partitions,
        materialize=True,
    )


def build_dictionaries(
    tickets: DataFrame, attributes: Sequence[str] = ATTRIBUTES, num_partitions: int | None = None
) -> DataFrame:
    """The dictionary of every attribute over all given tickets: ``(attribute, value, id)``."""
    return number_values(distinct_values(tickets, attributes), num_partitions)


def entry_sizes(dictionary: DataFrame) -> dict[str, int]:
    """Bytes that each attribute's entries take in memory. A value held twice would duplicate rows
    in a join, so it raises ``DictionaryConflict``."""
    per_value = dictionary.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n"))
    size = F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint") + ENTRY_BYTES
    found = per_value.groupBy("attribute").agg(F.sum(size).alias("size"), F.max("n").alias("n")).collect()
    repeated = sorted(str(r["attribute"]) for r in found if r["n"] > 1)
    if repeated:
        raise DictionaryConflict(f"dictionary holds repeated values of {', '.join(repeated)}")
    return {r["attribute"]: r["size"] for r in found}


def broadcastable(sizes: dict[str, int], attributes: Sequence[str], limit: int) -> set[str]:
    """The attributes, smallest first, whose entries stay within ``limit`` bytes together."""
    chosen, total = set(), 0
    for a in sorted(set(attributes), key=lambda a: (sizes.get(a, 0), a)):
        total += sizes.get(a, 0)
        if total <= limit:
            chosen.add(a)
    return chosen


def _attribute_entries(dictionary: DataFrame, attribute: str, value_col: str, id_col: str) -> DataFrame:
    return dictionary.where(F.col("attribute") == F.lit(attribute)).select(
        F.col("value").alias(value_col), F.col("id").cast("bigint").alias(id_col)
    )


def lookup(
    df: DataFrame,
    column: str,
    dictionary: DataFrame,
    attribute: str | None = None,
    out: str | None = None,
    broadcast_limit: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add the id of ``column``'s value (``out``, default ``<column>_id``); -1 when absent.

    Null matches the null entry if the dictionary has one. The row count never changes and a
    dictionary that holds a value twice is rejected. The attribute's entries are broadcast only up
    to ``broadcast_limit`` bytes.
    """
    attribute = attribute or column
    out = out or f"{column}_id"
    encoded = encode(df, dictionary, [column], suffix="_lk",
                     broadcast_limit=broadcast_limit, attribute_names={column: attribute})
    return encoded.withColumnRenamed(f"{column}_lk", out)


def encode(
    df: DataFrame,
    dictionary: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    suffix: str = "",
    broadcast_limit: int = BROADCAST_BYTES,
    attribute_names: dict[str, str] | None = None,
) -> DataFrame:
    """Replace each attribute by its id (``suffix=''``) or add ``<attribute><suffix>`` columns.

    All lookups go into one plan: with broadcast dictionaries that is a single stage of hash
    joins over the tickets and no shuffle of the ticket rows. The sizes are
    checked first; dictionaries beyond ``broadcast_limit`` bytes together are joined by shuffle.
    Values the dictionary lacks get -1; null gets the null entry's id, if there is one.
    ``attribute_names`` maps a column to the dictionary attribute it is looked up in, when the
    two names differ.
    """
    names = attribute_names or {}
    small = broadcastable(entry_sizes(dictionary), [names.get(a, a) for a in attributes], broadcast_limit)
    out = df
    ids = {}
    for i, a in enumerate(attributes):
        value, ident = f"_ev{i}", f"_eid{i}"
        entries = _attribute_entries(dictionary, names.get(a, a), value, ident)
        if names.get(a, a) in small:
            out = out.join(F.broadcast(entries), out[a].eqNullSafe(entries[value]), "left")
            ids[a] = F.coalesce(F.col(ident), F.lit(MISSING_ID).cast("bigint"))
        else:
            out, ids[a] = _shuffle_lookup(out, a, names.get(a, a), dictionary, entries, value, ident, df.columns)
    if suffix == "":
        cols = [ids[c].alias(c) if c in ids else F.col(c) for c in df.columns]
    else:
        cols = [F.col(c) for c in df.columns] + [ids[a].alias(f"{a}{suffix}") for a in attributes]
    return out.select(*cols)


NULL_SALTS = 1024  # rows with a null value are spread over this many join keys


def _shuffle_lookup(out: DataFrame, a: str, attribute: str, dictionary: DataFrame, entries: DataFrame, value: str,
                    ident: str, row_columns: list[str]):
    """Shuffle join for a dictionary too large to broadcast. Null values never take part in the
    join (their id is the null entry's, looked up once), and their join keys are salted so a
    mostly-null column does not pile into one task; skewed non-null values are split by
    adaptive execution's skew-join handling."""
    null_row = dictionary.where((F.col("attribute") == attribute) & F.col("value").isNull()).select("id").head()
    null_id = int(null_row["id"]) if null_row is not None else MISSING_ID
    key, is_null = f"{value}_k", f"{value}_n"
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in row_columns]), F.lit(NULL_SALTS)).cast("string")
    left = out.withColumn(is_null, F.col(a).isNull()).withColumn(
        key, F.when(F.col(a).isNull(), salt).otherwise(F.col(a))
    )
    right = entries.where(F.col(value).isNotNull()).withColumn(f"{is_null}_r", F.lit(False))
    cond = (left[key] == right[value]) & (left[is_null] == right[f"{is_null}_r"])
    joined = left.join(right, cond, "left").drop(key, f"{is_null}_r")
    ident_col = F.when(F.col(is_null), F.lit(null_id).cast("bigint")).otherwise(
        F.coalesce(F.col(ident), F.lit(MISSING_ID).cast("bigint")))
    return joined, ident_col


def decode(
    encoded: DataFrame,
    dictionary: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    broadcast_limit: int = BROADCAST_BYTES,
) -> DataFrame:
    """Replace each attribute id by its raw value; -1 and unknown ids decode to null.
    In shuffle joins, rows without an id are spread over many keys that no entry has."""
    small = broadcastable(entry_sizes(dictionary), attributes, broadcast_limit)
    salt = -1 - F.pmod(F.xxhash64(*encoded.columns), F.lit(NULL_SALTS))
    out = encoded
    for a in attributes:
        tmp_v, tmp_id = f"_dec_v_{a}", f"_dec_id_{a}"
        entries = _attribute_entries(dictionary, a, tmp_v, tmp_id)
        if a in small:
            out = out.join(F.broadcast(entries), out[a] == entries[tmp_id], "left")
        else:
            keyed = out.withColumn("_dec_key", F.when(F.col(a) >= 0, F.col(a)).otherwise(salt))
            out = keyed.join(entries, keyed["_dec_key"] == entries[tmp_id], "left").drop("_dec_key")
        out = out.withColumn(a, F.col(tmp_v)).drop(tmp_v, tmp_id)
    return out


def extend_dictionary(
    dictionary: DataFrame, new_tickets: DataFrame, attributes: Sequence[str] = ATTRIBUTES, added_in: int | None = None
) -> DataFrame:
    """Append values of ``new_tickets`` that the dictionary lacks, without renumbering.

    New values of an attribute with ``n`` entries get ids ``n, n+1, ...`` (null first, then byte
    order). Existing rows are returned unchanged. Running it again with the same tickets adds
    nothing. With ``added_in`` the rows gain that column for the new entries (existing rows
    keep theirs, or null).
    """
    seen = dictionary.select("attribute", "value")
    fresh = _anti_join_values(distinct_values(new_tickets, attributes), seen)
    numbered = number_values(fresh)
    sizes = dictionary.groupBy("attribute").agg(F.max("id").alias("_max"))
    appended = numbered.join(F.broadcast(sizes), on="attribute", how="left").select(
        "attribute", "value", (F.col("id") + F.coalesce(F.col("_max") + 1, F.lit(0))).cast("bigint").alias("id")
    )
    if added_in is not None:
        if "added_in" not in dictionary.columns:
            dictionary = dictionary.withColumn("added_in", F.lit(None).cast("int"))
        appended = appended.withColumn("added_in", F.lit(int(added_in)))
        return dictionary.select("attribute", "value", "id", "added_in").unionByName(appended)
    return dictionary.select("attribute", "value", "id").unionByName(appended)


def _anti_join_values(values: DataFrame, seen: DataFrame) -> DataFrame:
    """``values`` rows whose (attribute, value) is not in ``seen``; null equals null."""
    s = seen.select(F.col("attribute").alias("_sa"), F.col("value").alias("_sv"))
    cond = (values["attribute"] == s["_sa"]) & values["value"].eqNullSafe(s["_sv"])
    return values.join(s, cond, "left_anti")
