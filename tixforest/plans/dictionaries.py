"""Jobs that build, store, check, extend and apply value dictionaries."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixforest.attributes import ATTRIBUTES
from tixforest.operators.dictionary import (
    build_dictionaries,
    decode,
    encode,
    extend_dictionary,
    lookup,
)
from tixforest.operators.ranking import number_rows
from tixforest.plans.inputs import all_year_dictionary, holdout_tickets, tickets, training_dictionary, training_tickets
from tixforest.session import fresh_dir
from tixforest.sources.dictionary_store import (
    check_attributes,
    read_dictionary,
    repeated_entries,
    split_conflicts,
    write_dictionary,
)
from tixforest.sources.extracts import TICKET_COLUMNS

_LOG_SCHEMA = "version int, folder string"


def build_value_dictionaries(spark: SparkSession, folder: str, out: str | None = None,
                             overwrite: bool = False) -> DataFrame:
    """Build the dictionary of every attribute over all three yearly extracts, store it as one
    folder per attribute (failing if it exists unless ``overwrite``) and return it as stored."""
    out = out or fresh_dir(spark, "dictionaries")
    write_dictionary(all_year_dictionary(spark, folder), out, "overwrite" if overwrite else "errorifexists")
    return read_dictionary(spark, out, check=False)


def training_only_dictionaries(spark: SparkSession, folder: str, out: str | None = None,
                               overwrite: bool = False) -> DataFrame:
    """Dictionaries from FY2021-22 only, so FY2023 can be encoded without having been seen."""
    out = out or fresh_dir(spark, "training-dictionaries")
    write_dictionary(training_dictionary(spark, folder), out, "overwrite" if overwrite else "errorifexists")
    return read_dictionary(spark, out, check=False)


def dictionary_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the all-year dictionaries and read them back by position, rejecting repeats."""
    out = fresh_dir(spark, "dictionaries")
    write_dictionary(all_year_dictionary(spark, folder), out)
    return read_dictionary(spark, out, check=True)


def _presence(spark: SparkSession, folder: str) -> DataFrame:
    """Per attribute and distinct value: rows in the training years and in FY2023."""
    vals = attribute_values_with_year(tickets(spark, folder))
    return vals.groupBy("attribute", "value").agg(
        F.count_if(F.col("fiscal_year") < 2023).alias("n_train_rows"),
        F.count_if(F.col("fiscal_year") == 2023).alias("n_2023_rows"),
    )


def attribute_values_with_year(df: DataFrame) -> DataFrame:
    """``(fiscal_year, attribute, value)``, one row per ticket and attribute."""
    return df.select("fiscal_year", *ATTRIBUTES).unpivot(["fiscal_year"], list(ATTRIBUTES), "attribute", "value")


def dictionary_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Entries per attribute over all years and over the training years, the FY2023 values new
    to the training dictionaries, whether null occurs, and whether the attribute has at most
    four training values (and so is a categorical feature)."""
    vals = attribute_values_with_year(tickets(spark, folder))
    per_value = vals.groupBy("attribute", "value").agg(
        F.max(F.col("fiscal_year") < 2023).alias("in_train"),
        F.max(F.col("fiscal_year") == 2023).alias("in_2023"),
    )
    sizes = per_value.groupBy("attribute").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_all"),
        F.count_if("in_train").cast("bigint").alias("n_train"),
        F.count_if(~F.col("in_train") & F.col("in_2023")).cast("bigint").alias("n_new_2023"),
        F.max(F.col("value").isNull()).alias("has_null"),
    )
    return sizes.withColumn("categorical", F.col("n_train") <= 4)


def dense_ids_high_cardinality(spark: SparkSession, folder: str, column: str = "plate_id") -> DataFrame:
    """Dense ids for a near-unique column (plate ids) in byte order, null first, with the rows
    holding each value. The numbering is spread over range partitions, never one task."""
    counts = tickets(spark, folder).groupBy(F.col(column).alias(column)).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows")
    )
    numbered = number_rows(counts, order=[F.col(column).asc_nulls_first()], out="id")
    return numbered.select(column, "id", "n_rows")


def unseen_values_report(spark: SparkSession, folder: str) -> DataFrame:
    """FY2023 values, per attribute, that never occur in FY2021-22, with their FY2023 rows and
    share of all FY2023 rows. Case or spacing variants of known values count as unseen."""
    presence = _presence(spark, folder)
    # Every FY2023 row holds one value of each attribute, so the per-attribute sum is the total.
    totals = presence.groupBy("attribute").agg(F.sum("n_2023_rows").alias("_total"))
    unseen = presence.where((F.col("n_train_rows") == 0) & (F.col("n_2023_rows") > 0))
    return unseen.join(F.broadcast(totals), "attribute").select(
        "attribute",
        "value",
        F.col("n_2023_rows").cast("bigint").alias("n_rows"),
        (F.col("n_2023_rows") / F.col("_total")).alias("share"),
    )


def lookup_single_attribute(spark: SparkSession, folder: str, attribute: str = "vehicle_color") -> DataFrame:
    """FY2023 values of one attribute with their id in the training-year dictionary, -1 if absent."""
    if attribute not in ATTRIBUTES:
        raise ValueError(f"unknown attribute {attribute!r}")
    dictionary = build_dictionaries(training_tickets(spark, folder).select(attribute), [attribute])
    rows = holdout_tickets(spark, folder).select("summons_number", F.col(attribute))
    return lookup(rows, attribute, dictionary, attribute=attribute, out="id").select(
        "summons_number", F.col(attribute).alias("value"), "id"
    )


def encode_all_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticket row with its ten attributes replaced by all-year dictionary ids; the other
    columns pass through unchanged."""
    rows = tickets(spark, folder)
    encoded = encode(rows, all_year_dictionary(spark, folder), ATTRIBUTES)
    passthrough = [c for c in TICKET_COLUMNS if c not in ("fiscal_year", "summons_number") and c not in ATTRIBUTES]
    return encoded.select("fiscal_year", "summons_number", *ATTRIBUTES, *passthrough)


def decode_encoded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """FY2023 rows encoded with training-year dictionaries, then decoded back to raw values;
    values unseen in training come back as null."""
    dictionary = training_dictionary(spark, folder)
    encoded = encode(holdout_tickets(spark, folder).select("summons_number", *ATTRIBUTES), dictionary)
    return decode(encoded, dictionary).select("summons_number", *ATTRIBUTES)


def validate_prior_dictionary(spark: SparkSession, folder: str, table: str = "prior_dictionary") -> DataFrame:
    """Every (attribute, value) that an imported dictionary holds more than once. An empty
    result means the dictionary may be used."""
    prior = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
    return repeated_entries(prior.select("attribute", "value", F.col("id").cast("bigint")))


def encode_with_prior_dictionary(spark: SparkSession, folder: str, table: str = "prior_dictionary",
                                 quarantine_out: str | None = None) -> DataFrame:
    """Encode FY2023 tickets with an imported dictionary, keeping its ids. Entries held more than
    once are set aside in a quarantine table and their values encode as -1; a dictionary naming
    an attribute outside the ten is rejected."""
    prior = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").select(
        "attribute", "value", F.col("id").cast("bigint")
    )
    check_attributes(prior, ATTRIBUTES)
    usable, quarantined = split_conflicts(prior)
    quarantined.write.parquet(quarantine_out or fresh_dir(spark, "dictionary-quarantine"))
    encoded = encode(holdout_tickets(spark, folder).select("summons_number", *ATTRIBUTES), usable,
                     ATTRIBUTES, suffix="_id")
    return encoded.select("summons_number", *[f"{a}_id" for a in ATTRIBUTES])


def extend_dictionary_with_new_year(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Start from the training-year dictionaries, store them, then merge in the FY2023 values they
    lack with ids after the existing ones. Existing ids never change, and merging the same year
    again adds nothing. Returns the merged dictionary with ``added_in``."""
    store = store or fresh_dir(spark, "dictionary-store")
    if latest_dictionary(spark, store) is None:
        base = training_dictionary(spark, folder).withColumn("added_in", F.lit(2022))
        write_dictionary_versioned(base, store, version=1)
    return merge_new_year(spark, store, holdout_tickets(spark, folder), 2023)


def write_dictionary_versioned(dictionary: DataFrame, store: str, version: int) -> None:
    """Store a dictionary as version ``version`` of ``store`` and record its folder in the store's
    log. Readers take the highest logged version, so a write that stops half way is never read and
    can be repeated."""
    name = f"v{version:06d}-{uuid.uuid4().hex[:12]}"
    dictionary.select("attribute", "value", "id", "added_in").write.parquet(f"{store}/{name}")
    logged = dictionary.sparkSession.createDataFrame([(version, name)], _LOG_SCHEMA)
    logged.coalesce(1).write.mode("append").parquet(f"{store}/_log")


def latest_dictionary(spark: SparkSession, store: str) -> tuple[DataFrame, int] | None:
    """The newest stored dictionary version and its number; None if nothing is stored yet."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).parquet(f"{store}/_log")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    newest = log.orderBy(F.desc("version"), "folder").head()
    return newest and (spark.read.parquet(f"{store}/{newest.folder}"), newest.version)


def merge_new_year(spark: SparkSession, store: str, new_tickets: DataFrame, year: int) -> DataFrame:
    """Merge a year's unseen values into the latest stored dictionary as a new version."""
    current, version = latest_dictionary(spark, store)
    merged = extend_dictionary(current, new_tickets.select(*ATTRIBUTES), ATTRIBUTES, added_in=year)
    write_dictionary_versioned(merged, store, version + 1)
    return latest_dictionary(spark, store)[0]
