"""Yearly ticket extracts.

Each fiscal year arrives as its own table. Column order differs between years and some columns
(the meter number) are missing in older years, so tables are always combined by column name and
the fiscal year, which is not a column of the extract, is added from the table it came from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tixforest.attributes import ATTRIBUTES

# The 21 source columns of a ticket extract and their types, in the order the ticket table uses.
SOURCE_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("summons_number", T.LongType()),
    ("plate_id", T.StringType()),
    ("registration_state", T.StringType()),
    ("plate_type", T.StringType()),
    ("issue_date", T.StringType()),
    ("violation_code", T.StringType()),
    ("vehicle_body_type", T.StringType()),
    ("vehicle_make", T.StringType()),
    ("issuing_agency", T.StringType()),
    ("vehicle_expiration_date", T.StringType()),
    ("violation_precinct", T.StringType()),
    ("violation_time", T.StringType()),
    ("violation_county", T.StringType()),
    ("house_number", T.StringType()),
    ("street_name", T.StringType()),
    ("intersecting_street", T.StringType()),
    ("vehicle_color", T.StringType()),
    ("vehicle_year", T.StringType()),
    ("violation_description", T.StringType()),
    ("meter_number", T.StringType()),
    # Delivery time as wall-clock UTC without a zone, exactly as the extracts store it.
    ("extracted_at", T.TimestampNTZType()),
)
TICKET_COLUMNS: tuple[str, ...] = ("fiscal_year",) + tuple(c for c, _ in SOURCE_COLUMNS)

TRAINING_YEARS: tuple[int, ...] = (2021, 2022)
HOLDOUT_YEARS: tuple[int, ...] = (2023,)
ALL_YEARS: tuple[int, ...] = TRAINING_YEARS + HOLDOUT_YEARS


def extract_path(folder: str, year: int) -> str:
    """Location of one fiscal year's extract table inside ``folder``."""
    return f"{folder.rstrip('/')}/summons_fy{year}.parquet"


def extract_files(folder: str, year: int) -> str:
    """Glob of one fiscal year's extract files in ``folder``, for streaming: a landing folder may
    receive a year as several files."""
    return f"{folder.rstrip('/')}/summons_fy{year}*.parquet"


def align_extract(df: DataFrame, fiscal_year: int, required: tuple[str, ...] = ATTRIBUTES) -> DataFrame:
    """Put one extract into the ticket-table layout by column name and tag its fiscal year.

    Missing optional columns become null; a missing required attribute is an error raised
    before any data is read.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"extract for fiscal year {fiscal_year} lacks columns: {', '.join(missing)}")
    cols = [F.lit(int(fiscal_year)).alias("fiscal_year")]
    for name, dtype in SOURCE_COLUMNS:
        if name not in present:
            cols.append(F.lit(None).cast(dtype.simpleString()).alias(name))
        elif present[name] != dtype:
            cols.append(F.col(name).cast(dtype.simpleString()).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def read_extract(spark: SparkSession, folder: str, year: int) -> DataFrame:
    return align_extract(spark.read.parquet(extract_path(folder, year)), year)


def read_extracts(spark: SparkSession, folder: str, years: tuple[int, ...] = ALL_YEARS) -> DataFrame:
    """All rows of the given years as one ticket table, repeats kept, aligned by name."""
    if not years:
        raise ValueError("at least one fiscal year is needed")
    frames = [read_extract(spark, folder, y) for y in years]
    return reduce(DataFrame.unionByName, frames)


def quarantine_reason():
    """Why a ticket row cannot be stored: it has no key or no delivery time."""
    return (
        F.when(F.col("summons_number").isNull(), F.lit("null summons_number"))
        .when(F.col("extracted_at").isNull(), F.lit("null extracted_at"))
    )


def ingest_extracts(
    spark: SparkSession,
    folder: str,
    table_path: str,
    years: tuple[int, ...] = ALL_YEARS,
    quarantine_path: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Load yearly extracts into a ticket table partitioned by fiscal year.

    Rows without a summons number or delivery time go to a quarantine table with a reason.
    Only the folders of the loaded years are replaced, in both tables, so loading a year again
    replaces it rather than adding to it. Returns (tickets, quarantine)
    as read back from storage.
    """
    tickets = read_extracts(spark, folder, years).withColumn("_reason", quarantine_reason())
    good = tickets.where(F.col("_reason").isNull()).drop("_reason")
    bad = tickets.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    qpath = quarantine_path or f"{table_path.rstrip('/')}_quarantine"
    for rows, path in ((good, table_path), (bad, qpath)):
        for year in years:
            # Each year's folder is replaced even when no row is left for it.
            of_year = rows.where(F.col("fiscal_year") == year).drop("fiscal_year")
            of_year.write.mode("overwrite").parquet(f"{path}/fiscal_year={year}")
    return read_ticket_table(spark, table_path), spark.read.schema(bad.schema).parquet(qpath)


def read_ticket_table(spark: SparkSession, table_path: str) -> DataFrame:
    """A stored ticket table in the standard column order; fiscal year filters prune folders."""
    schema = T.StructType([T.StructField(c, t) for c, t in SOURCE_COLUMNS] + [T.StructField("fiscal_year", T.IntegerType())])
    df = spark.read.schema(schema).parquet(table_path)
    return df.select(*[F.col(c) for c in TICKET_COLUMNS]).withColumn(
        "fiscal_year", F.col("fiscal_year").cast("int")
    )
