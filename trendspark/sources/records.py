"""Readers of paper records and saved monthly counts, each with a declared schema.

Only the fields the trend jobs read are declared, so column pruning keeps the
unused payload (titles, authors, abstracts) out of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendspark.operators.segments import Segments, month_cells, seg
from trendspark.sources.snapshot_files import is_one_value

VERSION = T.StructType(
    [T.StructField("version", T.StringType()), T.StructField("created", T.StringType())]
)

# The fields of a paper record that the trend jobs read.
RECORD_KEYS_SCHEMA = T.StructType(
    [
        T.StructField("paper_id", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("versions", T.ArrayType(VERSION)),
        T.StructField("update_date", T.StringType()),
    ]
)

# A full paper record, as a metadata snapshot holds it.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("paper_id", T.StringType()),
        T.StructField("submitter", T.StringType()),
        T.StructField("authors", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("comments", T.StringType()),
        T.StructField("journal_ref", T.StringType()),
        T.StructField("doi", T.StringType()),
        T.StructField("license", T.StringType()),
        T.StructField("abstract", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("versions", T.ArrayType(VERSION)),
        T.StructField("update_date", T.StringType()),
    ]
)

RECORD_COLUMNS = tuple(f.name for f in RECORD_SCHEMA.fields)

# A delivered record: the record plus its delivery week and arrival time.
DELIVERY_SCHEMA = T.StructType(
    [T.StructField("batch_no", T.LongType()), T.StructField("arrived_at", T.TimestampType())]
    + list(RECORD_SCHEMA.fields)
)

# Saved monthly counts: one row per (feed, month, category), possibly split.
TALLY_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("year_month", T.DateType()),
        T.StructField("main_cat", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("year_month", T.DateType()),
        T.StructField("main_cat", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)


def read_records(spark: SparkSession, path: str, fmt: str = "parquet", full: bool = False) -> DataFrame:
    """Paper records from a table (``parquet``) or JSON Lines files (``json``).

    In JSON, a field of the wrong type (such as ``versions`` as a plain string) is
    null and the rest of the record is kept. Blank lines are skipped; a line that is not
    one complete JSON value fails the job.
    """
    schema = RECORD_SCHEMA if full else RECORD_KEYS_SCHEMA
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "json":
        line = F.col("value")
        broken = F.raise_error(F.concat(F.lit("not one JSON value: "), F.substring(line, 1, 200)))
        lines = spark.read.text(path).where(line.rlike(r"\S"))
        whole = lines.where(F.when(is_one_value(line), F.lit(True)).otherwise(broken))
        return whole.select(F.from_json(line, schema).alias("record")).select("record.*")
    raise ValueError(f"unknown record format {fmt!r}")


def read_array_records(spark: SparkSession, path: str, full: bool = False) -> DataFrame:
    """Paper records from files that each hold one JSON array of records.

    An array file cannot be split, so each file is read by one task; convert
    large array files to a table once.
    """
    schema = RECORD_SCHEMA if full else RECORD_KEYS_SCHEMA
    return spark.read.schema(schema).option("multiLine", True).option("mode", "PERMISSIVE").json(path)


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Delivered records with their delivery week and arrival time."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(path)


def read_tallies(spark: SparkSession, path: str, fmt: str = "parquet", feeds: bool = True) -> DataFrame:
    """Saved monthly counts with the declared schema; CSV needs a header row.

    Counts of a single run, as ``write_counts`` saves them, have no ``feed``
    column; read them with ``feeds=False``. A CSV header that differs fails.
    """
    schema = TALLY_SCHEMA if feeds else COUNTS_SCHEMA
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return spark.read.schema(schema).options(header=True, escape='"', enforceSchema=False).csv(path)
    raise ValueError(f"unknown counts format {fmt!r}")


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Reject an empty input; reads at most one row."""
    if df.isEmpty():
        raise ValueError(f"{what} is empty")
    return df


def load_monthly_counts(tallies: DataFrame, by: Segments | None = ("feed",)) -> DataFrame:
    """Canonical monthly counts of saved tallies.

    Dates move to the first day of their month and split or repeated cells are
    summed; explicit zero rows stay as rows with count 0. Labels such as
    ``unknown`` and ``NA`` are kept as categories.
    """
    return month_cells(tallies, seg(by))
