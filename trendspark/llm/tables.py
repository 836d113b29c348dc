"""Expressions and small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# White space between words: space and the controls from tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def labelled_sample(df: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of each label, those whose keys have the least hashes, so reruns agree.

    Labels are counted first. From the counts follows below which hash some more than the limit
    lie, and only those are ranked: a few rows, however many there are of a label. A sample of a common
    label may miss the limit by chance, about once in a million runs.
    """
    hashes = F.pmod(F.xxhash64(key), F.lit(1 << 52)) / float(1 << 52)
    some_more = float(per_label + 5 * per_label**0.5 + 20)
    below = df.groupBy(F.col(label).alias("_label")).agg((some_more / F.count("*")).alias("_below"))
    few = df.withColumn("_hash", hashes).join(below, F.col(label) == F.col("_label")).filter("_hash < _below")
    order = Window.partitionBy(label).orderBy("_hash", key)
    return few.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= per_label).select(*df.columns)


def running_total(df: DataFrame, keys: list[str], block: Column, order: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows of the same keys.

    Rows are ordered by ``block``, then by ``order``. Blocks are summed
    first and a running sum over the few block sums gives each block its
    start, so no task ever sorts a whole group, however large one key is.
    Null keys form a group of their own.
    """
    df = df.withColumn("_block", block)
    sums = df.groupBy(*keys, "_block").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        *[F.col(k).alias(f"_{k}") for k in keys],
        F.col("_block").alias("_of"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"),
    )
    match = F.col("_block").eqNullSafe(F.col("_of"))
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_{k}"))
    within = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(starts, match)
        .withColumn(name, F.col("_start") + F.col("_within"))
        .drop("_block", "_of", "_start", "_within", *[f"_{k}" for k in keys])
    )
