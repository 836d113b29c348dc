"""Segments and their calendars.

Every analytic operator works per *segment*: a feed, an archive, or the whole
table when no segment columns are given. Each segment has its own calendar,
from its first to its last month (the *anchor*), of ``n_months`` months, and each
month has an ``age``: how many months it lies before the anchor. Segment-wide
values are attached to row-level tables in one of two ways:

* with segment columns, an equi-join on them. The segment side has one row per
  segment; adaptive execution sees its real size at run time and broadcasts it
  when small, or keeps a shuffled join when it is not;
* without segment columns, a scalar subquery, so the one-row side is computed
  once and inlined as a value, without any join.
"""

from __future__ import annotations

import functools
import operator

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.functions.dates import month_index, month_start

Segments = Sequence[str]


def seg(by: Segments | None) -> list[str]:
    """Segment columns as a list; ``None`` means one segment."""
    if by is None:
        return []
    if isinstance(by, str):
        return [by]
    return list(by)


def positive(name: str, value: int) -> int:
    """Check that a window length or top-n is a positive integer."""
    if not isinstance(value, int) or isinstance(value, bool) or value < 1:
        raise ValueError(f"{name} must be a positive integer, got {value!r}")
    return value


def attach(df: DataFrame, values: DataFrame, by: Segments | None, how: str = "inner") -> DataFrame:
    """Add the columns of a one-row-per-segment table to every row of ``df``.

    With ``how="left"`` rows of a segment without values stay, with nulls.
    """
    keys = seg(by)
    if keys:
        # Null segments are segments too.
        named = values.withColumnsRenamed({k: f"_same_{k}" for k in keys})
        same = functools.reduce(operator.and_, [df[k].eqNullSafe(named[f"_same_{k}"]) for k in keys])
        return df.join(named, same, how).drop(*[f"_same_{k}" for k in keys])
    extra = [c for c in values.columns if c not in df.columns]
    if not extra:
        return df
    packed = values.select(F.struct(*extra).alias("v")).scalar()
    return df.select("*", *[packed.getField(c).alias(c) for c in extra])


def combine(left: DataFrame, right: DataFrame, by: Segments | None) -> DataFrame:
    """Put two one-row-per-segment tables side by side."""
    return attach(left, right, by)


def month_cells(
    counts: DataFrame,
    by: Segments | None = None,
    month_col: str = "year_month",
    category_col: str = "main_cat",
    count_col: str = "count",
) -> DataFrame:
    """Canonical long counts: one row per (segment, month start, category).

    Dates move to the first day of their month and split or repeated cells are
    summed. Explicit zero rows stay, so they still mark a month or a category
    as seen.
    """
    keys = seg(by)
    return counts.groupBy(
        *keys,
        month_start(month_col).alias("year_month"),
        F.col(category_col).alias("main_cat"),
    ).agg(F.sum(F.col(count_col).cast("long")).alias("count"))


def calendar(cells: DataFrame, by: Segments | None = None) -> DataFrame:
    """One row per segment: ``first_month``, ``anchor`` and ``n_months``."""
    keys = seg(by)
    bounds = cells.groupBy(*keys).agg(
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("anchor"),
    )
    return bounds.withColumn(
        "n_months", (month_index("anchor") - month_index("first_month") + 1).cast("int")
    )


def with_age(cells: DataFrame, by: Segments | None = None) -> DataFrame:
    """Cells with their segment's calendar and their ``age`` in months."""
    aged = attach(cells, calendar(cells, by), by)
    return aged.withColumn(
        "age", (month_index("anchor") - month_index("year_month")).cast("int")
    )


def calendar_months(cal: DataFrame, by: Segments | None = None) -> DataFrame:
    """Every month of every segment's calendar, as (segment, year_month)."""
    keys = seg(by)
    return cal.select(
        *keys,
        F.explode(
            F.sequence("first_month", "anchor", F.expr("INTERVAL 1 MONTH"))
        ).alias("year_month"),
    )


def within(age: Column, lo: int | Column, hi: int | Column) -> Column:
    """``lo <= age < hi``."""
    return (age >= lo) & (age < hi)


def window_sum(value: Column, condition: Column) -> Column:
    """Conditional sum that is 0, not null, when nothing matches."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0).cast("long"))


def slope_numerator(age: Column, value: Column, n: Column) -> Column:
    """Σ (n - 1 - 2·age)·y over the last ``n`` months.

    With positions x = n - 1 - age in time order, the least-squares slope is
    6·Σ((n - 1 - 2·age)·y) / (n·(n² - 1)). Months without a row add nothing, so
    the slope can be taken over sparse counts.
    """
    return window_sum((n - 1 - 2 * age).cast("long") * value, age < n)


def closed_form_slope(numerator: Column, n: Column) -> Column:
    """Least-squares slope from its numerator; 0 with fewer than two points."""
    n_long = n.cast("long")
    denominator = n_long * (n_long * n_long - 1)
    return F.when(n >= 2, (numerator * 6).cast("double") / denominator.cast("double")).otherwise(
        F.lit(0.0)
    )
