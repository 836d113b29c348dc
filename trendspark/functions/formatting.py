"""Number and month formatting for report text, as Spark column expressions.

``format_number`` rounds a double exactly as Python's ``'{:,.Nf}'`` does, so the
report text matches what a Python formatter would print for the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grouped(value: str | Column, decimals: int = 0) -> Column:
    """``value`` with ',' thousands groups and fixed decimals; null stays null."""
    return F.format_number(_col(value), decimals)


def plain(value: str | Column, decimals: int = 0) -> Column:
    """Fixed decimals without thousands groups."""
    return F.regexp_replace(grouped(value, decimals), ",", "")


def signed(text: Column) -> Column:
    """Prefix '+' unless the formatted number already starts with '-'."""
    return F.when(text.startswith("-"), text).otherwise(F.concat(F.lit("+"), text))


def signed_grouped(value: str | Column, decimals: int = 0) -> Column:
    """Signed number with thousands groups, as ``'{:+,.Nf}'``."""
    return signed(grouped(value, decimals))


def signed_plain(value: str | Column, decimals: int = 0) -> Column:
    """Signed number without thousands groups, as ``'{:+.Nf}'``."""
    return signed(plain(value, decimals))


def or_na(text: Column) -> Column:
    """``'N/A'`` where the formatted value is null."""
    return F.coalesce(text, F.lit("N/A"))


def month_label(d: str | Column) -> Column:
    """``yyyy-MM`` label of a month."""
    return F.date_format(_col(d), "yyyy-MM")


def month_name(month_no: str | Column) -> Column:
    """Three-letter English name ('Jan' to 'Dec') of a month number 1-12."""
    m = _col(month_no)
    return F.when(
        m.between(1, 12),
        F.date_format(F.make_date(F.lit(2000), m.cast("int"), F.lit(1)), "MMM"),
    )
