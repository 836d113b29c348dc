"""Category keys of raw paper records, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_CATEGORY = "unknown"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def main_category(categories: str | Column = "categories") -> Column:
    """First white-space separated code of ``categories``, else ``'unknown'``.

    Any white space separates codes, tabs included; case is kept. A null,
    empty or blank text gives ``'unknown'``.
    """
    first = F.regexp_extract(_col(categories), r"(?U)(\S+)", 1)
    return F.coalesce(F.nullif(first, F.lit("")), F.lit(UNKNOWN_CATEGORY))


def archive_of(main_cat: str | Column = "main_cat") -> Column:
    """The archive of a category code: its text before the first '.'.

    Codes without a '.' (such as ``archive-xy`` or ``unknown``) are their own
    archive. Case is kept.
    """
    return F.substring_index(_col(main_cat), ".", 1)


def has_prefix(main_cat: str | Column, prefix: str) -> Column:
    """Literal, case-sensitive prefix test; an empty prefix keeps everything."""
    if not prefix:
        return F.lit(True)
    return _col(main_cat).startswith(prefix)
