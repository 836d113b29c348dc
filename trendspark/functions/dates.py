"""Event-date resolution for raw paper records, as Spark column expressions.

A record's event date is the ``created`` text of its first listed version, or
its ``update_date`` when that text is missing or empty. The chosen text is then
parsed exactly once; a text that no accepted layout reads drops the record. In
particular a garbage ``created`` is not rescued by ``update_date``.

Only the written calendar date counts. A zone offset never moves the date, so
``Fri, 31 Jan 2020 23:30:00 -0500`` is 2020-01-31. Parsing reads the date part
of the text only, so no offset is ever applied and the session time zone plays
no part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts of the chosen text, each as (pattern capturing the date
# part, Spark datetime pattern of that part). The first is the e-mail stamp
# 'Www, d Mon yyyy hh:mm:ss ZONE'; the second any text that starts with an
# ISO date, such as 'yyyy-MM-dd' or 'yyyy-MM-ddTHH:mm:ssZ'.
DATE_LAYOUTS: tuple[tuple[str, str], ...] = (
    (r"^[A-Za-z]{3}, +(\d{1,2} [A-Za-z]{3} \d{4}) +\d{1,2}:\d{2}:\d{2} +[A-Za-z0-9+-]+\s*$", "d MMM yyyy"),
    (r"^(\d{4}-\d{2}-\d{2})", "yyyy-MM-dd"),
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_created(versions: str | Column = "versions") -> Column:
    """``created`` of the first element of ``versions`` by list position.

    Null when the list is null or empty; ``get`` never fails on a short list.
    """
    return F.get(_col(versions), 0).getField("created")


def event_date_text(
    versions: str | Column = "versions", update_date: str | Column = "update_date"
) -> Column:
    """The one text a record is dated by, or null when there is none."""
    return F.coalesce(
        F.nullif(first_created(versions), F.lit("")),
        F.nullif(_col(update_date), F.lit("")),
    )


def parse_event_date(text: str | Column) -> Column:
    """Parse a date text with the accepted layouts; null when none reads it.

    Impossible dates such as 30 February give null, not an error.
    """
    t = _col(text)
    attempts = [
        F.try_to_date(F.nullif(F.regexp_extract(t, pattern, 1), F.lit("")), fmt)
        for pattern, fmt in DATE_LAYOUTS
    ]
    return F.coalesce(*attempts)


def event_date(
    versions: str | Column = "versions", update_date: str | Column = "update_date"
) -> Column:
    """The record's event date as a DATE, or null when it must be dropped."""
    return parse_event_date(event_date_text(versions, update_date))


def month_start(d: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(_col(d).cast("date"), "month")


def month_index(d: str | Column) -> Column:
    """Months since year 0 of a date: consecutive months differ by one."""
    c = _col(d)
    return F.year(c) * 12 + F.month(c) - 1


def since_start(since: str) -> str:
    """First day of a ``YYYY-MM`` month, as ISO date text; checks the form."""
    parts = since.split("-")
    if len(parts) != 2 or not all(p.isdigit() for p in parts):
        raise ValueError(f"since must look like YYYY-MM, got {since!r}")
    year, month = int(parts[0]), int(parts[1])
    if not 1 <= month <= 12:
        raise ValueError(f"since has no month {month}: {since!r}")
    return f"{year:04d}-{month:02d}-01"
