"""Column expressions: event dates, category keys and report formatting."""

from trendspark.functions.categories import (
    UNKNOWN_CATEGORY,
    archive_of,
    has_prefix,
    main_category,
)
from trendspark.functions.dates import (
    DATE_LAYOUTS,
    event_date,
    event_date_text,
    first_created,
    month_index,
    month_start,
    parse_event_date,
    since_start,
)
from trendspark.functions.formatting import (
    grouped,
    month_label,
    month_name,
    or_na,
    plain,
    signed,
    signed_grouped,
    signed_plain,
)

__all__ = [
    "DATE_LAYOUTS",
    "UNKNOWN_CATEGORY",
    "archive_of",
    "event_date",
    "event_date_text",
    "first_created",
    "grouped",
    "has_prefix",
    "main_category",
    "month_index",
    "month_label",
    "month_name",
    "month_start",
    "or_na",
    "parse_event_date",
    "plain",
    "signed",
    "signed_grouped",
    "signed_plain",
    "since_start",
]
