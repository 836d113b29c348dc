"""From raw paper records to monthly counts.

Every trend count rests on two keys per record: its event date (see
``trendspark.functions.dates``) and its main category (the first code of
``categories``). Counting is a plain hash aggregation on (month, category),
so Spark combines partial counts on the map side and only one row per
(month, category) and task is shuffled; a category holding a third of all
records costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.functions.categories import has_prefix, main_category
from trendspark.functions.dates import event_date, event_date_text, month_start, since_start
from trendspark.operators.segments import Segments, seg

OUTCOMES = ("no_date", "before_since", "prefix_mismatch", "kept")


def record_keys(records: DataFrame) -> DataFrame:
    """``paper_id``, ``event_date`` (null when undated) and ``main_cat`` of each record.

    One row per input row; repeats are kept.
    """
    return records.select(
        "paper_id",
        event_date().alias("event_date"),
        main_category().alias("main_cat"),
    )


def undated_records(records: DataFrame) -> DataFrame:
    """Records that no count can use, with the one text chosen for their date.

    ``date_text`` is the first version's ``created`` or ``update_date``, or null
    when neither gave a non-empty text.
    """
    text = event_date_text()
    return records.select("paper_id", text.alias("date_text"), event_date().alias("_d")).where(
        F.col("_d").isNull()
    ).drop("_d")


def _keep(date: Column, cat: Column, since: str | None, prefix: str) -> Column:
    cond = date.isNotNull()
    if since:
        cond = cond & (date >= F.lit(since_start(since)).cast("date"))
    if prefix:
        cond = cond & has_prefix(cat, prefix)
    return cond


def monthly_counts(
    records: DataFrame,
    since: str | None = None,
    prefix: str = "",
    by: Segments | None = None,
) -> DataFrame:
    """Count records per (segment, month start, main category).

    ``since`` (``YYYY-MM``) keeps records dated on or after its first day;
    ``prefix`` keeps main categories that start with it, literally and
    case-sensitively. Every row counts: repeated rows and ids are not merged.
    """
    keys = seg(by)
    keyed = records.select(
        *keys,
        event_date().alias("_date"),
        main_category().alias("main_cat"),
    )
    kept = keyed.where(_keep(F.col("_date"), F.col("main_cat"), since, prefix))
    return kept.groupBy(*keys, month_start("_date").alias("year_month"), "main_cat").agg(
        F.count(F.lit(1)).alias("count")
    )


def ingest_outcome(since: str | None = None, prefix: str = "") -> Column:
    """First outcome that applies to a record: undated, too early, off-prefix or kept."""
    date = event_date()
    cat = main_category()
    outcome = F.when(date.isNull(), F.lit("no_date"))
    if since:
        outcome = outcome.when(date < F.lit(since_start(since)).cast("date"), F.lit("before_since"))
    if prefix:
        outcome = outcome.when(~has_prefix(cat, prefix), F.lit("prefix_mismatch"))
    return outcome.otherwise(F.lit("kept"))


def ingest_audit(records: DataFrame, since: str | None = None, prefix: str = "") -> DataFrame:
    """Records per outcome; all four outcomes appear, and they sum to the row count.

    One aggregation pass with a conditional count per outcome, so no join is
    needed to fill absent outcomes with zero.
    """
    outcome = ingest_outcome(since, prefix)
    tallied = records.select(outcome.alias("outcome")).agg(
        *[F.count(F.when(F.col("outcome") == o, F.lit(1))).alias(o) for o in OUTCOMES]
    )
    stack = ", ".join(f"'{o}', `{o}`" for o in OUTCOMES)
    return tallied.select(F.expr(f"stack({len(OUTCOMES)}, {stack}) AS (outcome, records)"))
