"""Report tables against literal lines for made-up counts."""

from __future__ import annotations

import pytest

from trendspark.functions import formatting
from trendspark.plans import queries
from trendspark.sources.records import read_tallies
from trendspark.operators.segments import month_cells

# A made-up year of 10 records a month after one of 5 a month, except for a peak of 22 in June.
def _steady_feed(spark):
    rows = [("f", f"{2020 + m // 12}-{m % 12 + 1:02d}-01", "a.X", 22 if m == 17 else 10 if m >= 12 else 5) for m in range(24)]
    df = spark.createDataFrame(rows, "feed string, year_month string, main_cat string, count long")
    cells = month_cells(df.withColumn("year_month", df.year_month.cast("date")), ["feed"])
    return cells


@pytest.mark.parametrize(
    "value, decimals, text",
    [(0.25, 1, "+0.2"), (0.35, 1, "+0.3"), (-23.75, 1, "-23.8"), (-0.04, 1, "-0.0"), (1234567.5, 0, "+1,234,568")],
)
def test_signed_rounding_matches_python(spark, value, decimals, text):
    from pyspark.sql import functions as F

    got = spark.range(1).select(formatting.signed_grouped(F.lit(value), decimals).alias("t")).first().t
    assert got == text == f"{value:+,.{decimals}f}"
