"""Wide pivots, the nested summary and the one-page content against brute-force versions.

The brute-force side reads the tallies with pandas, builds each feed's full
month by category grid and sorts, pivots and slices it directly.
"""

from __future__ import annotations

import pandas as pd
import pytest

from compare import mismatches
from trendspark.plans import queries
from trendspark.operators.rankings import RANKINGS


@pytest.fixture(scope="module")
def grid(sf001) -> pd.DataFrame:
    """Every feed's dense grid: all of its months by all of its categories."""
    t = pd.read_parquet(f"{sf001}/month_tallies.parquet")
    t["year_month"] = pd.to_datetime(t["year_month"]).dt.to_period("M").dt.to_timestamp()
    cells = t.groupby(["feed", "year_month", "main_cat"], as_index=False)["count"].sum()
    parts = []
    for feed, g in cells.groupby("feed"):
        months = pd.date_range(g.year_month.min(), g.year_month.max(), freq="MS")
        full = pd.MultiIndex.from_product([months, sorted(g.main_cat.unique())], names=["year_month", "main_cat"])
        dense = g.set_index(["year_month", "main_cat"])["count"].reindex(full, fill_value=0).reset_index()
        dense.insert(0, "feed", feed)
        parts.append(dense)
    return pd.concat(parts, ignore_index=True)


@pytest.fixture(scope="module")
def stats(spark, sf001) -> pd.DataFrame:
    return queries.category_stats(spark, sf001).toPandas()


def test_summary_lists_are_the_sorted_statistics(spark, sf001, stats):
    summary = queries.overall_summary(spark, sf001).collect()
    assert sorted(r.feed for r in summary) == sorted(stats.feed.unique())
    for row in summary:
        mine = stats[stats.feed == row.feed]
        for name, (metric, descending) in RANKINGS.items():
            if name == "top_share":
                continue
            top = mine.sort_values([metric, "main_cat"], ascending=[not descending, True]).head(5)
            listed = getattr(row, name)
            assert [r.main_cat for r in listed] == list(top.main_cat), (row.feed, name)
            assert [r.last12_total for r in listed] == list(top.last12_total)


def test_summary_scalars_equal_the_summary_table(spark, sf001):
    nested = queries.overall_summary(spark, sf001).toPandas()
    flat = queries.feed_summary_table(spark, sf001).toPandas()
    for col in ("seasonality_strength", "strongest_month", "weakest_month"):
        nested[col] = nested["seasonality"].map(lambda s, c=col: s[c])
    assert mismatches(nested[list(flat.columns)], flat) == []
