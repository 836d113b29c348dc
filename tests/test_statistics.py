"""Category statistics, summary scalars, series and rankings on small made-up counts."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from trendspark.operators import rankings, stats, summary
from trendspark.operators.segments import month_cells
from trendspark.sources.records import TALLY_SCHEMA


def _d(y, m, day=1):
    return dt.date(y, m, day)


def _cells(spark, rows):
    return month_cells(spark.createDataFrame(rows, TALLY_SCHEMA), ["feed"])


@pytest.fixture(scope="module")
def short_history(spark):
    rows = [
        ("f", _d(2020, 1), "a", 1),
        ("f", _d(2020, 2), "a", 2),
        ("f", _d(2020, 4), "a", 5),
        ("f", _d(2020, 1), "b", 4),
    ]
    return _cells(spark, rows)


def test_short_history_with_gap(short_history):
    got = {r.main_cat: r for r in stats.category_stats(short_history, ["feed"]).collect()}
    a, b = got["a"], got["b"]
    assert (a.last12_total, a.prev12_total, a.yoy_pct) == (8, 0, 0.0)
    assert a.last12_share_pct == pytest.approx(66.666667, abs=1e-6)
    assert a.last12_avg_per_month == 2.0
    assert a.last12_volatility == pytest.approx(1.870829, abs=1e-6)
    assert a.momentum_slope == pytest.approx(1.0)
    assert b.last12_volatility == pytest.approx(1.732051, abs=1e-6)
    assert b.momentum_slope == pytest.approx(-1.2)


def test_short_history_summary(short_history):
    row = summary.summary_table(short_history, ["feed"]).collect()[0]
    assert row.total_yoy_pct is None and row.cagr_5yr is None
    assert row.rolling6_avg == 3.0 and row.rolling12_avg == 3.0
    assert row.trend_slope == pytest.approx(-0.2)
    assert row.trend_slope_pct == pytest.approx(-6.666667, abs=1e-6)
    assert row.seasonality_strength == pytest.approx(0.707107, abs=1e-6)
    assert (row.strongest_month, row.weakest_month) == (1, 3)


def test_split_cells_change_nothing(spark, short_history):
    rows = [
        ("f", _d(2020, 1), "a", 1),
        ("f", _d(2020, 2, 15), "a", 2),
        ("f", _d(2020, 4), "a", 2),
        ("f", _d(2020, 4), "a", 3),
        ("f", _d(2020, 1), "b", 4),
        ("f", _d(2020, 3), "b", 0),
    ]
    split = stats.category_stats(_cells(spark, rows), ["feed"]).orderBy("main_cat").collect()
    whole = stats.category_stats(short_history, ["feed"]).orderBy("main_cat").collect()
    assert split == whole


def test_ties_rank_by_category(short_history):
    top = rankings.top_growth(stats.category_stats(short_history, ["feed"]), ["feed"]).collect()
    assert [r.main_cat for r in top] == ["a", "b"]


# N, last, prev, overall growth, rolling6, rolling12, slope, slope %, cagr, strength, peak, low
RAMPS = [
    (1, 1, 0, None, 1, 1, 0, 0, None, 0, 1, 1),
    (6, 21, 0, None, 3.5, 3.5, 1, 28.571429, None, 0.487950, 6, 1),
    (23, 210, 0, None, 20.5, 17.5, 1, 8.333333, None, 0.252304, 11, 1),
    (24, 222, 78, 184.615385, 21.5, 18.5, 1, 8, None, 0.276164, 12, 1),
    (71, 786, 642, 22.429907, 68.5, 65.5, 1, 1.869159, None, 0.084101, 11, 1),
    (72, 798, 654, 22.018349, 69.5, 66.5, 1, 1.834862, 0.592141, 0.094577, 12, 1),
]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)


def test_ramps_at_history_thresholds(spark):
    rows = []
    for n, *_ in RAMPS:
        for i in range(n):
            year, month = divmod(i, 12)
            rows.append((f"ramp{n:02d}", _d(2015 + year, month + 1), "x", i + 1))
    table = summary.summary_table(_cells(spark, rows), ["feed"])
    got = {r.feed: r for r in table.collect()}
    for n, last, prev, growth, r6, r12, slope, slope_pct, cagr, strength, peak, low in RAMPS:
        r = got[f"ramp{n:02d}"]
        assert (r.total_last12, r.total_prev12) == (last, prev)
        for actual, expected in [
            (r.total_yoy_pct, growth),
            (r.rolling6_avg, r6),
            (r.rolling12_avg, r12),
            (r.trend_slope, slope),
            (r.trend_slope_pct, slope_pct),
            (r.cagr_5yr, cagr),
            (r.seasonality_strength, strength),
        ]:
            assert _close(actual, expected), (n, actual, expected)
        assert (r.strongest_month, r.weakest_month) == (peak, low)


def test_worked_examples(spark):
    # Made up so the results can be worked out by hand: means 4 and 1, deviations 2 and 0.
    months = [(2022, m) for m in range(1, 13)]
    rows = [("f", _d(2021, 1), "swing", 32), ("f", _d(2021, 1), "dormant", 0)]
    rows += [("f", _d(y, m), "swing", 2 if m % 2 else 6) for y, m in months]
    rows += [("f", _d(y, m), "new", 1) for y, m in months]
    got = {r.main_cat: r for r in stats.category_stats(_cells(spark, rows), ["feed"]).collect()}
    swing, new, dormant = got["swing"], got["new"], got["dormant"]
    assert (swing.last12_total, swing.yoy_pct, swing.absolute_change) == (48, 50.0, 16)
    assert (swing.last12_avg_per_month, swing.last12_volatility, swing.volatility_index) == (4.0, 2.0, 0.5)
    assert (swing.last12_share_pct, new.last12_share_pct) == (80.0, 20.0)
    assert (new.yoy_pct, new.absolute_change, new.last12_volatility) == (0.0, 12, 0.0)
    assert dormant.last12_total == 0 and dormant.volatility_index == 0.0 and dormant.momentum_slope == 0.0


def test_null_segment_is_kept(spark):
    rows = [(f, _d(2020, m), "a", m) for f in ("f", None) for m in (1, 2, 3)]
    got = {r.feed: tuple(r)[1:] for r in stats.category_stats(_cells(spark, rows), ["feed"]).collect()}
    assert got[None] == got["f"]


def test_segments_equal_separate_runs(spark):
    rows = [
        ("f1", _d(2019, 1), "a", 3),
        ("f1", _d(2021, 6), "b", 7),
        ("f2", _d(2020, 1), "a", 5),
        ("f2", _d(2020, 3), "a", 1),
    ]
    both = summary.summary_table(_cells(spark, rows), ["feed"]).orderBy("feed").collect()
    alone = [
        summary.summary_table(_cells(spark, [r for r in rows if r[0] == f]), ["feed"]).collect()[0]
        for f in ("f1", "f2")
    ]
    assert both == alone


def test_windows_must_be_positive(short_history):
    with pytest.raises(ValueError):
        stats.category_stats(short_history, ["feed"], recent_months=0)


def test_growth_that_size_cannot_support_leaves_the_top(spark):
    # Made-up counts: one tiny category triples, large ones grow by a tenth or shrink.
    month = lambda i: dt.date(2020 + i // 12, i % 12 + 1, 1)
    yearly = {"tiny": (1, 3), "large": (50_000, 55_000), "steady": (40_000, 40_400), "falling": (30_000, 27_000), "dormant": (0, 0)}
    rows = [(month(12 * year + 5), cat, n[year]) for cat, n in yearly.items() for year in (0, 1)]
    rows += [(month(0), "dormant", 0), (month(23), "dormant", 0)]
    cells = spark.createDataFrame(rows, "year_month date, main_cat string, count long")
    found = {r.main_cat: r for r in rankings.dependable_growth(cells).collect()}
    assert found["large"].rank == 1 and "dormant" not in found
    assert found["tiny"].yoy_pct == 200 and found["tiny"].supported_yoy_pct < 5
    assert abs(found["large"].supported_yoy_pct - 10) < 0.2
    short = cells.where("year_month > '2020-01-01'")
    assert rankings.dependable_growth(short).count() == 0
