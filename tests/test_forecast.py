"""Forecasts of made-up series whose future is known."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trendspark.operators.forecast import category_forecast
from trendspark.operators.segments import month_cells
from trendspark.sources.records import read_tallies

SCHEMA = "feed string, year_month date, main_cat string, count long"


def _month(i):
    return dt.date(2000 + i // 12, i % 12 + 1, 1)


def _forecasts(df):
    return {(r.feed, r.main_cat, r.year_month): (r.forecast, r.actual) for r in df.collect()}


def test_a_steady_season_is_met(spark):
    season = [10, 20, 30, 40, 50, 60, 70, 80, 90, 100, 110, 120]
    rows = [("f", _month(i), cat, times * season[i % 12]) for i in range(41) for cat, times in (("a", 1), ("b", 3))]
    found = _forecasts(category_forecast(spark.createDataFrame(rows, SCHEMA), ["feed"]))
    assert found.keys() == {("f", cat, _month(i)) for cat in "ab" for i in range(29, 53)}
    for (_, cat, month), (forecast, actual) in found.items():
        right = season[month.month - 1] * (3 if cat == "b" else 1)
        assert forecast == pytest.approx(right)
        assert actual == (None if month >= _month(41) else right)


def test_growth_of_the_segment_goes_on(spark):
    rows = [("f", _month(i), cat, times * 10 * 3 ** (i // 12) // 2 ** (i // 12)) for i in range(48) for cat, times in (("a", 8), ("b", 80))]
    found = _forecasts(category_forecast(spark.createDataFrame(rows, SCHEMA), ["feed"]))
    assert found["f", "a", _month(40)] == (pytest.approx(270), 270)
    assert found["f", "b", _month(50)] == (pytest.approx(4050), None)


def test_last_year_is_forecast_without_it(spark):
    rows = [("f", _month(i), "a", 5 + i % 7) for i in range(40)]
    other = [(f, m, c, n if m < _month(28) else 1000 * n) for f, m, c, n in rows] + [("f", _month(39), "new", 4)]
    before, after = (_forecasts(category_forecast(spark.createDataFrame(r, SCHEMA), ["feed"])) for r in (rows, other))
    for i in range(28, 40):
        assert after["f", "a", _month(i)][0] == before["f", "a", _month(i)][0]
        assert after["f", "new", _month(i)] == (0, 4 if i == 39 else 0)


def test_short_and_odd_calendars(spark):
    rows = [("short", _month(0), "a", 6), ("short", _month(2), "b", 3), (None, _month(5), None, 4), ("zero", _month(1), "a", 0)]
    cells = spark.createDataFrame(rows, SCHEMA)
    found = _forecasts(category_forecast(cells, ["feed"]))
    assert len(found) == 4 * 12
    assert found["short", "a", _month(3)] == (2, None)
    assert found["short", "b", _month(14)] == (1, None)
    assert found[None, None, _month(6)] == (4, None)
    assert found["zero", "a", _month(2)] == (0, None)
    assert category_forecast(cells.limit(0), ["feed"]).count() == 0
    assert category_forecast(cells.drop("feed")).count() == 3 * 12


def test_better_than_repeating_the_year_before(spark, sf001):
    cells = month_cells(read_tallies(spark, f"{sf001}/month_tallies.parquet"), ["feed"]).cache()
    tried = category_forecast(cells, ["feed"]).where("actual IS NOT NULL")
    before = cells.select("feed", "main_cat", F.add_months("year_month", 12).alias("year_month"), F.col("count").alias("naive"))
    joined = tried.join(before, ["feed", "main_cat", "year_month"], "left").fillna(0, ["naive"])
    error = joined.agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("ours"), F.sum(F.abs(F.col("naive") - F.col("actual"))).alias("theirs")).first()
    assert error.ours < error.theirs / 2
