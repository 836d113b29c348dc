"""Expected monthly counts of every category for the coming year.

A forecast is the category's monthly mean over its last twelve months, times the growth of its whole segment from the
year before, times how much the segment usually lies above or below its mean in that month of the year. Single
categories are too noisy to show a season or a lasting growth of their own; a segment's totals are not. The same
forecast, made a year earlier, is set against what came, so readers see how far to trust it.

All of it follows from one aggregation per category and one per segment: no series is ever sorted or collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.operators.segments import Segments, attach, calendar, positive, seg, window_sum, with_age, within

YEAR = 12
# Whole years from which a segment's usual year is taken.
SEASON_YEARS = 5
# No segment is expected to shrink or grow by more within a year, whatever a nearly empty year suggests.
LEAST_GROWTH, MOST_GROWTH = 0.5, 2.0


def _by_month(value: Column, origin: Column | int, years: Column) -> Column:
    """Sums over so many years before an origin, by months before the end of the year."""
    age = F.col("age")
    inside = within(age, origin, origin + YEAR * years)
    return F.array(*[window_sum(value, inside & (age % YEAR == place)) for place in range(YEAR)])


def _growth(value: Column, origin: int) -> Column:
    """The year before an origin as a multiple of the year before that; 1 without two whole years."""
    last, prev = (window_sum(value, within(F.col("age"), start, start + YEAR)) for start in (origin, origin + YEAR))
    bounded = F.least(F.greatest(last / prev, F.lit(LEAST_GROWTH)), F.lit(MOST_GROWTH))
    return F.when((F.max("n_months") >= origin + 2 * YEAR) & (prev > 0), bounded).otherwise(F.lit(1.0))


def category_forecast(cells: DataFrame, by: Segments | None = None, season_years: int = SEASON_YEARS) -> DataFrame:
    """Monthly counts expected of each category, for the year ahead and, as a test, for the last one.

    Reads monthly counts per segment; absent months are 0. Returns ``year_month``, ``forecast`` and ``actual`` for each
    segment and ``main_cat``: twelve months after the segment's last one, whose ``actual`` is null, and the last twelve
    months if the calendar has two years. Forecasts of those use earlier months only; a category that is new
    in them was expected to have none. A calendar of less than a year has no seasons.
    """
    keys = seg(by)
    positive("season_years", season_years)
    aged = with_age(cells, keys)
    count, age, months = F.col("count"), F.col("age"), F.col("n_months")
    years = lambda origin: F.least(F.lit(season_years), F.floor((months - origin) / YEAR))
    usual = aged.groupBy(*keys).agg(
        _by_month(count, 0, years(0)).alias("ahead"),
        _by_month(count, YEAR, years(YEAR)).alias("past"),
        _growth(count, 0).alias("ahead_growth"),
        _growth(count, YEAR).alias("past_growth"),
    )

    levels = aged.groupBy(*keys, "main_cat").agg(
        window_sum(count, age < YEAR).alias("last12"),
        window_sum(count, within(age, YEAR, 2 * YEAR)).alias("prev12"),
        F.array(*[window_sum(count, age == place) for place in range(YEAR)]).alias("actuals"),
    )
    wide = attach(attach(levels, calendar(cells, keys), keys), usual, keys)

    def year(total: str, season: str, origin: int) -> Column:
        """Twelve forecasts, the last month first."""
        sums = F.aggregate(season, F.lit(0).cast("long"), lambda a, b: a + b)
        mean = F.col(total) / F.least(F.lit(YEAR), months - origin) * F.col(f"{season}_growth")
        one = lambda usually, place: F.struct(
            F.add_months("anchor", YEAR - origin - place).alias("year_month"),
            (mean * F.when(sums > 0, usually * YEAR / sums).otherwise(F.lit(1.0))).alias("forecast"),
            (F.get("actuals", place) if origin else F.lit(None).cast("long")).alias("actual"),
        )
        return F.transform(season, one)

    ahead, past = year("last12", "ahead", 0), year("prev12", "past", YEAR)
    rows = F.when(months >= 2 * YEAR, F.concat(ahead, past)).otherwise(ahead)
    return wide.select(*keys, "main_cat", F.explode(rows).alias("month")).select(*keys, "main_cat", "month.*")
