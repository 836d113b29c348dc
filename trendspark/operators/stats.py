"""Per-category trend statistics over monthly counts.

All statistics come from one aggregation of the *sparse* counts per
(segment, category). Absent months are zeros, and zeros add nothing to Σy, Σy²
or Σ(x·y), while the x-moments depend only on the window length, so no dense
grid is ever built:

* volatility is √(r·Σy² − (Σy)²) / r over the r recent months,
* the slope is 6·Σ((n − 1 − 2·age)·y) / (n·(n² − 1)) over the last n months.

Squares are summed as DECIMAL(38,0), so no count size can overflow them, and
each ratio is formed from exact integer sums with one division, so equal
ratios give equal doubles and rankings tie exactly where values are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.operators.segments import (
    Segments,
    attach,
    closed_form_slope,
    positive,
    seg,
    slope_numerator,
    window_sum,
    with_age,
    within,
)

STATS_COLUMNS = (
    "main_cat",
    "last12_total",
    "prev12_total",
    "yoy_pct",
    "absolute_change",
    "last12_share_pct",
    "last12_avg_per_month",
    "last12_volatility",
    "momentum_slope",
    "volatility_index",
)


def category_sums(
    cells: DataFrame,
    by: Segments | None = None,
    recent_months: int = 12,
    slope_window: int = 24,
) -> DataFrame:
    """Raw window sums per (segment, category): one aggregate over the counts."""
    R = positive("recent_months", recent_months)
    W = positive("slope_window", slope_window)
    keys = seg(by)
    aged = with_age(cells, keys)
    y = F.col("count")
    age = F.col("age")
    n_slope = F.least(F.lit(W), F.col("n_months"))
    return aged.groupBy(*keys, "n_months", "main_cat").agg(
        window_sum(y, age < R).alias("last"),
        window_sum(y, within(age, R, 2 * R)).alias("prev_window"),
        F.coalesce(
            F.sum(F.when(age < R, y.cast("decimal(38,0)") * y.cast("decimal(38,0)"))),
            F.lit(0).cast("decimal(38,0)"),
        ).alias("last_squares"),
        slope_numerator(age, y, n_slope).alias("slope_num"),
    )


def category_stats(
    cells: DataFrame,
    by: Segments | None = None,
    recent_months: int = 12,
    slope_window: int = 24,
) -> DataFrame:
    """The per-category statistics table, one row per category seen in a segment.

    ``cells`` are canonical monthly counts (see ``month_cells``). Column names
    say 12 whatever ``recent_months`` is. ``yoy_pct`` is 0 when the previous
    period is 0; the previous period exists only with ``2·recent_months``
    months of history.
    """
    R = positive("recent_months", recent_months)
    W = positive("slope_window", slope_window)
    keys = seg(by)
    sums = category_sums(cells, keys, R, W)
    segment_last = sums.groupBy(*keys).agg(F.sum("last").alias("segment_last"))
    s = attach(sums, segment_last, keys)

    n = F.col("n_months")
    r = F.least(F.lit(R), n)
    last = F.col("last")
    prev = F.when(n >= 2 * R, F.col("prev_window")).otherwise(F.lit(0).cast("long"))
    change = last - prev
    r_dec = r.cast("decimal(38,0)")
    last_dec = last.cast("decimal(38,0)")
    spread = (r_dec * F.col("last_squares") - last_dec * last_dec).cast("double")
    seg_last = F.col("segment_last")
    return s.select(
        *keys,
        "main_cat",
        last.alias("last12_total"),
        prev.alias("prev12_total"),
        F.coalesce(F.try_divide(change, prev) * 100, F.lit(0.0)).alias("yoy_pct"),
        change.alias("absolute_change"),
        F.when(seg_last > 0, last.cast("double") / seg_last.cast("double") * 100)
        .otherwise(F.lit(0.0))
        .alias("last12_share_pct"),
        (last.cast("double") / r.cast("double")).alias("last12_avg_per_month"),
        (F.sqrt(spread) / r.cast("double")).alias("last12_volatility"),
        closed_form_slope(F.col("slope_num"), F.least(F.lit(W), n)).alias("momentum_slope"),
        F.when(last != 0, F.sqrt(spread / (last_dec * last_dec).cast("double")))
        .otherwise(F.lit(0.0))
        .alias("volatility_index"),
    )


def category_growth(cells: DataFrame, by: Segments | None = None, recent_months: int = 12) -> DataFrame:
    """Recent and previous totals, growth and change per category."""
    keys = seg(by)
    return category_stats(cells, keys, recent_months).select(
        *keys, "main_cat", "last12_total", "prev12_total", "yoy_pct", "absolute_change"
    )


def category_share(cells: DataFrame, by: Segments | None = None, recent_months: int = 12) -> DataFrame:
    """Each category's share of its segment's recent records, in percent."""
    keys = seg(by)
    return category_stats(cells, keys, recent_months).select(
        *keys, "main_cat", "last12_total", "last12_share_pct"
    )


def category_volatility(
    cells: DataFrame, by: Segments | None = None, recent_months: int = 12
) -> DataFrame:
    """Recent mean, population standard deviation and their ratio per category."""
    keys = seg(by)
    return category_stats(cells, keys, recent_months).select(
        *keys, "main_cat", "last12_avg_per_month", "last12_volatility", "volatility_index"
    )


def category_momentum(
    cells: DataFrame, by: Segments | None = None, slope_window: int = 24
) -> DataFrame:
    """Least-squares slope of each category's last ``slope_window`` months."""
    keys = seg(by)
    return category_stats(cells, keys, 12, slope_window).select(*keys, "main_cat", "momentum_slope")
