"""Segment-wide summary scalars: overall growth, recent averages, trend slope,
five-year compound growth and seasonality, plus the ranked lists of the summary.

Like the category statistics, every scalar except seasonality comes from one
aggregation of the sparse counts per segment: monthly totals are sums over
categories, so window sums and the slope numerator of the totals equal the
same sums over the cells. Seasonality needs the number of calendar months of
each month of the year, which is read from the segment's calendar, so empty
months still count as zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.functions.formatting import month_label
from trendspark.operators.rankings import RANKINGS, ranking_order, top_k
from trendspark.operators.segments import (
    Segments,
    attach,
    calendar,
    calendar_months,
    closed_form_slope,
    positive,
    seg,
    slope_numerator,
    window_sum,
    with_age,
    within,
)

TREND_WINDOW = 36
CAGR_YEARS = 5

SUMMARY_SCALARS = (
    "latest_month",
    "total_last12",
    "total_prev12",
    "total_yoy_pct",
    "total_yoy_change",
    "rolling6_avg",
    "rolling12_avg",
    "trend_slope",
    "trend_slope_pct",
    "cagr_5yr",
)

SEASONALITY_COLUMNS = ("seasonality_strength", "strongest_month", "weakest_month")


def segment_sums(cells: DataFrame, by: Segments | None = None, recent_months: int = 12) -> DataFrame:
    """Raw window sums of the monthly totals per segment, in one aggregation."""
    R = positive("recent_months", recent_months)
    keys = seg(by)
    aged = with_age(cells, keys)
    y = F.col("count")
    age = F.col("age")
    n = F.col("n_months")
    r = F.least(F.lit(R), n)
    n_trend = F.least(F.lit(TREND_WINDOW), n)
    year = 12
    return aged.groupBy(*keys, "anchor", "n_months").agg(
        window_sum(y, age < R).alias("last"),
        window_sum(y, within(age, R, 2 * R)).alias("prev_window"),
        window_sum(y, age < F.least(F.lit(6), r)).alias("last6"),
        window_sum(y, age < n_trend).alias("trend_sum"),
        slope_numerator(age, y, n_trend).alias("trend_num"),
        window_sum(y, age < year).alias("cagr_recent"),
        window_sum(y, within(age, CAGR_YEARS * year, (CAGR_YEARS + 1) * year)).alias("cagr_base"),
    )


def overall_scalars(cells: DataFrame, by: Segments | None = None, recent_months: int = 12) -> DataFrame:
    """One row per segment: latest month, recent and previous totals, growth,
    rolling averages, trend slope and five-year CAGR.

    Overall growth is null when the previous period is 0 (unlike a category's
    growth, which is 0 then). CAGR is null unless the segment has six years of
    history and a positive base year.
    """
    R = positive("recent_months", recent_months)
    keys = seg(by)
    s = segment_sums(cells, keys, R)
    n = F.col("n_months")
    r = F.least(F.lit(R), n)
    r6 = F.least(F.lit(6), r)
    last = F.col("last")
    prev = F.when(n >= 2 * R, F.col("prev_window")).otherwise(F.lit(0).cast("long"))
    n_trend = F.least(F.lit(TREND_WINDOW), n)
    slope = closed_form_slope(F.col("trend_num"), n_trend)
    trend_mean = F.col("trend_sum").cast("double") / n_trend.cast("double")
    base = F.col("cagr_base")
    years = CAGR_YEARS * 12 + 12
    return s.select(
        *keys,
        month_label("anchor").alias("latest_month"),
        last.alias("total_last12"),
        prev.alias("total_prev12"),
        F.when(prev != 0, (last - prev).cast("double") / prev.cast("double") * 100).alias("total_yoy_pct"),
        F.when(prev != 0, last - prev).alias("total_yoy_change"),
        (F.col("last6").cast("double") / r6.cast("double")).alias("rolling6_avg"),
        (last.cast("double") / r.cast("double")).alias("rolling12_avg"),
        slope.alias("trend_slope"),
        F.when(F.col("trend_sum") != 0, slope / trend_mean * 100).otherwise(F.lit(0.0)).alias("trend_slope_pct"),
        F.when(
            (n >= years) & (base > 0),
            F.pow(F.col("cagr_recent").cast("double") / base.cast("double"), 1.0 / CAGR_YEARS) - 1,
        ).alias("cagr_5yr"),
    )


def overall_growth(cells: DataFrame, by: Segments | None = None, recent_months: int = 12) -> DataFrame:
    """Latest month, recent and previous totals and their change per segment."""
    keys = seg(by)
    return overall_scalars(cells, keys, recent_months).select(
        *keys, "latest_month", "total_last12", "total_prev12", "total_yoy_pct", "total_yoy_change"
    )


def recent_averages(cells: DataFrame, by: Segments | None = None, recent_months: int = 12) -> DataFrame:
    """Mean monthly total over the last six and the last ``recent_months`` months."""
    keys = seg(by)
    return overall_scalars(cells, keys, recent_months).select(*keys, "rolling6_avg", "rolling12_avg")


def trend_slope(cells: DataFrame, by: Segments | None = None) -> DataFrame:
    """Least-squares slope of the last 36 monthly totals, and relative to their mean."""
    keys = seg(by)
    return overall_scalars(cells, keys).select(*keys, "trend_slope", "trend_slope_pct")


def cagr(cells: DataFrame, by: Segments | None = None) -> DataFrame:
    """Five-year compound annual growth rate of the yearly volume, as a fraction."""
    keys = seg(by)
    return overall_scalars(cells, keys).select(*keys, "cagr_5yr")


def seasonal_profile(cells: DataFrame, by: Segments | None = None) -> DataFrame:
    """Mean monthly total per month of the year that occurs in the calendar.

    The sum per month of the year comes from the sparse counts; the number of
    calendar months with that number from the calendar, which has one row per
    month and segment. Months of the year outside the calendar give no row.
    """
    keys = seg(by)
    months = (
        calendar_months(calendar(cells, keys), keys)
        .groupBy(*keys, F.month("year_month").alias("month_no"))
        .agg(F.count(F.lit(1)).alias("months"))
    )
    sums = cells.groupBy(*keys, F.month("year_month").alias("month_no")).agg(
        F.sum("count").alias("volume")
    )
    joined = attach(months, sums, [*keys, "month_no"], how="left")
    return joined.select(
        *keys,
        F.col("month_no").cast("int").alias("month_no"),
        (F.coalesce(F.col("volume"), F.lit(0)).cast("double") / F.col("months")).alias("mean_total"),
    )


def seasonality(cells: DataFrame, by: Segments | None = None) -> DataFrame:
    """Seasonal strength and the strongest and weakest month of the year.

    Strength is the population standard deviation of the monthly means over
    their mean, or 0 when the mean is 0. Ties go to the lower month number.
    """
    keys = seg(by)
    profile = seasonal_profile(cells, keys)
    m = F.col("month_no")
    v = F.col("mean_total")
    agg = profile.groupBy(*keys).agg(
        F.stddev_pop(v).alias("_sd"),
        F.avg(v).alias("_mean"),
        F.max_by(m, F.struct(v, -m)).alias("strongest_month"),
        F.min_by(m, F.struct(v, m)).alias("weakest_month"),
    )
    return agg.select(
        *keys,
        F.when(F.col("_mean") != 0, F.col("_sd") / F.col("_mean")).otherwise(F.lit(0.0)).alias(
            "seasonality_strength"
        ),
        F.col("strongest_month").cast("int").alias("strongest_month"),
        F.col("weakest_month").cast("int").alias("weakest_month"),
    )


def summary_table(cells: DataFrame, by: Segments | None = None, recent_months: int = 12) -> DataFrame:
    """All summary scalars of every segment side by side, one row per segment."""
    keys = seg(by)
    scalars = overall_scalars(cells, keys, recent_months)
    return attach(scalars, seasonality(cells, keys), keys).select(
        *keys, *SUMMARY_SCALARS, *SEASONALITY_COLUMNS
    )


def ranked_lists(stats: DataFrame, by: Segments | None = None, n: int = 5) -> DataFrame:
    """The five ranked lists of the summary per segment, each an ordered array
    of full statistics rows.

    Each list is a top-k per segment (at most ``n`` rows per segment move), and
    the lists are gathered with one small aggregation.
    """
    keys = seg(by)
    stat_cols = [c for c in stats.columns if c not in keys]
    parts = []
    for name, (metric, descending) in RANKINGS.items():
        if name == "top_share":
            continue
        top = top_k(stats, keys, ranking_order(metric, descending), n)
        parts.append(
            top.select(*keys, F.lit(name).alias("list"), "rank", F.struct(*stat_cols).alias("row"))
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    lists = rows.groupBy(*keys).agg(
        *[
            F.transform(
                F.array_sort(F.collect_list(F.when(F.col("list") == name, F.struct("rank", "row")))),
                lambda x: x.getField("row"),
            ).alias(name)
            for name in RANKINGS
            if name != "top_share"
        ]
    )
    return lists


def overall_summary(
    cells: DataFrame, stats: DataFrame, by: Segments | None = None, recent_months: int = 12
) -> DataFrame:
    """The summary per segment: scalars, a seasonality struct and five top-5 lists."""
    keys = seg(by)
    scalars = overall_scalars(cells, keys, recent_months)
    seas = seasonality(cells, keys).select(
        *keys,
        F.struct(
            F.col("seasonality_strength").alias("seasonality_strength"),
            F.col("strongest_month").alias("strongest_month"),
            F.col("weakest_month").alias("weakest_month"),
        ).alias("seasonality"),
    )
    names = [n for n in RANKINGS if n != "top_share"]
    base = attach(scalars, seas, keys)
    lists = ranked_lists(stats, keys)
    out = attach(base, lists, keys, how="left")
    empty = F.array().cast(lists.schema[names[0]].dataType)
    return out.select(
        *keys, *SUMMARY_SCALARS, "seasonality", *[F.coalesce(F.col(n), empty).alias(n) for n in names]
    )
