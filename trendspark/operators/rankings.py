"""Rankings over the category statistics: top-k per segment.

Ties are broken by ``main_cat`` ascending, so results repeat exactly. With
segment columns, ``row_number`` over a window partitioned by segment is used
together with a filter on the rank, which Spark turns into a per-partition
group limit before the shuffle, so only ``k`` rows per segment and partition
move. Without segments, ``orderBy().limit(k)`` takes the top rows first and
only those ``k`` rows are numbered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.operators.segments import Segments, attach, calendar, positive, seg
from trendspark.operators.stats import category_stats

# Every ranked list of the summary: (name, metric, descending?).
RANKINGS: dict[str, tuple[str, bool]] = {
    "top_growth": ("yoy_pct", True),
    "top_decline": ("yoy_pct", False),
    "top_volume": ("last12_total", True),
    "top_share": ("last12_share_pct", True),
    "top_momentum": ("momentum_slope", True),
    "most_volatile": ("volatility_index", True),
}


def top_k(
    df: DataFrame,
    by: Segments | None,
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows per segment under ``order``, numbered from 1."""
    positive("k", k)
    keys = seg(by)
    if keys:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def ranking_order(metric: str, descending: bool = True) -> list[Column]:
    """Order on a metric, ties by category code ascending."""
    first = F.desc(metric) if descending else F.asc(metric)
    return [first, F.asc("main_cat")]


def ranked(
    stats: DataFrame,
    by: Segments | None,
    metric: str,
    n: int,
    columns: Sequence[str],
    descending: bool = True,
) -> DataFrame:
    """Top ``n`` categories per segment by ``metric``, with the chosen columns."""
    keys = seg(by)
    top = top_k(stats, keys, ranking_order(metric, descending), n)
    return top.select(*keys, F.col("rank").cast("int").alias("rank"), "main_cat", *columns)


def top_growth(stats: DataFrame, by: Segments | None = None, n: int = 5) -> DataFrame:
    """Fastest-growing categories by ``yoy_pct``."""
    return ranked(stats, by, "yoy_pct", n, ["yoy_pct", "absolute_change", "last12_share_pct", "last12_total"])


def growth_chart(stats: DataFrame, by: Segments | None = None, n: int = 15) -> DataFrame:
    """Rows behind the growth bar chart."""
    return ranked(stats, by, "yoy_pct", n, ["yoy_pct", "last12_total"])


def top_decline(stats: DataFrame, by: Segments | None = None, n: int = 5) -> DataFrame:
    """Lowest growth rates, negative or not."""
    return ranked(
        stats, by, "yoy_pct", n, ["yoy_pct", "absolute_change", "last12_share_pct"], descending=False
    )


def top_volume(stats: DataFrame, by: Segments | None = None, n: int = 5) -> DataFrame:
    """Largest categories by recent records."""
    return ranked(
        stats, by, "last12_total", n, ["last12_total", "yoy_pct", "absolute_change", "last12_share_pct"]
    )


def top_share(stats: DataFrame, by: Segments | None = None, n: int = 10) -> DataFrame:
    """Largest shares of recent records; the share chart shows their totals."""
    return ranked(stats, by, "last12_share_pct", n, ["last12_share_pct", "last12_total"])


def top_momentum(stats: DataFrame, by: Segments | None = None, n: int = 5) -> DataFrame:
    """Steepest upward trends over the slope window."""
    return ranked(stats, by, "momentum_slope", n, ["momentum_slope", "last12_total"])


def most_volatile(stats: DataFrame, by: Segments | None = None, n: int = 5) -> DataFrame:
    """Highest volatility index; no volume floor applies."""
    return ranked(
        stats, by, "volatility_index", n, ["volatility_index", "last12_volatility", "last12_avg_per_month"]
    )


def volatility_chart(stats: DataFrame, by: Segments | None = None, n: int = 10) -> DataFrame:
    """Rows behind the volatility chart."""
    return ranked(stats, by, "volatility_index", n, ["volatility_index", "last12_total"])


def growth_vs_volume(stats: DataFrame, by: Segments | None = None, label_top: int = 12) -> DataFrame:
    """Active categories (recent total > 0) with the fastest growers flagged.

    The ``label_top`` flagged rows are found with a top-k and joined back to
    the active rows, so no window ever spans a whole segment's categories.
    """
    keys = seg(by)
    active = stats.where(F.col("last12_total") > 0).select(
        *keys, "main_cat", "last12_total", "yoy_pct", "momentum_slope"
    )
    flagged = top_k(active, keys, ranking_order("yoy_pct"), label_top).select(
        *keys, "main_cat", F.lit(True).alias("labelled")
    )
    return attach(active, flagged, [*keys, "main_cat"], how="left").select(
        *keys,
        "main_cat",
        "last12_total",
        "yoy_pct",
        "momentum_slope",
        F.coalesce(F.col("labelled"), F.lit(False)).alias("labelled"),
    )


def dependable_growth(cells: DataFrame, by: Segments | None = None) -> DataFrame:
    """Categories ranked by the growth that their size supports, so that chance can't top the list.

    A few records more or less double or halve a small category. Its growth is therefore drawn towards its segment's common
    growth, the more so the fewer records it has and the less the growth of categories differs beyond chance:
    an empirical Bayes estimate of log growth with a normal prior, fitted by the method of moments. Growth compares
    the last twelve months with the twelve before, half a record added to each. Segments with under 24 months
    and categories without a record in either period are left out.

    Returns ``rank``, ``main_cat``, ``last12_total``, ``prev12_total``, ``yoy_pct`` and ``supported_yoy_pct`` per segment.
    """
    keys = seg(by)
    measured = category_stats(cells, keys).select(*keys, "main_cat", "last12_total", "prev12_total", "yoy_pct")
    totals = attach(measured, calendar(cells, keys).select(*keys, "n_months"), keys)
    last, prev = F.col("last12_total"), F.col("prev12_total")
    y, v, t = F.col("y"), F.col("v"), F.col("t")
    change = totals.where((F.col("n_months") >= 24) & (last + prev > 0)).select(
        "*", F.log((last + 0.5) / (prev + 0.5)).alias("y"), (1 / (last + 0.5) + 1 / (prev + 0.5)).alias("v")
    )
    centred = attach(change, change.groupBy(*keys).agg((F.sum(y / v) / F.sum(1 / v)).alias("c")), keys)
    beyond_chance = F.sum((y - F.col("c")) ** 2 / v) - (F.count("*") - 1)
    weight = F.sum(1 / v) - F.sum(1 / v**2) / F.sum(1 / v)
    spread = centred.groupBy(*keys).agg(F.when(F.count("*") == 1, 0.0).otherwise(F.greatest(F.lit(0.0), F.try_divide(beyond_chance, weight))).alias("t"))
    spread_out = attach(change, spread, keys)
    common = spread_out.groupBy(*keys).agg((F.sum(y / (v + t)) / F.sum(1 / (v + t))).alias("g"))
    supported = (F.exp((t * y + v * F.col("g")) / (t + v)) - 1) * 100
    rated = attach(spread_out, common, keys).withColumn("supported_yoy_pct", supported)
    order = Window.partitionBy(*keys).orderBy(F.round("supported_yoy_pct", 6).desc(), "main_cat")
    return rated.select(*keys, F.row_number().over(order).alias("rank"), "main_cat", "last12_total", "prev12_total", "yoy_pct", "supported_yoy_pct")
