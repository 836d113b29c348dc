"""Named queries over a folder of tables.

Each function takes a session and a folder holding the tables
``preprints``, ``preprint_batches``, ``month_tallies`` and ``snapshot_lines``
as Parquet, and returns a DataFrame. Queries over saved tallies work per feed:
each feed is its own segment with its own calendar, as a separate run on that
feed alone would be. Queries that save results write them under the session's
shared checkpoint folder and return the written table.

Reports give every double, nested ones included, to six decimal places, with negative zero
written as zero, so a value reads the same however the engine ordered the
additions behind it; the library's operators and saved tables stay exact.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendspark.functions.categories import archive_of
from trendspark.operators import forecast, ingest, rankings, stats, summary
from trendspark.operators.segments import month_cells
from trendspark.sources import snapshot_files
from trendspark.sources.records import read_deliveries, read_records, read_tallies
from trendspark.workspace import materialize, new_path

FEED = ["feed"]
ARCHIVE = ["archive"]

# Parameters of the fixed ingest reports.
SINCE_MONTH = "2020-02"
FIELD_PREFIX = "info."

STATS_OUTPUT = (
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


# Decimal places of the double columns of every report.
REPORT_DECIMALS = 6


def _has_double(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return True
    if isinstance(dtype, T.StructType):
        return any(_has_double(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _has_double(dtype.elementType)
    return False


def _rounded(value: Column, dtype: T.DataType, decimals: int) -> Column:
    """``value`` with every double in it rounded, inside structs and arrays too."""
    if not _has_double(dtype):
        return value
    if isinstance(dtype, T.StructType):
        fields = [_rounded(value.getField(f.name), f.dataType, decimals).alias(f.name) for f in dtype.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        return F.transform(value, lambda x: _rounded(x, dtype.elementType, decimals))
    return F.round(value, decimals) + F.lit(0.0)


def six_places(df: DataFrame, decimals: int = REPORT_DECIMALS) -> DataFrame:
    """Round every double of the result; adding 0.0 turns -0.0 into 0.0."""
    if not any(_has_double(f.dataType) for f in df.schema.fields):
        return df
    return df.select(
        *[
            _rounded(F.col("`" + f.name.replace("`", "``") + "`"), f.dataType, decimals).alias(f.name)
            for f in df.schema.fields
        ]
    )


def named_report(query: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """A named report: the query's result with doubles to six places."""

    @functools.wraps(query)
    def run(spark: SparkSession, tables: str) -> DataFrame:
        return six_places(query(spark, tables))

    return run


def _records(spark: SparkSession, tables: str) -> DataFrame:
    return read_records(spark, f"{tables}/preprints.parquet")


def _full_records(spark: SparkSession, tables: str) -> DataFrame:
    return read_records(spark, f"{tables}/preprints.parquet", full=True)


def _deliveries(spark: SparkSession, tables: str) -> DataFrame:
    return read_deliveries(spark, f"{tables}/preprint_batches.parquet")


def _feed_cells(spark: SparkSession, tables: str) -> DataFrame:
    return month_cells(read_tallies(spark, f"{tables}/month_tallies.parquet"), FEED)


def _feed_stats(spark: SparkSession, tables: str, recent_months: int = 12, slope_window: int = 24) -> DataFrame:
    return stats.category_stats(_feed_cells(spark, tables), FEED, recent_months, slope_window)


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/snapshot_lines.parquet").select("file_name", "line_no", "text")


def _ordered_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*keys, *STATS_OUTPUT)


# ---- raw records -----------------------------------------------------------


@named_report
def record_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Event date and main category of every snapshot record."""
    return ingest.record_keys(_records(spark, tables))


@named_report
def counts_since(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly counts of records dated from February 2020 on."""
    return ingest.monthly_counts(_records(spark, tables), since=SINCE_MONTH)


@named_report
def counts_prefix(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly counts of main categories in the ``info.`` field."""
    return ingest.monthly_counts(_records(spark, tables), prefix=FIELD_PREFIX)


@named_report
def ingest_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Outcome of every snapshot record for a run with a since month and a prefix."""
    return ingest.ingest_audit(_records(spark, tables), SINCE_MONTH, FIELD_PREFIX)


@named_report
def archive_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Snapshot counts with each category's archive as the segment."""
    counts = ingest.monthly_counts(_records(spark, tables))
    return counts.withColumn("archive", archive_of("main_cat"))


@named_report
def archive_segment_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Category statistics of every archive, each archive its own segment."""
    return _ordered_stats(stats.category_stats(materialize(archive_cells(spark, tables)), ARCHIVE), ARCHIVE)


@named_report
def archive_segment_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Volume, growth, trend and compound growth of every archive."""
    return summary.overall_scalars(materialize(archive_cells(spark, tables)), ARCHIVE).select(
        "archive",
        "latest_month",
        "total_last12",
        "total_prev12",
        "total_yoy_pct",
        "total_yoy_change",
        "trend_slope",
        "cagr_5yr",
    )


# ---- deliveries --------------------------------------------------------------


@named_report
def refreshed_category_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Category statistics after the weekly refresh."""
    both = _records(spark, tables).unionByName(
        _deliveries(spark, tables).select(*_records(spark, tables).columns)
    )
    return _ordered_stats(stats.category_stats(materialize(month_cells(ingest.monthly_counts(both)))), [])


# ---- raw snapshot files ------------------------------------------------------


@named_report
def snapshot_records(spark: SparkSession, tables: str) -> DataFrame:
    """Typed records of raw snapshot files of any layout; malformed files skipped."""
    return snapshot_files.snapshot_records(_lines(spark, tables), lenient=True)


@named_report
def snapshot_file_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly counts straight from raw snapshot files; malformed files skipped."""
    counts, _ = snapshot_files.snapshot_file_counts(_lines(spark, tables), lenient=True)
    return counts


@named_report
def snapshot_file_layouts(spark: SparkSession, tables: str) -> DataFrame:
    """Layout, record count and malformed flag of every raw snapshot file."""
    return snapshot_files.snapshot_file_layouts(_lines(spark, tables))


# ---- saved monthly counts, per feed -----------------------------------------


@named_report
def seasonal_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Mean monthly total per month of the year per feed."""
    return summary.seasonal_profile(_feed_cells(spark, tables), FEED)


@named_report
def category_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Year-over-year growth per category and feed."""
    return stats.category_growth(_feed_cells(spark, tables), FEED)


@named_report
def category_share(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each category in its feed's recent records."""
    return stats.category_share(_feed_cells(spark, tables), FEED)


@named_report
def category_volatility(spark: SparkSession, tables: str) -> DataFrame:
    """Recent mean, spread and volatility index per category and feed."""
    return stats.category_volatility(_feed_cells(spark, tables), FEED)


@named_report
def category_momentum(spark: SparkSession, tables: str) -> DataFrame:
    """Slope of each category's last 24 monthly counts per feed."""
    return stats.category_momentum(_feed_cells(spark, tables), FEED)


@named_report
def category_stats(spark: SparkSession, tables: str) -> DataFrame:
    """The full category statistics table per feed."""
    return _ordered_stats(_feed_stats(spark, tables), FEED)


@named_report
def category_stats_custom_window(spark: SparkSession, tables: str) -> DataFrame:
    """Category statistics per feed with a six-month recent period and a twelve-month slope."""
    return _ordered_stats(_feed_stats(spark, tables, recent_months=6, slope_window=12), FEED)


@named_report
def category_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Expected monthly counts per feed and category for the coming year, and how last year's would have done."""
    return forecast.category_forecast(_feed_cells(spark, tables), FEED)


@named_report
def dependable_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Categories per feed by the growth that their size supports."""
    return rankings.dependable_growth(_feed_cells(spark, tables), FEED)


@named_report
def top_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Five fastest-growing categories per feed."""
    return rankings.top_growth(_feed_stats(spark, tables), FEED)


@named_report
def growth_chart(spark: SparkSession, tables: str) -> DataFrame:
    """Fifteen fastest-growing categories per feed."""
    return rankings.growth_chart(_feed_stats(spark, tables), FEED)


@named_report
def top_decline(spark: SparkSession, tables: str) -> DataFrame:
    """Five categories with the lowest growth per feed."""
    return rankings.top_decline(_feed_stats(spark, tables), FEED)


@named_report
def top_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Five largest categories per feed."""
    return rankings.top_volume(_feed_stats(spark, tables), FEED)


@named_report
def top_share(spark: SparkSession, tables: str) -> DataFrame:
    """Ten categories with the largest recent share per feed."""
    return rankings.top_share(_feed_stats(spark, tables), FEED)


@named_report
def top_momentum(spark: SparkSession, tables: str) -> DataFrame:
    """Five categories with the steepest upward trend per feed."""
    return rankings.top_momentum(_feed_stats(spark, tables), FEED)


@named_report
def most_volatile(spark: SparkSession, tables: str) -> DataFrame:
    """Five most volatile categories per feed."""
    return rankings.most_volatile(_feed_stats(spark, tables), FEED)


@named_report
def volatility_chart(spark: SparkSession, tables: str) -> DataFrame:
    """Ten most volatile categories per feed."""
    return rankings.volatility_chart(_feed_stats(spark, tables), FEED)


@named_report
def growth_vs_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Active categories per feed with the twelve fastest growers flagged."""
    return rankings.growth_vs_volume(_feed_stats(spark, tables), FEED)


@named_report
def overall_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Feed-wide volume and year-over-year change."""
    return summary.overall_growth(_feed_cells(spark, tables), FEED)


@named_report
def recent_averages(spark: SparkSession, tables: str) -> DataFrame:
    """Feed-wide mean monthly volume over the last six and twelve months."""
    return summary.recent_averages(_feed_cells(spark, tables), FEED)


@named_report
def trend_slope(spark: SparkSession, tables: str) -> DataFrame:
    """Feed-wide trend of the last 36 monthly totals."""
    return summary.trend_slope(_feed_cells(spark, tables), FEED)


@named_report
def cagr_5yr(spark: SparkSession, tables: str) -> DataFrame:
    """Five-year compound annual growth per feed."""
    return summary.cagr(_feed_cells(spark, tables), FEED)


@named_report
def seasonality(spark: SparkSession, tables: str) -> DataFrame:
    """Seasonal strength and strongest and weakest month per feed."""
    return summary.seasonality(_feed_cells(spark, tables), FEED)


@named_report
def feed_summary_table(spark: SparkSession, tables: str) -> DataFrame:
    """Every summary scalar of every feed, one row per feed."""
    return summary.summary_table(_feed_cells(spark, tables), FEED)


@named_report
def overall_summary(spark: SparkSession, tables: str) -> DataFrame:
    """The nested summary per feed: scalars, seasonality and the five top-5 lists."""
    cells = _feed_cells(spark, tables)
    return summary.overall_summary(cells, stats.category_stats(cells, FEED), FEED)
