"""Reference SQL of the named queries, for DuckDB over the same tables.

Each statement restates what a query returns in the most direct form, with
views named after the tables. The statistics are computed on the dense,
zero-filled month grid with ``stddev_pop`` and ``regr_slope``, so they check
the sparse algebra of the Spark operators instead of repeating it.
"""

from __future__ import annotations

# ---- shared pieces -----------------------------------------------------------

# The one text a record is dated by: the first version's created, else update_date.
_DATE_TEXT = """CASE
    WHEN versions IS NOT NULL AND len(versions) > 0
         AND versions[1].created IS NOT NULL AND versions[1].created <> '' THEN versions[1].created
    WHEN update_date IS NOT NULL AND update_date <> '' THEN update_date
  END"""

# Accepted layouts: 'Www, d Mon yyyy ...' and text starting with yyyy-MM-dd.
_EVENT_DATE = """COALESCE(
    try_strptime(NULLIF(regexp_extract(date_text, '^[A-Za-z]{3}, +([0-9]{1,2} [A-Za-z]{3} [0-9]{4}) +[0-9]{1,2}:[0-9]{2}:[0-9]{2} +[A-Za-z0-9+-]+\\s*$', 1), ''), '%d %b %Y')::DATE,
    try_strptime(NULLIF(regexp_extract(date_text, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), ''), '%Y-%m-%d')::DATE)"""

_MAIN_CAT = "COALESCE(NULLIF(regexp_extract(categories, '([^\\s]+)', 1), ''), 'unknown')"


def _keyed(source: str, also: str = "") -> str:
    return f"""(SELECT {also} paper_id, date_text, {_EVENT_DATE} AS event_date, main_cat FROM
  (SELECT {also} paper_id, {_DATE_TEXT} AS date_text, {_MAIN_CAT} AS main_cat FROM {source}))"""


def _counts(source: str, where: str = "TRUE") -> str:
    return f"""(SELECT date_trunc('month', event_date)::DATE AS year_month, main_cat, COUNT(*)::BIGINT AS count
  FROM {_keyed(source)} WHERE event_date IS NOT NULL AND {where} GROUP BY ALL)"""


_MERGED = """(SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY paper_id ORDER BY src DESC, arrived_at DESC NULLS LAST,
      COALESCE(len(versions), 0) DESC, update_date DESC NULLS LAST, categories DESC NULLS LAST,
      versions DESC NULLS LAST) AS rn
  FROM (SELECT 0 AS src, NULL::TIMESTAMPTZ AS arrived_at, * FROM preprints
        UNION ALL BY NAME
        SELECT 1 AS src, * EXCLUDE (batch_no) FROM preprint_batches))
  WHERE rn = 1)"""


def monthly_counts_sql(source: str) -> str:
    """Monthly counts per main category of the records of a table or subquery."""
    return f"SELECT * FROM {_counts(source)}"


def _grid(cells: str, seg: str) -> str:
    """Dense grid CTEs over a cells relation (seg, ym, main_cat, cnt)."""
    return f"""cells AS {cells},
cal AS (SELECT {seg}, MIN(ym) AS lo, MAX(ym) AS hi,
               (date_diff('month', MIN(ym), MAX(ym)) + 1)::BIGINT AS n FROM cells GROUP BY {seg}),
months AS (SELECT {seg}, n, hi, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS ym FROM cal),
cats AS (SELECT DISTINCT {seg}, main_cat FROM cells),
dense AS (SELECT m.{seg}, c.main_cat, m.ym, m.n, date_diff('month', m.ym, m.hi) AS age,
                 COALESCE(x.cnt, 0)::BIGINT AS y
          FROM months m JOIN cats c ON c.{seg} = m.{seg}
          LEFT JOIN cells x ON x.{seg} = m.{seg} AND x.main_cat = c.main_cat AND x.ym = m.ym),
totals AS (SELECT {seg}, ym, n, age, SUM(y)::BIGINT AS total FROM dense GROUP BY ALL)"""


def _stats(R: int = 12, W: int = 24, seg: str = "feed") -> str:
    return f"""sums AS (
  SELECT {seg}, main_cat, ANY_VALUE(n) AS n,
    COALESCE(SUM(y) FILTER (WHERE age < {R}), 0)::BIGINT AS last,
    CASE WHEN ANY_VALUE(n) >= {2 * R} THEN COALESCE(SUM(y) FILTER (WHERE age >= {R} AND age < {2 * R}), 0) ELSE 0 END::BIGINT AS prev,
    STDDEV_POP(y) FILTER (WHERE age < {R}) AS vol,
    AVG(y) FILTER (WHERE age < {R}) AS mean,
    CASE WHEN ANY_VALUE(n) < 2 THEN 0.0 ELSE COALESCE(REGR_SLOPE(y, -age) FILTER (WHERE age < {W}), 0) END AS slope
  FROM dense GROUP BY {seg}, main_cat),
stats AS (
  SELECT {seg}, main_cat, last AS last12_total, prev AS prev12_total,
    CASE WHEN prev = 0 THEN 0.0 ELSE (last - prev)::DOUBLE / prev * 100 END AS yoy_pct,
    (last - prev)::BIGINT AS absolute_change,
    CASE WHEN SUM(last) OVER (PARTITION BY {seg}) > 0
         THEN last::DOUBLE / SUM(last) OVER (PARTITION BY {seg}) * 100 ELSE 0.0 END AS last12_share_pct,
    mean AS last12_avg_per_month, vol AS last12_volatility, slope AS momentum_slope,
    CASE WHEN mean = 0 THEN 0.0 ELSE vol / mean END AS volatility_index
  FROM sums)"""


_TALLY_CELLS = """(SELECT feed, date_trunc('month', year_month)::DATE AS ym, main_cat, SUM(count)::BIGINT AS cnt
  FROM month_tallies GROUP BY ALL)"""

_FEED_STATS = f"WITH {_grid(_TALLY_CELLS, 'feed')},\n{_stats()}"

_STATS_COLS = """main_cat, last12_total, prev12_total, yoy_pct, absolute_change, last12_share_pct,
  last12_avg_per_month, last12_volatility, momentum_slope, volatility_index"""


def _one_segment_stats(counts: str) -> str:
    cells = f"(SELECT 'all' AS seg, year_month AS ym, main_cat, count AS cnt FROM {counts})"
    return f"WITH {_grid(cells, 'seg')},\n{_stats(seg='seg')}\nSELECT {_STATS_COLS} FROM stats"


def _ranked(metric: str, desc: bool, n: int, cols: str) -> str:
    order = "DESC" if desc else "ASC"
    return f"""{_FEED_STATS},
ranked AS (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY round({metric}, 9) {order}, main_cat) AS rank FROM stats)
SELECT feed, rank::INT AS rank, main_cat, {cols} FROM ranked WHERE rank <= {n}"""


def _scalars(seg: str = "feed") -> str:
    return f"""scal AS (
  SELECT {seg}, strftime(ANY_VALUE(hi_), '%Y-%m') AS latest_month, ANY_VALUE(n) AS n,
    SUM(total) FILTER (WHERE age < 12)::BIGINT AS last,
    CASE WHEN ANY_VALUE(n) >= 24 THEN SUM(total) FILTER (WHERE age >= 12 AND age < 24) ELSE 0 END::BIGINT AS prev,
    AVG(total) FILTER (WHERE age < 6) AS rolling6_avg,
    AVG(total) FILTER (WHERE age < 12) AS rolling12_avg,
    CASE WHEN ANY_VALUE(n) < 2 THEN 0.0 ELSE COALESCE(REGR_SLOPE(total, -age) FILTER (WHERE age < 36), 0) END AS trend_slope,
    AVG(total) FILTER (WHERE age < 36) AS trend_mean,
    SUM(total) FILTER (WHERE age < 12) AS cagr_recent,
    SUM(total) FILTER (WHERE age >= 60 AND age < 72) AS cagr_base
  FROM (SELECT t.*, c.hi AS hi_ FROM totals t JOIN cal c USING ({seg})) GROUP BY {seg}),
overall AS (
  SELECT {seg}, latest_month, last AS total_last12, prev AS total_prev12,
    CASE WHEN prev <> 0 THEN (last - prev)::DOUBLE / prev * 100 END AS total_yoy_pct,
    CASE WHEN prev <> 0 THEN (last - prev)::BIGINT END AS total_yoy_change,
    rolling6_avg, rolling12_avg, trend_slope,
    CASE WHEN trend_mean = 0 THEN 0.0 ELSE trend_slope / trend_mean * 100 END AS trend_slope_pct,
    CASE WHEN n >= 72 AND cagr_base > 0 THEN pow(cagr_recent::DOUBLE / cagr_base, 0.2) - 1 END AS cagr_5yr
  FROM scal),
profile AS (SELECT {seg}, month(ym)::INT AS month_no, AVG(total) AS mean_total FROM totals GROUP BY ALL),
seas AS (
  SELECT {seg},
    CASE WHEN AVG(mean_total) = 0 THEN 0.0 ELSE STDDEV_POP(mean_total) / AVG(mean_total) END AS seasonality_strength,
    arg_max(month_no, (round(mean_total, 9), -month_no)) AS strongest_month,
    arg_min(month_no, (round(mean_total, 9), month_no)) AS weakest_month
  FROM profile GROUP BY {seg})"""


_RECORDS_STATS = _one_segment_stats(_counts("preprints"))

# ---- statements ----------------------------------------------------------------

RECORD_KEYS_SQL = f"SELECT paper_id, event_date, main_cat FROM {_keyed('preprints')}"

UNDATED_RECORDS_SQL = f"SELECT paper_id, date_text FROM {_keyed('preprints')} WHERE event_date IS NULL"

COUNTS_SINCE_SQL = f"SELECT * FROM {_counts('preprints', "event_date >= DATE '2020-02-01'")}"

COUNTS_PREFIX_SQL = f"SELECT * FROM {_counts('preprints', "starts_with(main_cat, 'info.')")}"

SNAPSHOT_MONTHLY_COUNTS_SQL = f"SELECT * FROM {_counts('preprints')}"

INGEST_AUDIT_SQL = f"""WITH o AS (SELECT CASE WHEN event_date IS NULL THEN 'no_date'
    WHEN event_date < DATE '2020-02-01' THEN 'before_since'
    WHEN NOT starts_with(main_cat, 'info.') THEN 'prefix_mismatch' ELSE 'kept' END AS outcome
  FROM {_keyed('preprints')}),
names AS (SELECT unnest(['no_date', 'before_since', 'prefix_mismatch', 'kept']) AS outcome)
SELECT names.outcome, COUNT(o.outcome)::BIGINT AS records FROM names LEFT JOIN o USING (outcome) GROUP BY names.outcome"""

END_TO_END_TRENDS_SQL = _RECORDS_STATS

_ARCHIVE_CELLS = f"""(SELECT CASE WHEN strpos(main_cat, '.') > 0 THEN split_part(main_cat, '.', 1) ELSE main_cat END AS archive,
  year_month AS ym, main_cat, count AS cnt FROM {_counts('preprints')})"""

ARCHIVE_SEGMENT_STATS_SQL = f"""WITH {_grid(_ARCHIVE_CELLS, 'archive')},
{_stats(seg='archive')}
SELECT archive, {_STATS_COLS} FROM stats"""

ARCHIVE_SEGMENT_SUMMARY_SQL = f"""WITH {_grid(_ARCHIVE_CELLS, 'archive')},
{_scalars('archive')}
SELECT archive, latest_month, total_last12, total_prev12, total_yoy_pct, total_yoy_change, trend_slope, cagr_5yr
FROM overall"""

_ALL_ROWS = """(SELECT paper_id, versions, update_date, categories FROM preprints
  UNION ALL SELECT paper_id, versions, update_date, categories FROM preprint_batches)"""

REFRESHED_MONTHLY_COUNTS_SQL = f"SELECT * FROM {_counts(_ALL_ROWS)}"

REFRESHED_CATEGORY_STATS_SQL = _one_segment_stats(_counts(_ALL_ROWS))

MERGED_MONTHLY_COUNTS_SQL = f"SELECT * FROM {_counts(_MERGED)}"

MERGED_CATEGORY_STATS_SQL = _one_segment_stats(_counts(_MERGED))

# Each week's edition is a segment of its own, over the snapshot and all deliveries up to that week.
_RECORDS_BY_EDITION = """(SELECT * EXCLUDE (rn) FROM (
  SELECT week, rows.*, row_number() OVER (PARTITION BY week, paper_id ORDER BY src DESC, arrived_at DESC NULLS LAST,
      COALESCE(len(versions), 0) DESC, update_date DESC NULLS LAST, categories DESC NULLS LAST,
      versions DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT batch_no AS week FROM preprint_batches)
  JOIN (SELECT 0 AS src, -1 AS batch_no, NULL::TIMESTAMPTZ AS arrived_at, * FROM preprints
        UNION ALL BY NAME
        SELECT 1 AS src, * FROM preprint_batches) AS rows ON rows.batch_no <= week)
  WHERE rn = 1)"""

_EDITION_CELLS = f"""(SELECT week, date_trunc('month', event_date)::DATE AS ym, main_cat, COUNT(*)::BIGINT AS cnt
  FROM {_keyed(_RECORDS_BY_EDITION, 'week,')} WHERE event_date IS NOT NULL GROUP BY ALL)"""

WEEKLY_TREND_EDITION_SQL = f"""WITH {_grid(_EDITION_CELLS, 'week')},
{_stats(seg='week')}
SELECT week::BIGINT AS batch_no, {_STATS_COLS} FROM stats"""

LOAD_MONTHLY_COUNTS_SQL = """SELECT feed, date_trunc('month', year_month)::DATE AS year_month, main_cat,
  SUM(count)::BIGINT AS count FROM month_tallies GROUP BY ALL"""

MONTH_LABELS_SQL = """SELECT DISTINCT date_trunc('month', year_month)::DATE AS year_month,
  strftime(date_trunc('month', year_month), '%Y-%m') AS label, month(year_month)::INT AS month_no,
  strftime(date_trunc('month', year_month), '%b') AS month_name FROM month_tallies"""

DENSE_COUNTS_SQL = f"{_FEED_STATS}\nSELECT feed, ym AS year_month, main_cat, y AS count FROM dense"

MONTHLY_TOTALS_SQL = f"{_FEED_STATS}\nSELECT feed, ym AS year_month, total FROM totals"

ROLLING_MEANS_SQL = f"""{_FEED_STATS}
SELECT feed, ym AS year_month, total,
  CASE WHEN COUNT(*) OVER w6 = 6 THEN AVG(total) OVER w6 END AS rolling6,
  CASE WHEN COUNT(*) OVER w12 = 12 THEN AVG(total) OVER w12 END AS rolling12
FROM totals
WINDOW w6 AS (PARTITION BY feed ORDER BY ym ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
       w12 AS (PARTITION BY feed ORDER BY ym ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)"""

HEATMAP_CELLS_SQL = f"""{_FEED_STATS},
vol AS (SELECT feed, main_cat, SUM(y) FILTER (WHERE age < 24) AS volume FROM dense GROUP BY ALL),
top AS (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY volume DESC, main_cat) AS rank FROM vol)
SELECT d.feed, t.rank::INT AS rank, d.main_cat, d.ym AS year_month, d.y AS count
FROM dense d JOIN top t USING (feed, main_cat) WHERE t.rank <= 20 AND d.age < 24"""

SEASONAL_PROFILE_SQL = f"""{_FEED_STATS}
SELECT feed, month(ym)::INT AS month_no, AVG(total) AS mean_total FROM totals GROUP BY ALL"""

CATEGORY_STATS_SQL = f"{_FEED_STATS}\nSELECT feed, {_STATS_COLS} FROM stats"

CATEGORY_STATS_CUSTOM_WINDOW_SQL = f"""WITH {_grid(_TALLY_CELLS, 'feed')},
{_stats(6, 12)}
SELECT feed, {_STATS_COLS} FROM stats"""

DEPENDABLE_GROWTH_SQL = f"""{_FEED_STATS},
change AS (SELECT s.*, ln((last12_total + 0.5) / (prev12_total + 0.5)) AS y,
    1 / (last12_total + 0.5) + 1 / (prev12_total + 0.5) AS v
  FROM stats s JOIN cal USING (feed) WHERE cal.n >= 24 AND last12_total + prev12_total > 0),
centre AS (SELECT feed, SUM(y / v) / SUM(1 / v) AS c FROM change GROUP BY feed),
spread AS (SELECT feed, CASE WHEN COUNT(*) = 1 THEN 0.0 ELSE greatest(0.0,
    (SUM((y - c) ** 2 / v) - (COUNT(*) - 1)) / (SUM(1 / v) - SUM(1 / v ** 2) / SUM(1 / v))) END AS t
  FROM change JOIN centre USING (feed) GROUP BY feed),
common AS (SELECT feed, ANY_VALUE(t) AS t, SUM(y / (v + t)) / SUM(1 / (v + t)) AS g
  FROM change JOIN spread USING (feed) GROUP BY feed),
supported AS (SELECT change.*, (exp((t * y + v * g) / (t + v)) - 1) * 100 AS supported_yoy_pct
  FROM change JOIN common USING (feed))
SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY round(supported_yoy_pct, 6) DESC, main_cat)::INT AS rank,
  main_cat, last12_total, prev12_total, yoy_pct, supported_yoy_pct FROM supported"""

CATEGORY_GROWTH_SQL = f"""{_FEED_STATS}
SELECT feed, main_cat, last12_total, prev12_total, yoy_pct, absolute_change FROM stats"""

CATEGORY_SHARE_SQL = f"{_FEED_STATS}\nSELECT feed, main_cat, last12_total, last12_share_pct FROM stats"

CATEGORY_VOLATILITY_SQL = f"""{_FEED_STATS}
SELECT feed, main_cat, last12_avg_per_month, last12_volatility, volatility_index FROM stats"""

CATEGORY_MOMENTUM_SQL = f"{_FEED_STATS}\nSELECT feed, main_cat, momentum_slope FROM stats"

TOP_GROWTH_SQL = _ranked("yoy_pct", True, 5, "yoy_pct, absolute_change, last12_share_pct, last12_total")
GROWTH_CHART_SQL = _ranked("yoy_pct", True, 15, "yoy_pct, last12_total")
TOP_DECLINE_SQL = _ranked("yoy_pct", False, 5, "yoy_pct, absolute_change, last12_share_pct")
TOP_VOLUME_SQL = _ranked("last12_total", True, 5, "last12_total, yoy_pct, absolute_change, last12_share_pct")
TOP_SHARE_SQL = _ranked("last12_share_pct", True, 10, "last12_share_pct, last12_total")
TOP_MOMENTUM_SQL = _ranked("momentum_slope", True, 5, "momentum_slope, last12_total")
MOST_VOLATILE_SQL = _ranked(
    "volatility_index", True, 5, "volatility_index, last12_volatility, last12_avg_per_month"
)
VOLATILITY_CHART_SQL = _ranked("volatility_index", True, 10, "volatility_index, last12_total")

GROWTH_VS_VOLUME_SQL = f"""{_FEED_STATS},
active AS (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY round(yoy_pct, 9) DESC, main_cat) AS rk
           FROM stats WHERE last12_total > 0)
SELECT feed, main_cat, last12_total, yoy_pct, momentum_slope, rk <= 12 AS labelled FROM active"""

_FEED_SCALARS = f"{_FEED_STATS},\n{_scalars()}"

OVERALL_GROWTH_SQL = f"""{_FEED_SCALARS}
SELECT feed, latest_month, total_last12, total_prev12, total_yoy_pct, total_yoy_change FROM overall"""

RECENT_AVERAGES_SQL = f"{_FEED_SCALARS}\nSELECT feed, rolling6_avg, rolling12_avg FROM overall"

TREND_SLOPE_SQL = f"{_FEED_SCALARS}\nSELECT feed, trend_slope, trend_slope_pct FROM overall"

CAGR_5YR_SQL = f"{_FEED_SCALARS}\nSELECT feed, cagr_5yr FROM overall"

SEASONALITY_SQL = f"""{_FEED_SCALARS}
SELECT feed, seasonality_strength, strongest_month::INT AS strongest_month, weakest_month::INT AS weakest_month FROM seas"""

FEED_SUMMARY_TABLE_SQL = f"""{_FEED_SCALARS}
SELECT o.feed, latest_month, total_last12, total_prev12, total_yoy_pct, total_yoy_change, rolling6_avg,
  rolling12_avg, trend_slope, trend_slope_pct, cagr_5yr, seasonality_strength,
  strongest_month::INT AS strongest_month, weakest_month::INT AS weakest_month
FROM overall o JOIN seas s USING (feed)"""

LOAD_OR_RECOMPUTE_SQL = f"""{_FEED_SCALARS}
SELECT feed, latest_month, total_last12, total_prev12, total_yoy_pct, total_yoy_change, cagr_5yr FROM overall"""

TREND_STATISTICS_RUN_SQL = CATEGORY_STATS_SQL

# Report text. printf rounds the double exactly, as a Python format does.
_MONTH_NAME = "strftime(make_date(2000, {m}, 1), '%b')"

_REPORT_SCALARS = f"""{_FEED_SCALARS},
rep AS (SELECT o.*, COALESCE({_MONTH_NAME.format(m='s.strongest_month')}, 'N/A') AS peak,
               COALESCE({_MONTH_NAME.format(m='s.weakest_month')}, 'N/A') AS low
        FROM overall o JOIN seas s USING (feed))"""


def _numbered(items: str, names: str) -> str:
    """Explode a per-feed list of items, dropping nulls, with positions from 1."""
    return f"""SELECT feed, pos::INT AS position, {names} FROM (
  SELECT feed, unnest(l) AS item, generate_subscripts(l, 1) AS pos
  FROM (SELECT feed, list_filter({items}, lambda x: x IS NOT NULL) AS l FROM rep))"""


_HIGHLIGHT_ITEMS = """[
  'Latest month: ' || latest_month,
  CASE WHEN total_prev12 > 0
       THEN '12M uploads vs prior: ' || printf('%,d', total_last12) || ' vs ' || printf('%,d', total_prev12)
       ELSE '12M uploads: ' || printf('%,d', total_last12) END,
  CASE WHEN total_yoy_pct IS NULL THEN 'YoY change: N/A'
       ELSE 'YoY change: ' || printf('%+.2f', total_yoy_pct) || '% (' || printf('%+,d', total_yoy_change) || ')' END,
  'Rolling avg (6/12M): ' || printf('%,.0f', rolling6_avg) || ' / ' || printf('%,.0f', rolling12_avg),
  'Trend slope: ' || printf('%+.1f', trend_slope) || ' papers/mo (' || printf('%+.2f', trend_slope_pct) || '%)',
  CASE WHEN cagr_5yr IS NOT NULL THEN '5Y CAGR: ' || printf('%+.2f', cagr_5yr * 100) || '%' END,
  'Seasonality: peak ' || peak || ' · low ' || low]"""

HIGHLIGHTS_SQL = f"{_REPORT_SCALARS}\n{_numbered(_HIGHLIGHT_ITEMS, 'item AS text')}"

_KEY_METRIC_ITEMS = """[
  {'label': '12M Uploads', 'value': printf('%,d', total_last12)},
  {'label': 'YoY Change', 'value': CASE WHEN total_yoy_pct IS NULL THEN 'N/A'
       ELSE printf('%+.2f', total_yoy_pct) || '% / ' || printf('%+,d', total_yoy_change) END},
  {'label': 'Rolling Avg (6/12M)', 'value': printf('%,.0f', rolling6_avg) || ' / ' || printf('%,.0f', rolling12_avg)},
  {'label': 'Trend Slope (Δ / %)', 'value': printf('%+.1f', trend_slope) || ' / ' || printf('%+.2f', trend_slope_pct) || '%'},
  {'label': 'Seasonality (Peak / Low)', 'value': peak || ' / ' || low},
  CASE WHEN cagr_5yr IS NOT NULL THEN {'label': '5Y CAGR', 'value': printf('%+.2f', cagr_5yr * 100) || '%'} END]"""

KEY_METRICS_SQL = f"{_REPORT_SCALARS}\n{_numbered(_KEY_METRIC_ITEMS, 'item.label AS label, item.value AS value')}"


def _section(title: str, metric: str, desc: bool) -> str:
    order = "DESC" if desc else "ASC"
    return f"""SELECT feed, '{title}' AS section, rank::INT AS rank,
  main_cat || ', YoY ' || printf('%+.1f', yoy_pct) || '%, Δ ' || printf('%+,d', absolute_change)
    || ', Share ' || printf('%.1f', last12_share_pct) || '%' AS text
FROM (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY round({metric}, 9) {order}, main_cat) AS rank FROM stats)
WHERE rank <= 3"""


RANKED_SECTIONS_SQL = f"""{_FEED_STATS}
{_section('Fastest Growing Categories', 'yoy_pct', True)}
UNION ALL {_section('Largest Categories (By Volume)', 'last12_total', True)}
UNION ALL {_section('Categories Losing Momentum', 'yoy_pct', False)}
UNION ALL {_section('Most Volatile Categories', 'volatility_index', True)}"""

# Dated rows with the months between them and the last event month, in a calendar of n months.
_AGED_RECORDS = f"""dated AS (SELECT * FROM (
  SELECT *, {_EVENT_DATE} AS event_date FROM (SELECT *, {_DATE_TEXT} AS date_text, {_MAIN_CAT} AS main_cat FROM preprints))
  WHERE event_date IS NOT NULL),
span AS (SELECT date_trunc('month', MAX(event_date)) AS hi,
  date_diff('month', date_trunc('month', MIN(event_date)), date_trunc('month', MAX(event_date))) + 1 AS n FROM dated),
aged AS MATERIALIZED (SELECT dated.*, row_number() OVER () AS row_no, n,
  date_diff('month', date_trunc('month', event_date), hi) AS age FROM dated, span)"""

_LAST_AND_PREV = """COUNT(*) FILTER (age < 12)::BIGINT AS last12_total,
  COUNT(*) FILTER (n >= 24 AND age >= 12 AND age < 24)::BIGINT AS prev12_total"""

_PAIR_GROWTH = "CASE WHEN prev12_total = 0 THEN 0.0 ELSE (last12_total - prev12_total)::DOUBLE / prev12_total * 100 END AS yoy_pct"

_TERMS = r"list_distinct(list_transform(regexp_extract_all(title, '[\p{L}\p{M}\p{Nd}]+'), lambda x: lower(x)))"

TITLE_TERM_TRENDS_SQL = f"""WITH {_AGED_RECORDS},
used AS (SELECT age, n, unnest({_TERMS}) AS term FROM aged),
counts AS (SELECT term, {_LAST_AND_PREV} FROM used GROUP BY term)
SELECT term, last12_total, prev12_total, {_PAIR_GROWTH},
  last12_total::DOUBLE / (SELECT COUNT(*) FROM aged WHERE age < 12) * 100 AS last12_share_pct FROM counts"""

CATEGORY_CONVERGENCE_SQL = f"""WITH {_AGED_RECORDS},
codes AS (SELECT row_no, age, n, unnest(list_distinct(regexp_extract_all(categories, '[^\\s]+'))) AS code FROM aged),
counts AS (SELECT a.code AS cat_a, b.code AS cat_b, COUNT(*)::BIGINT AS papers, {_LAST_AND_PREV}
  FROM codes a JOIN (SELECT row_no, code FROM codes) b ON a.row_no = b.row_no AND a.code < b.code GROUP BY ALL)
SELECT *, (last12_total - prev12_total)::BIGINT AS absolute_change, {_PAIR_GROWTH} FROM counts"""

FIELD_NEWCOMERS_SQL = f"""WITH {_AGED_RECORDS},
named AS (SELECT main_cat, year(event_date)::INT AS year,
  CASE WHEN regexp_matches(submitter, '[^\\s]') THEN submitter END AS submitter FROM aged),
firsts AS (SELECT main_cat, submitter, MIN(year) AS first_year FROM named WHERE submitter IS NOT NULL GROUP BY ALL)
SELECT main_cat, year, COUNT(*)::BIGINT AS papers, COUNT(DISTINCT submitter)::BIGINT AS submitters,
  COUNT(DISTINCT submitter) FILTER (first_year = year)::BIGINT AS newcomers
FROM named LEFT JOIN firsts USING (main_cat, submitter) GROUP BY main_cat, year"""

_EXACT_SQL = {
    "record_keys": RECORD_KEYS_SQL,
    "counts_since": COUNTS_SINCE_SQL,
    "counts_prefix": COUNTS_PREFIX_SQL,
    "ingest_audit": INGEST_AUDIT_SQL,
    "archive_segment_stats": ARCHIVE_SEGMENT_STATS_SQL,
    "archive_segment_summary": ARCHIVE_SEGMENT_SUMMARY_SQL,
    "refreshed_category_stats": REFRESHED_CATEGORY_STATS_SQL,
    "seasonal_profile": SEASONAL_PROFILE_SQL,
    "category_stats": CATEGORY_STATS_SQL,
    "category_stats_custom_window": CATEGORY_STATS_CUSTOM_WINDOW_SQL,
    "category_growth": CATEGORY_GROWTH_SQL,
    "category_share": CATEGORY_SHARE_SQL,
    "category_volatility": CATEGORY_VOLATILITY_SQL,
    "category_momentum": CATEGORY_MOMENTUM_SQL,
    "dependable_growth": DEPENDABLE_GROWTH_SQL,
    "top_growth": TOP_GROWTH_SQL,
    "growth_chart": GROWTH_CHART_SQL,
    "top_decline": TOP_DECLINE_SQL,
    "top_volume": TOP_VOLUME_SQL,
    "top_share": TOP_SHARE_SQL,
    "top_momentum": TOP_MOMENTUM_SQL,
    "most_volatile": MOST_VOLATILE_SQL,
    "volatility_chart": VOLATILITY_CHART_SQL,
    "growth_vs_volume": GROWTH_VS_VOLUME_SQL,
    "overall_growth": OVERALL_GROWTH_SQL,
    "recent_averages": RECENT_AVERAGES_SQL,
    "trend_slope": TREND_SLOPE_SQL,
    "cagr_5yr": CAGR_5YR_SQL,
    "seasonality": SEASONALITY_SQL,
    "feed_summary_table": FEED_SUMMARY_TABLE_SQL,
}

# Double columns of each result; the reports give them to six decimal places.
_STATS_DOUBLES = (
    "yoy_pct",
    "last12_share_pct",
    "last12_avg_per_month",
    "last12_volatility",
    "momentum_slope",
    "volatility_index",
)
ROUNDED_COLUMNS = {
    "archive_segment_stats": _STATS_DOUBLES,
    "archive_segment_summary": ("total_yoy_pct", "trend_slope", "cagr_5yr"),
    "cagr_5yr": ("cagr_5yr",),
    "category_growth": ("yoy_pct",),
    "category_momentum": ("momentum_slope",),
    "category_share": ("last12_share_pct",),
    "category_stats": _STATS_DOUBLES,
    "category_stats_custom_window": _STATS_DOUBLES,
    "category_volatility": ("last12_avg_per_month", "last12_volatility", "volatility_index"),
    "dependable_growth": ("yoy_pct", "supported_yoy_pct"),
    "feed_summary_table": (
        "total_yoy_pct",
        "rolling6_avg",
        "rolling12_avg",
        "trend_slope",
        "trend_slope_pct",
        "cagr_5yr",
        "seasonality_strength",
    ),
    "growth_chart": ("yoy_pct",),
    "growth_vs_volume": ("yoy_pct", "momentum_slope"),
    "most_volatile": ("volatility_index", "last12_volatility", "last12_avg_per_month"),
    "overall_growth": ("total_yoy_pct",),
    "recent_averages": ("rolling6_avg", "rolling12_avg"),
    "refreshed_category_stats": _STATS_DOUBLES,
    "seasonal_profile": ("mean_total",),
    "seasonality": ("seasonality_strength",),
    "top_decline": ("yoy_pct", "last12_share_pct"),
    "top_growth": ("yoy_pct", "last12_share_pct"),
    "top_momentum": ("momentum_slope",),
    "top_share": ("last12_share_pct",),
    "top_volume": ("yoy_pct", "last12_share_pct"),
    "trend_slope": ("trend_slope", "trend_slope_pct"),
    "volatility_chart": ("volatility_index",),
}


def six_places_sql(sql: str, columns: tuple[str, ...]) -> str:
    """The query's result with the named double columns to six decimal places, -0.0 as 0.0."""
    if not columns:
        return sql
    rounded = ", ".join(f"round({c}, 6) + 0.0 AS {c}" for c in columns)
    return f"SELECT * REPLACE ({rounded}) FROM ({sql})"


REFERENCE_SQL = {name: six_places_sql(sql, ROUNDED_COLUMNS.get(name, ())) for name, sql in _EXACT_SQL.items()}
