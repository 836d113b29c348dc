"""Event dates, main categories, filters and the ingest audit on hand-made records."""

from __future__ import annotations

import datetime as dt

import pytest

from trendspark.operators import ingest
from trendspark.sources.records import RECORD_KEYS_SCHEMA


def _v(*created):
    return [{"version": f"v{i + 1}", "created": c} for i, c in enumerate(created)]


# (paper_id, versions, update_date, categories, expected date, expected category)
CASES = [
    ("normal", _v("Mon, 2 Apr 2007 19:18:42 GMT"), "2008-11-26", "a.X b.Y", dt.date(2007, 4, 2), "a.X"),
    ("position", _v("2020-03-01", "2019-01-01"), None, "a.X", dt.date(2020, 3, 1), "a.X"),
    ("empty-list", [], "2008-11-26", "a.X", dt.date(2008, 11, 26), "a.X"),
    ("null-list", None, "2008-11-26", "a.X", dt.date(2008, 11, 26), "a.X"),
    ("empty-created", _v(""), "2008-11-26", "a.X", dt.date(2008, 11, 26), "a.X"),
    ("null-created", _v(None), "2008-11-26", "a.X", dt.date(2008, 11, 26), "a.X"),
    ("garbage", _v("junk words"), "2008-11-26", "a.X", None, "a.X"),
    ("impossible", _v("Sun, 30 Feb 2020 10:00:00 GMT"), None, "a.X", None, "a.X"),
    ("impossible-iso", _v("2021-02-29"), None, "a.X", None, "a.X"),
    ("no-date", _v(None), None, "a.X", None, "a.X"),
    ("empty-update", None, "", "a.X", None, "a.X"),
    ("offset", _v("Fri, 31 Jan 2020 23:30:00 -0500"), None, "a.X", dt.date(2020, 1, 31), "a.X"),
    ("iso-zulu", _v("2019-12-31T23:59:59Z"), None, "a.X", dt.date(2019, 12, 31), "a.X"),
    ("blank-cat", _v("2020-01-05"), None, "   ", dt.date(2020, 1, 5), "unknown"),
    ("null-cat", _v("2020-01-05"), None, None, dt.date(2020, 1, 5), "unknown"),
    ("empty-cat", _v("2020-01-05"), None, "", dt.date(2020, 1, 5), "unknown"),
    ("tabs", _v("2020-01-05"), None, "\ta.X\tb", dt.date(2020, 1, 5), "a.X"),
    ("upper", _v("2020-01-05"), None, " A.X b", dt.date(2020, 1, 5), "A.X"),
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [(p, c, v, u) for p, v, u, c, _, _ in CASES]
    return spark.createDataFrame(rows, RECORD_KEYS_SCHEMA)


def test_record_keys(records):
    got = {r.paper_id: (r.event_date, r.main_cat) for r in ingest.record_keys(records).collect()}
    assert got == {p: (d, c) for p, _, _, _, d, c in CASES}


def test_undated_records_keep_the_chosen_text(records):
    got = {r.paper_id: r.date_text for r in ingest.undated_records(records).collect()}
    assert got == {
        "garbage": "junk words",
        "impossible": "Sun, 30 Feb 2020 10:00:00 GMT",
        "impossible-iso": "2021-02-29",
        "no-date": None,
        "empty-update": None,
    }


def _counts(df):
    return {(r.year_month, r.main_cat): r["count"] for r in df.collect()}


def test_since_and_prefix_filters(spark):
    # Made-up records at the edges of since = 2020-02 and prefix = 'a.'.
    rows = [
        ("1", "a.X", _v("2020-01-31"), None),
        ("2", "a.X", _v("2020-02-01"), None),
        ("3", "a.X", _v("2020-02-01"), None),
        ("4", "b.Y a.X", _v("2020-03-01"), None),
        ("5", "A.X", _v("2020-03-01"), None),
        ("6", "abX", _v("2020-03-01"), None),
    ]
    df = spark.createDataFrame(rows, RECORD_KEYS_SCHEMA)
    assert _counts(ingest.monthly_counts(df, since="2020-02", prefix="a.")) == {
        (dt.date(2020, 2, 1), "a.X"): 2
    }
    audit = {r.outcome: r.records for r in ingest.ingest_audit(df, "2020-02", "a.").collect()}
    assert audit == {"no_date": 0, "before_since": 1, "prefix_mismatch": 3, "kept": 2}


def test_repeats_count_twice(spark):
    rows = [("1", "a.X", _v("2020-01-05"), None)] * 2
    df = spark.createDataFrame(rows, RECORD_KEYS_SCHEMA)
    assert _counts(ingest.monthly_counts(df)) == {(dt.date(2020, 1, 1), "a.X"): 2}


def test_since_must_be_a_month(spark, records):
    with pytest.raises(ValueError):
        ingest.monthly_counts(records, since="2020-13")
