"""Readers of record files and saved tables, and the writers of the job outputs.

The record files and tallies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F
from trendspark.operators.segments import month_cells
from trendspark.sources.records import read_array_records, read_records, read_tallies

RECORDS = [
    {"paper_id": "a1", "categories": "cs.LG stat.ML", "versions": [{"version": "v1", "created": "Fri, 31 Jan 2020 23:30:00 -0500"}], "update_date": "2020-03-01"},
    {"paper_id": "a2", "categories": "", "versions": [], "update_date": "2021-05-04"},
    {"paper_id": "a3", "categories": "math.CO", "versions": "v1 only", "update_date": "2019-12-31"},
    {"paper_id": "a4", "categories": "\tphys.optics", "update_date": None},
]

EXPECTED_KEYS = {
    ("a1", "cs.LG stat.ML", "Fri, 31 Jan 2020 23:30:00 -0500", "2020-03-01"),
    ("a2", "", None, "2021-05-04"),
    ("a3", "math.CO", None, "2019-12-31"),
    ("a4", "\tphys.optics", None, None),
}


def _keys(df):
    rows = df.select(
        "paper_id", "categories", F.get("versions", 0).getField("created").alias("c"), "update_date"
    ).collect()
    return {tuple(r) for r in rows}


def test_json_lines_skip_blank_lines_and_null_wrong_types(spark, scratch):
    path = os.path.join(scratch, "records.jsonl")
    with open(path, "w", encoding="utf-8") as f:
        for r in RECORDS:
            f.write(json.dumps(r) + "\n\n")
    df = read_records(spark, path, fmt="json")
    assert df.count() == len(RECORDS)
    assert _keys(df) == EXPECTED_KEYS


def test_json_array_file_equals_json_lines(spark, scratch):
    path = os.path.join(scratch, "records.json")
    with open(path, "w", encoding="utf-8") as f:
        json.dump(RECORDS, f, indent=2)
    assert _keys(read_array_records(spark, path)) == EXPECTED_KEYS


def test_tallies_from_csv(spark, scratch):
    path = os.path.join(scratch, "tallies.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("feed,year_month,main_cat,count\n")
        f.write("x,2020-01-01,cs.LG,3\nx,2020-01-15,cs.LG,2\nx,2020-02-01,NA,0\n")
    cells = month_cells(read_tallies(spark, path, fmt="csv"), ["feed"])
    got = {tuple(r) for r in cells.collect()}
    assert got == {("x", dt.date(2020, 1, 1), "cs.LG", 5), ("x", dt.date(2020, 2, 1), "NA", 0)}


def _cells(spark):
    rows = [("x", dt.date(2020, m, 1), c, n) for m, c, n in [(1, "a", 5), (2, "a", 7), (3, "b", 1), (3, "a", 2)]]
    rows += [("y", dt.date(2021, 6, 1), "a", 4)]
    return month_cells(spark.createDataFrame(rows, "feed string, year_month date, main_cat string, count bigint"), ["feed"])


def _totals(summary):
    return {r.feed: r.total_last12 for r in summary.select("feed", "total_last12").collect()}
