"""The weekly merge, the run over all three stages, and readers of broken files. All input rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from trendspark.operators import stats, summary
from trendspark.sources.records import RECORD_SCHEMA, read_records


def _same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _lines(spark, files):
    rows = [(name, i, text) for name, texts in files.items() for i, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, text string")


@pytest.mark.parametrize("line", ['{"paper_id": "a"', '{"paper_id": "a"} {"paper_id": "b"}', "{'paper_id': 'a'}"])
def test_broken_json_line_fails(spark, scratch, line):
    path = os.path.join(scratch, "broken.jsonl")
    with open(path, "w", encoding="utf-8") as f:
        f.write(f'{{"paper_id": "ok"}}\n{line}\n')
    with pytest.raises(Exception, match="not one JSON value"):
        read_records(spark, path, fmt="json").count()


def test_null_segment_equals_a_named_one(spark):
    rows = [(feed, dt.date(2020 + m // 12, m % 12 + 1, 1), c, m + n) for feed in (None, "x") for m in range(26) for n, c in enumerate("ab")]
    cells = spark.createDataFrame(rows, "feed string, year_month date, main_cat string, count bigint")
    whole = summary.overall_summary(cells, stats.category_stats(cells, ["feed"]), ["feed"])
    null, named = whole.where("feed IS NULL").drop("feed").first(), whole.where("feed = 'x'").drop("feed").first()
    assert null == named and len(null.top_volume) == 2 and null.seasonality.strongest_month


def _record(date, title=None, categories=None, submitter=None):
    values = {"paper_id": "p", "title": title, "categories": categories, "submitter": submitter, "update_date": date}
    return tuple(values.get(f.name) for f in RECORD_SCHEMA.fields)
