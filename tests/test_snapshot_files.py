"""Raw snapshot files of every layout, checked against a plain JSON parse of each file."""

from __future__ import annotations

import json
import os
from contextlib import contextmanager

import pytest

from trendspark.sources import snapshot_files
from trendspark.sources.snapshot_files import (
    file_record_counts,
    prefix_sum,
    read_snapshot_lines,
    scan_snapshot_files,
    scan_snapshot_lines,
    snapshot_file_counts,
)

# Made-up records, with the oddities of real snapshots: non-ASCII text, a
# brace inside a string, versions as a plain string, a missing field.
RECORDS = [
    {"paper_id": "0704.0001", "categories": "a.X b.Y", "versions": [{"version": "v1", "created": "Mon, 2 Apr 2007 19:18:42 GMT"}], "update_date": "2008-11-26", "title": "Grünvald {curly] \"quoted\""},
    {"paper_id": "0704.0002", "categories": "\tb.Y", "versions": "v1 plain", "update_date": "2009-01-02"},
    {"paper_id": "0704.0003", "categories": None, "versions": [], "update_date": "2010-05-06"},
    {"paper_id": "0704.0004", "categories": "c.Z", "versions": [{"version": "v1", "created": "junk"}], "abstract": "β-decay \\alpha"},
    {"paper_id": "0704.0005", "versions": [{"version": "v1", "created": "2020-02-01"}, {"version": "v2", "created": "2019-01-01"}]},
]


def _file_lines(name: str, layout: str, records, ascii_only: bool) -> list[tuple]:
    if layout == "lines":
        text = "\n".join(
            line for r in records for line in (json.dumps(r, ensure_ascii=ascii_only), "   ")
        )
    elif layout == "indented":
        text = json.dumps(records, indent=2, ensure_ascii=ascii_only)
    else:
        text = json.dumps(records, ensure_ascii=ascii_only)
    return [(name, i + 1, line) for i, line in enumerate(text.split("\n"))]


@pytest.fixture(scope="module")
def files(spark):
    rows = []
    rows += _file_lines("a.json", "lines", RECORDS, True)
    rows += _file_lines("b.json", "indented", RECORDS, False)
    rows += _file_lines("c.json", "oneline", RECORDS, True)
    rows += _file_lines("d.json", "indented", RECORDS[:1], True)
    bad = _file_lines("e.json", "lines", RECORDS, False)
    bad[2] = (bad[2][0], bad[2][1], bad[2][2][:25])
    rows += bad
    return spark.createDataFrame(rows, "file_name string, line_no int, text string")


def _first_created(r):
    v = r.get("versions")
    if isinstance(v, list) and v and isinstance(v[0], dict):
        return v[0].get("created")
    return None


def test_layouts_and_malformed_files(files):
    scan = scan_snapshot_lines(files, lenient=True)
    got = {r.file_name: (r.layout, r.records, r.malformed) for r in scan.layouts.collect()}
    assert got == {
        "a.json": ("lines", 5, False),
        "b.json": ("array", 5, False),
        "c.json": ("array", 5, False),
        "d.json": ("array", 1, False),
        "e.json": ("lines", None, True),
    }
    assert [r.file_name for r in scan.malformed.collect()] == ["e.json"]


def test_records_match_a_plain_parse(files):
    scan = scan_snapshot_lines(files, lenient=True)
    got = {(r.file_name, r.record_no): (r.paper_id, r.categories, r.first_created, r.update_date) for r in scan.records.collect()}
    expected = {}
    for name, recs in [("a.json", RECORDS), ("b.json", RECORDS), ("c.json", RECORDS), ("d.json", RECORDS[:1])]:
        for i, r in enumerate(recs, 1):
            expected[(name, i)] = (r.get("paper_id"), r.get("categories"), _first_created(r), r.get("update_date"))
    assert got == expected


def test_layout_never_changes_counts(files):
    scan = scan_snapshot_lines(files, lenient=True)
    per_file = {}
    for name in ["a.json", "b.json", "c.json"]:
        counts = file_record_counts(scan.records.where(f"file_name = '{name}'"))
        per_file[name] = sorted(tuple(r) for r in counts.collect())
    assert per_file["a.json"] == per_file["b.json"] == per_file["c.json"]
    assert len(per_file["a.json"]) == 4


def test_malformed_file_fails_by_default(files):
    counts, _ = snapshot_file_counts(files)
    with pytest.raises(Exception, match="malformed snapshot file"):
        counts.collect()


def test_table_matches_a_plain_parse(spark, sf001):
    import pandas as pd

    lines = spark.read.parquet(f"{sf001}/snapshot_lines.parquet")
    scan = scan_snapshot_lines(lines, lenient=True)
    got = {r.file_name: (r.layout, r.records, r.malformed) for r in scan.layouts.collect()}
    pdf = pd.read_parquet(f"{sf001}/snapshot_lines.parquet").sort_values(["file_name", "line_no"])
    for name, g in pdf.groupby("file_name"):
        text = "\n".join(g.text)
        if text.lstrip().startswith("["):
            try:
                expected = ("array", len(json.loads(text)), False)
            except ValueError:
                expected = ("array", None, True)
        else:
            try:
                expected = ("lines", sum(1 for _ in (json.loads(t) for t in g.text if t.strip())), False)
            except ValueError:
                expected = ("lines", None, True)
        assert got[name] == expected


@contextmanager
def _small_splits(spark, max_bytes: int):
    """Cut files into splits of a few hundred bytes, several per task."""
    keys = {"spark.sql.files.maxPartitionBytes": str(max_bytes), "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def _write_files(rows, folder: str) -> dict:
    texts = {}
    for name, _, text in sorted(rows, key=lambda r: (r[0], r[1])):
        texts.setdefault(name, []).append(text)
    for name, lines in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines))
    return {(name, i + 1): line for name, lines in texts.items() for i, line in enumerate(lines)}


def _by_base_name(lines):
    return {(os.path.basename(r.file_name), r.line_no): r.text for r in lines.collect()}


def test_files_on_storage_are_numbered_line_by_line(spark, files, scratch):
    expected = _write_files([tuple(r) for r in files.collect()], scratch)
    with _small_splits(spark, 200):
        lines = read_snapshot_lines(spark, scratch)
        assert lines.rdd.getNumPartitions() > 1
        assert _by_base_name(lines) == expected


def test_files_on_storage_parse_as_their_lines(spark, files, scratch):
    _write_files([tuple(r) for r in files.collect()], scratch)
    from_lines = scan_snapshot_lines(files, lenient=True)
    with _small_splits(spark, 300):
        from_files = scan_snapshot_files(spark, scratch, lenient=True)
        got = {(os.path.basename(r.file_name), r.layout, r.records, r.malformed) for r in from_files.layouts.collect()}
        records = {
            (os.path.basename(r.file_name), r.record_no, r.paper_id, r.categories, r.first_created, r.update_date)
            for r in from_files.records.collect()
        }
    assert got == {tuple(r) for r in from_lines.layouts.collect()}
    assert records == {tuple(r) for r in from_lines.records.collect()}


def test_table_files_round_trip_through_storage(spark, sf001, scratch):
    table = spark.read.parquet(f"{sf001}/snapshot_lines.parquet")
    expected = _write_files([tuple(r) for r in table.select("file_name", "line_no", "text").collect()], scratch)
    with _small_splits(spark, 4096):
        assert _by_base_name(read_snapshot_lines(spark, scratch)) == expected


def test_prefix_sum_equals_a_running_sum(spark):
    import random

    rng = random.Random(7)
    # One part holds most rows; order values have gaps; values may be negative.
    rows = [("hot", i * 2 + (i % 3 == 0), rng.randint(-3, 9)) for i in range(700)]
    rows += [(f"p{k}", i, rng.randint(0, 5)) for k in range(5) for i in range(rng.randint(1, 40))]
    df = spark.createDataFrame(rows, "part string, pos long, v long")
    got = {(r.part, r.pos): r.s for r in prefix_sum(df, ["part"], "pos", "v", "s", block=4).collect()}
    expected, running = {}, {}
    for part, pos, v in sorted(rows):
        expected[(part, pos)] = running.get(part, 0)
        running[part] = running.get(part, 0) + v
    assert got == expected


# Made-up file contents, well formed and not.
ODD_FILES = [
    '[{"a":1}\n{"a":2}]', '[\n{"a":1},\n{"a":2},\n]', '[\n{"a":1},,\n{"a":2}\n]', "[{'a':1}]", '\t[\n{"a":1},\n{"a":2}]', '{"a":1}\r\n{"a":2}\r',
    '[\n{"a":1},\nnull\n]', '[\n{"a":1},\n[1]\n]', '{"a":1} junk', '{"a":1}{"a":2}', '{"a":1,"a":2}', '{"a":1}] junk', "[]", "[\n]", '[\n{"a":1}\n,{"a":2}\n]', '[\n,{"a":1}]', '[{"a":[1,2]}, 3]\n\n', '{"a":"]"}',
    "[1]\n[2]", "[1][2]", "[1]\n\n ", "[\n1\n]\n]", "[1], [2]", '[{"a":1}]\n{"a":2}', '[\n{\n"a": "}, {"\n}, {\n"a": [{"b":1}, {"b":2}]\n}, {"a":3\n}\n]', '[{"a":1}, {"a":"x\n]', '[{"a":"\\"}, {"},{"b":2}\n,\n{"c":3}]',
]


def _plain_layout(content):
    text = content.strip()
    try:
        if text.startswith("["):
            return "array", len(json.loads(text)), False
        return "lines", len([json.loads(line) for line in content.split("\n") if line.strip()]), False
    except ValueError:
        return "array" if text.startswith("[") else "lines", None, True


def test_odd_files_equal_a_plain_parse(spark):
    rows = [(f"{i:02d}", n, line) for i, c in enumerate(ODD_FILES) for n, line in enumerate(c.split("\n"), 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, text string")
    got = {r.file_name: (r.layout, r.records, r.malformed) for r in snapshot_files.scan_snapshot_lines(lines, lenient=True).layouts.collect()}
    assert {ODD_FILES[int(k)]: v for k, v in got.items()} == {c: _plain_layout(c) for c in ODD_FILES}


def test_every_element_is_read_on_its_own(spark):
    objects = [{"id": str(i), "title": "}, {", "versions": [{"version": "v1"}, {"version": "v2"}]} for i in range(300)]
    indented = "[" + ", ".join(json.dumps(o, indent=1) for o in objects) + "]"
    for text in (indented, json.dumps(objects)):
        lines = spark.createDataFrame([("f", n, line) for n, line in enumerate(text.split("\n"), 1)], "file_name string, line_no int, text string")
        elements = snapshot_files._array_elements(lines).where("record_no IS NOT NULL").collect()
        assert [json.loads(r.record) for r in sorted(elements, key=lambda r: r.record_no)] == objects
        # No two elements come from one piece of text, so no row holds more than one.
        assert all(r.opens for r in elements)


def test_fields_of_the_wrong_type_are_null(spark):
    records = [
        '{"paper_id": 7, "id": "x", "categories": ["a.X"], "update_date": 20200101, "versions": [{"created": "2020-01-01"}, 5]}',
        '{"paper_id": "p", "categories": "a.X b.Y", "versions": "v1", "update_date": "2020-02-02"}',
        '{"paper_id": "q", "paper_id": "q", "categories": "a.X"}',
    ]
    lines = spark.createDataFrame([("f", i, r) for i, r in enumerate(records, 1)], "file_name string, line_no int, text string")
    rows = snapshot_files.scan_snapshot_lines(lines).records.orderBy("record_no").collect()
    assert [tuple(r)[2:] for r in rows] == [("x", None, "2020-01-01", None), ("p", "a.X b.Y", None, "2020-02-02"), ("q", "a.X", None, None)]
