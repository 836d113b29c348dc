"""Quality measures against a plain version. All texts are made up for the test."""

from __future__ import annotations

import re
from collections import Counter

from trendspark.llm import quality

WORD = r"[^\x20\x09-\x0D]+"


def _plain(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


TEXTS = [
    None, "", " \n ", "a", "a b", "a b c", "a b c a b c", "a a a a a a", "x\ny\nx\n\n \nx", "é# *$%&|<> ü b\n" * 3,
    " ".join(f"w{i}" for i in range(80)), "a b c d " * 30, "p q r s t\n" * 5000,
]


def test_measures_equal_plain_version(spark):
    docs = spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, source string, shared_chars int")
    rows = quality.quality_verdicts(docs).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: _plain(t) for i, t in enumerate(TEXTS)}
    assert {r.doc_id for r in rows if r.kept} == {10}


def test_documents_of_shared_lines_are_rejected(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    banner = " ".join(f"menu{k}" for k in range(100))
    rows = [(i, f"{own(i)}\n{banner}", "a") for i in range(8)] + [(i, f"{own(i)}\n{banner}", None) for i in range(8, 11)] + [(20, own(20), "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in quality.quality_verdicts(docs, max_docs=5).filter("kept").collect()}
    assert kept == {8, 9, 10, 20}


def test_shared_lines_go_and_the_rest_is_judged(spark):
    own = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    banner = " ".join(f"menu{k}" for k in range(25))
    rows = [(i, f"{own(i, 35 if i < 4 else 55)}\n\n {banner.upper()}\nend", "a") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in quality.quality_verdicts(docs, max_docs=5).collect()}
    assert {i for i, r in found.items() if r.kept} == {4, 5, 6, 7}
    # What is measured is the whole text, shared lines included.
    assert {i: tuple(r)[1:6] for i, r in found.items()} == {i: _plain(text) for i, text, _ in rows}
    assert not any(r.base_failed for r in found.values())
    assert all(r.text == own(i, 35 if i < 4 else 55) + "\n" for i, r in found.items())


def test_empty_table(spark):
    assert quality.quality_verdicts(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
