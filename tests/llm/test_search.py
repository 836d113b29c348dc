"""Ranked search against a plain version that scores every pair. All texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from trendspark.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(docs, items, best):
    counts = {i: Counter(_terms(t)) for i, t in docs.items()}
    lengths = {i: sum(c.values()) for i, c in counts.items()}
    n, total = sum(x > 0 for x in lengths.values()), sum(lengths.values())
    df = Counter(t for c in counts.values() for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
    rows = []
    for item, text in items.items():
        scores = []
        for i, c in counts.items():
            m = 100 - 75 + 75 * lengths[i] * n // max(total, 1)
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in _terms(text) if c[t]), i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:best], 1) if s]
    return sorted(rows)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    words = [*"the of and to in is was for on that".split(), *(f"Wörd{i}" for i in range(60)), *(f"x{i}" for i in range(200))]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", ", ", "-", "\n", "_"]) for _ in range(n))
    docs = {i: text(rng.randrange(1, 80)) for i in range(300)}
    docs |= {300: None, 301: "", 302: "-- _ !", 303: text(20_000), **{310 + i: docs[5] for i in range(40)}, 400: "日本語 x1 \x85 É"}
    items = {i: text(30) for i in range(20)} | {20: docs[5], 21: "X1 x1 x1 É é", 22: "nowhere", 23: "", 24: "日本語"}
    return docs, items


def _frames(spark, docs, items):
    return (
        spark.createDataFrame([(i, t, 1, "x") for i, t in docs.items()], "doc_id long, text string, rank int, item string").repartition(5),
        spark.createDataFrame([(i, t, "y") for i, t in items.items()], "item_id long, text string, doc_id string"),
    )


@pytest.mark.parametrize("item_chars, tile", [(10**9, 4096), (400, 7)])
def test_search_equals_plain_version(spark, texts, monkeypatch, item_chars, tile):
    monkeypatch.setattr(search, "_TERMS_PER_TILE", tile)
    docs, items = _frames(spark, *texts)
    rows = search.best_documents(docs, items, 10, item_chars).collect()
    expected = _plain(*texts, 10)
    assert sorted(map(tuple, rows)) == expected
    # Copies tie, and the first of them win.
    assert [r[2] for r in expected if r[0] == 20] == [5, *range(310, 319)]


def test_products_are_cut_before_sums_leave_the_exact_range():
    repeats = 10**6
    tile = search._ItemTile([Counter({t: repeats for t in range(6)})], 0, np.full(6, 4000), 1)
    assert len(tile.cuts) == 4 and all(4000 * repeats * 10**6 * (b - a) < 2**53 for a, b in zip(tile.cuts, tile.cuts[1:]))
    impact = 999_999
    tile.add(np.array([9]), np.zeros(6, int), np.arange(6), np.full(6, impact))
    assert tile.result()[2].tolist() == [6 * 4000 * repeats * impact]


def test_repeated_null_and_missing_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b"), (1, "b"), (None, "a"), (3, None)], "item_id long, text string")
    rows = search.best_documents(docs, items).select("item_id", "rank", "doc_id").collect()
    assert {tuple(r) for r in rows} == {(1, 1, 2), (1, 2, 1), (1, 3, 1), (None, 1, 1), (None, 2, 1)}
    assert search.best_documents(docs.limit(0), items).count() == 0
    assert search.best_documents(docs, items.limit(0)).count() == 0
