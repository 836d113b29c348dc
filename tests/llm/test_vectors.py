"""Embedding groups against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from trendspark.llm import vectors


def _vectors():
    rng = np.random.default_rng(2)
    base = rng.normal(size=(900, 32))
    near = [b + rng.normal(size=32) * 0.15 for b in base[:60] for _ in range(3)]
    dense = [base[100] + rng.normal(size=32) * 0.05 for _ in range(400)]
    return [list(map(float, v)) for v in [*base, *near, *dense, *base[:5], base[0] * 3]]


ODD = [None, [], [0.0] * 32, [1.0] * 31 + [None], [1.0] * 31 + [float("nan")], [float("inf")] * 32, [1.0, 2.0], [1.0, 2.0]]


def test_links_and_groups(spark):
    good = _vectors()
    table = spark.createDataFrame([(i, v, i) for i, v in enumerate([*good, *ODD])], "vec_id long, embedding array<double>, links int")
    rows = {r.vec_id: r for r in vectors.near_duplicates(table, leaf_rows=64).collect()}
    x = np.array(good)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.9
    np.fill_diagonal(linked, False)
    expected = linked.sum(axis=1)
    found = np.array([rows[i].n_links for i in range(len(good))])
    assert (found <= expected).all()
    assert found.sum() >= 0.95 * expected.sum()
    least = np.arange(len(good))
    while (lower := np.where(linked, least, len(good)).min(axis=1, initial=len(good)).clip(max=least)).tolist() != least.tolist():
        least = lower
    assert np.mean([rows[i].component_id == least[i] for i in range(len(good))]) > 0.98
    for i in range(len(good), len(good) + len(ODD)):
        assert (rows[i].n_links, rows[i].component_id, rows[i].kept) == (0, i, True)


def test_all_links_of_a_group_much_larger_than_a_leaf(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(size=32) + rng.normal(size=(5000, 32)) * 0.2, rng.normal(size=(5000, 32))])
    table = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    rows = vectors.near_duplicates(table, leaf_rows=64).orderBy("vec_id").collect()
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    expected = (x @ x.T >= 0.9).sum(axis=1) - 1
    assert expected[:5000].mean() > 2500
    assert sum(r.n_links for r in rows) >= 0.999 * expected.sum()


@pytest.mark.parametrize("rows", [[], [(1, None, 0)]])
def test_nothing_to_compare(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, links int")
    assert vectors.near_duplicates(table).count() == len(rows)
