"""Source targets against repeated sharing, and the mix against its targets."""

from __future__ import annotations

import pytest

from trendspark.llm import mixing


def _plain_targets(sizes, weights, share, times):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, full, rest = dict.fromkeys(names, 0.0), set(), share * sum(sizes.values())
    while True:
        free = [s for s in names if s not in full]
        for s in free:
            target[s] = rest * weight[s] / sum(weight[x] for x in free)
        over = [s for s in free if target[s] > times * sizes[s]]
        if not over:
            return target
        for s in over:
            target[s] = times * sizes[s]
            rest -= target[s]
            full.add(s)


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, "c": 100, None: 5}, {"a": 1000}, {"Z": 3, "a": 0, "é": 900, "b": 40, "c": 41}])
def test_targets(spark, sizes):
    rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    expected = _plain_targets(sizes, (3, 1, 2), 1.5, 2)
    assert {r.source: pytest.approx(r.target) for r in rows} == expected


def _docs(spark):
    rows = [(i, "w " * (i * 37 % 211 + (4000 if i % 97 == 0 else 0)), ["a", "b", "c", None][i % 4 if i % 3 else 0], i) for i in range(2000)]
    return spark.createDataFrame([*rows, (5000, None, "a", 1), (5001, "", "only empty", 1)], "doc_id long, text string, source string, copies int")


def test_mix_comes_near_targets_and_repeats(spark):
    docs = _docs(spark)
    rows = mixing.mix_sources(docs).collect()
    taken, target = {}, {}
    for r in rows:
        taken[r.source_size] = taken.get(r.source_size, 0) + r.taken
        target[r.source_size] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    assert all(taken[s] == pytest.approx(target[s], rel=0.01, abs=1) for s in taken)
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(7)).collect())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in rows)


def test_likelier_documents_are_taken_more_often(spark):
    rows = [(i, "w " * (20 if i % 2 else 400), "a") for i in range(6000)]
    docs = spark.createDataFrame([*rows, *((10_000 + i, "w " * 200, "b") for i in range(3000))], "doc_id long, text string, source string")
    taken = mixing.mix_sources(docs, weights=(1.0, 1.0), share=0.5).filter("doc_id < 10000").collect()
    share = taken[0].target / taken[0].source_size
    often = {size: sum(r.copies for r in taken if r.size == size) / 3000 for size in (20, 400)}
    # The chances that the method gives: half-way at the usual size of 210 words.
    lift = {size: size / (size + 210) for size in often}
    mean = (20 * lift[20] + 400 * lift[400]) / 420
    assert often == {size: pytest.approx(share + min(share, 1 - share) * (lift[size] - mean), abs=0.03) for size in often}
    assert often[400] > often[20] + 0.1


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
