"""Sketches against exact shares of shingles. All texts are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from trendspark.llm.fingerprints import containment, distinct_shingles, merge_sketches, resemblance, sketch


def _shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def _texts():
    rng = random.Random(2)
    words = [f"w{rng.randrange(5000)}" for _ in range(4000)]
    text = lambda a, b: " ".join(words[a:b])
    return [text(0, 3000), text(500, 3000), text(1000, 4000), text(3200, 4000), text(0, 90), text(10, 60), "a b c", "a  b\tc", "a b", "", None, " \n", "same same same same same same same " * 50]


def _pairs(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(_texts())], "doc_id long, text string, size int").withColumn("sketch", sketch(F.col("text")))
    other = docs.select(F.col("doc_id").alias("other_id"), F.col("sketch").alias("other"))
    pairs = docs.join(other, F.col("doc_id") <= F.col("other_id"))
    return pairs.select("doc_id", "other_id", resemblance(F.col("sketch"), F.col("other")).alias("alike"), containment(F.col("sketch"), F.col("other")).alias("inside")).collect()


def test_shares_are_close_to_exact_ones_and_exact_for_short_texts(spark):
    sets = [_shingles(t) for t in _texts()]
    for r in _pairs(spark):
        a, b = sets[r.doc_id], sets[r.other_id]
        alike = len(a & b) / len(a | b) if a | b else 1
        inside = len(a & b) / len(a) if a else float(not b)
        limit = 0 if len(a | b) <= 128 else 0.13
        assert abs(r.alike - alike) <= limit, (r, alike)
        if len(a) > 500 or len(a | b) <= 128:
            assert abs(r.inside - inside) <= limit, (r, inside)


def test_merged_parts_equal_the_whole(spark):
    words = [f"w{i * i % 7919}" for i in range(3000)]
    parts = [(k, " ".join(words[i : i + 304])) for k in ("a", None) for i in range(0, 3000, 300)] + [("none", None), ("none", "")]
    merged = merge_sketches(spark.createDataFrame(parts, "host string, text string").select("host", sketch(F.col("text")).alias("sketch")), ["host"])
    whole = spark.createDataFrame([(" ".join(words),)], "text string").select(sketch(F.col("text")).alias("sketch"), distinct_shingles(sketch(F.col("text"))).alias("n")).first()
    found = {r.host: r.sketch for r in merged.collect()}
    assert found == {"a": whole.sketch, None: whole.sketch, "none": []}
    exact = len(_shingles(" ".join(words)))
    assert abs(whole.n / exact - 1) < 0.25


def test_empty_table(spark):
    docs = spark.createDataFrame([], "host string, text string").select("host", sketch(F.col("text")).alias("sketch"))
    assert merge_sketches(docs, ["host"]).count() == 0
