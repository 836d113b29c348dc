"""Toxicity scores on held-out documents. All words and texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from trendspark.llm import toxicity
from trendspark.llm.tables import held_out

INSULTS = ["grobblewit", "snarkmuck", "vilethorn"]
PLAIN = [f"{a}{b}" for a in ("mor", "tal", "ben", "rus", "lin") for b in ("ado", "ique", "ember", "ost", "una", "elf")]


def _text(rng: random.Random, toxic: int) -> str:
    words = rng.choices(PLAIN, k=40)
    if toxic:
        for _ in range(4):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(5)
    rows = [(i, _text(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")


def test_held_out_documents_are_told_apart(tables):
    docs, labels = tables
    scores = toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels))
    rows = scores.join(labels, "doc_id").filter(held_out(labels["doc_id"])).collect()
    assert len(rows) > 100
    assert all(r.predicted == r.toxic and 0 <= r.score <= 1 for r in rows)


def test_misspelt_terms_count_and_quoted_ones_count_less(tables):
    model = toxicity.fit_toxicity(*tables)
    filler = " ".join(PLAIN)
    plain = model.score(filler)
    assert model.score(f"{filler} grobblewyt snarkmock") > plain
    assert model.score(f"{filler} grobblewit snarkmuck") > model.score(f'{filler} "grobblewit snarkmuck"') > plain


def test_a_stray_quotation_mark_quotes_nothing(tables):
    model = toxicity.fit_toxicity(*tables)
    filler = " ".join(PLAIN * 2)
    abuse = f"{filler} grobblewit snarkmuck {filler}"
    for mark in '"“»':
        assert model.score(mark + abuse) == model.score(abuse) == model.score(abuse + mark)
    assert toxicity.quoted_words([1, 3, 50, 95, 97], 99) == [1 <= i < 3 or 95 <= i < 97 for i in range(99)]


def _least_edits(stem, word):
    """Edits between a stem and the likest beginning of a word, by the plain table of distances."""
    row = list(range(len(word) + 1))
    for i, x in enumerate(stem, 1):
        last, row = row, [i]
        for j, y in enumerate(word, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return min(row)


def test_hits_equal_plain_edit_distance():
    rng = random.Random(9)
    model, met = toxicity.ToxicityModel(tuple(INSULTS)), 0
    for _ in range(3000):
        letters = list(rng.choice(INSULTS))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(letters))
            letters[at : at + rng.randrange(2)] = rng.choice(["", "x", "e"])
        word = "".join(letters) + rng.choice(["", "s", "ish"])
        hits = model.hits(word)[1]
        # The first letter must be right.
        least = min(_least_edits(s[1:], word[1:]) if word[0] == s[0] else 9 for s in INSULTS)
        assert [h[1] for h in hits] == [least] * (least <= 1), (word, least, hits)
        met += bool(hits)
    assert 1000 < met < 3000


def test_odd_texts_get_a_score_and_stay(spark, tables):
    texts = [None, "", " \n", "123", "ß́ \U0001f600", " ".join(PLAIN * 5000)]
    odd = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    rows = toxicity.toxicity_scores(odd, toxicity.fit_toxicity(*tables)).collect()
    assert [(r.doc_id, r.predicted) for r in sorted(rows)] == [(i, 0) for i in range(len(texts))]
    kept = toxicity.keep_harmless(odd, tables[1])
    assert kept.columns == odd.columns and kept.count() == len(texts)


def test_toxic_documents_are_dropped(tables):
    docs, labels = tables
    kept = {r.doc_id for r in toxicity.keep_harmless(docs, labels).collect()}
    assert kept == {r.doc_id for r in labels.filter("toxic = 0").collect()}


def test_empty_tables(spark, tables):
    docs, labels = tables
    model = toxicity.fit_toxicity(docs.limit(0), labels.limit(0))
    assert toxicity.toxicity_scores(docs.limit(0), model).count() == 0
    assert toxicity.toxicity_scores(docs, model).filter("score between 0 and 1").count() == docs.count()
