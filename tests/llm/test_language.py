"""Language predictions on held-out documents. All texts are random words, made up for the test."""

from __future__ import annotations

import random

import pytest

from trendspark.llm import language
from trendspark.llm.tables import held_out

WORDS = {
    "en": "the and with that this from which would there their house water people through should night".split(),
    "de": "der und mit dass nicht sich auch werden haus wasser menschen durch sollte nacht über schon".split(),
    "fr": "les avec que cette dans pour mais leur maison être peuple toujours nuit aussi chez après".split(),
    "es": "los con que esta para pero sus casa agua pueblo siempre noche también después muy ser".split(),
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    langs = sorted(WORDS)
    rows = [(i, " ".join(rng.choices(WORDS[langs[i % 4]], k=rng.randrange(8, 60))), langs[i % 4]) for i in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_documents_get_their_language(docs):
    predicted = language.predict_languages(docs, language.fit_languages(docs))
    rows = predicted.join(docs, "doc_id").filter(held_out(docs["doc_id"])).collect()
    assert len(rows) > 150
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_are_unknown(spark, docs):
    texts = [None, "", " \n", "12 34", "¿?", "the house", "der " * 50_000]
    odd = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    rows = sorted(language.predict_languages(odd, language.fit_languages(docs.unionByName(odd))).collect())
    assert [r.lang_pred for r in rows] == ["und"] * 5 + ["en", "de"]


def test_empty_tables(docs):
    model = language.fit_languages(docs.limit(0))
    assert language.predict_languages(docs.limit(0), model).count() == 0
    assert {r.lang_pred for r in language.predict_languages(docs, model).collect()} == {"und"}
