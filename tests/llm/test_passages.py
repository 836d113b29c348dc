"""Repeated passages are found wherever they lie. All texts are made up for the test."""

from __future__ import annotations

import random

from trendspark.llm import passages


def _prose(seed, sentences):
    rng = random.Random(seed)
    ends = [". ", ".\n", "! ", "\n"]
    return "".join(" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(3, 12))) + rng.choice(ends) for _ in range(sentences))


def test_later_repeats_go_and_the_first_stays(spark):
    shared = _prose(1, 12)
    own = {i: _prose(100 + i, 10) for i in range(40)}
    texts = {i: own[i] + "start of a line " + shared + own[i][::-1] for i in range(20)}
    texts |= {i: own[i] for i in range(20, 30)}
    texts |= {30: own[20], 31: own[21] + own[21], 32: None, 33: "", 34: "Short. " * 3, 35: "Short. " * 3}
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts.items()], "doc_id long, text string, n_chars long, lines string").repartition(5)
    out = passages.remove_repeats(docs)
    assert out.columns == docs.columns
    left = {r.doc_id: r.text for r in out.collect()}
    assert left.keys() == texts.keys()
    assert left[0] == texts[0]
    for i in range(1, 20):
        assert left[i].split() == (own[i] + own[i][::-1]).split()
    assert all(left[i] == texts[i] for i in (*range(20, 30), 32, 33, 34, 35))
    assert left[30] == ""
    assert left[31] == ""


def test_repeat_within_a_text(spark):
    text = _prose(5, 9)
    docs = spark.createDataFrame([(1, text + "Between. " + text)], "doc_id long, text string")
    assert passages.remove_repeats(docs).first().text == text + "Between. "


def test_empty_table(spark):
    assert passages.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _words(rng, count):
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(count))


def test_passage_of_sentences_that_are_common_alone(spark):
    rng = random.Random(7)
    texts = []
    for _ in range(20):
        sentences = [_words(rng, 18) + ". " for _ in range(4)]
        texts += [f"{_words(rng, 20)}. {s}{_words(rng, 20)}. " for s in sentences]
        texts += [f"{_words(rng, 9)}. {''.join(sentences)}{_words(rng, 9)}. " for _ in range(2)]
    left = [r.text for r in passages.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    for i, text in enumerate(texts):
        assert len(left[i].split()) == (18 if i % 6 == 5 else len(text.split()))


def _plainly(texts, count):
    """Each text's words outside all runs of ``count`` words that an earlier text, or an earlier place, holds."""
    seen, out = set(), []
    for text in texts:
        words = text.split()
        gone = set()
        for i in range(len(words) - count + 1):
            run = tuple(words[i : i + count])
            if run in seen:
                gone.update(range(i, i + count))
            seen.add(run)
        out.append([word for i, word in enumerate(words) if i not in gone])
    return out


def test_equals_a_search_of_all_runs_of_words(spark):
    rng = random.Random(8)
    shared = [_words(rng, rng.randrange(40, 90)) for _ in range(60)]
    shared += [" ".join(_prose(rng.random(), 12).split()[rng.randrange(5) :]) for _ in range(60)]
    texts = []
    for _ in range(300):
        parts = []
        for passage in rng.choices(shared, k=rng.randrange(4)):
            parts += [_words(rng, rng.randrange(1, 60)), rng.choice([" ", ". ", "\n"]), passage, rng.choice([" ", "\n\n"])]
        texts.append("".join([*parts, _words(rng, rng.randrange(1, 60))]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    left = [r.text.split() for r in passages.remove_repeats(docs).orderBy("doc_id").collect()]
    assert left == _plainly(texts, 40)
    assert sum(map(len, left)) < sum(len(text.split()) for text in texts) * 0.8


def test_rows_without_an_id_and_repeated_ids_stay(spark):
    text = _prose(9, 12)
    rows = [(None, text, "a"), (None, text, "b"), (4, text, "c"), (4, text, "d"), (5, text, "e"), (6, None, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, earlier string")
    left = {r.earlier: r.text for r in passages.remove_repeats(docs).collect()}
    assert left == {"a": text, "b": text, "c": text, "d": text, "e": "", "f": None}
