"""Quality rules for documents: their own wording, and lines that a host repeats across documents.

Boilerplate shows in lines that many documents of one host share. Normalised
lines are hashed and the documents that hold each are counted per host; lines
above the limit are removed, and documents that lose too much are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.llm.tables import BLANKS, WORD, let

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 3


def _covered(positions: Column) -> Column:
    """Words covered by the windows that start at these ascending positions."""
    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last"))
    add = lambda s, p: F.struct((s["n"] + F.least(F.lit(WINDOW_WORDS), p - s["last"])).alias("n"), p.alias("last"))
    return F.aggregate(positions, start, add, lambda s: s["n"])


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in windows found twice or more, from the hashes of all windows in order."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = lambda all_: F.filter(all_, lambda x, k: F.get(all_, k - 1)["h"].eqNullSafe(x["h"]) | F.get(all_, k + 1)["h"].eqNullSafe(x["h"]))
    found = let(placed, lambda p: F.sort_array(F.transform(twice(p), lambda x: x["i"])))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _covered(found)).otherwise(0)


def _word_measures(words: Column) -> Column:
    ends = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    hashes = F.transform(ends, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW_WORDS)]))
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.when(F.size(words) >= WINDOW_WORDS, let(hashes, _repeated_words)).otherwise(0).cast("long").alias("n_repeat_words"),
    )


def text_measures(text: Column) -> Column:
    """A struct of what the text alone tells; all 0 for null.

    Words are runs without white space. ``word_chars`` counts their code points,
    ``n_symbols`` the characters of ``SYMBOLS``, ``n_dup_lines`` the lines with a word
    that equal an earlier one, ``n_repeat_words`` the words in windows of three that
    the text holds twice or more.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, f"{BLANKS}+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return F.struct(
        let(words, _word_measures).alias("words"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )


def without_shared_lines(docs: DataFrame, host: str = "source", max_docs: int = 50) -> DataFrame:
    """Each document's text without the lines that more than ``max_docs`` documents of its host hold.

    Returns ``doc_id``, ``text``, ``whole_text`` (the text before) and ``shared_chars`` (the characters of the lines removed).
    Lines are equal if they differ only in case and outer blanks; those without a word stay. Null hosts count as one host.
    """
    docs = docs.select("doc_id", "text", F.col(host).alias("host"))
    key = lambda line: F.xxhash64(F.col("host"), F.lower(F.trim(line)))
    keys = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)), key))
    held = docs.select(F.col("doc_id").alias("of"), F.explode(keys).alias("key"))
    common = held.groupBy("key").count().filter(F.col("count") > max_docs)
    shared = held.join(common, "key", "left_semi").groupBy("of").agg(F.collect_list("key").alias("shared"))
    is_shared = lambda line: line.rlike(WORD) & F.array_contains("shared", key(line))
    split = lambda lines: F.struct(
        F.array_join(F.filter(lines, lambda line: ~is_shared(line)), "\n").alias("text"),
        F.aggregate(F.filter(lines, is_shared), F.lit(0).cast("long"), lambda n, line: n + F.length(line)).alias("shared_chars"),
    )
    whole = F.struct("text", F.lit(0).cast("long").alias("shared_chars"))
    parts = F.when(F.col("shared").isNull(), whole).otherwise(let(F.split("text", "\n"), split))
    return docs.join(shared, F.col("doc_id") == F.col("of"), "left").select("doc_id", F.col("text").alias("whole_text"), parts.alias("parts")).select("doc_id", "parts.text", "whole_text", "parts.shared_chars")


def quality_verdicts(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, max_docs: int = 50, max_shared: float = 0.5) -> DataFrame:
    """Measure every document, remove lines that its source repeats, and say whether the document is worth keeping.

    Reads ``doc_id``, ``text`` and ``source``. All measures are of the whole text. ``base_failed`` is set for under
    ``min_words`` words, or more than ``max_repeated`` of them in repeated windows. The ``text`` returned is without the lines
    that more than ``max_docs`` documents of the source hold. A document is kept if neither its whole text nor what is left
    fails, and at most ``max_shared`` of its text was removed. Null and empty texts have no words and fail.
    """
    split = without_shared_lines(docs, "source", max_docs).withColumn("m", text_measures(F.col("whole_text")))
    # Most documents lose nothing, and need no second look.
    split = split.withColumn("left", F.when(F.col("shared_chars") > 0, text_measures(F.col("text"))).otherwise(F.col("m")))
    fails = lambda m: (m["words"]["n_words"] < min_words) | (m["words"]["n_repeat_words"] > max_repeated * m["words"]["n_words"])
    depleted = F.coalesce(F.col("shared_chars") > max_shared * F.length("whole_text"), F.lit(False))
    return split.select(
        "doc_id", "m.words.n_words", "m.words.word_chars", "m.n_symbols", "m.n_dup_lines", "m.words.n_repeat_words",
        fails(F.col("m")).alias("base_failed"), (~fails(F.col("m")) & ~fails(F.col("left")) & ~depleted).alias("kept"), "shared_chars", "text",
    )
