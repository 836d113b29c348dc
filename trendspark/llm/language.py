"""Language identification in two steps: the language family, then the language within it.

Texts become counts of hashed letter groups. Linear support vector machines first tell
families apart, one against the others; within the chosen family every two languages have a machine of
their own, so it can attend to what separates these two.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.linear import fit_svm
from trendspark.llm.tables import held_out, labelled_sample

UNKNOWN = "und"
# Families of common languages by ISO 639-1 code; any other code is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
_NO_LETTERS = bytes(b if chr(b).isalpha() and b < 128 or b > 127 else 32 for b in range(256))
BUCKETS = 4096


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def letter_groups(text: str) -> np.ndarray:
    """Square roots of the counts of two and three neighbouring bytes, hashed, at length 1."""
    codes = np.frombuffer(b" " + text.lower().encode().translate(_NO_LETTERS) + b" ", np.uint8).astype(np.uint32)
    two = codes[:-1] * 263 + codes[1:]
    three = two[:-1] * 1031 + codes[2:] * 7
    counts = np.bincount((three ^ three >> 11) & (BUCKETS - 1), minlength=BUCKETS) + np.bincount(two & (BUCKETS - 1), minlength=BUCKETS)
    groups = np.sqrt(counts)
    return groups / np.linalg.norm(groups)


@dataclass(frozen=True)
class LanguageModel:
    """Families with their languages, a machine per family, and one per two languages of a family."""

    families: tuple[tuple[str, ...], ...]
    by_family: np.ndarray
    pairs: dict[tuple[str, str], np.ndarray]

    @classmethod
    def fit(cls, texts: list[str], langs: list[str], seed: int = 3) -> LanguageModel:
        """Learn from whole texts and from a short stretch of each, as short texts must be told apart too."""
        rng = np.random.default_rng(seed)
        starts = [int(rng.integers(0, max(1, len(t) - 60))) for t in texts]
        short = [t[s : s + int(rng.integers(20, 200))] for t, s in zip(texts, starts)]
        rows, langs = np.array([letter_groups(t) for t in [*texts, *short]], np.float32), np.array([*langs, *langs], object)
        family = np.array([_FAMILY_OF.get(x, x) for x in langs])
        families = tuple(tuple(sorted(set(langs[family == f].tolist()))) for f in sorted(set(family)))
        machines = [fit_svm(rows, np.where(np.isin(langs, f), 1, -1)) for f in families]
        pairs = {}
        for a, b in (p for f in families for p in itertools.combinations(f, 2)):
            of = np.isin(langs, (a, b))
            pairs[a, b] = fit_svm(rows[of], np.where(langs[of] == a, 1, -1))
        return cls(families, np.array(machines), pairs)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how sure it is, 0 to 1; ``UNKNOWN`` and 0 without a letter."""
        if not text or not self.families or not has_letter(text):
            return UNKNOWN, 0.0
        row = np.r_[letter_groups(text), 1]
        margins = self.by_family @ row
        family = self.families[int(np.argmax(margins))]
        votes, least = dict.fromkeys(family, 0.0), dict.fromkeys(family, float(margins.max()))
        for a, b in itertools.combinations(family, 2):
            margin = float(self.pairs[a, b] @ row)
            votes[a if margin >= 0 else b] += 1
            least[a], least[b] = min(least[a], margin), min(least[b], -margin)
        best = max(family, key=lambda x: (votes[x], least[x]))
        return best, float(1 / (1 + np.exp(-4 * np.clip(least[best], -5, 5))))


def fit_languages(docs: DataFrame, per_language: int = 500) -> LanguageModel:
    """Learn from at most ``per_language`` documents of each language, none of them held out.

    Reads ``doc_id``, ``text`` and ``lang``. Equal texts count once, for their first language; null languages and texts without letters are left out.
    """
    known = docs.select("doc_id", "lang").filter(F.col("lang").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = labelled_sample(known, "doc_id", "lang", per_language).select(F.col("doc_id").alias("of"))
    # The sample is bounded, so it may be sent to every task.
    texts = docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), F.col("doc_id") == F.col("of")).filter(F.col("text").isNotNull())
    rows = texts.groupBy("text").agg(F.min("lang").alias("lang")).toPandas().sort_values("text")
    rows = rows[[has_letter(t) for t in rows["text"]]]
    if rows.empty:
        return LanguageModel((), np.empty((0, BUCKETS + 1)), {})
    return LanguageModel.fit(rows["text"].tolist(), rows["lang"].tolist())


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, from its whole text."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    predicted = docs.select("doc_id", predict("text").alias("p"))
    return predicted.select("doc_id", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
