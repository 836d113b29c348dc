"""Toxicity scores from a learnt lexicon, spelling mistakes and quotation included.

The lexicon holds word stems that toxic documents use far more often than others.
Its trie is run together with a Levenshtein automaton: a state is the set of trie nodes that
a word's letters so far reach with at most one edit, and states are built when first met. Hits are
weighed by how telling their stem is, exact or misspelt, and less inside quotation marks. The
strongest window of words and the document's total give the score.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.linear import fit_logistic
from trendspark.llm.tables import held_out, labelled_sample

_WORDS = re.compile(r"[^\W\d_]+").findall
_WORDS_AND_QUOTES = re.compile(r"[^\W\d_]+|[\"“”„«»]").findall
_QUOTES = set("\"“”„«»")
_STEM_LETTERS = range(3, 13)
# Shorter stems would match too many words by one edit.
_LEAST_MISSPELT = 5
_WORDS_KEPT = 300_000
# Words of a context window, and the share of its weight that a quoted hit keeps.
WINDOW = 40
QUOTED = 0.3
# The longest quotation that is taken for one.
QUOTED_WORDS = 40


class _Automaton:
    """Finds the lexicon stem that a word begins with, allowing one edit."""

    def __init__(self, stems: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.stem_at: dict[int, int] = {}
        for number, stem in enumerate(stems):
            node = 0
            for letter in stem:
                if letter not in self.children[node]:
                    self.children.append({})
                    self.children[node][letter] = len(self.children) - 1
                node = self.children[node][letter]
            self.stem_at[node] = number
        self.long = {n for n, s in enumerate(stems) if len(s) >= _LEAST_MISSPELT}
        self.start = self._state({(0, 0)})

    def _state(self, reached: set[tuple[int, int]]) -> tuple:
        """A state: its transitions so far, its nodes, and the best stem reached as (edits, stem)."""
        whole = set(reached)
        for node, edits in reached:
            if not edits and node:
                whole |= {(child, 1) for child in self.children[node].values()}
        ends = [(edits, self.stem_at[node]) for node, edits in whole if node in self.stem_at and (not edits or self.stem_at[node] in self.long)]
        return {}, frozenset(whole), min(ends, default=None)

    def _next(self, state: tuple, letter: str, known: dict) -> tuple | None:
        reached = set()
        for node, edits in state[1]:
            if letter in self.children[node]:
                reached.add((self.children[node][letter], edits))
            # The first letter must be right.
            if not edits and node:
                reached.add((node, 1))
                reached |= {(child, 1) for child in self.children[node].values()}
        state[0][letter] = following = known.setdefault(frozenset(reached), self._state(reached)) if reached else None
        return following

    def find(self, word: str, known: dict) -> tuple[int, int] | None:
        """Edits and number of the stem found with fewest edits, the first one found of those."""
        state, best = self.start, None
        for letter in word:
            state = state[0][letter] if letter in state[0] else self._next(state, letter, known)
            if state is None:
                break
            if state[2] is not None and (best is None or state[2][0] < best[0]):
                best = state[2]
                if not best[0]:
                    break
        return best


class _Hits(dict):
    """What each word hits, found when first asked for."""

    def __init__(self, stems: list[str]):
        self.automaton, self.known = _Automaton(stems), {}

    def __missing__(self, word: str) -> tuple[int, int] | None:
        if len(self) >= _WORDS_KEPT:
            self.clear()
        hit = self[word] = self.automaton.find(word, self.known)
        return hit


@cache
def _hits(stems: tuple[str, ...]) -> _Hits:
    return _Hits(list(stems))


def _choose_stems(texts: list[str], toxic: np.ndarray) -> list[str]:
    """Stems whose use differs most between toxic and other texts, none the start of another."""
    uses, holders, totals = (Counter(), Counter()), Counter(), [1, 1]
    for text, label in zip(texts, toxic):
        words = Counter(_WORDS(text.lower()))
        totals[label] += sum(words.values())
        stems = Counter()
        for word, n in words.items():
            for k in _STEM_LETTERS:
                if k > len(word):
                    break
                # A word that a text repeats says little more than one use.
                stems[word[:k]] += min(n, 3)
        uses[label].update(stems)
        if label:
            holders.update(stems.keys())
    share = totals[1] / sum(totals)
    gains = {}
    for stem, held in holders.items():
        a, b = uses[1][stem], uses[0][stem]
        if held >= 3 and a > 4 * (b + 0.5) * totals[1] / totals[0]:
            n = a + b
            gains[stem] = a * np.log(a / (n * share)) + (b * np.log(b / (n * (1 - share))) if b else 0)
    chosen: list[str] = []
    for stem in sorted((s for s in gains if gains[s] > 12), key=lambda s: (-round(gains[s], 6), -len(s), s)):
        if not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            chosen.append(stem)
    return chosen


def quoted_words(marks: list[int], n_words: int) -> list[bool]:
    """Which words are quoted, from the places of the words before which quotation marks stand.

    A mark opens a quotation only if the next one closes it within ``QUOTED_WORDS`` words, so a stray mark quotes nothing.
    """
    quoted, opened = [False] * n_words, None
    for mark in marks:
        if opened is None or mark - opened > QUOTED_WORDS:
            opened = mark
        else:
            quoted[opened:mark] = [True] * (mark - opened)
            opened = None
    return quoted


@dataclass(frozen=True)
class ToxicityModel:
    """Stems, their weights (exact and misspelt), and the weights of the document's features."""

    stems: tuple[str, ...]
    weights: np.ndarray = field(default_factory=lambda: np.zeros((2, 0)))
    scale: np.ndarray = field(default_factory=lambda: np.zeros(5))

    def hits(self, text: str) -> tuple[int, list[tuple[int, int, int, bool]]]:
        """The number of words, and place, edits, stem and quotation of each hit."""
        words, of = _WORDS(text.lower()), _hits(self.stems)
        found = list(map(of.__getitem__, words))
        if not any(found):
            return len(words), []
        marks, place = [], 0
        for token in _WORDS_AND_QUOTES(text.lower()):
            if token in _QUOTES:
                marks.append(place)
            else:
                place += 1
        quoted = quoted_words(marks, len(words))
        return len(words), [(place, *hit, quoted[place]) for place, hit in enumerate(found) if hit]

    def features(self, text: str | None) -> list[float]:
        """Total and strongest window of hit weights against the text's length, in logarithms."""
        n, hits = self.hits(text) if text else (0, [])
        if not hits:
            return [0.0, 0.0, np.log1p(n), 0.0]
        weight = np.array([self.weights[edits, stem] * (QUOTED if quoted else 1) for _, edits, stem, quoted in hits])
        places, total = np.array([h[0] for h in hits]), np.r_[0, np.cumsum(weight)]
        window = (total[np.searchsorted(places, places + WINDOW)] - total[:-1]).max()
        return [np.log1p(total[-1]), np.log1p(window), np.log1p(n), 100 * total[-1] / (n + 20)]

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.r_[self.features(text), 1] @ self.scale, -30, 30))))

    @classmethod
    def fit(cls, texts: list[str], toxic: np.ndarray, odds: float | None = None) -> ToxicityModel:
        """Learn from texts and labels 0 and 1. ``odds`` are those of a toxic document where the texts' own aren't typical."""
        stems = tuple(_choose_stems(texts, toxic))
        model, uses, totals = cls(stems), np.full((2, 2, len(stems)), 0.0), np.ones(2)
        for text, label in zip(texts, toxic):
            n, hits = model.hits(text)
            totals[label] += n
            for _, edits, stem, _ in hits:
                uses[label, edits, stem] += 1
        # Log ratio of the rates of use, drawn towards half the exact weight for misspellings not seen.
        exact = np.log((uses[1, 0] + 0.5) / totals[1]) - np.log((uses[0, 0] + 0.5) / totals[0])
        prior = np.exp(exact / 2)
        misspelt = np.log((uses[1, 1] + prior * totals[1] / totals[0]) / totals[1]) - np.log((uses[0, 1] + 1) / totals[0])
        model = cls(stems, np.maximum(0, np.stack([exact, misspelt])))
        rows = np.array([model.features(t) for t in texts]).reshape(-1, 4)
        scale = fit_logistic(rows, toxic)
        if odds is not None:
            scale[-1] += np.log(odds) - np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5))
        return cls(stems, model.weights, scale)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 900) -> ToxicityModel:
    """Learn from at most ``per_label`` toxic and as many other documents, none of them held out.

    Reads ``doc_id`` and ``text`` of ``docs``, ``doc_id`` and ``toxic`` of ``labels``. Equal texts count once, as toxic if any is. Without
    documents of both labels every score is the share of toxic ones.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1))
    chosen = labelled_sample(known, "doc_id", "toxic", per_label).withColumnRenamed("doc_id", "of")
    # The sample is bounded, so it may be sent to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("of")).filter("text is not null")
    rows = texts.groupBy("text").agg(F.max("toxic").alias("toxic")).toPandas().sort_values("text")
    toxic, other = known.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    return ToxicityModel.fit(rows["text"].tolist(), rows["toxic"].to_numpy().astype(int), (toxic + 0.5) / (other + 0.5))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from ``threshold`` on) of every document."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    scored = docs.select("doc_id", score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_harmless(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents not predicted toxic, all columns as given."""
    model = fit_toxicity(docs, labels)

    @F.arrow_udf("boolean")
    def harmless(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) < threshold for t in texts], pa.bool_())

    return docs.filter(harmless("text"))
