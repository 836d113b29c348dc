"""Ranked lexical search: the best documents for each item of a set, by dense matrix products.

A document's score for an item sums, over the item's terms, the term's weight times its impact in the
document. Both are whole numbers, so the scores of a tile of items and a tile of documents are one
product of two float64 matrices: an exact one, as each product covers so few terms that no partial sum
reaches 2^53. Items of a tile share a compact vocabulary of their own terms only. Every
tile keeps its best documents, ties included as far as they can still win.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendspark.workspace import materialize

# Sums of whole numbers below this are exact in float64.
_EXACT = 2**53
# No impact exceeds this, as a document's length factor is 25 at least.
_MOST_IMPACT = 10**6
_ITEMS_PER_TILE = 128
_DOCS_PER_TILE = 512
_TERMS_PER_TILE = 4096
# Characters of the items that tasks get at once.
_ITEM_CHARS = 16_000_000

# Lower-cases A-Z and turns every other ASCII character but digits and a-z into a space; terms are what lies between.
_TERM_BYTES = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, in UTF-8: runs of ASCII letters, digits and any characters beyond ASCII; A-Z is lower-cased."""
    return text.encode().translate(_TERM_BYTES).split() if text else []


def _term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and how often it holds those of the vocabulary."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = known.value
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch["text"]:
                counts = Counter(words := terms(text.as_py()))
                lengths.append(len(words))
                held = places.keys() & counts.keys()
                found.append([places[t] for t in held])
                times.append([counts[t] for t in held])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))],
                ["doc_id", "n_terms", "found", "times"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "doc_id long, n_terms long, found array<int>, times array<int>")


class _ItemTile:
    """Items with the vocabulary that they share, cut so that products stay exact, and their best documents so far."""

    def __init__(self, items: list[Counter], first: int, weights: np.ndarray, best: int):
        self.first, self.best = first, best
        self.vocabulary = np.array(sorted(set().union(*items)), np.int64)
        self.matrix = np.zeros((len(items), len(self.vocabulary)))
        for row, item in enumerate(items):
            at = np.searchsorted(self.vocabulary, np.array(list(item), np.int64))
            self.matrix[row, at] = weights[list(item)] * np.array(list(item.values()), np.int64)
        self.cuts = [0]
        total = np.zeros(len(items))
        for term, column in enumerate(self.matrix.T):
            total += column * _MOST_IMPACT
            if term - self.cuts[-1] == _TERMS_PER_TILE or total.max(initial=0) >= _EXACT:
                self.cuts.append(term)
                total = column * _MOST_IMPACT
        self.cuts.append(len(self.vocabulary))
        self.scores = np.zeros((len(items), 0), np.int64)
        self.docs = np.zeros((len(items), 0), np.int64)

    def add(self, doc_ids: np.ndarray, rows: np.ndarray, found: np.ndarray, impacts: np.ndarray) -> None:
        """Score a tile of documents, given as its terms' rows, places and impacts, and keep the best."""
        at = np.searchsorted(self.vocabulary, found)
        at[at == len(self.vocabulary)] = 0
        ours = self.vocabulary[at] == found if len(self.vocabulary) else np.zeros(len(found), bool)
        dense = np.zeros((len(self.vocabulary), len(doc_ids)))
        dense[at[ours], rows[ours]] = impacts[ours]
        scores = np.zeros((len(self.matrix), len(doc_ids)), np.int64)
        for start, end in zip(self.cuts, self.cuts[1:]):
            scores += (self.matrix[:, start:end] @ dense[start:end]).astype(np.int64)
        scores = np.concatenate([self.scores, scores], axis=1)
        docs = np.concatenate([self.docs, np.broadcast_to(doc_ids, (len(self.matrix), len(doc_ids)))], axis=1)
        if scores.shape[1] > self.best:
            order = np.lexsort((docs, -scores))[:, : self.best]
            scores, docs = np.take_along_axis(scores, order, 1), np.take_along_axis(docs, order, 1)
        self.scores, self.docs = scores, docs

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        item, place = np.nonzero(self.scores > 0)
        return self.first + item, self.docs[item, place], self.scores[item, place]


def _search(docs: DataFrame, items: list[list[bytes]], best: int) -> DataFrame:
    """The ``best`` documents for each item, given by its terms; items are numbered in order."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*items)))}
    held = materialize(_term_counts(docs, vocabulary))
    n_docs, n_terms = held.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    for row in held.select(F.explode("found").alias("term")).groupBy("term").count().toLocalIterator():
        frequency[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in frequency], np.int64)
    wanted = docs.sparkSession.sparkContext.broadcast(([Counter(vocabulary[t] for t in item) for item in items], weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = wanted.value
        tiles = [_ItemTile(items[i : i + _ITEMS_PER_TILE], i, weights, best) for i in range(0, len(items), _ITEMS_PER_TILE)]
        for batch in batches:
            for part in (batch.slice(i, _DOCS_PER_TILE) for i in range(0, batch.num_rows, _DOCS_PER_TILE)):
                rows = np.repeat(np.arange(part.num_rows), part["found"].value_lengths().to_numpy())
                found, times = (part[name].flatten().to_numpy().astype(np.int64) for name in ("found", "times"))
                length = 25 + 75 * part["n_terms"].to_numpy() * n_docs // max(n_terms, 1)
                impacts = 10**9 * times // (1000 * times + 8 * length[rows])
                for tile in tiles:
                    tile.add(part["doc_id"].to_numpy(), rows, found, impacts)
        for tile in tiles:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in tile.result()], ["item", "doc_id", "score"])

    found = held.filter(F.size("found") > 0).select("doc_id", "n_terms", "found", "times").mapInArrow(rank, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)


def best_documents(docs: DataFrame, items: DataFrame, best: int = 10, item_chars: int = _ITEM_CHARS) -> DataFrame:
    """The documents that score highest for each item.

    Reads ``doc_id`` and ``text`` of ``docs``, and ``item_id`` and ``text`` of ``items``; returns ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``, at most ``best`` rows an item, all with a score above 0. Equal scores are
    ranked by ascending doc_id. Rare terms weigh more, and a term counts less in a long document. Null texts have no terms.
    Equal rows of ``items`` are one item, and different texts of one ``item_id`` are searched as one.

    All items are compared with all documents. Tasks get the items in blocks of at most ``item_chars``
    characters (or one item, if that is longer), and each block reads the documents once.
    """
    spark = docs.sparkSession
    texts = items.select("item_id", "text").distinct().groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text"))
    kind = items.schema["item_id"].dataType
    results, ids, block, chars = [], [], [], 0

    def search() -> None:
        named = spark.createDataFrame([(i, x) for i, x in enumerate(ids)], items.select(F.lit(0).cast("long").alias("item"), F.col("item_id").cast(kind)).schema)
        results.append(_search(docs, block, best).join(named, "item").select("item_id", "rank", "doc_id", "score"))

    for row in texts.toLocalIterator():
        if block and chars + len(row.text) > item_chars:
            search()
            ids, block, chars = [], [], 0
        ids.append(row.item_id)
        block.append(terms(row.text))
        chars += len(row.text)
    search()
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found
