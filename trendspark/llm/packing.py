"""Packing documents into sequences of fixed length by cutting stock.

How many pieces of each length there are is all that planning needs. A linear program over
patterns, each a way to fill one sequence, covers these counts with the fewest sequences;
patterns are generated on demand, each by a knapsack that prices lengths by the
program's duals. The rounded plan then says which sequence takes the n-th piece of each
length, so pieces find their places by rank, without being gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendspark.llm.encoding import END_ID, ID_TYPE, text_encoder
from trendspark.llm.tables import running_total
from trendspark.workspace import materialize, new_path

# Lengths are planned in steps of so many tokens.
STEP = 8
# Parts in which the pieces of one length are ranked.
_PARTS = 1024
_DOCS_AT_ONCE = 1000
_PIECE_TYPES = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "doc_tokens": pa.int64(), "ids": pa.binary()}


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048) -> DataFrame:
    """Token ids of each document and an end id, cut into pieces of at most ``length``.

    Reads ``doc_id`` and ``text``; null texts have only the end id. ``tokenizer`` is a tokenizer
    file's content. Returns ``doc_id``, ``start`` (ids before the piece), ``length``, ``doc_tokens`` and ``ids``, binary.
    """
    end = np.array([END_ID], ID_TYPE).tobytes()
    width = length * ID_TYPE.itemsize

    # Texts become Python strings one at a time, and pieces leave in small batches.
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for part in (batch.slice(i, _DOCS_AT_ONCE) for i in range(0, batch.num_rows, _DOCS_AT_ONCE)):
                rows = []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"]):
                    ids = encoder.encode(text.as_py()) + end
                    rows += [(doc_id, i // 4, min(width, len(ids) - i) // 4, len(ids) // 4, ids[i : i + width]) for i in range(0, len(ids), width)]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), _PIECE_TYPES.values())], list(_PIECE_TYPES))

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def _best_pattern(values: np.ndarray, size: int) -> np.ndarray:
    """The pattern of lengths 1 to ``size`` of most value that fits ``size``, by dynamic programming."""
    best, choice = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    for room in range(1, size + 1):
        worth = values[:room] + best[room - 1 :: -1][:room]
        choice[room] = np.argmax(worth)
        best[room] = worth[choice[room]]
    pattern = np.zeros(size)
    room = size
    while room and best[room] > 0:
        pattern[choice[room]] += 1
        room -= choice[room] + 1
    return pattern


def plan_patterns(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and how many sequences follow each, so that all pieces find a place.

    ``counts[i]`` pieces have length i + 1; a sequence has length ``len(counts)``. Returns a
    matrix with a row per pattern, pieces by length, and the patterns' numbers of sequences.
    """
    size = len(counts)
    basis = np.diag([float(size // (i + 1)) for i in range(size)])
    inverse = np.diag(1 / np.diag(basis))
    amounts = inverse @ counts
    while True:
        duals = inverse.sum(axis=0)
        pattern = _best_pattern(duals, size)
        if duals @ pattern <= 1 + 1e-7:
            break
        change = inverse @ pattern
        steps = np.full(size, np.inf)
        np.divide(amounts, change, out=steps, where=change > 1e-9)
        leaves = int(np.argmin(steps))
        amounts = np.maximum(amounts - steps[leaves] * change, 0)
        amounts[leaves] = steps[leaves]
        basis[:, leaves] = pattern
        inverse[leaves] /= change[leaves]
        others = np.arange(size) != leaves
        inverse[others] -= np.outer(change[others], inverse[leaves])
    whole = np.floor(amounts + 1e-6).astype(np.int64)
    patterns, times = basis.T[whole > 0].astype(np.int64), whole[whole > 0]
    # Rounding leaves a few pieces of each length, placed longest first where they fit.
    rest = counts - times @ patterns if len(times) else counts.copy()
    rooms, extra = np.empty(0, np.int64), []
    for i in np.flatnonzero(rest > 0)[::-1]:
        for _ in range(int(rest[i])):
            fits = np.flatnonzero(rooms > i)
            if not len(fits):
                rooms = np.append(rooms, size)
                extra.append(np.zeros(size, np.int64))
                fits = [len(rooms) - 1]
            rooms[fits[0]] -= i + 1
            extra[fits[0]][i] += 1
    return np.array([*patterns, *extra]).reshape(-1, size), np.r_[times, np.ones(len(extra), np.int64)].astype(np.int64)


def pack_pieces(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Give each piece a sequence of at most ``length`` tokens and its offset there.

    Reads ``doc_id``, ``start`` and ``length`` (1 to ``length``) and keeps all columns; adds
    ``sequence_id`` and ``offset``. Pieces of a sequence follow each other without gaps. Equal rows get
    places of their own. An empty table stays empty.
    """
    size = length // STEP
    pieces = materialize(pieces.withColumn("_step", F.ceil(F.col("length") / STEP).cast("int") - 1).withColumn("_one", F.lit(1)))
    counts = np.zeros(size, np.int64)
    for row in pieces.groupBy("_step").count().collect():  # one row per planned length
        counts[row["_step"]] = row["count"]
    patterns, times = plan_patterns(counts)
    starts = np.r_[0, np.cumsum(times)]
    places = np.cumsum(patterns * times[:, None], axis=0)

    @F.pandas_udf("long")
    def sequence(steps: pd.Series, ranks: pd.Series) -> pd.Series:
        out = np.empty(len(steps), np.int64)
        for step, rows in steps.groupby(steps).indices.items():
            rank = ranks.to_numpy()[rows]
            pattern = np.searchsorted(places[:, step], rank, side="right")
            taken = places[pattern, step] - patterns[pattern, step] * times[pattern]
            out[rows] = starts[pattern] + (rank - taken) // patterns[pattern, step]
        return pd.Series(out)

    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(_PARTS))
    ranked = running_total(pieces, ["_step"], part, ["doc_id", "start"], "_one", "_rank")
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranked.withColumn("sequence_id", sequence("_step", "_rank")).drop("_step", "_one", "_rank")
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048) -> DataFrame:
    """Pack whole documents: the pieces of ``token_pieces`` with their ``ids``, and the places that ``pack_pieces`` gives them.

    The ids of a sequence are those of its pieces in the order of ``offset``. Places are found without the ids, which
    join them once, at the end.
    """
    path = new_path(docs.sparkSession, "pieces")
    # The numbers are read back from the written table, so they stay as they are.
    token_pieces(docs, tokenizer, length).withColumn("piece", F.monotonically_increasing_id()).write.parquet(path)
    pieces = docs.sparkSession.read.parquet(path)
    return pack_pieces(pieces.drop("ids"), length).join(pieces.select("piece", "ids"), "piece").drop("piece")
