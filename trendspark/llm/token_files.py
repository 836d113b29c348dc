"""Token files: a corpus as ids in the order of its documents, compressed by a grammar.

A shard holds the ids of some million tokens' worth of documents. Frequent pairs of ids
are replaced by new symbols again and again (Re-Pair); the shard keeps the rules and the length that
each symbol expands to, so any range of ids decodes without the ids before it.
Shards are rows of a Parquet table, written and committed by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendspark.llm.encoding import END_ID, ID_TYPE, text_encoder

SHARD_TOKENS = 1 << 20
# Pairs are replaced until none is seen so often in a shard; so many different ones in a round.
_LEAST_SEEN, _PAIRS = 8, 1 << 14
# Few enough that their counts stay in a core's cache.
_SLOTS = 1 << 18
_SCHEMA = "part long, shard long, n_ids long, doc_ids array<long>, n_tokens array<long>, base long, rules binary, lengths binary, symbols binary"


def _slots(pairs: np.ndarray) -> np.ndarray:
    return ((pairs * np.int64(-7046029254386353131)) >> 40) & (_SLOTS - 1)


@dataclass(frozen=True)
class Grammar:
    """Compressed ids: symbols below ``base`` are ids; each other stands for the pair of symbols in its row of
    ``rules`` and for as many ids as ``lengths`` says."""

    base: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray


def compress(ids: np.ndarray) -> Grammar:
    """Replace frequent pairs of neighbouring symbols by new symbols, again and again, until no pair is frequent."""
    symbols = ids.astype(np.int64)
    base = int(symbols.max(initial=0)) + 1
    rules, lengths = np.empty((0, 2), np.int64), np.ones(base, np.int64)
    while len(symbols) > 1:
        pairs = symbols[:-1] << 32 | symbols[1:]
        slots = _slots(pairs)
        # Pairs are counted by slot first, so only those that may be frequent are told apart.
        often = np.flatnonzero((np.bincount(slots, minlength=_SLOTS) >= _LEAST_SEEN)[slots])
        found, which, counts = np.unique(pairs[often], return_inverse=True, return_counts=True)
        best = np.argsort(-counts, kind="stable")[:_PAIRS]
        best = best[counts[best] >= _LEAST_SEEN]
        if not len(best):
            break
        symbol = np.full(len(found), -1)
        symbol[best] = len(lengths) + np.arange(len(best))
        symbol = symbol[which]
        hit, symbol = often[symbol >= 0], symbol[symbol >= 0]
        # Of overlapping hits every second one counts, from the left.
        first = np.r_[True, np.diff(hit) > 1]
        run_start = hit[np.maximum.accumulate(np.where(first, np.arange(len(hit)), 0))]
        counted = (hit - run_start) % 2 == 0
        symbols[hit[counted]] = symbol[counted]
        symbols = np.delete(symbols, hit[counted] + 1)
        new = np.stack([found[best] >> 32, found[best] & 0xFFFFFFFF], axis=1)
        rules, lengths = np.concatenate([rules, new]), np.concatenate([lengths, lengths[new].sum(axis=1)])
    return Grammar(base, rules, lengths[base:], symbols)


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


def decode(grammar: Grammar) -> np.ndarray:
    """All ids. Every symbol is expanded once, after those that it stands for."""
    base, rules = grammar.base, grammar.rules
    lengths = np.concatenate([np.ones(base, np.int64), grammar.lengths])
    starts = np.cumsum(lengths) - lengths
    flat, known = np.arange(base), base
    while known < len(lengths):
        ahead = rules[known - base :]
        ready = int(np.argmax(ahead.max(axis=1) >= known)) or len(ahead)
        pairs = ahead[:ready].ravel()
        flat, known = np.concatenate([flat, _gather(flat, starts[pairs], lengths[pairs])]), known + ready
    return _gather(flat, starts[grammar.symbols], lengths[grammar.symbols])


def decode_range(grammar: Grammar, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop``; only symbols that reach into the range are expanded."""
    base, symbols = grammar.base, grammar.symbols
    lengths = np.concatenate([np.ones(base, np.int64), grammar.lengths])
    ends = np.cumsum(lengths[symbols])
    first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop) + 1
    skipped = int(ends[first - 1]) if first else 0
    part = symbols[first:last]
    while (new := part >= base).any():
        at = np.cumsum(1 + new) - 1
        pairs = grammar.rules[part[new] - base]
        part = np.repeat(part, 1 + new)
        part[at[new] - 1], part[at[new]] = pairs[:, 0], pairs[:, 1]
    return part[start - skipped : stop - skipped]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the ids of all documents, each closed by an end id, in ascending order of ``doc_id``.

    Reads ``doc_id`` and ``text``; null texts have only the end id. ``path`` must not exist yet. A
    document longer than a shard gets one of its own.
    """
    end = np.array([END_ID], ID_TYPE).tobytes()

    def shard(number: int, held: list[tuple[int, bytes]], part: int) -> dict:
        packed = compress(np.frombuffer(b"".join(ids for _, ids in held), ID_TYPE))
        sizes = [len(ids) // ID_TYPE.itemsize for _, ids in held]
        return {"part": part, "shard": number, "n_ids": sum(sizes), "doc_ids": [d for d, _ in held], "n_tokens": sizes, "base": packed.base} | {
            name: getattr(packed, name).astype(ID_TYPE).tobytes() for name in ("rules", "lengths", "symbols")
        }

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, held, size, number = text_encoder(tokenizer), [], 0, 0
        for batch in batches:
            for part, doc_id, text in zip(batch["part"], batch["doc_id"], batch["text"]):
                ids = encoder.encode(text) + end
                if held and size + len(ids) > shard_tokens * ID_TYPE.itemsize:
                    yield pd.DataFrame([shard(number, held, part)])
                    held, size, number = [], 0, number + 1
                held.append((doc_id, ids))
                size += len(ids)
        if held:
            yield pd.DataFrame([shard(number, held, part)])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.select("doc_id", "text", F.spark_partition_id().cast("long").alias("part")).mapInPandas(encode, _SCHEMA).write.parquet(path)


def _grammar(row: tuple) -> Grammar:
    rules, lengths, symbols = (np.frombuffer(x, ID_TYPE).astype(np.int64) for x in (row.rules, row.lengths, row.symbols))
    return Grammar(row.base, rules.reshape(-1, 2), lengths, symbols)


def _shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards of token files, each with its ``start``: the ids of all shards before it."""
    shards = spark.read.schema(_SCHEMA).parquet(path)
    # Range partitions are summed first, then the shards within each.
    parts = shards.groupBy(F.col("part").alias("of")).agg(F.sum("n_ids").alias("n"))
    before = lambda c, w: F.coalesce(F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("of", before("n", Window.orderBy("of")).alias("part_start"))
    within = shards.select(F.col("part").alias("of"), F.col("shard").alias("number"), before("n_ids", Window.partitionBy("part").orderBy("shard")).alias("shard_start"))
    starts = within.join(parts, "of").select("of", "number", (F.col("part_start") + F.col("shard_start")).alias("start"))
    return shards.join(starts, (F.col("part") == F.col("of")) & (F.col("shard") == F.col("number")))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``, binary."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = decode(_grammar(row)).astype(ID_TYPE)
                ends = np.cumsum(row.n_tokens)
                yield pd.DataFrame({
                    "doc_id": row.doc_ids, "start": row.start + ends - row.n_tokens, "n_tokens": row.n_tokens,
                    "ids": [ids[a:b].tobytes() for a, b in zip(ends - row.n_tokens, ends)],
                })

    columns = _shards(spark, path).select("doc_ids", "n_tokens", "base", "rules", "lengths", "symbols", "start")
    return columns.mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Ids ``start`` to ``stop`` of the whole corpus, a row for each shard that holds some: ``start`` and ``ids``, binary.

    Other shards are not read, and of these only the symbols that reach into the range are expanded.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                first, last = max(start - row.start, 0), min(stop - row.start, row.n_ids)
                ids = decode_range(_grammar(row), first, last).astype(ID_TYPE)
                yield pd.DataFrame({"start": [row.start + first], "ids": [ids.tobytes()]})

    reached = _shards(spark, path).filter((F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start))
    return reached.select("n_ids", "base", "rules", "lengths", "symbols", "start").mapInPandas(read, "start long, ids binary")
