"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set when it is set in more than half of the hashes of a
text's word shingles, so similar texts differ in few bits. To find all
fingerprints within a few bits of each other without comparing all pairs,
each is cut into so few segments that one of them differs by at most one bit
between any two near fingerprints. Every segment is indexed with each of its
bits in turn left out, so such a pair meets under an equal key; the full
distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.llm.components import connected_components
from trendspark.workspace import materialize

BITS = 64
# The seed of the 64-bit hash, the one that Spark's own xxhash64 uses.
HASH_SEED = 42
# Shingle hashes whose bits are counted at once.
COUNTED_AT_ONCE = 1 << 18


def _shingle_hashes(text: str | None, width: int) -> np.ndarray:
    # On bytes, lower() changes A-Z only and split() cuts at space and tab to carriage return only.
    words = text.encode().lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    return np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), np.uint64)


def _majority(hashes: np.ndarray) -> int:
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[i : i + COUNTED_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The 64-bit fingerprint of a text, as a signed long.

    Words are runs without white space, A-Z lower-cased; shingles count as
    often as they occur. A text of fewer words is one shingle, and a null text or one
    without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([_majority(_shingle_hashes(t.as_py(), shingle_words)) for t in texts], pa.int64())

    return of(text)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # Unsigned, as numpy counts the bits of a signed number's absolute value.
    return np.bitwise_count((a ^ b).view(np.uint64))


def _forest(prints: np.ndarray, max_bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect what distances of at most ``max_bits`` connect, one less than members in each part."""
    left, ends, starts = prints, [], []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = _distance(left, at) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                ends.append(found)
                starts.append(np.full(len(found), at))
                reached.extend(found)
    return starts, ends


def _links_of_runs(keys: np.ndarray, prints: np.ndarray, max_bits: int, anchors: np.ndarray) -> pd.DataFrame:
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    bit = keys & (BITS - 1)
    ones = np.add.reduceat((prints >> bit) & 1, starts)
    # Fingerprints that agree in the left-out bit too also meet under the segment's first bit.
    due = (sizes > 1) & (((ones > 0) & (ones < sizes)) | np.isin(bit[starts], anchors))
    pairs = starts[due & (sizes == 2)]
    a, b = prints[pairs], prints[pairs + 1]
    near = _distance(a, b) <= max_bits
    left, right = [a[near]], [b[near]]
    for start, size in zip(starts[due & (sizes > 2)], sizes[due & (sizes > 2)]):
        x, y = _forest(prints[start : start + size], max_bits)
        left += x
        right += y
    return pd.DataFrame({"a": np.concatenate(left), "b": np.concatenate(right)})


def near_fingerprints(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``max_bits`` bits apart.

    ``distinct`` holds different values in column ``fingerprint``. Within a key only
    as many links as connect its members are returned, never all pairs.
    """
    segments = max_bits // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    variants = F.array(
        *[
            F.xxhash64(F.col("fingerprint").bitwiseAND(F.lit(signed(mask & ~(1 << bit))))).bitwiseAND(F.lit(-BITS)) + F.lit(bit)
            for lo, hi, mask in zip(edges, edges[1:], masks)
            for bit in range(lo, hi)
        ]
    )
    anchors = np.array(edges[:-1])

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = prints = np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            prints = np.concatenate([prints, batch["fingerprint"].to_numpy()])
            # The last key may go on in the next batch.
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            if whole:
                yield _links_of_runs(keys[:whole], prints[:whole], max_bits, anchors)
                keys, prints = keys[whole:], prints[whole:]
        if len(keys):
            yield _links_of_runs(keys, prints, max_bits, anchors)

    rows = distinct.select(F.explode(variants).alias("key"), "fingerprint").repartition("key").sortWithinPartitions("key")
    return rows.mapInPandas(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it belongs to.

    Reads ``doc_id`` and ``text``; returns ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest doc_id that links of at most ``max_bits`` bits
    lead to. Copies share a fingerprint and are compared once. Texts without words
    share fingerprint 0 and so a group. Repeated rows come back as often as given.
    """
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    parts = connected_components(near_fingerprints(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(parts, F.col("fingerprint") == F.col("node"), "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = grouped.groupBy(F.col("component").alias("of")).agg(F.min("first_id").alias("component_id"))
    groups = grouped.join(lowest, F.col("component") == F.col("of")).select(F.col("fingerprint").alias("print"), "component_id")
    return prints.join(groups, F.col("fingerprint") == F.col("print")).select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents of each group of near-duplicates with its smallest doc_id, all columns as given."""
    groups = near_duplicates(docs, shingle_words, max_bits)
    return docs.join(groups.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
