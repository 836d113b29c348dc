"""Fingerprints of documents: bottom-k sketches of their word shingles.

A sketch holds the smallest hashes of a text's different shingles. The smallest hashes of two texts
together are a random sample of all their shingles, so they tell how much the texts share, how
much of one lies in the other and how many different shingles there are. The sketch of a whole follows from the
sketches of its parts, so books, hosts or sources are summed up without reading their texts again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.llm.tables import BLANKS, let

# Hashes in a sketch: estimates of a share are off by 0.04 on average at most.
SKETCH_SIZE = 128
SHINGLE_WORDS = 5
_HASHES = 2.0**64


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def sketch(text: Column, size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The ``size`` smallest different hashes (longs, ascending) of a text's word shingles.

    Words are runs without white space. A text of fewer words is one shingle; a null text or
    one without words has an empty sketch. Equal texts have equal sketches.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), f"{BLANKS}+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        following = lambda first, i: F.xxhash64(first, *[F.get(h, i + k) for k in range(1, shingle_words)])
        whole = F.transform(F.slice(h, F.lit(1), F.size(h) - (shingle_words - 1)), following)
        return F.when(F.size(h) >= shingle_words, whole).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<long>"))

    return _smallest(let(hashes, shingles), size)


def _share(a: Column, b: Column, size: int, of: Callable[[Column], Column]) -> Column:
    """Of the smallest hashes of both sketches that ``of`` picks, the share that both hold; 1 for two empty sketches."""
    shared = F.array_intersect(a, b)
    counts = lambda seen: F.size(F.array_intersect(seen, shared)) / F.size(of(seen))
    share = let(_smallest(F.concat(a, b), size), lambda seen: F.when(F.size(of(seen)) > 0, counts(seen)))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(F.coalesce(share, F.lit(0.0)))


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate from two sketches of the share of all their texts' different shingles that both hold, 0 to 1.

    Exact if the texts have at most ``size`` different shingles together. Two empty sketches are alike.
    """
    return _share(a, b, size, lambda seen: seen)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate from two sketches of the share of the first text's different shingles that the second holds, 0 to 1.

    0 if no shingle of the first is among the smallest of both, as when it is much shorter than the second.
    """
    return _share(a, b, size, lambda seen: F.array_intersect(seen, a))


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate from a sketch of its text's number of different shingles; exact below ``size``."""
    below = (F.element_at(a, -1).cast("double") + _HASHES / 2) / _HASHES
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / below)


def merge_sketches(parts: DataFrame, keys: list[str], name: str = "sketch", size: int = SKETCH_SIZE) -> DataFrame:
    """The sketch of all texts of each key together, from the sketches of its parts in column ``name``.

    Returns ``keys`` and ``name``, a row per key, null keys included. Equal hashes are joined first, spread over all
    tasks by key and hash; then each task ranks its own and passes on at most ``size`` of a key, however many parts it has.
    """
    hashes = parts.select(*keys, F.explode_outer(name).alias("_hash")).groupBy(*keys, "_hash").agg(F.lit(1).alias("_one"))
    lowest = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("_hash"))
    kept = hashes.withColumn("_rank", F.row_number().over(lowest)).filter(F.col("_rank") <= size)
    return kept.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(name))
