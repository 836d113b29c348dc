"""Removing passages that repeat across or within documents, by winnowing over the hashes of lines.

A line is a sentence, as copies of a text often wrap elsewhere. Its hash covers the ``run_words`` words from its start
on, so a passage is found even if each of its lines is common alone. The least hash of each stretch is a
fingerprint; where a sentence is so long that a stretch holds no start, every word counts as one. The choice depends on
the words alone, so equal passages choose alike, wherever they lie.

Each fingerprint is matched with its first holder only: a passage in a third of all documents makes no pairs. Where a
run of matches ends, the words around it are compared with the first holder's, and the match grows for as long as they
agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.workspace import new_path

_BLANK, _STOP = (np.isin(np.arange(256), list(found)) for found in (b" \t\n\r\x0b\x0c", b".!?"))
# An odd number and its inverse modulo 2**64, for hashes of windows from sums over the words before them.
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_MIXER = 0xD6E8FEB86659FD93
_BYTES = np.random.default_rng(5).integers(1 << 64, size=256, dtype=np.uint64)
# More than enough to number the words of any text.
_PLACE_BITS = 31
# Parts over which the rows of one fingerprint are spread in joins; one bit of a long each.
_SALTS = 64
# Stands for a missing doc_id in joins; nothing is ever found for it.
_NO_ID = -(1 << 63)


@lru_cache(64)
def _powers(base: int, bits: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(1 << bits, base, np.uint64))


def _sums(values: np.ndarray) -> np.ndarray:
    """Running sums, from 0, of values times a power of the factor; ``_range_hashes`` reads them."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_FACTOR, len(values).bit_length())[: len(values)], out=sums[1:])
    return sums


def _range_hashes(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of the values from each start to its stop, whatever their place."""
    hashes = (sums[stops] - sums[starts]) * _powers(_INVERSE, len(sums).bit_length())[starts]
    return (hashes ^ (hashes >> np.uint64(31))) * np.uint64(_MIXER)


def fingerprints(text: bytes, run_words: int, shared_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chosen hashes in order, the number of the word where each starts, and the byte where each word starts.

    A hash covers ``run_words`` words. Words are parted by white space, which belongs to the word before it. Any
    ``shared_words`` words that two texts share hold a hash that both choose.
    """
    data = np.frombuffer(text, np.uint8)
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = _BLANK[data]
    borders = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = borders[::2], borders[1::2]
    count = len(starts) - run_words + 1
    if count < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), starts
    places = np.arange(count)
    hashes = _range_hashes(_sums(_range_hashes(_sums(_BYTES[data]), starts, ends)), places, places + run_words)
    inside = np.zeros(count, np.uint64)
    inside[1:] = ~_STOP[data[ends[: count - 1] - 1]]
    # Starts of lines come first, then the least hash; the low bits tell where it lies.
    least = inside << np.uint64(63) | hashes >> np.uint64(32) << np.uint64(_PLACE_BITS) | places.view(np.uint64)
    # The word before shared words may decide whether a line starts with them, so their first hash doesn't count.
    stretch, reach = min(shared_words - run_words, count), 1
    while reach < stretch:
        step = min(reach, stretch - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    # From one stretch to the next, the least hash stays or moves on.
    least = (least & np.uint64((1 << _PLACE_BITS) - 1)).view(np.int64)
    chosen = least[np.diff(least, prepend=-1) > 0]
    return hashes[chosen].view(np.int64), chosen, starts


def _spread(column: Column) -> Column:
    """One row for each part of a join that is marked in the bits of a long."""
    return F.explode(F.filter(F.sequence(F.lit(0), F.lit(_SALTS - 1)), lambda salt: F.getbit(column, salt) == 1))


def _marked(salt: str) -> Column:
    return F.bit_or(F.expr(f"shiftleft(1L, {salt})"))


def repeated_prints(docs: DataFrame, run_words: int, shared_words: int) -> DataFrame:
    """Fingerprints that an earlier document, or an earlier place of the same one, holds.

    Reads ``doc_id`` and ``text``. Returns ``doc_id``, ``print``, ``place`` (the number of its first word), ``first`` (the
    lowest doc_id that holds it) and ``salt``.
    """

    # Texts become Python strings one at a time, so a worker never holds a batch twice.
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch["doc_id"].cast(pa.int64()).to_numpy(zero_copy_only=False), []
            for text in batch["text"]:
                prints, places, _ = fingerprints((text.as_py() or "").encode(), run_words, shared_words)
                ordered = np.sort(prints)
                twice = ordered[1:][ordered[1:] == ordered[:-1]]
                found.append((prints, places.astype(np.int32), np.isin(prints, twice) if len(twice) else np.zeros(len(prints), bool)))
            if found:
                ids = np.repeat(ids, [len(prints) for prints, *_ in found])
                yield pa.RecordBatch.from_arrays([pa.array(ids), *(pa.array(np.concatenate(part)) for part in zip(*found))], ["doc_id", "print", "place", "again"])

    path = new_path(docs.sparkSession, "fingerprints")
    known = docs.select("doc_id", "text").filter("doc_id is not null")
    known.mapInArrow(read, "doc_id long, print long, place int, again boolean").write.parquet(path)
    prints = docs.sparkSession.read.parquet(path).withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(_SALTS)).cast("int"))
    # A common fingerprint's first holder is copied only to the parts in which the fingerprint occurs.
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"), F.max("again").alias("twice"), _marked("salt").alias("salts"))
    first = first.filter("n > 1 or twice").select("print", "first", _spread(F.col("salts")).alias("salt"))
    return prints.join(first, ["print", "salt"]).filter("doc_id > first or again").select("doc_id", "print", "place", "first", "salt")


def _around(words: list[bytes], place: int, run_words: int, reach: int) -> tuple[list[bytes], list[bytes]]:
    """Up to ``reach`` words before a match and after it."""
    return words[max(0, place - reach) : place], words[place + run_words : place + run_words + reach]


def _agreeing(these: Iterator[bytes], those: Iterator[bytes]) -> int:
    """How many words agree before the first that differ."""
    count = 0
    for this, that in zip(these, those):
        if this != that:
            break
        count += 1
    return count


def _surroundings(whole: DataFrame, edges: DataFrame, run_words: int, shared_words: int) -> DataFrame:
    """The words around fingerprints in their first holders, for every part of a join that asks for them."""
    asked = edges.groupBy("first", "print").agg(_marked("salt").alias("salts"))
    asked = asked.groupBy(F.col("first").alias("of")).agg(F.collect_list(F.struct("print", "salts")).alias("asked"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, asked in zip(pa.compute.struct_field(batch["doc"], "text"), batch["asked"]):
                data = (text.as_py() or "").encode()
                prints, places, _ = fingerprints(data, run_words, shared_words)
                at, words = dict(zip(prints[::-1].tolist(), places[::-1].tolist())), data.split()
                for one in asked.as_py():
                    if one["print"] in at:
                        before, after = _around(words, at[one["print"]], run_words, shared_words - run_words)
                        rows.append((one["print"], one["salts"], b" ".join(before).decode(), b" ".join(after).decode()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(part) for part in zip(*rows)], ["print", "salts", "before", "after"])

    # The whole rows go along, so this join and the one that cuts the texts share one shuffle of them.
    found = whole.join(asked, F.col("id") == F.col("of")).select("doc", "asked").mapInArrow(look_up, "print long, salts long, before string, after string")
    # Rows that repeat an id may each hold the fingerprint.
    found = found.groupBy("print").agg(F.min(F.struct("before", "after", "salts")).alias("found")).select("print", "found.*")
    return found.select("print", "before", "after", _spread(F.col("salts")).alias("salt"))


def _without(text: str, earlier: list[dict], run_words: int, shared_words: int) -> str:
    """The text without the matches with earlier documents or earlier places, each as long as its words agree."""
    data = text.encode()
    prints, places, starts = fingerprints(data, run_words, shared_words)
    words, starts = data.split(), [*starts.tolist(), len(data)]
    # What repeats twice in a text may end a run in one place only.
    known = {match["print"]: match for match in sorted(earlier, key=lambda match: match["before"] is not None)}
    seen, cuts = {}, []
    for print_, place in zip(prints.tolist(), places.tolist()):
        if print_ in known:
            if known[print_]["before"] is None:
                cuts.append((place, place + run_words))
                continue
            before, after = (known[print_][side].encode().split() for side in ("before", "after"))
        elif print_ in seen:
            before, after = _around(words, seen[print_], run_words, shared_words - run_words)
        else:
            seen[print_] = place
            continue
        mine = _around(words, place, run_words, shared_words - run_words)
        cuts.append((place - _agreeing(reversed(mine[0]), reversed(before)), place + run_words + _agreeing(mine[1], after)))
    at, parts = 0, []
    for start, stop in sorted(cuts):
        parts.append(data[at : starts[start]])
        at = max(at, starts[stop])
    return b"".join([*parts, data[at:]]).decode()


def remove_repeats(docs: DataFrame, run_words: int = 30, shared_words: int = 40) -> DataFrame:
    """Documents without the passages that an earlier document, or an earlier place, already holds.

    Every passage of ``shared_words`` words or more goes, to its very ends; shorter ones go if they hold a fingerprint of
    ``run_words`` words. The ends are compared with the first document that holds the fingerprint next to them. White
    space makes no difference.

    All columns and rows are kept; only ``text`` changes, and ``n_chars``, where there is one, follows it. A text that
    only repeats others becomes empty; null stays null. Rows that share a ``doc_id`` count as one document, and
    rows without one stay as they are.
    """
    # Matches that touch form one run; only where a run ends may more words agree.
    order = Window.partitionBy("doc_id", "later").orderBy("place", "print")
    gap = lambda near, far: F.coalesce(far - near > run_words, F.lit(True))
    edge = gap(F.lag("place").over(order), F.col("place")) | gap(F.col("place"), F.lead("place").over(order))
    path = new_path(docs.sparkSession, "repeats")
    repeated_prints(docs, run_words, shared_words).withColumn("later", F.expr("doc_id > first")).withColumn("edge", edge).write.parquet(path)
    held = docs.sparkSession.read.parquet(path)
    later = held.filter("later")
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"))
    around = _surroundings(whole, later.filter("edge"), run_words, shared_words)
    ends = later.filter("edge").join(around, ["print", "salt"], "left").select("doc_id", "print", "before", "after")
    inner = later.filter("not edge").select("doc_id", "print", F.lit(None).cast("string").alias("before"), F.lit(None).cast("string").alias("after"))
    # Documents that repeat only themselves have an empty list.
    itself = held.filter("not later").select("doc_id", *[F.lit(None).cast(kind).alias(name) for name, kind in ends.dtypes[1:]]).distinct()
    match = F.when(F.col("print").isNotNull(), F.struct("print", "before", "after"))
    repeats = ends.union(inner).union(itself).groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(match).alias("earlier"))

    @F.pandas_udf("string")
    def without(texts: pd.Series, earlier: pd.Series) -> pd.Series:
        return pd.Series([text and _without(text, matches, run_words, shared_words) for text, matches in zip(texts, earlier)], dtype=object)

    joined = whole.join(repeats, F.col("id") == F.col("of"), "left")
    # Texts that stay whole are not sent to Python.
    cut = F.col("earlier").isNotNull()
    joined = joined.withColumn("text", F.coalesce(without(F.when(cut, F.col("doc.text")), "earlier"), F.col("doc.text")))
    doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        doc = doc.withField("n_chars", F.when(cut, length).otherwise(F.col("doc.n_chars")))
    return joined.select(doc.alias("doc")).select("doc.*")
