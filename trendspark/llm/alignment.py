"""How two tokenizers cut the same texts, and which of their tokens stand for each other.

Both tokenizers' token ends are ascending byte offsets, so aligning texts is merging two sorted
lists. Binary searches along the diagonals of the merge cut it into pieces of equal work, whatever
texts the ends belong to; each piece finds its overlapping tokens on its own, and groups that
reach over several pieces are stitched together afterwards. How often two ids overlap in the whole corpus
then tells the likeliest partner of each id.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.encoding import BYTE_LETTERS
from trendspark.workspace import materialize

# Token ends that one piece of a merge holds.
PIECE_ENDS = 1 << 16
# Texts are aligned together until they have so many characters.
_CHARS_AT_ONCE = 2_000_000
# How byte-level vocabularies split a text before they join bytes.
_BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ALIGNED = pa.schema([
    ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
    ("groups_sha256", pa.string()), ("part", pa.int64()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
])
_ALIGNED_DDL = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, part long, pairs array<long>, times array<long>"


def merge_cuts(a: np.ndarray, b: np.ndarray, ends: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut two ascending lists so that every piece of their merge holds about ``ends`` values.

    Each diagonal of the merge is searched on its own. Values that are in both lists stay in one piece.
    Returns the cuts of ``a`` and of ``b``, first and last included.
    """
    diagonals = np.arange(0, len(a) + len(b), ends)
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = np.zeros(len(low), bool)
        first[open_] = a[middle[open_]] <= b[(diagonals - 1 - middle)[open_]]
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    other = diagonals - low
    split = (low > 0) & (other < len(b))
    split[split] = a[low[split] - 1] == b[other[split]]
    return np.r_[low, len(a)], np.r_[other + split, len(b)]


def merge_piece(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The overlaps of one piece of a merge.

    Returns for each end in ``a`` the place in ``b`` of the token that lies there, and whether that one ends
    there too; then the same for each end in ``b``.
    """
    in_b, in_a = np.searchsorted(b, a), np.searchsorted(a, b)
    shared_a, shared_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    inside = in_b < len(b)
    shared_a[inside] = b[in_b[inside]] == a[inside]
    shared_b[in_b[shared_a]] = True
    return in_b, shared_a, in_a, shared_b


def align_ends(a: np.ndarray, b: np.ndarray, ends: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and groups of the tokens that end at the ascending offsets ``a`` and ``b``; both have the same last one.

    Returns the tokens of each overlapping pair, as places in ``a`` and in ``b``; the group of each token in
    ``a`` and in ``b``; and which tokens close their group.
    """
    cuts_a, cuts_b = merge_cuts(a, b, ends)
    links_a, links_b, groups_a, groups_b, closes_a, closes_b = [], [], [], [], [], []
    closed = 0
    for i, i_end, j, j_end in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:]):
        in_b, shared_a, in_a, shared_b = merge_piece(a[i:i_end], b[j:j_end])
        links_a += [np.arange(i, i_end), i + in_a[~shared_b]]
        links_b += [j + in_b, j + np.flatnonzero(~shared_b)]
        # A group left open by the pieces before goes on here under the same number.
        groups_a.append(closed + np.cumsum(shared_a) - shared_a)
        groups_b.append(closed + np.cumsum(shared_b) - shared_b)
        closes_a.append(shared_a)
        closes_b.append(shared_b)
        closed += int(shared_a.sum())
    whole = lambda parts, kind=np.int64: np.concatenate(parts).astype(kind, copy=False) if parts else np.empty(0, kind)
    return whole(links_a), whole(links_b), whole(groups_a), whole(groups_b), whole(closes_a, bool), whole(closes_b, bool)


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``starts[i]`` to ``starts[i] + sizes[i] - 1`` of every i, one after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _byte_encoder(content: str) -> tiktoken.Encoding:
    """A byte-level vocabulary from its ``tokenizers`` file; special tokens are left out."""
    parsed = json.loads(content)
    vocabulary = parsed["model"]["vocab"]
    joined = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in parsed["model"]["merges"]]
    if parsed["normalizer"] or parsed["pre_tokenizer"]["type"] != "ByteLevel" or joined != sorted(joined):
        raise ValueError("the file must hold a byte-level vocabulary, numbered in the order of its merges")
    letters = {chr(BYTE_LETTERS.get(i, i)): i for i in range(256)}
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items() if letters.keys() >= {*token}}
    return tiktoken.Encoding("bytes", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})


class _PieceEncoder:
    """Ids by a SentencePiece model. No piece of it reaches over the start of a word, so equal words are encoded once."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.token_bytes = [bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All texts' ids, how many each has, and whether they spell a space and the text."""
        places: dict[str, int] = {}
        units, counts = [], []
        for text in texts:
            words = text.split(" ")
            if not self.by_word or "" in words:
                words = [text]
            units += [places.setdefault(word, len(places)) for word in words]
            counts.append(len(words))
        encoded = self.model.encode([*places], num_threads=1)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), np.int64, sizes.sum())
        kept = np.ones(len(places), bool)
        if b"".join(map(self.token_bytes.__getitem__, ids.tolist())) != "".join(f" {word}" for word in places).encode():
            kept = np.array([b"".join(map(self.token_bytes.__getitem__, i)) == f" {word}".encode() for word, i in zip(places, encoded)])
        units = np.array(units, np.int64)
        edges = np.r_[0, np.cumsum(counts)]
        of_text = lambda values: np.diff(np.r_[0, np.cumsum(values)][edges])
        return ids[_runs((np.cumsum(sizes) - sizes)[units], sizes[units])], of_text(sizes[units]), of_text(~kept[units]) == 0


class _Aligner:
    """Aligns texts between a byte-level vocabulary (A) and SentencePiece pieces (B)."""

    def __init__(self, a_file: str, b_file: bytes):
        self.a, self.b = _byte_encoder(a_file), _PieceEncoder(b_file)
        self.sizes = [np.zeros(self.a.max_token_value + 1, np.int64), np.array([*map(len, self.b.token_bytes)], np.int64)]
        for token in self.a.token_byte_values():
            self.sizes[0][self.a.encode_single_token(token)] = len(token)
        # Each id as text, with what follows it inside its group and at the group's end.
        marks = zip(self.sizes, (",|", ",;"))
        self.names = np.array([f"{i}{mark}".encode() for of, both in marks for i in range(len(of)) for mark in both])
        self.name_sizes = np.char.str_len(self.names)

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """A's and B's ids of all texts, and how many each text has; none for a text that is empty or that B changes."""
        b_ids, b_counts, kept = self.b.encode(texts)
        kept &= np.array([*map(bool, texts)])
        a = [self.a.encode_ordinary(f" {text}") if keep else () for text, keep in zip(texts, kept)]
        counts = np.stack([np.fromiter(map(len, a), np.int64, len(a)), np.where(kept, b_counts, 0)], axis=1)
        return [np.fromiter(chain.from_iterable(a), np.int64, counts[:, 0].sum()), b_ids[np.repeat(kept, b_counts)]], counts

    def align(self, doc_ids: list[int], texts: list[str], part: int) -> pa.RecordBatch:
        (a_ids, b_ids), counts = self.tokens(texts)
        a_first, b_first = (np.r_[0, np.cumsum(n)] for n in counts.T)
        a, b, group_a, group_b, closes_a, closes_b = align_ends(np.cumsum(self.sizes[0][a_ids]), np.cumsum(self.sizes[1][b_ids]))

        # Group by group, A's ids and then B's, as places in the list of names.
        last_a, last_b = np.flatnonzero(closes_a) + 1, np.flatnonzero(closes_b) + 1
        names = np.empty(len(a_ids) + len(b_ids), np.int64)
        names[np.arange(len(a_ids)) + np.r_[0, last_b][group_a]] = 2 * a_ids + closes_a
        names[np.arange(len(b_ids)) + np.r_[last_a, 0][group_b]] = 2 * (len(self.sizes[0]) + b_ids) + closes_b
        written = self.names[names].view(np.uint8)
        written = memoryview(written[written > 0])
        edges = np.r_[0, np.cumsum(self.name_sizes[names])][a_first + b_first].tolist()
        digests = [hashlib.sha256(written[start : end - 1]).hexdigest() if end > start else "" for start, end in zip(edges, edges[1:])]

        doc_of = np.repeat(np.arange(len(texts)), counts[:, 0])
        n_a, n_b = map(len, self.sizes)
        linked, times = np.unique((doc_of[a] * n_a + a_ids[a]) * n_b + b_ids[b], return_counts=True)
        edges = np.searchsorted(linked, np.arange(len(texts) + 1) * n_a * n_b)
        groups = np.diff(np.r_[0, np.cumsum(closes_a)][a_first])
        lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values, pa.int64())) for values in (linked % (n_a * n_b), times)]
        columns = [doc_ids, *counts.T, groups, np.diff(np.r_[0, np.cumsum(times)][edges]), digests, [part] * len(texts)]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ALIGNED)] + lists, schema=_ALIGNED)


@cache
def _aligner(a_file: str, b_file: bytes) -> _Aligner:
    return _Aligner(a_file, b_file)


def _aligned_texts(docs: DataFrame, a_file: str, b_file: bytes) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a_file, b_file)
        # Parts are numbered by task, so a task that runs again gives the same ones.
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            doc_ids, texts, chars = [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_ids.append(doc_id.as_py())
                texts.append(text.as_py() or "")
                chars += len(texts[-1])
                if chars >= _CHARS_AT_ONCE:
                    yield aligner.align(doc_ids, texts, part)
                    doc_ids, texts, chars, part = [], [], 0, part + 1
            if doc_ids:
                yield aligner.align(doc_ids, texts, part)
                part += 1

    return docs.select("doc_id", "text").mapInArrow(align, _ALIGNED_DDL)


def _link_values(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sum what the pairs of each text count for, from the counts of all pairs in its part."""
    order = np.argsort(known := pairs["pair"].to_numpy())
    held, times = docs["pairs"].combine_chunks(), docs["times"].combine_chunks().flatten().to_numpy()
    at = order[np.searchsorted(known, held.flatten().to_numpy(), sorter=order)]
    count, best = pairs["count"].to_numpy()[at], pairs["best"].to_numpy()[at]
    edges = np.r_[0, np.cumsum(held.value_lengths().to_numpy())]
    sums = lambda values: np.diff(np.r_[0, np.cumsum(values)][edges])
    return docs.drop_columns(["part", "pairs", "times"]).append_column("n_best", pa.array(sums(times * best))).append_column("count_sum", pa.array(sums(times * count)))


def align_tokenizers(docs: DataFrame, a_file: str, b_file: bytes) -> DataFrame:
    """Align how two tokenizers cut every text, and how usual their links are in all texts.

    ``a_file`` is the content of a byte-level ``tokenizers`` file, ``b_file`` that of a SentencePiece
    model, which puts a space before a text; A gets the same space. Reads ``doc_id`` and ``text``. Two
    tokens are linked if their bytes overlap, and offsets where both tokenizers' tokens end cut them into groups.

    Returns a row per input row: ``doc_id``; tokens ``n_a`` and ``n_b``; ``n_groups``; ``n_links``; ``groups_sha256``,
    the digest of all groups' ids, written ``a1,a2|b1;a3|b2,b3``; ``n_best``, links to an id's commonest partner
    in all texts, ties included; and ``count_sum``, over links, how often their ids are linked in all texts. Null
    and empty texts, and those that a tokenizer changes, have no tokens: zeros and an empty digest.
    """
    n_b = sentencepiece.SentencePieceProcessor(model_proto=b_file).get_piece_size()
    aligned = materialize(_aligned_texts(docs, a_file, b_file))
    linked = aligned.select("part", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    by_part = materialize(linked.groupBy("part", F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("times")))
    counts = by_part.groupBy("pair").agg(F.sum("times").alias("count"))
    most = counts.groupBy((F.col("pair") % n_b).alias("b")).agg(F.max("count").alias("most"))
    rated = counts.join(most, F.col("pair") % n_b == F.col("b")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    known = by_part.select(F.col("part").alias("of"), "pair").join(rated, "pair").select("of", "pair", "count", F.col("best").cast("long").alias("best"))
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return aligned.groupBy("part").cogroup(known.groupBy("of")).applyInArrow(_link_values, schema)
