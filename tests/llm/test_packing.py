"""Packing keeps every id once, in full sequences."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from trendspark.llm import encoding, packing

TEXTS = [
    None, "", " ", "a", "xİ. İ, İ", "Hello, world. It's <|endoftext|> fine.", "two  blanks", "tab\tand\r\nlines \n\n", "\nx\n", " lead and trail ", "é Σας ΣΑΣ É,É.",
    "x1 y2. it's they've 10,000 a.b,c ... ,", "\x1c \x85a　 b", "word, " * 30000, *[f"text {i} " * (i * 13 % 400 + 1) for i in range(300)],
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizer(spark, name):
    encoder = encoding.TextEncoder(encoding.read_tokenizer(spark, name))
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    plain.encode_special_tokens = True
    for text in TEXTS:
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), encoding.ID_TYPE).tolist() == ids, text


def test_every_id_lies_in_one_sequence(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string").repartition(4)
    pieces = packing.token_pieces(docs, encoding.read_tokenizer(spark, "byte_bpe_50k.json"))
    rows = packing.pack_pieces(pieces).collect()
    encoder = encoding.TextEncoder(encoding.read_tokenizer(spark, "byte_bpe_50k.json"))
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(TEXTS):
        parts = sorted(by_doc[i], key=lambda r: r.start)
        assert b"".join(r.ids for r in parts) == encoder.encode(text) + b"\1\0\0\0"
        assert [r.start for r in parts] == [sum(p.length for p in parts[:k]) for k in range(len(parts))]
    for parts in by_sequence.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == [sum(p.length for p in parts[:k]) for k in range(len(parts))]
        assert sum(r.length for r in parts) <= 2048
    assert len(by_sequence) <= 1.03 * sum(r.length for r in rows) / 2048 + 2


def test_plan_covers_counts_with_few_sequences():
    rng = np.random.default_rng(1)
    for counts in (np.zeros(64, np.int64), rng.integers(0, 1000, 64), np.eye(64, dtype=np.int64)[40] * 7, rng.integers(0, 10**12, 64)):
        patterns, times = packing.plan_patterns(counts)
        lengths = np.arange(1, 65)
        assert ((patterns @ lengths) <= 64).all() if len(times) else not counts.any()
        assert (times @ patterns >= counts).all() if len(times) else True
        least = max(counts @ lengths / 64, counts[32:].sum())
        assert times.sum() <= least * 1.05 + 64


def test_short_pieces_fill_their_sequences(spark):
    pieces = spark.range(512).selectExpr("id AS doc_id", "0L AS start", "8L AS length")
    assert packing.pack_pieces(pieces).select("sequence_id").distinct().count() == 2


def test_empty_table(spark):
    pieces = packing.token_pieces(spark.createDataFrame([], "doc_id long, text string"), encoding.read_tokenizer(spark, "byte_bpe_50k.json"))
    assert packing.pack_pieces(pieces).count() == 0
