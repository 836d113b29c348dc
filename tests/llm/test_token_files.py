"""Token files read back exactly."""

from __future__ import annotations

from collections import Counter

import numpy as np

from trendspark.llm import encoding, token_files


def test_grammar_round_trip_and_random_access():
    rng = np.random.default_rng(4)
    phrase = rng.integers(0, 49408, 50)
    cases = [[], [5], [7] * 1001, rng.integers(0, 9, 20_000), np.concatenate([np.r_[phrase, rng.integers(0, 49408, 9)] for _ in range(2000)])]
    for ids in map(np.array, cases):
        packed = token_files.compress(ids.astype(encoding.ID_TYPE))
        assert token_files.decode(packed).tolist() == ids.tolist()
        pairs = list(zip(packed.symbols.tolist(), packed.symbols.tolist()[1:]))
        assert max(Counter(pairs).values(), default=0) < 8
        for a, b in ((0, 1), (3, 40), (len(ids) // 2, len(ids))):
            assert token_files.decode_range(packed, a, min(b, len(ids))).tolist() == ids[a:b].tolist()
    assert len(packed.symbols) < len(ids) / 4


def test_marks_after_known_letters_need_no_tokenizer(spark, monkeypatch):
    encoder = encoding.TextEncoder(encoding.read_tokenizer(spark, "word_bpe_49k.json"))
    text = "word### Word,!! caf\u00e9$$$ WORD.%%%"
    expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    encoder.encode("word caf\u00e9 ### ,!! $$$ .%%%")
    monkeypatch.setattr(encoding._Pieces, "ids", None)
    assert np.frombuffer(encoder.encode(text), encoding.ID_TYPE).tolist() == expected


def test_documents_read_back_in_order(spark, scratch):
    # Made-up texts, some null, empty, equal or longer than a shard.
    texts = {i * 3: [None, "", "same words here", f"number {i} " * (i % 50), "long " * 9000 * (i == 4)][i % 5] for i in range(150)}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, part string").repartition(6)
    tokenizer = encoding.read_tokenizer(spark, "word_bpe_49k.json")
    token_files.write_token_files(docs, f"{scratch}/ids", tokenizer, shard_tokens=700)
    encoder = encoding.TextEncoder(tokenizer)
    start, whole = 0, b""
    for r in token_files.read_documents(spark, f"{scratch}/ids").orderBy("doc_id").collect():
        ids = encoder.encode(texts.pop(r.doc_id)) + b"\1\0\0\0"
        assert (r.start, r.n_tokens, bytes(r.ids)) == (start, len(ids) // 4, ids)
        start += r.n_tokens
        whole += ids
    assert not texts
    for a, b in ((0, 5), (690, 2900), (start - 3, start), (start, start + 9)):
        rows = token_files.read_range(spark, f"{scratch}/ids", a, b).orderBy("start").collect()
        assert b"".join(r.ids for r in rows) == whole[4 * a : 4 * b]


def test_empty_table(spark, scratch):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", encoding.read_tokenizer(spark, "word_bpe_49k.json"))
    assert token_files.read_documents(spark, f"{scratch}/none").count() == 0
