"""Token alignment against plain loops over all tokens. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from trendspark.llm import alignment
from trendspark.llm.encoding import read_tokenizer


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)), st.integers(1, 9))
def test_pieces_of_any_size_give_the_same_links_and_groups(a, b, ends):
    a, b = (np.array(sorted(x | {61})) for x in (a, b))
    cuts_a, cuts_b = alignment.merge_cuts(a, b, ends)
    assert max(np.diff(cuts_a) + np.diff(cuts_b)) <= ends + 1
    links_a, links_b, group_a, group_b, closes_a, closes_b = alignment.align_ends(a, b, ends)
    starts = lambda x: np.r_[0, x[:-1]]
    overlap = {(i, j) for i in range(len(a)) for j in range(len(b)) if max(starts(a)[i], starts(b)[j]) < min(a[i], b[j])}
    assert sorted(zip(links_a, links_b)) == sorted(overlap)
    shared = sorted({*a} & {*b})
    assert [int(np.searchsorted(shared, x)) for x in a] == group_a.tolist()
    assert [int(np.searchsorted(shared, x)) for x in b] == group_b.tolist()
    assert a[closes_a].tolist() == b[closes_b].tolist() == shared


@pytest.fixture(scope="module")
def files():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return read_tokenizer(None, "byte_bpe_50k.json"), file.read()


def _plain(texts, files):
    """The result by loops, with A's token bytes from the vocabulary's rank file."""
    from base64 import b64decode

    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        a_bytes = {int(i): b64decode(t) for t, i in map(bytes.split, file)}
    a_model = Tokenizer.from_str(files[0])
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    b_token = lambda i: bytes([int(b_model.id_to_piece(i)[3:-1], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()
    found, pairs = {}, Counter()
    for key, text in texts.items():
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        if text and not b"".join(map(a_bytes.get, a)) == b"".join(map(b_token, b)) == (" " + text).encode():
            a, b = [], []
        a_of = [i for i, t in enumerate(a) for _ in a_bytes[t]]
        b_of = [i for i, t in enumerate(b) for _ in b_token(t)]
        links = sorted({*zip(a_of, b_of)})
        groups, i, j = [], 0, 0
        for at in range(1, len(a_of) + 1):
            if at == len(a_of) or (a_of[at] != a_of[at - 1] and b_of[at] != b_of[at - 1]):
                i_end, j_end = a_of[at - 1] + 1, b_of[at - 1] + 1
                groups.append(",".join(map(str, a[i:i_end])) + "|" + ",".join(map(str, b[j:j_end])))
                i, j = i_end, j_end
        found[key] = [len(a), len(b), len(groups), [(a[i], b[j]) for i, j in links], hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""]
        pairs.update(found[key][3])
    most = defaultdict(int)
    for (_, b), n in pairs.items():
        most[b] = max(most[b], n)
    return {k: (n_a, n_b, n_groups, len(links), digest, sum(pairs[p] == most[p[1]] for p in links), sum(pairs[p] for p in links)) for k, (n_a, n_b, n_groups, links, digest) in found.items()}


def test_alignment_equals_plain_version(spark, files, monkeypatch):
    words = "Straße naïve tokenization </s> <|endoftext|> 12345 don't ﬁne 日本語 🙂 ▁x well-known  two\n\nlines\tend ".split(" ")
    texts = {i: " ".join(words[(i * k) % len(words)] for k in range(1, 2 + i * 3)) for i in range(25)}
    texts |= {100: None, 101: "", 102: " ", 103: "a ", 104: " a", 105: "plain words only", 106: "plain words only", 107: "long text here " * 3000, 108: "▁"}
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, part string, n_a int").repartition(3)
    rows = alignment.align_tokenizers(docs, *files).collect()
    expected = _plain(texts, files)
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected
    assert expected[108] == expected[100] == (0, 0, 0, 0, "", 0, 0) and expected[107][0] > 5000


def test_repeated_rows_and_empty_table(spark, files):
    docs = spark.createDataFrame([(1, "same words"), (1, "same words")], "doc_id long, text string")
    rows = alignment.align_tokenizers(docs, *files).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].count_sum == 2 * rows[0].n_links
    assert alignment.align_tokenizers(docs.limit(0), *files).count() == 0
