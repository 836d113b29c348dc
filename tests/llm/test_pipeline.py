"""The corpus pipeline from odd documents to sequences that decode to what was kept. All texts are made up for the test."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from tokenizers import Tokenizer

from trendspark.llm.encoding import END_ID


def _folder(spark, scratch, rows):
    rng = random.Random(6)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i < 100)) for i in range(400) if rng.random() < 0.9]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_sequences_decode_to_the_kept_texts(spark, scratch):
    rng = random.Random(3)
    words = [a + b for a in ("mor", "tal", "ben", "rus", "lin", "dak") for b in ("ado", "ique", "ember", "ost", "una", "elf", "ig")]
    text = lambda insult: " ".join(f"{rng.choice(words)}{rng.choice(words)}" for _ in range(70)) + " grobblewit vilethorn" * insult + "."
    texts = {i: text(3 * (i < 100)) for i in range(400)}
    texts |= {400: texts[399], 401: None, 402: "", 403: None}
    rows = [(i, t, None, ["a", "b", None][i % 3], len(t or "")) for i, t in texts.items()]
    packed = corpus_pipeline.run(spark, _folder(spark, scratch, rows)).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {}
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        ids = b"".join(map(bytes, sequence["ids"]))
        assert len(ids) == 4 * sequence["length"].sum() <= 4 * 2048
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        for piece in sequence.itertuples():
            part = ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            numbers = [int.from_bytes(part[k : k + 4], "little") for k in range(0, len(part), 4)]
            assert piece.length == piece.doc_tokens and numbers.pop() == END_ID
            found.setdefault(piece.doc_id, set()).add(tokenizer.decode(numbers))
    # Toxic documents, copies and texts without words are gone; the mix may leave out others.
    assert all(kept == {texts[i]} for i, kept in found.items())
    assert found.keys() <= {*range(100, 400)} and len(found) > 200


def test_tables_without_rows(spark, scratch):
    assert corpus_pipeline.run(spark, _folder(spark, scratch, [])).count() == 0
