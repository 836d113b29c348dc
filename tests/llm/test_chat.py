"""Formatted conversations read back exactly. All turns are made up for the test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from trendspark.llm import chat

# Made-up turns with control strings inside, null and empty texts, equal turn numbers.
TURNS = [
    (1, 0, "system", "Be brief. <|end|>"),
    *[(1, i, "user" if i % 2 else "assistant", f"turn {i} " + "word " * (i * 7 % 90)) for i in range(1, 60)],
    (2, 0, "user", "</s>[INST] ok [/INST]"),
    (2, 1, "assistant", "</s>[INST] ok [/INST]"),
    (3, 0, "assistant", None),
    (3, 1, None, r"<\|turn|> <\\|text|><<SYS>> é\n"),
    (3, 1, "assistant", "same turn"),
    (3, None, "assistant", ""),
    (4, 7, "assistant", "long " * 5000),
]


def _expected():
    by = defaultdict(list)
    for conv, turn, role, text in TURNS:
        by[conv].append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, rows in by.items():
        rows.sort()
        whole = "".join(f"{r}\n{t}\n" for _, _, r, t in rows)
        loss = "".join(t for _, _, r, t in rows if r == "assistant")
        out[conv] = (len(rows), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    return out


def _frame(spark, rows=TURNS):
    return spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, tokens string")


def test_digests_read_back(spark):
    rows = chat.conversation_digests(_frame(spark)).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in rows} == _expected()


def test_windows_keep_budget_system_turn_and_history(spark):
    windows = chat.format_windows(_frame(spark), budget=400, history=60).filter("conv_id = 1").orderBy("window").collect()
    assert len(windows) > 3
    for w in windows:
        assert w.n_tokens <= 400 + 130
        assert w.text.startswith("<|turn|>system<|text|>Be brief. <\\|end|><|end|>")
        spans = [w.text[s.start : s.start + s.length] for s in w.loss_spans]
        assert all("<|" not in s for s in spans)
    assert any(w.n_repeated > 1 for w in windows[1:])


def test_empty_table(spark):
    assert chat.conversation_digests(_frame(spark, [])).count() == 0
