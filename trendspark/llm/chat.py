"""Conversations formatted as training text within a token budget.

A conversation is cut at turn borders into windows. Prefix sums of the turns'
tokens say which window a turn belongs to, so every window is found without
walking through the conversation. Each window starts with the conversation's
system turn and repeats the last turns before it as context. The loss mask covers
the assistant texts that are new in a window, so each is learnt once.

Template of a turn: ``<|turn|>role<|text|>text<|end|>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.llm.tables import running_total

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What follows the opening bracket in control strings of common chat templates, this one included.
_CONTROL_ENDS = r"(?=\||/?s>|/?SYS>>|/?INST\])"
# Turns are numbered in blocks of this length for the prefix sums.
_BLOCK = 1024


def escape(text: Column) -> Column:
    """Text in which no control string is left: a backslash follows the opening bracket of each."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL_ENDS}", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL_ENDS}", "$1$2")


def estimated_tokens(text: Column) -> Column:
    """About four bytes a token, and four tokens of template."""
    return F.ceil(F.octet_length(text) / 4) + 4


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 256, tokens=estimated_tokens) -> DataFrame:
    """Format conversations as windows of about ``budget`` tokens.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts count as
    empty, null turns come first, and rows with equal turns are ordered by role and
    text. New turns of a window start within three quarters of the budget less
    ``history``, so a window is over budget only if a turn is longer than the rest.
    A first turn with role ``system`` leads every window.

    Returns ``conv_id``, ``window``, ``text``, ``loss_spans`` (array of start and length in
    code points), ``n_repeated`` (leading turns known from earlier windows) and ``n_tokens``.
    """
    span = budget * 3 // 4 - history
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("tokens", tokens(F.col("text")).cast("long"))
    rows = running_total(rows, ["conv_id"], F.floor(F.col("turn") / _BLOCK), ["turn", "role", "text"], "tokens", "before")
    own = F.floor(F.col("before") / span)
    leads = (F.col("role") == "system") & (F.col("before") == 0)
    last = rows.groupBy(F.col("conv_id").alias("of")).agg(F.max(own).alias("last"))
    context = rows.filter(~leads).select("*", F.explode(F.sequence(own, F.floor((F.col("before") + history) / span))).alias("window"))
    system = rows.filter(leads).join(last, F.col("conv_id").eqNullSafe(F.col("of"))).select(*rows.columns, F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("window"))

    piece = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT), escape(F.col("text")), F.lit(END))
    earlier = Window.partitionBy("conv_id", "window").orderBy("before").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        context.union(system)
        .withColumn("new", F.col("window") == own)
        .withColumn("piece", piece)
        .withColumn("text_length", F.length(escape(F.col("text"))))
        .withColumn("piece_start", F.coalesce(F.sum(F.length("piece")).over(earlier), F.lit(0)))
        .withColumn("text_start", F.col("piece_start") + F.length("piece") - F.col("text_length") - len(END))
    )
    learnt = F.col("new") & (F.col("role") == "assistant")
    in_order = lambda c, when=None: F.sort_array(F.collect_list(F.struct("before", c) if when is None else F.when(when, F.struct("before", c))))
    return (
        placed.groupBy("conv_id", "window")
        .agg(
            in_order(F.col("piece").alias("x")).alias("pieces"),
            in_order(F.struct(F.col("text_start").alias("start"), F.col("text_length").cast("long").alias("length")).alias("x"), learnt).alias("spans"),
            F.count_if(~F.col("new")).alias("n_repeated"),
            F.count_if("new").alias("n_new"),
            F.sum("tokens").alias("n_tokens"),
        )
        .filter("n_new > 0")
        .select("conv_id", "window", F.array_join("pieces.x", "").alias("text"), F.col("spans.x").alias("loss_spans"), "n_repeated", "n_tokens")
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Read the turns and the learnt texts back from formatted windows.

    Adds ``turns``, an array of role and text of the window's new turns, and
    ``learnt``, the texts under the loss mask, both unescaped.
    """
    turns = F.transform(
        F.expr(f"slice(split(text, '[<][|]turn[|][>]'), cast(n_repeated + 2 as int), {1 << 30})"),
        lambda t: F.struct(
            unescape(F.substring_index(t, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)).alias("text"),
        ),
    )
    learnt = F.transform("loss_spans", lambda s: unescape(F.substring("text", (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return windows.withColumns({"turns": turns, "learnt": learnt})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and sum up, per conversation, what reads back from the result.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn in order;
    ``loss_chars`` and ``loss_sha256`` cover all text under the loss mask.
    ``formatted_chars`` counts the code points of all windows. One conversation's
    text must fit one row, as its digest needs it whole.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = read_windows(format_windows(turns)).select(
        "conv_id", "window", F.size("turns").alias("n"), lines.alias("all"), F.array_join("learnt", "").alias("learnt"), F.length("text").alias("chars")
    )
    whole = parts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("window", "all", "learnt"))).alias("parts"),
        F.sum("chars").alias("formatted_chars"),
    )
    loss = F.array_join("parts.learnt", "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.all", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
