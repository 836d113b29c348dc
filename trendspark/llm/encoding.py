"""Token ids of texts by a public tokenizer file, as bytes.

Most words of a corpus occur again and again, so the ids of each piece between
blanks are kept and looked up. The tokenizers of these files never join
tokens across a single blank, so the pieces' ids are the text's ids.
"""

from __future__ import annotations

import os
import re
import string
from functools import cache
from struct import pack

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Ids are unsigned 32-bit numbers, least byte first.
ID_TYPE = np.dtype("<u4")
END_ID = 1
# An apostrophe may begin a token with letters.
_MARKS = string.punctuation.replace("'", "")
_BLANK_RUN = re.compile(r"\s\s").search
# Pieces kept in each Python worker, about 200 bytes each.
_PIECES_KEPT = 500_000


def read_tokenizer(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, for ``TextEncoder``; ``folder`` defaults to the environment's TOKENIZER_DIR.

    Tasks get the content, a few megabytes, so executors need no such file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def read_piece_model(name: str, folder: str | None = None) -> bytes:
    """The content of a SentencePiece model file, found as in ``read_tokenizer``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {b: 256 + i for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


class _Pieces(dict):
    """Ids of pieces, found when first asked for. ``lead`` is what stands before each; ``marks`` has pieces without one."""

    def __init__(self, tokenizer: Tokenizer, lead: str, lower_case: bool = False, marks: _Pieces | None = None):
        self.tokenizer, self.lead, self.lower_case = tokenizer, lead, lower_case
        self.marks = self if marks is None else marks
        self.tokenize, self.lead_letters = tokenizer.model.tokenize, lead.translate(BYTE_LETTERS)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _PIECES_KEPT:
            self.clear()
        if piece.isalpha() and (piece.isascii() or max(piece) < "\u0100"):
            # A Latin word is one unit, so the vocabulary's model can be asked directly.
            letters = piece.lower() if self.lower_case else piece
            if not letters.isascii():
                letters = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
            found = [t.id for t in self.tokenize(self.lead_letters + letters)]
            ids = pack(f"<{len(found)}I", *found)
        else:
            # Marks after letters are tokens of their own, unless lower case turns the last letter into a letter and a mark.
            word = piece.rstrip(_MARKS)
            if len(word) < len(piece) and word.isalpha() and word.lower().isalpha():
                ids = self[word] + self.marks[piece[len(word) :]]
            else:
                ids = self.ids(self.lead + piece)
        self[piece] = ids
        return ids

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE).tobytes()


class TextEncoder:
    """Encodes texts as a tokenizer does without special tokens; their strings in a text are ordinary text."""

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        self.keeps_blanks = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        self.first = _Pieces(self.tokenizer, "", lower_case=not self.keeps_blanks)
        self.line_feed = self.first.ids("\n")
        self.later = _Pieces(self.tokenizer, " ", marks=self.first) if self.keeps_blanks else self.first

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as bytes; none for null."""
        if not text:
            return b""
        if not self.keeps_blanks:
            return b"".join(map(self.first.__getitem__, text.replace("\n", " ").split(" ")))
        if _BLANK_RUN(text):
            return self.first.ids(text)
        lines = []
        for line in text.split("\n"):
            first, *later = line.split(" ")
            lines.append(self.first[first] + b"".join(map(self.later.__getitem__, later)))
        return self.line_feed.join(lines)


@cache
def text_encoder(content: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file's content, kept from task to task."""
    return TextEncoder(content)
