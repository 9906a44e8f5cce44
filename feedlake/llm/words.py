"""Words of a text: runs of characters other than ASCII signs, with A to Z in lower case."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: For each byte of UTF-8 text: its byte in a word, with A to Z in lower case, or 0 between words.
WORD_BYTES = np.array([b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0 for b in range(256)], dtype=np.uint8)


def words(text: Column) -> Column:
    """All words of a text in order, in their own case; null for null."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def lower_ascii(word: Column) -> Column:
    """``word`` with only A to Z in lower case."""
    plain = F.octet_length(word) == F.char_length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, ascii_uppercase, ascii_lowercase))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of many texts one after the other, and each text's number of words.  A null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]] if len(texts) else np.empty(0, np.uint8)
    offsets = offsets - offsets[0] if len(texts) else np.zeros(1, np.int64)
    letters = WORD_BYTES[data]
    inside = letters != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    # Texts lie side by side, so a word at the start of one may touch the last word of the text before.
    heads = offsets[:-1][(offsets[:-1] < offsets[1:])]
    starts[heads] = inside[heads]
    before = np.concatenate([[0], np.cumsum(starts)])
    kept = letters[inside]
    bounds = np.concatenate([np.flatnonzero(starts[inside]), [len(kept)]]).astype(np.int64)
    found = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(kept))
    return found, np.diff(before[offsets])
