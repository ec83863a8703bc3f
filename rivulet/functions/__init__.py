"""Scalar column functions. All are built from Spark's own expressions, so they stay
inside whole-stage code generation."""

from rivulet.functions.text import (
    decode_utf8,
    upper_text,
    utf16_length,
    whitespace_split,
    word_split,
)
from rivulet.functions.time import epoch_ms_to_ts, floor_to_multiple

__all__ = [
    "decode_utf8", "upper_text", "utf16_length", "whitespace_split", "word_split",
    "epoch_ms_to_ts", "floor_to_multiple",
]
