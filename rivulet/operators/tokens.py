"""Tokenizers: one output row per token, with its 1-based position in the line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import whitespace_split, word_split


def _explode_tokens(lines: DataFrame, tokens: Column, keep: list[str], out: str) -> DataFrame:
    exploded = lines.select(*keep, F.posexplode(tokens).alias("_pos", out))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias("position"), out)


def whitespace_tokens(lines: DataFrame, *, value: str = "value", keep: list[str] | None = None,
                      out: str = "token") -> DataFrame:
    """Split each line into whitespace tokens (see ``whitespace_split``).

    Null and whitespace-only lines give no rows; an empty line gives one empty token.
    """
    return _explode_tokens(lines, whitespace_split(value), keep or [], out)


def word_tokens(lines: DataFrame, *, value: str = "value", keep: list[str] | None = None,
                out: str = "word") -> DataFrame:
    """Split each line into ASCII words (letters, digits, underscore); empties dropped."""
    return _explode_tokens(lines, word_split(value), keep or [], out)


def whitespace_token_column(lines: DataFrame, *, value: str = "value",
                            out: str = "word") -> DataFrame:
    """Only the whitespace tokens, one per row (no positions), for counting."""
    return lines.select(F.explode(whitespace_split(value)).alias(out))


def word_column(lines: DataFrame, *, value: str = "value", out: str = "word") -> DataFrame:
    """Only the ASCII words, one per row (no positions), for counting."""
    return lines.select(F.explode(word_split(value)).alias(out))
