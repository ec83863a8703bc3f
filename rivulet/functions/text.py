"""Text functions with the semantics of line-oriented JVM string handling.

* ``whitespace_split``: the split of a line on runs of whitespace, where whitespace is
  space, tab, line feed, vertical tab, form feed and carriage return only. An empty line
  gives one empty token; a line that starts with whitespace and has other characters gets
  one leading empty token; trailing whitespace adds nothing; a whitespace-only line gives
  no tokens.
* ``word_split``: maximal runs of ASCII letters, digits and underscore.
* ``utf16_length``: string length in UTF-16 code units (characters above U+FFFF count 2).
* ``upper_text``: full Unicode upper-casing without locale rules ('ß' becomes 'SS').
* ``decode_utf8``: bytes to text, each maximal invalid byte subpart becoming U+FFFD.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters of a line split: space, tab, LF, VT, FF, CR.
WHITESPACE_CHARS = r" \t\n\x0B\f\r"
_TOKEN_RUN = f"[^{WHITESPACE_CHARS}]+"
_LEADING_WS_THEN_TEXT = f"^[{WHITESPACE_CHARS}]+[^{WHITESPACE_CHARS}]"
# A word: ASCII letters, digits and underscore.
_WORD_RUN = "[A-Za-z0-9_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_split(line: Column | str) -> Column:
    """array<string> of the whitespace tokens of ``line``; null for a null line."""
    v = _col(line)
    runs = F.regexp_extract_all(v, F.lit(_TOKEN_RUN), 0)
    return (
        F.when(v == F.lit(""), F.array(F.lit("")))
        .when(v.rlike(_LEADING_WS_THEN_TEXT), F.concat(F.array(F.lit("")), runs))
        .otherwise(runs)
    )


def word_split(line: Column | str) -> Column:
    """array<string> of the ASCII word runs of ``line``; null for a null line."""
    return F.regexp_extract_all(_col(line), F.lit(_WORD_RUN), 0)


def utf16_length(text: Column | str) -> Column:
    """int length in UTF-16 code units, as a JVM string counts it."""
    units = F.octet_length(F.encode(_col(text), "UTF-16BE"))
    return (units / F.lit(2)).cast("int")


def upper_text(text: Column | str) -> Column:
    """Full Unicode upper case, locale-free."""
    return F.upper(_col(text))


def decode_utf8(payload: Column | str) -> Column:
    """Decode binary as UTF-8, replacing each maximal invalid subpart with U+FFFD."""
    return F.make_valid_utf8(_col(payload).cast("string"))
