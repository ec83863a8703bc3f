"""Scalar text functions and tokenizers on small made-up lines, including odd ones."""

from __future__ import annotations

from rivulet.functions.text import decode_utf8, upper_text, utf16_length
from rivulet.operators.tokens import whitespace_tokens, word_tokens

WHITESPACE_CASES = [
    (" a b", ["", "a", "b"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    ("it's a_b-c", ["it's", "a_b-c"]),
    ("café 한글 x", ["café", "한글", "x"]),
    ("\ta\x0bb\x0cc\rd", ["", "a", "b", "c", "d"]),
    ("a b", ["a b"]),
    ("x😀 y", ["x😀", "y"]),
    ("\r", []),
]

WORD_CASES = [
    (" a b", ["a", "b"]),
    ("a b  ", ["a", "b"]),
    ("", []),
    ("   ", []),
    ("it's a_b-c", ["it", "s", "a_b", "c"]),
    ("café 한글 x", ["caf", "x"]),
    ("Straße_9 ß", ["Stra", "e_9"]),
]


def _tokens(spark, cases, op, out):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(cases)] + [(99, None)],
                               "line_id long, value string")
    got = {}
    for r in op(df, keep=["line_id"], out=out).collect():
        got.setdefault(r["line_id"], []).append((r["position"], r[out]))
    return {k: [t for _, t in sorted(v)] for k, v in got.items()}


def test_whitespace_split_follows_line_split_rules(spark):
    got = _tokens(spark, WHITESPACE_CASES, whitespace_tokens, "token")
    for i, (_, want) in enumerate(WHITESPACE_CASES):
        assert got.get(i, []) == want, WHITESPACE_CASES[i]
    assert 99 not in got


def test_word_split_keeps_only_ascii_word_runs(spark):
    got = _tokens(spark, WORD_CASES, word_tokens, "word")
    for i, (_, want) in enumerate(WORD_CASES):
        assert got.get(i, []) == want, WORD_CASES[i]
    assert 99 not in got


def test_utf16_length_counts_supplementary_characters_twice(spark):
    df = spark.createDataFrame([("Hello",), ("a😀",), ("",), (None,), ("한\t\r",)], "v string")
    got = [r[0] for r in df.select(utf16_length("v")).collect()]
    assert got == [5, 3, 0, None, 3]


def test_upper_uses_full_case_mapping(spark):
    df = spark.createDataFrame([("straße",), ("é한1",), ("fine",)], "v string")
    assert [r[0] for r in df.select(upper_text("v")).collect()] == ["STRASSE", "É한1", "FINE"]


def test_decode_replaces_each_maximal_invalid_subpart(spark):
    # Made-up payloads with deliberately invalid UTF-8 bytes, for this test only.
    payloads = [b"ab\xff\xc3(c\xe2\x82", b"\xed\xa0\x80x\xf0\x9f\x98", b"\xe2\x82\xac", b"", None]
    df = spark.createDataFrame([(bytearray(p) if p is not None else None,) for p in payloads],
                               "b binary")
    got = [r[0] for r in df.select(decode_utf8("b")).collect()]
    want = [p.decode("utf-8", "replace") if p is not None else None for p in payloads]
    assert got == want


def test_tokenizers_stay_in_the_jvm(spark):
    df = spark.createDataFrame([(1, "a b")], "line_id long, value string")
    plan = whitespace_tokens(df, keep=["line_id"])._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
