"""Phrases against plain counting. All texts are made up."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rivulet.llm.chunks import small_batches
from rivulet.llm.common import BATCH_BYTES
from rivulet.llm.phrases import collocations, counted, distinct, frequent_phrases, slices


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng, made = random.Random(4), []
    for k in range(500):
        words = [rng.choice("Aa b c d é \tf gg".split()) if rng.random() < .7 else "New york CITY hall" for _ in range(rng.randint(0, 25))]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ? "]) for w in words)
        made.append((k, text, rng.choice(["en", "de", None]) if k % 3 else "en"))
    return [*made, (900, None, "en"), (901, "", "fr"), (902, "...", "fr"), *made[:5]]


def in_python(rows, least):
    counts, words = Counter(), Counter()
    for _, text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            counts.update((lang or "und", tuple(found[a:a + n])) for n in range(1, 5) for a in range(len(found) - n + 1))
    return {k: v for k, v in counts.items() if v >= least}, words


def in_order(counts, words, top):
    result = {}
    for (lang, phrase), a in counts.items():
        if len(phrase) < 2 or any(
                len(p) > len(phrase) and 100 * f >= 80 * a and any(p[i:i + len(phrase)] == phrase for i in range(len(p)))
                for (other, p), f in counts.items() if other == lang):
            continue
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]], k) for k in range(1, len(phrase))]
        score, _, left, right = min((2000000 * a // (l + r), k, l, r) for l, r, k in cuts)
        result.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right))
    return [(lang, rank, p.decode(), -a, left, right, words[lang], -score) for lang, found in result.items()
            for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]


@pytest.mark.parametrize("shards,places", [(3, 1 << 25), (2, 64)])
def test_phrases_equal_plain_counting(spark, rows, shards, places):
    docs = spark.createDataFrame([(*x, 1) for x in rows], "doc_id long, text string, lang string, count int").repartition(5)
    phrases = frequent_phrases(docs, least=12, shards=shards, places=places)
    counts, words = in_python(rows, 12)
    got = {(r.lang, tuple(r.phrase.split(" "))): r["count"] for r in phrases.where("words > 0").collect()}
    assert got == counts
    assert {r.lang: r["count"] for r in phrases.where("words = 0").collect()} == {k: v for k, v in words.items() if v}
    ranked = sorted(tuple(r) for r in collocations(phrases, top=40).collect())
    assert ranked == sorted(in_order(counts, words, 40))


def test_counts_are_never_broadcast(spark, scratch):
    made = [("en", "", 0, 99), *(("en", x, x.count(" ") + 1, 40) for x in ("a", "b", "c", "a b", "b c", "a b c"))]
    spark.createDataFrame(made, "lang string, phrase string, words int, count long").write.parquet(f"{scratch}/phrases")
    ranked = collocations(spark.read.parquet(f"{scratch}/phrases"))
    assert [r.phrase for r in ranked.collect()] == ["a b c"]
    plan = ranked._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # Only the number of words of each language, a few rows, may go to every task.
    assert plan.count("SortMergeJoin") >= 3 and plan.count("BroadcastHashJoin") <= 1


def test_texts_reach_the_scan_in_small_batches(spark, monkeypatch):
    def watched(batches, column, size):
        for batch in batches:
            assert batch.nbytes < 8 << 20
            yield from small_batches([batch], column, size)

    spark.conf.unset(BATCH_BYTES)
    monkeypatch.setattr("rivulet.llm.phrases.small_batches", watched)
    docs = spark.range(0, 2000, 1, 1).selectExpr("repeat('one of many, ', 800) as text", "'en' as lang")
    phrases = frequent_phrases(docs, places=1 << 10)
    assert {r.phrase: r["count"] for r in phrases.where("words = 3").collect()} == {"one of many": 1_600_000}


def test_tables_without_texts(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert collocations(frequent_phrases(empty)).count() == 0


def test_rows_are_told_apart_beyond_64_bits():
    columns = [np.array([x, x, 5, x]) for x in (1 << 30, (1 << 30) + 1, 1 << 29)]
    first, counts = distinct(columns)
    assert sorted(zip(first.tolist(), counts.tolist())) == [(0, 3), (2, 1)]


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr("rivulet.llm.phrases.SLICE", 5)
    text = "one two, three four five. six\nseven"
    parts = [x[0].as_py() for x in slices(pa.array([text]))]
    assert parts == ["one two,", " three four five.", " six\nseven"]
    assert [len(x) for x in slices(pa.array([text, text]))] == [2]


def test_counting_a_long_text_needs_little_memory():
    text = pa.array(["one of many more words, " * 250_000])
    tracemalloc.start()
    try:
        found = Counter()
        for part in slices(text):
            for rows in counted(part, "en", np.ones(1 << 10, np.uint8), 1, 1, 2):
                found.update(dict(zip(rows["phrase"].to_pylist(), rows["count"].to_pylist())))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found[""] == 1_250_000 and found["more words"] == 250_000
    assert peak < 48 << 20
