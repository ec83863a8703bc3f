"""Operators on texts, against brute force or exact round trips. All texts are made up."""

import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import without_near_duplicates, without_repeats
from rivulet.llm.common import BATCH_BYTES
from rivulet.llm.mixing import mix_sources, source_rates
from rivulet.llm.order_minhash import aligned_share, near_duplicates
from rivulet.llm.pieces import encode_pieces
from rivulet.llm.repeats import LENGTH, PART, _parts, _runs, confirmed, remove_repeats
from rivulet.llm.sharding import communication_matrix, hypergeometric, shuffle_to_shards
from rivulet.llm.token_files import TokenFile, read_token_files, write_token_files
from rivulet.llm.toxicity import ToxicityModel, fit_non_negative, fit_toxicity, score_toxicity
from rivulet.llm.words import WordCodec, word_codec

def word_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


COLUMNS = "doc_id long, text string, source string, ids int, kept string, copy int, shard string"


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abdeghiklmnoprstuéü") for _ in range(rng.randint(2, 9))) for _ in range(words)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base, passage = prose(1, 300), prose(2, 60)
    edited = base.copy()
    edited[100] = "changed"
    return [" ".join(base), None, "", " ".join(edited), " ".join(base), "!!! ??", "one two",
            " ".join(prose(3, 90) + passage + prose(4, 80)), " ".join(prose(5, 70) + passage + prose(6, 99)),
            "ha " * 200, " two  spaces \n▁ end ", "x" * 150_000, "</s> <|endoftext|> \x00 ① ﬁ",
            " ".join(passage + prose(8, 3)), "One, two!"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, x, [None, "a", "b"][k % 3], 1, "clash", 7, "clash") for k, x in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.mark.parametrize("part", [1000, 16, 1])
def test_repeats_equal_brute_force(docs, none, texts, monkeypatch, part):
    monkeypatch.setattr("rivulet.llm.repeats.PART", part)
    seen, want = set(), {}
    for key, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            part = hashlib.md5(data[at:at + 100]).digest() if len(data) < 100_000 else data[at:at + 100][:1]
            if part in seen:
                gone[at:at + 100] = True
            seen.add(part)
        edges = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        want[key] = (np.frombuffer(data, np.uint8)[~gone].tobytes(), len(data), int(gone.sum()), edges)
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(docs).collect()}
    assert got == want
    assert remove_repeats(none).count() == 0


def test_only_bytes_that_were_compared_are_cut():
    text = " ".join(prose(23, 80)).encode()
    assert confirmed(text, 10, 50, text[10:159]) == [(10, 159)]
    # As if two strings had the same hash: one byte differs, so only strings beside it are equal.
    other = bytearray(text[10:159])
    other[20] ^= 1
    assert confirmed(text, 10, 50, bytes(other)) == [(k, k + 100) for k in range(31, 60)]
    assert confirmed(text, 10, 50, bytes(149)) == []


def test_long_texts_are_hashed_in_slices(monkeypatch):
    monkeypatch.setattr("rivulet.llm.repeats.SLICE", 300)
    texts = [" ".join(prose(k, n)) for k, n in ((24, 400), (25, 20), (26, 3), (27, 60))] + ["", "y" * 1000]
    batch = pa.RecordBatch.from_pydict({"id": range(len(texts)), "text": texts})
    strings = [(r["id"], r["start"] + k) for out in _runs(iter([batch])) for r in out.to_pylist() for k in range(r["count"])]
    assert sorted(strings) == [(k, at) for k, x in enumerate(texts) for at in range(len(x.encode()) - 99)]


def test_runs_of_a_frequent_anchor_are_cut_into_few_parts():
    passage = " ".join(prose(30, 12))
    texts = [" ".join([*prose(100 + k, 15), passage, *prose(5000 + k, 15)]) for k in range(1500)]
    runs = pa.Table.from_batches(_runs(iter([pa.RecordBatch.from_pydict({"id": range(len(texts)), "text": texts})]))).to_pylist()
    for run in runs:
        run["piece"] = texts[run["id"]].encode()[run["start"]:run["start"] + run["count"] + LENGTH - 1]
    parts = [x for out in _parts(iter([pa.RecordBatch.from_pylist(runs)])) for x in out.to_pylist()]
    strings = lambda rows: sorted((r["id"], r["start"] + k) for r in rows for k in range(r["count"]))
    assert strings(parts) == strings(runs)
    assert max(x["count"] for x in parts) <= PART
    assert len(parts) <= len(strings(runs)) / PART + 2 * len(runs)


def test_every_row_is_a_document_to_repeats(spark):
    one, two, three = (" ".join(prose(k, 40)) for k in (20, 21, 22))
    rows = [(1, one), (1, one), (2, one + two), (3, three), (3, two), (None, three), (None, "short"), (None, "short")]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert len(got) == len(rows)
    assert sorted(bytes(r.kept).decode() for r in got if r.doc_id == 1) == ["", one]
    assert [bytes(r.kept).decode() for r in got if r.doc_id == 2] == [two]
    assert sorted(bytes(r.kept).decode() for r in got if r.doc_id == 3) == ["", three]
    assert sorted(bytes(r.kept).decode() for r in got if r.doc_id is None) == ["", "short", "short"]


def test_stages_keep_one_text_of_repeated_rows(spark):
    one, two, three = (" ".join(prose(k, 40)) for k in (20, 21, 22))
    rows = [(1, one), (1, one), (2, two), (None, two), (None, three), (None, three), (4, "!"), (4, "!")]
    docs = spark.createDataFrame([(k, x, len(x)) for k, x in rows], "doc_id long, text string, n_chars long").repartition(3)
    want = sorted([one, two, three, "!"])
    kept = without_near_duplicates(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == want
    assert sorted(r.text for r in without_repeats(spark, kept, "").collect()) == want
    alone = without_repeats(spark, docs, "").collect()
    assert sorted(r.text for r in alone) == sorted([*want, "!", "", "", ""])
    assert all(r.n_chars == len(r.text) for r in alone)


def test_near_duplicates_form_classes(docs, none):
    got = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert {k: v for k, v in got.items() if k != v} == {3: 0, 4: 0, 14: 6}
    assert near_duplicates(none).count() == 0


def test_only_characters_of_repeats_are_cut(spark):
    # Made up: both signs after the passage begin with the same two bytes.
    passage = " ".join(prose(20, 40))
    rows = [(1, passage + "\u2581 end"), (2, "a \ufffd b " + passage + "\u2582 other")]
    docs = spark.createDataFrame([(k, x, len(x)) for k, x in rows], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r.text for r in without_repeats(spark, docs, "").collect()}
    assert got == {1: rows[0][1], 2: "a \ufffd b  other"}


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(4), []
    for group in range(60):
        words = prose(100 + group, 150)
        texts.append(words)
        for changes in (1, 2, 3, 6):
            copy = list(words)
            for at in rng.sample(range(150), changes):
                copy[at] = f"other{rng.randrange(10**6)}"
            texts.append(copy)
    shingles = [{tuple(x[k:k + 5]) for k in range(len(x) - 4)} for x in texts]
    rows = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates(rows).collect()}
    similar = found = 0
    for a, one in enumerate(shingles):
        alike = [len(one & other) / len(one | other) for other in shingles]
        similar += sum(x >= 0.8 for x in alike)
        found += sum(x >= 0.8 and got[a] == got[b] for b, x in enumerate(alike))
        # Nothing joins a class without a similar text in it.
        assert got[a] == a and list(got.values()).count(a) == 1 or any(
            x >= 0.8 and a != b and got[a] == got[b] for b, x in enumerate(alike))
    assert similar > 600 and found >= 0.99 * similar


def test_documents_without_a_key_can_be_near_duplicates(spark):
    one, two, three = (" ".join(prose(k, 40)) for k in (20, 21, 22))
    rows = [(1, one), (None, one), (None, two), (None, two + " more"), (5, three), (5, one)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(((r.doc_id, r.class_id, r.kept) for r in got), key=str) == sorted([
        (1, 1, True), (None, 1, False), (None, None, True), (None, None, False), *(
            [(5, 5, True), (5, 1, False)])], key=str)


def test_alignment_keeps_the_order():
    a = np.arange(100, dtype=np.uint64)
    assert aligned_share(a, a) == 1
    assert aligned_share(a, np.delete(a, 50)) == 0.99
    assert aligned_share(a, np.roll(a, 50)) < 0.8


def test_pieces_equal_the_library(docs, none, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in encode_pieces(docs, path).collect():
        want = model.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        assert r.decoded == model.decode(want)
    assert encode_pieces(none, path).count() == 0


def test_token_files_give_single_documents(docs, none, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model, start = Tokenizer.from_file(path), 0
    files = write_token_files(docs, path, end_id=1)
    rows = {r.key: r for r in read_token_files(files).collect()}
    opened = [TokenFile(fs.LocalFileSystem().open_input_file(r.path)) for r in files.collect()]
    for key, text in enumerate(texts):
        want = model.encode(text or "", add_special_tokens=False).ids + [1]
        file = next(x for x in opened if key in x.keys)
        assert np.frombuffer(file.ids(file.keys.tolist().index(key)), "<u2").tolist() == want
        assert (rows[key].start, rows[key].n_tokens) == (start, len(want))
        start += len(want)
    assert read_token_files(write_token_files(none, path, end_id=1)).count() == 0


def test_token_files_keep_the_order_of_equal_keys(spark):
    model = Tokenizer.from_file(word_path())
    rows = [(7, "b c d"), (7, "a"), (None, "z z"), (-1, "one"), (None, None), (7, "b c")]
    start, want = 0, []
    for key, text in [(None, ""), (None, "z z"), (-1, "one"), (7, "a"), (7, "b c"), (7, "b c d")]:
        ids = np.array(model.encode(text, add_special_tokens=False).ids + [1], "<u4")
        want.append((key, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    for parts in (1, 4):
        docs = spark.createDataFrame(rows[::-parts], "doc_id long, text string").union(
            spark.createDataFrame([x for x in rows if x not in rows[::-parts]], "doc_id long, text string"))
        got = read_token_files(write_token_files(docs.repartition(parts), word_path(), end_id=1))
        assert [tuple(r) for r in got.orderBy("start").collect()] == want


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([
    *"aAsStTzé ßΣİ７9059'`,.|<>-_@/\"\t\u0301\u200d한", "'s", "'re", "'ll", "<|startoftext|>", "<|endoftext|>"]), max_size=12))
def test_words_equal_the_library(pieces):
    text, model = "".join(pieces), word_codec(word_path())
    ids, places = model.encode(pa.array([text, None, text + " ."]))
    want = [model.whole.encode(x, add_special_tokens=False).ids for x in (text, "", text + " .")]
    assert [ids[a:b].tolist() for a, b in zip(places, places[1:])] == want


def test_long_texts_are_encoded_in_slices(monkeypatch):
    monkeypatch.setattr("rivulet.llm.words.SLICE", 50)
    text, model = " ".join(prose(9, 90)) + "x" * 200 + "  ", WordCodec(word_path(), limit=20)
    for _ in range(3):
        assert model.encode(pa.array([text]))[0].tolist() == model.whole.encode(text, add_special_tokens=False).ids


def test_a_damaged_frame_is_noticed(docs, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    source = write_token_files(docs.where("doc_id = 0"), path, end_id=1).first().path
    data = bytearray(open(source, "rb").read())
    data[-13] ^= 1  # the last frame's checksum in the seek table
    copy = os.path.join(scratch, "damaged")
    open(copy, "wb").write(data)
    with pytest.raises(ValueError, match="damaged"):
        TokenFile(fs.LocalFileSystem().open_input_file(copy))


def test_mixing_follows_the_rates(spark, none):
    rows = spark.range(30_000).selectExpr(
        "id as doc_id", "if(id % 10 < 8, 'large', if(id % 10 = 8, 'small', null)) as source", "'abc' as text", "5 as copy")
    rates = {r.source: r.rate for r in source_rates(rows, power=0.5).collect()}
    counts = {r.source: r["count"] for r in mix_sources(rows, power=0.5).groupBy("source").count().collect()}
    sizes = {"large": 24_000, "small": 3_000, None: 3_000}
    assert rates["large"] < 1 < rates["small"] == rates[None]
    for name, size in sizes.items():
        assert abs(counts[name] - rates[name] * size) < 5 * (rates[name] * size) ** 0.5
    many = mix_sources(rows.where("source = 'small'"), {"small": 1.0}, epochs=600.0).count()
    assert abs(many - 1_800_000) < 5 * 1_800_000 ** 0.5
    assert mix_sources(none).count() == 0


def test_shards_have_exact_sizes(docs, none):
    rows = shuffle_to_shards(docs.union(docs), "doc_id", shards=4).collect()
    assert sorted((r.shard, r.slot) for r in rows) == [(s, k) for s in range(4) for k in range(8 - (s > 1))]
    assert shuffle_to_shards(none, "doc_id").count() == 0


def test_every_place_is_equally_likely(spark):
    rows = spark.range(0, 8000, 1, 7).withColumnRenamed("id", "doc_id")
    got = shuffle_to_shards(rows, "doc_id").collect()
    assert sorted(r.doc_id for r in got) == list(range(8000))
    assert sorted((r.shard, r.slot) for r in got) == [(shard, slot) for shard in range(8) for slot in range(1000)]
    table = np.zeros((8, 8, 8))
    for r in got:
        table[r.doc_id // 1000, r.shard, r.slot // 125] += 1
    # Chi-square with 511 degrees of freedom at most: 5 standard deviations above its mean.
    assert ((table - 15.625) ** 2 / 15.625).sum() < 511 + 5 * (2 * 511) ** 0.5


def test_communication_matrix_adds_up():
    matrix = communication_matrix([5, 0, 9, 6], [10, 4, 6], 1)
    assert [sum(x) for x in matrix] == [5, 0, 9, 6]
    assert [sum(x) for x in zip(*matrix)] == [10, 4, 6]
    rng = random.Random(2)
    drawn = [hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    assert abs(np.mean(drawn) - 6) < 0.06 and abs(np.var(drawn) - 20 * 0.3 * 0.7 * 80 / 99) < 0.15


def test_toxicity_on_held_out_texts(spark, none):
    # Made up: "grobnik" stands for an insult.
    rows = [(k, " ".join(prose(k, 40) + ["grobnik"] * (k % 4 == 0)), k % 4 == 0) for k in range(600)]
    docs = spark.createDataFrame([(k, x, 1.0) for k, x, _ in rows] + [(900, None, 0.0), (901, "", 0.0)],
                                 "doc_id long, text string, toxicity double")
    labels = spark.createDataFrame([(k, int(t)) for k, _, t in rows if k < 300] + [(5000, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.toxicity for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert all((got[k] >= 0.5) == t for k, _, t in rows if k >= 300)
    assert got[900] == got[901] < 0.5
    assert score_toxicity(docs, fit_toxicity(none, labels.where("false"))).count() == 602


def test_toxicity_is_learnt_without_a_copy_of_all_words():
    common = np.arange(4000, dtype=np.int32)
    toxic, clean = [np.append(common, np.int32(5000))] * 500, [common] * 2000
    tracemalloc.start()
    try:
        model = fit_non_negative(toxic, clean, 0.1, rounds=3)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [*model.weights] == [5000]
    assert peak < 100 << 20


def test_repeated_documents_teach_toxicity_once(spark):
    # Made up: "grobnik" stands for an insult.
    rows = [(k, " ".join(prose(k, 30) + ["grobnik"] * (k % 4 == 0))) for k in range(200)]
    docs = spark.createDataFrame([*rows, (None, "grobnik")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int")
    once, often = fit_toxicity(docs, labels), fit_toxicity(docs.union(docs).union(docs), labels)
    assert once == often


def test_long_texts_reach_python_tasks_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    docs = spark.range(0, 2000, 1, 1).selectExpr("id as doc_id", "repeat(cast(id as string), 4000) as text")
    spark.conf.unset(BATCH_BYTES)
    score_toxicity(docs, ToxicityModel({}, 0.0))
    assert docs.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0] < 5 << 20
    spark.conf.set(BATCH_BYTES, "1m")
    try:
        score_toxicity(docs, ToxicityModel({}, 0.0))
        assert spark.conf.get(BATCH_BYTES) == "1m"
    finally:
        spark.conf.unset(BATCH_BYTES)
