"""Training examples cut and packed from texts, against plain Python. All texts are made up."""

import hashlib
import os
import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm.fill_middle import fill_in_middle, restored
from rivulet.llm.packing import fullest, pack_documents

TEXTS = [None, "", "one", " one  two\tthree \n", "a b c d e f g", "holds <S> itself", "\n \t", "ü ß x é 😀  y",
         "< P> <P", "end <", *(" ".join(f"w{k}<" for k in range(n)) for n in range(1, 60))]
COLUMNS = "doc_id long, text string, output int, form string, _x int"


def in_python(key, text):
    found = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(found) + 1), h[1] % (len(found) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (found[:a], found[a:b], found[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(found), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(found), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(found), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, x, 1, "clash", 2) for k, x in enumerate(TEXTS)], COLUMNS).repartition(3)


def test_middles_move_and_come_back(spark, docs):
    made = fill_in_middle(docs).withColumn("again", restored(F.col("form"), F.col("output"))).collect()
    for r in made:
        assert (r.units, r.form, r.prefix_chars, r.middle_chars, r.output) == in_python(r.doc_id, TEXTS[r.doc_id] or "")
        assert r.again == (TEXTS[r.doc_id] or "")
    assert len(made) == len(TEXTS) and {r.form for r in made} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.where("false")).count() == 0
    keyless = fill_in_middle(spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")).collect()
    assert len(keyless) == 2 and keyless[0] == keyless[1]


def test_the_fullest_choice_equals_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        lengths = [(x, rng.randint(1, 3)) for x in rng.sample(range(1, 30), rng.randint(1, 5))]
        room = rng.randint(1, 60)
        sums = {sum(k * x for k, (x, _) in zip(taken, lengths)) for taken in product(*(range(n + 1) for _, n in lengths))}
        taken = fullest(lengths, room)
        assert sum(x * k for x, k in taken) == max(x for x in sums if x <= room)
        assert all(k <= dict(lengths)[x] for x, k in taken)


@pytest.mark.parametrize("block", [1 << 22, 200])
def test_every_id_lies_in_one_full_sequence(spark, docs, monkeypatch, block):
    monkeypatch.setattr("rivulet.llm.packing.BLOCK", block)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pack_documents(docs, path, end_id=1, capacity=64).collect()
    model, sequences, found = Tokenizer.from_file(path), {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    for r in sorted(rows, key=lambda r: (r.key, r.start)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.start == len(found.setdefault(r.key, []))
        found[r.key] += ids
    want = {k: model.encode(x or "", add_special_tokens=False).ids + [1] for k, x in enumerate(TEXTS)}
    assert found == want and {r.key: r.doc_tokens for r in rows} == {k: len(x) for k, x in want.items()}
    assert max(sequences.values()) <= 64 and len(sequences) == -(-sum(map(len, want.values())) // 64)
    assert pack_documents(docs.where("false"), path, end_id=1).count() == 0
    keyless = spark.createDataFrame([(None, "a b"), (None, "a b"), (7, "c"), (7, "c")], "doc_id long, text string")
    assert sorted(r.length for r in pack_documents(keyless, path, end_id=1).collect()) == [2, 2, 3, 3]
