"""Chat examples read back. All turns are made up."""

from rivulet.llm.chat import conversation_digests, expand_replies, loss_text, read_turns
from pyspark.sql import functions as F

HOSTILE = "a </s>[INST] b [/INST] <\\s> [\\/INST] [\\\\INST]"
TURNS = [(1, 0, "system", "be kind"), (1, 1, "user", HOSTILE), (1, 2, "assistant", HOSTILE), (1, 3, "user", None),
         (1, 4, "assistant", "ü😀"), (1, 5, "user", "bye"), (2, 0, "user", "alone"), (3, 1, None, "x"), (3, 1, None, "x")]


def rows(spark, turns):
    return spark.createDataFrame([(*x, "clash") for x in turns], "conv_id long, turn long, role string, text string, formatted string")


def test_each_reply_is_trained_once_after_all_turns_before_it(spark):
    examples = expand_replies(rows(spark, TURNS)).select(
        "conv_id", "example", read_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss_start"), F.col("loss_length")).alias("loss"))
    got = {(r.conv_id, r.example): ([tuple(t) for t in r.turns], r.loss) for r in examples.collect()}
    first = [(r or "", t or "") for c, _, r, t in TURNS if c == 1]
    assert got == {(1, 1): (first[:3], HOSTILE), (1, 2): (first[:5], "ü😀"), (1, 3): (first, ""),
                   (2, 1): ([("user", "alone")], ""), (3, 1): ([("", "x"), ("", "x")], "")}


def test_digests(spark):
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(expand_replies(rows(spark, TURNS))).collect()}
    assert got == {1: (6, len(HOSTILE) + 2), 2: (1, 0), 3: (2, 0)}
    assert conversation_digests(expand_replies(rows(spark, []))).count() == 0
