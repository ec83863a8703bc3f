"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before it are the
context, and only that reply is trainable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, BODY, END = "[INST]", "[/INST]", "</s>"
#: An opening bracket, backslashes, and the rest of a control string.
_CONTROL = r"/?(?:INST\]|s>)"


def escape(text: Column) -> Column:
    """Put one more backslash into each control string, so that none stands in the text."""
    return F.regexp_replace(text, rf"([<\[]\\*)(?={_CONTROL})", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[]\\*)\\(?={_CONTROL})", "$1")


def expand_replies(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text",
                   trained_role: str = "assistant") -> DataFrame:
    """One row per reply: ``example`` (from 1), ``n_turns``, ``formatted``, ``loss_start``
    and ``loss_length`` (code points of ``formatted`` under the loss mask), beside the
    conversation's id.

    Turns after the last reply have no target. They make one more example whose
    ``loss_length`` is 0, so that no turn is lost; training can filter it out.

    A null role or text counts as empty. Turns with the same number are ordered by role and
    text, and repeated rows stay. Other columns are ignored. A conversation's turns meet in
    one row, as they must in its last example.
    """
    rows = turns.select(F.col(conversation).alias("id"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text")).alias("t"))
    whole = rows.groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    marked = whole.select(
        "id", F.size("t").alias("n"),
        F.transform("t", lambda x: x.role == trained_role).alias("trained"),
        F.transform("t", lambda x: F.concat(F.lit(HEAD), escape(x.role), F.lit(BODY))).alias("head"),
        F.transform("t", lambda x: escape(x.text)).alias("body"))
    marked = marked.withColumn("turns", F.zip_with(
        "head", "body", lambda head, body: F.concat(head, body, F.lit(END))))
    targets = F.filter(F.sequence(F.lit(1), F.col("n")), lambda i: F.get("trained", i - 1) | (i == F.col("n")))
    each = marked.select("*", F.posexplode(targets).alias("position", "last"))
    before = F.array_join(F.slice("turns", F.lit(1), F.col("last") - 1), "")
    reply = F.get("trained", F.col("last") - 1)
    return each.select(
        F.col("id").alias(conversation), (F.col("position") + 1).alias("example"),
        F.col("last").alias("n_turns"),
        F.array_join(F.slice("turns", F.lit(1), F.col("last")), "").alias("formatted"),
        (F.length(before) + F.length(F.get("head", F.col("last") - 1))).alias("loss_start"),
        F.when(reply, F.length(F.get("body", F.col("last") - 1))).otherwise(0).alias("loss_length"))


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text, as an array of (role, text)."""
    parts = F.split(formatted, END, -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda x: F.struct(
        unescape(F.substring_index(F.substring(x, F.lit(len(HEAD) + 1), F.length(x)), BODY, 1)).alias("role"),
        unescape(F.substring_index(x, BODY, -1)).alias("text")))


def loss_text(formatted: Column, start: Column, length: Column) -> Column:
    """The text under the loss mask as it was before escaping."""
    return unescape(F.substring(formatted, start + 1, length))


def conversation_digests(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Read formatted examples back and give one row of sizes and digests per conversation.

    ``turns_sha256`` covers role and text of every turn, each followed by a line feed.
    ``loss_sha256`` covers all trainable text in order, and ``loss_chars`` is its length.
    ``formatted_chars`` adds up the length of all the conversation's examples.
    """
    read = examples.select(
        F.col(conversation).alias("id"), "example", "formatted",
        loss_text(F.col("formatted"), F.col("loss_start"), F.col("loss_length")).alias("loss"))
    whole = read.groupBy("id").agg(
        F.max_by("formatted", "example").alias("formatted"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))),
                                 lambda x: x.loss), "").alias("loss"),
        F.sum(F.length("formatted")).alias("formatted_chars"))
    turns = whole.withColumn("turns", read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda x: F.concat(x.role, F.lit("\n"), x.text, F.lit("\n")))
    return turns.select(
        F.col("id").alias(conversation), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars")
