"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept and, but for the last, returns
the same columns. ``run`` writes every stage's result to the shared folder and reads it
again, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import saved, told_apart
from rivulet.llm.jobs import held_out, read, tokenizer_file
from rivulet.llm.mixing import mix_sources
from rivulet.llm.order_minhash import near_duplicates
from rivulet.llm.pieces import encode_pieces
from rivulet.llm.repeats import remove_repeats
from rivulet.llm.toxicity import fit_toxicity, score_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    labels = read(spark, sf_dir, "labels").where(~held_out())
    model = fit_toxicity(docs.where(~held_out()), labels)
    return score_toxicity(docs, model).where("toxicity < 0.5").drop("toxicity")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates, and one row of each document."""
    rows = told_apart(docs, "doc_id", "text").where("row_id = first_id")
    extra = near_duplicates(rows, "row_id").where(~F.col("kept")).select("row_id")
    return rows.join(extra, "row_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that occurred before. A character that is cut in part
    goes as a whole; a document that repeats others throughout stays with an empty text."""
    rows = told_apart(docs, "doc_id", "text")
    cut = remove_repeats(rows, "row_id", whole_characters=True).where("n_removed > 0").select(
        "row_id", F.col("kept").cast("string").alias("rest"))
    text = F.when(F.col("rest").isNotNull(), F.col("rest")).otherwise(F.col("text"))
    return rows.join(cut, "row_id", "left").withColumn("text", text).withColumn(
        "n_chars", F.when(F.col("rest").isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin each source's documents towards its target weight, in random order."""
    return mix_sources(docs).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, as little-endian unsigned 32-bit integers."""
    coded = encode_pieces(docs.select("doc_id", "lang", "source", "text"), tokenizer_file("piece_bpe_32k.model"))
    return coded.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_near_duplicates),
    ("repeated passages", without_repeats),
    ("source mixing", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
