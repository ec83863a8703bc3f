"""Jobs over the named tables: each takes a session and the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.cap_filters import near_duplicate_vectors
from rivulet.llm.common import text_or_empty
from rivulet.llm.fill_middle import fill_in_middle, restored
from rivulet.llm.hamming_index import nearest
from rivulet.llm.mixing import mix_sources
from rivulet.llm.order_minhash import near_duplicates
from rivulet.llm.packing import pack_documents
from rivulet.llm.phrases import collocations, frequent_phrases
from rivulet.llm.pieces import piece_digests
from rivulet.llm.repeats import remove_repeats
from rivulet.llm.sharding import shuffle_to_shards
from rivulet.llm.token_files import read_token_files, write_token_files
from rivulet.llm.toxicity import fit_toxicity, score_toxicity
from rivulet.sources.tables import table_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that $TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(key: str = "doc_id") -> Column:
    """A fifth of the documents, whose labels are never learnt from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, repeated so that small sources weigh more, in random order."""
    return mix_sources(read(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document after a uniform shuffle into 8 shards of equal row count."""
    text = text_or_empty()
    docs = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_to_shards(docs, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return piece_digests(read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    files = write_token_files(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(files).withColumnRenamed("key", "doc_id")


def scored_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt without the labels of the held-out fifth."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs.where(~held_out()), read(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, and whether it is kept."""
    return near_duplicates(read(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once every 100 bytes that occurred before are cut."""
    return remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one, searched among all."""
    return nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and classes of all vectors whose cosine is 0.9 or more."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of a document in training sequences of 2048 tokens."""
    pieces = pack_documents(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.select(F.col("key").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle example and of the text restored from it."""
    made = fill_in_middle(read(spark, folder, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("form"), F.col("output")).cast("binary"), 256).alias("restored_sha256"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(frequent_phrases(read(spark, folder, "documents")))
