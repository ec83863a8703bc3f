"""SentencePiece encoding and decoding by a table of distinct chunks.

A chunk is a run of spaces and what follows up to the next space. Where no piece of the
model crosses from other characters into a space, each chunk is segmented on its own, so
every distinct chunk is encoded once and its ids are joined back by position.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from rivulet.llm.chunks import ChunkTable, small_batches
from rivulet.llm.common import text_or_empty

SPACE = "▁"
CHUNKS = re.compile(" +[^ ]*")


class PieceCodec:
    """Encodes and decodes texts exactly as the model does, with begin and end ids."""

    def __init__(self, model: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces) or self.model.encode("Ａ ", out_type=str)[-1] != SPACE:
            raise ValueError(f"{model} has pieces that cross spaces, or changes texts before it splits them")
        self.letter = self.model.piece_to_id("a")
        self.begin, self.end = (i.to_bytes(4, "little") for i in (self.model.bos_id(), self.model.eos_id()))
        self.table = ChunkTable(self._segment)

    def _segment(self, chunks: list[str]) -> list[tuple[bytes, str]]:
        space = [self.model.piece_to_id(SPACE)]
        ids = [x if chunk != " " else space for chunk, x in zip(
            chunks, self.model.encode([chunk[1:] for chunk in chunks], num_threads=1))]
        # A letter in front keeps the chunk's own first space.
        texts = self.model.decode([[self.letter, *x] for x in ids], num_threads=1)
        return [(array("I", x).tobytes(), text[1:]) for x, text in zip(ids, texts)]

    def round_trip(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        """Each text's ids as little-endian unsigned 32-bit integers, and the text decoded from them."""
        chunks = [CHUNKS.findall(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        found = self.table.look_up(chunks)
        return ([b"".join((self.begin, *(x[0] for x in one), self.end)) for one in found],
                ["".join([x[1] for x in one])[1:] for one in found])


@lru_cache(maxsize=1)
def codec(model: str) -> PieceCodec:
    """One codec for each Python worker, which keeps its table between tasks."""
    return PieceCodec(model)


def encode_pieces(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (binary, little-endian unsigned 32-bit integers) and ``decoded``.

    A null text counts as empty and gets the begin and end ids alone. Input columns with
    these names are replaced; all others stay. ``model`` is a path that every executor sees.
    """
    docs = docs.drop("ids", "decoded")
    schema = StructType([*docs.schema.fields, StructField("ids", BinaryType()), StructField("decoded", StringType())])
    names = schema.names

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            ids, decoded = codec(model).round_trip([x or "" for x in batch[text].to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], names)

    return docs.mapInArrow(encode, schema)


def piece_digests(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 digests of each document's ids and decoded text."""
    coded = encode_pieces(docs.select("doc_id", text_or_empty().alias("text")), model)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
