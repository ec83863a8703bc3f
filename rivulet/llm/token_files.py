"""Token ids in binary files that give quick access to single documents.

A file holds one zstandard frame for each document, then a frame with the documents' keys,
then a seek table in the public seekable zstandard format: the compressed size, the size
and a checksum of every frame. A reader decompresses only the frames that it wants, and any
zstandard tool can read the whole file.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.chunks import small_batches
from rivulet.llm.common import saved, text_or_empty, work_folder
from rivulet.llm.words import SLICE, word_codec

SKIPPABLE, SEEKABLE, HAS_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
#: Ids take two bytes where the vocabulary allows it.
WIDTHS = {2: np.dtype("<u2"), 4: np.dtype("<u4")}
#: Stands for a missing key in the files.
NO_KEY = -1 << 63


class TokenFileWriter:
    """Writes frames as they come; memory holds one document and the seek table."""

    def __init__(self, out, level: int = 1):
        self.out, self.packer = out, zstandard.ZstdCompressor(level=level)
        self.entries: list[tuple[int, int, int]] = []
        self.keys: list[int] = []

    def _frame(self, data: bytes) -> None:
        packed = self.packer.compress(data)
        self.out.write(packed)
        self.entries.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def add(self, key: int, ids: bytes) -> None:
        self._frame(ids)
        self.keys.append(key)

    def finish(self) -> None:
        self._frame(np.array(self.keys, "<i8").tobytes())
        table = np.array(self.entries, ENTRY).tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + 9) + table
                       + struct.pack("<IBI", len(self.entries), HAS_CHECKSUMS, SEEKABLE))


class TokenFile:
    """Reads single documents from a file: ``keys`` in file order, ``ids(position)``."""

    def __init__(self, source):
        self.source, size = source, source.size()
        source.seek(size - 9)
        frames, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE or flags != HAS_CHECKSUMS:
            raise ValueError("no seek table with checksums at the end of the file")
        source.seek(size - 9 - frames * ENTRY.itemsize)
        self.entries = np.frombuffer(source.read(frames * ENTRY.itemsize), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        self.unpacker = zstandard.ZstdDecompressor()
        self.keys = np.frombuffer(self.ids(frames - 1), "<i8")

    def ids(self, position: int) -> bytes:
        self.source.seek(int(self.starts[position]))
        data = self.unpacker.decompress(self.source.read(int(self.entries["packed"][position])))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.entries["checksum"][position]:
            raise ValueError(f"frame {position} is damaged")
        return data


def write_token_files(docs: DataFrame, model: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Encode ``docs`` and write them in ascending key order, one file for each range of keys.

    ``model`` is the path of a tokenizer whose words don't cross spaces or line feeds.
    ``end_id`` closes each document. Null texts count as empty. Documents without a key come
    first; those with equal keys are ordered by text, so reruns agree. Returns the list of
    files, in order: ``part``, ``path``, ``width`` (bytes of an id), ``docs``,
    ``tokens``. Only files on this list count: a task that was lost may leave others.
    """
    folder = work_folder(docs.sparkSession, "token-files")
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = fs.FileSystem.from_uri(folder)
        codec, part, tokens, writer = word_codec(model), TaskContext.get().partitionId(), 0, None
        path, end = f"{root}/part-{part:06d}-{uuid.uuid4().hex}.tokens", np.array([end_id], codec.type).tobytes()
        for batch in small_batches(batches, "text", SLICE):
            if writer is None:
                target.create_dir(root, recursive=True)
                out = target.open_output_stream(path)
                writer = TokenFileWriter(out)
            ids, places = codec.encode(batch["text"])
            for one, first, last in zip(batch["key"].to_pylist(), places.tolist(), places[1:].tolist()):
                writer.add(one, ids[first:last].tobytes() + end)
            tokens += len(ids) + batch.num_rows
        if writer:
            writer.finish()
            out.close()
            yield pa.RecordBatch.from_pydict({
                "part": [part], "path": [path], "width": [codec.type.itemsize], "docs": [len(writer.keys)], "tokens": [tokens]})

    ordered = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), text_or_empty(text).alias("text"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key", "text")
    files = ordered.mapInArrow(write, "part long, path string, width long, docs long, tokens long")
    return saved(files, "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document in the listed files: ``key``, ``start`` (ids before it in all files),
    ``n_tokens``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers)."""
    folder_of = files.select("path").first()
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    schema = "key long, start long, n_tokens long, ids_crc32 long"
    if folder_of is None:
        return files.sparkSession.createDataFrame([], schema)
    uri = work_folder(files.sparkSession, "token-files")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = fs.FileSystem.from_uri(uri)[0]
        for batch in batches:
            for row in batch.to_pylist():
                with source.open_input_file(row["path"]) as opened:
                    file, start, rows = TokenFile(opened), row["start"], []
                    for position, key in enumerate(file.keys.tolist()):
                        ids = np.frombuffer(file.ids(position), WIDTHS[row["width"]]).astype("<u4")
                        rows.append((key, start, len(ids), zlib.crc32(ids.tobytes())))
                        start += len(ids)
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)],
                                                     ["key", "start", "n_tokens", "ids_crc32"])

    listed = files.withColumn("start", before).select("path", "width", "start")
    rows = listed.repartition(files.count(), "path").mapInArrow(read, schema)
    return rows.withColumn("key", F.when(F.col("key") != NO_KEY, F.col("key")))
