"""Near-duplicate texts by order MinHash.

A text is a sequence of shingles of five words, each labelled with how often it occurred
before in the text. A sketch takes the three shingles with the least hashes and keeps their
order in the text, so that it is sensitive to moved passages, as edit similarity is. Texts
that share a sketch are aligned, and linked where the alignment confirms them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.chunks import small_batches, whole_groups
from rivulet.llm.common import join_spread, likely_in, saved, text_or_empty, told_apart, use_small_batches, with_keys
from rivulet.llm.components import connected

SHINGLE, SKETCHES, PICKS, SIMILARITY = 5, 16, 3, 0.8
#: A task compares the texts of at most two blocks of about this size.
BLOCK = 500
ODD, OTHER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: The low bits of a hash give way to the shingle's position, so a minimum tells where it is.
PLACE = np.uint64((1 << 24) - 1)
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def words_of(text: Column) -> Column:
    """Hashes of a text's words: runs of letters, marks and digits, without regard to case."""
    return F.transform(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), ""), lambda w: F.xxhash64(w))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * ODD
    return x ^ (x >> np.uint64(29))


def shingles(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of texts that lie end to end, and how many each text has.

    A text of fewer than five words, but one at least, is one shingle.
    """
    counts = np.where(lengths >= SHINGLE, lengths - SHINGLE + 1, np.minimum(lengths, 1))
    begins = np.cumsum(lengths) - lengths
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at, left = np.repeat(begins, counts) + place, np.repeat(lengths, counts) - place
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    found = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        found = found * OTHER + np.where(left > k, padded[at + k], np.uint64(0))
    return mixed(found), counts


def sketch(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For texts of one word at least: a 128-bit digest of each whole sequence, and its sketches."""
    found, counts = shingles(words, lengths)
    begins = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    place = (np.arange(len(found)) - np.repeat(begins, counts)).astype(np.uint64)
    digest = np.stack([np.add.reduceat(mixed(found + place * k), begins) for k in (ODD, OTHER)], 1)
    own = mixed(found + owner * OTHER)
    order = np.argsort(own, kind="stable")
    first = np.append(True, own[order][1:] != own[order][:-1])
    rank = np.arange(len(own))
    earlier = np.empty(len(own), np.uint64)
    earlier[order] = rank - np.maximum.accumulate(np.where(first, rank, 0))
    labelled = mixed(found + earlier * OTHER)
    short = np.minimum(place, PLACE)
    out = np.empty((len(counts), SKETCHES), np.uint64)
    for k in range(SKETCHES):
        value = (labelled ^ mixed(np.array([k + 1], np.uint64))) * ODD
        value = ((value ^ (value >> np.uint64(32))) & ~PLACE) | short
        picks = []
        for _ in range(PICKS):
            least = np.minimum.reduceat(value, begins)
            spot = begins + (least & PLACE).astype(np.int64)
            picks.append(np.where(least == NONE, len(found), spot))
            value[spot[least != NONE]] = NONE
        chosen = np.append(labelled, np.uint64(0))[np.sort(picks, axis=0)]
        total = np.full(len(counts), k, np.uint64)
        for one in chosen:
            total = mixed(total * OTHER + one)
        out[:, k] = total
    return digest, out


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.diff(column.offsets.to_numpy()).astype(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "words", 1 << 19):
        words, lengths = _flat(batch["words"])
        digest, found = sketch(words, lengths)
        yield pa.RecordBatch.from_arrays([
            batch["id"], *(pa.array(x) for x in digest.astype(np.int64).T),
            pa.array(np.maximum(lengths - SHINGLE + 1, 1)),
            pa.array(list(found.astype(np.int64)), pa.list_(pa.int64()))],
            ["id", "d0", "d1", "size", "sketches"])


def aligned_share(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that an alignment pairs, divided by all: paired ones count once.

    The longest common subsequence, found with one bit for each shingle of ``b``. Shingles
    may pair only within the band that a similarity of ``least`` can need.
    """
    total, same = len(a) + len(b), 0
    width = int(total * (1 - least) / (1 + least)) + 1
    if abs(len(a) - len(b)) > width or not total:
        return 0.0
    for _ in range(2):  # equal beginnings, then equal ends
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        cut = int(differ[0]) if len(differ) else n
        same += cut
        a, b = a[cut:][::-1], b[cut:][::-1]
    places: dict[int, list[int]] = {}
    for k, x in enumerate(b.tolist()):
        places.setdefault(x, []).append(k)
    free = (1 << len(b)) - 1
    everything = free
    for k, x in enumerate(a.tolist()):
        near = 0
        for p in places.get(x, ()):
            if abs(p - k) <= width:
                near |= 1 << p
        if near:
            taken = free & near
            free = ((free + taken) | (free - taken)) & everything
    same += len(b) - free.bit_count()
    return same / (total - same)


def links_within(texts: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links between texts, given as shingles, that join all whose similarity is high enough.

    Texts that earlier links connect aren't compared again. The others are aligned only if
    they have enough shingles in common, wherever those stand.
    """
    sizes = np.array([len(x) for x in texts])
    begins = np.cumsum(sizes) - sizes
    codes = np.unique(np.concatenate(texts), return_inverse=True)[1]
    part = np.arange(len(texts))
    present = np.zeros(codes.max() + 1, bool)
    for a in range(len(texts) - 1):
        if (part == part[a]).all():
            return
        own = codes[begins[a]:begins[a] + sizes[a]]
        present[own] = True
        common = np.minimum(np.add.reduceat(present[codes[begins[a + 1]:]], begins[a + 1:] - begins[a + 1], dtype=np.int64), sizes[a])
        present[own] = False
        # A similarity s needs s / (1 + s) of both texts' shingles in pairs.
        enough = common * (1 + SIMILARITY) >= (sizes[a] + sizes[a + 1:]) * SIMILARITY - 1e-6
        for b in (a + 1 + np.flatnonzero(enough)).tolist():
            if part[a] != part[b] and aligned_share(texts[a], texts[b]) >= SIMILARITY:
                part[part == part[b]] = part[a]
                yield a, b


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in whole_groups(batches, "cell", 100):
        found, counts = shingles(*_flat(batch["words"]))
        texts = np.split(found, np.cumsum(counts)[:-1])
        cells, ids = batch["cell"].to_numpy(), batch["id"].to_numpy()
        begins = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(cells)]
        pairs = [(ids[first + a], ids[first + b]) for first, end in zip(begins, begins[1:])
                 for a, b in links_within(texts[first:end])]
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``class_id`` (the smallest key in its class) and ``kept``.

    A class holds the documents that a chain of links connects. A link means that a
    similarity of 0.8 or more, counted in shingles of five words, was confirmed. Documents
    without a word (null, empty, only signs) are classes of their own. Other columns are
    ignored. Rows with the same key and text count as one document; rows that share a
    key, or have none, but differ in the text are documents of their own.

    Texts with the same words form one entry from the start. Entries that share a sketch are
    compared in one task, or block by block where they are many. Each task gives only as many
    links as it takes to connect its entries.
    """
    use_small_batches(docs.sparkSession)
    rows = told_apart(docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text")), "key", "text")
    slim = rows.where("row_id = first_id").select(F.col("row_id").alias("id"), "text")
    words = slim.select("id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    every = saved(words.mapInArrow(_sketches, "id long, d0 long, d1 long, size long, sketches array<long>"), "sketches")
    entries = saved(every.groupBy("d0", "d1", "size", "sketches").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("n")), "distinct-texts")
    shared = entries.select("id", F.posexplode("sketches").alias("slot", "value"))
    groups = shared.groupBy("slot", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("least"), F.bit_xor(F.xxhash64("id")).alias("ids")).where("n > 1")
    # Many groups hold the same entries; one of them is enough.
    groups = groups.groupBy("n", "least", "ids").agg(F.min(F.struct("slot", "value")).alias("g")).select(
        "g.slot", "g.value", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    members = shared.join(groups, ["slot", "value"])
    own, other = F.pmod(F.xxhash64("id"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = saved(members.withColumn("own", own).withColumn("other", other).select("id", F.xxhash64(
        "slot", "value", F.least("own", "other"), F.greatest("own", "other")).alias("cell")), "sketch-groups")
    # The join with the cells drops the few texts that pass the filter without being in one.
    texts = likely_in(slim, cells, "id").dropDuplicates(["id"])
    compared = cells.join(texts, "id").repartition("cell").select("cell", "id", words_of(F.col("text")).alias("words"))
    links = compared.sortWithinPartitions("cell").mapInArrow(_links, "a long, b long")
    classes = connected(links)

    entry = entries.join(classes, "id", "left").select(
        "d0", "d1", "n", F.coalesce("component", "id").alias("class_id"))
    found = join_spread(every.select("id", "d0", "d1"), entry, ["d0", "d1"], every.count(), "id").select("id", "class_id")
    result = slim.select("id").join(found, "id", "left").select(
        "id", F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce(F.col("class_id") == F.col("id"), F.lit(True)).alias("kept"))
    return with_keys(result, ["id", "class_id"], rows, "key").withColumnRenamed("id", key)
