"""Remove long byte strings that occurred before, anywhere in a corpus.

Each 100-byte string belongs to the rarest-looking 24 bytes in it, its anchor, so equal
strings have equal anchors, and neighbouring strings mostly share one. A run of strings that
looks like an earlier one as a whole, by hash, repeats it. Runs that share only their anchor
with a different run are cut into parts at fixed distances from it, which are compared in the
same way by all bytes that their strings have in common. What then still differs from a part
like it is compared string by string. In each case a string goes only once its bytes were
compared with those of an earlier occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.byte_hashes import BASES, PrefixHashes, window_minima
from rivulet.llm.chunks import small_batches
from rivulet.llm.common import likely_in, saved, text_or_empty, told_apart

LENGTH, ANCHOR = 100, 24
#: Texts are hashed in slices of about so many bytes, so long ones need no more memory.
SLICE = 2 << 20
#: The most strings in a part of a run.
PART = 16


def anchor_hashes(hashes: PrefixHashes) -> np.ndarray:
    """How rare the ``ANCHOR`` bytes from each place on look: the least hash is the rarest."""
    grams = hashes.of(slice(0, len(hashes.sums) - ANCHOR), slice(ANCHOR, None)) * BASES[1]
    return grams ^ (grams >> np.uint64(29))


def anchored_runs(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of ``LENGTH``-byte strings with the same anchor, in texts that lie end to end.

    Returns the text, the first string's offset in it, the number of strings, and hashes of
    the anchor and of all bytes that the run covers.
    """
    begins = np.cumsum(lengths) - lengths
    stops = begins + lengths - LENGTH + 1
    whole = lengths >= LENGTH
    if not whole.any():
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    grams = anchor_hashes(PrefixHashes(data))
    least = window_minima(grams, LENGTH - ANCHOR + 1)
    first = np.ones(len(least), bool)
    # The anchor changes with the least hash, or once its own place has been left.
    first[1:] = (least[1:] != least[:-1]) | (grams[:len(least) - 1] == least[:-1])
    edges = np.zeros(len(least) + 1, np.int64)
    np.add.at(edges, begins[whole], 1)
    np.add.at(edges, stops[whole], -1)
    first[begins[whole]] = True
    start = np.flatnonzero(first & (np.cumsum(edges[:-1]) > 0))
    text = np.searchsorted(begins, start, "right") - 1
    end = np.minimum(np.append(start[1:], len(data)), stops[text])
    cover = PrefixHashes(data, BASES[1]).of(start, end + LENGTH - 1)
    return text, start - begins[text], end - start, least[start], cover


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, list]]:
    """Ids, offsets and bytes of slices of the texts. Every string lies in exactly one slice."""
    held, size = [], 0
    for batch in batches:
        for one, text in zip(batch["id"].to_pylist(), batch["text"].cast(pa.binary())):
            data = memoryview(text.as_buffer())
            for at in range(0, max(0, len(data) - LENGTH + 1), SLICE):
                held.append((one, at, data[at:at + SLICE + LENGTH - 1]))
                size += len(held[-1][2])
                if size >= SLICE:
                    yield tuple(zip(*held))
                    held, size = [], 0
    if held:
        yield tuple(zip(*held))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, offsets, parts in _slices(batches):
        data, lengths = np.frombuffer(b"".join(parts), np.uint8), np.array([len(x) for x in parts], np.int64)
        text, start, count, anchor, cover = anchored_runs(data, lengths)
        place = start + (np.cumsum(lengths) - lengths)[text]
        doc, start = np.array(ids, np.int64)[text], start + np.array(offsets, np.int64)[text]
        order = np.lexsort((start, doc, cover, anchor))
        one, two = order[:-1], order[1:]
        alike = (anchor[one] == anchor[two]) & (cover[one] == cover[two]) & (count[one] == count[two])
        one, two = one[alike], two[alike]
        # A run covers fewer than two strings' length, so its first and last string hold all bytes.
        strings, same = np.lib.stride_tricks.sliding_window_view(data, LENGTH), np.zeros(len(one), bool)
        for part in np.array_split(np.arange(len(one)), len(one) // 50_000 + 1):
            a, b, last = place[one[part]], place[two[part]], count[one[part]] - 1
            same[part] = (strings[a] == strings[b]).all(1) & (strings[a + last] == strings[b + last]).all(1)
        again = np.zeros(len(order), bool)
        again[two[same]] = True
        # Runs already known to repeat need no group; any key spreads them.
        anchor = np.where(again, cover + start.astype(np.uint64) * BASES[0] + text.astype(np.uint64), anchor)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
            doc, start.astype(np.int32), count.astype(np.int32), anchor.view(np.int64), cover.view(np.int64), again)],
            ["id", "start", "count", "anchor", "cover", "again"])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs cut into parts of ``PART`` strings at most, equally far from their anchors. A
    part's own anchor is a hash of the bytes that all strings of a whole part would share."""
    width = min(PART, LENGTH - ANCHOR + 1)
    for batch in small_batches(batches, "piece", SLICE):
        pieces, count = batch["piece"].to_pylist(), batch["count"].to_numpy()
        data, lengths = np.frombuffer(b"".join(pieces), np.uint8), np.array([len(x) for x in pieces], np.int64)
        begins, hashes = np.cumsum(lengths) - lengths, PrefixHashes(data)
        grams = anchor_hashes(hashes)
        found = np.flatnonzero(grams == np.repeat(batch["anchor"].to_numpy().view(np.uint64), lengths)[:len(grams)])
        anchor = found[np.searchsorted(found, begins)]
        # The first string lies furthest ahead of the anchor.
        far, near = (anchor - begins) // width, (anchor - begins - count + 1) // width
        parts = far - near + 1
        run = np.repeat(np.arange(len(count)), parts)
        number = far[run] - np.arange(len(run)) + np.repeat(np.cumsum(parts) - parts, parts)
        last = anchor[run] - number * width
        first = np.maximum(last - width + 1, begins[run])
        shared = hashes.of(last, last - width + 1 + LENGTH) * BASES[1] + number.astype(np.uint64)
        last = np.minimum(last, (begins + count - 1)[run])
        cover = PrefixHashes(data, BASES[1]).of(first, last + LENGTH)
        yield pa.RecordBatch.from_arrays([
            batch["id"].take(pa.array(run)), pa.array((batch["start"].to_numpy()[run] + first - begins[run]).astype(np.int32)),
            pa.array((last - first + 1).astype(np.int32)), pa.array(shared.view(np.int64)), pa.array(cover.view(np.int64))],
            ["id", "start", "count", "anchor", "cover"])


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of the parts, with two hashes of its bytes."""
    for batch in small_batches(batches, "piece", SLICE):
        pieces, count = batch["piece"].to_pylist(), batch["count"].to_numpy()
        data = np.frombuffer(b"".join(pieces), np.uint8)
        run = np.repeat(np.arange(len(count)), count)
        step = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
        place = np.cumsum([0, *map(len, pieces)])[:-1][run] + step
        yield pa.RecordBatch.from_arrays([
            batch["id"].take(pa.array(run)), pa.array((batch["start"].to_numpy()[run] + step).astype(np.int32)),
            *(pa.array(PrefixHashes(data, base).of(place, place + LENGTH).view(np.int64)) for base in BASES)],
            ["id", "start", "one", "two"])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring strings whose sources are neighbours too make one row."""
    for batch in batches:
        one, start, count, source, origin = (x.to_numpy() for x in batch.columns)
        shift = np.where(origin < 0, -1 << 40, start.astype(np.int64) - origin)
        new = np.ones(len(one), bool)
        new[1:] = (start[1:] != start[:-1] + count[:-1]) | (shift[1:] != shift[:-1]) | (
            one[1:] != one[:-1]) | (source[1:] != source[:-1])
        first = np.flatnonzero(new)
        total = np.add.reduceat(count, first) if len(first) else count
        yield pa.RecordBatch.from_arrays([
            pa.array(x) for x in (one[first], start[first], total.astype(np.int32), source[first], origin[first])],
            batch.schema.names)


def confirmed(text: bytes, start: int, count: int, source: bytes | None) -> list[tuple[int, int]]:
    """Where bytes of ``text`` are covered by those of the ``count`` strings from ``start`` on
    that equal the strings of ``source``; without a source all were compared before."""
    end = start + count + LENGTH - 1
    if source is None or text[start:end] == source:
        return [(start, end)]
    own, other = (np.frombuffer(x, np.uint8) for x in (text[start:end], source))
    wrong = np.append(0, np.cumsum(own != other))
    equal = np.flatnonzero(wrong[LENGTH:] == wrong[:-LENGTH]) + start
    return [(int(x), int(x) + LENGTH) for x in equal]


def _cut(batches: Iterator[pa.RecordBatch], whole_characters: bool) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        rows = []
        for text, spans in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"]):
            cuts: list[list[int]] = []
            for begin, end in sorted(x for span in spans.as_py() or [] for x in confirmed(text, **span)):
                while whole_characters and begin and text[begin] & 0xC0 == 0x80:
                    begin -= 1
                while whole_characters and end < len(text) and text[end] & 0xC0 == 0x80:
                    end += 1
                if cuts and begin <= cuts[-1][1]:
                    cuts[-1][1] = max(end, cuts[-1][1])
                else:
                    cuts.append([begin, end])
            kept = b"".join(text[a:b] for a, b in zip([0, *(x[1] for x in cuts)], [*(x[0] for x in cuts), len(text)]))
            rows.append((kept, len(text), len(text) - len(kept), len(cuts)))
        kept, *numbers = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [batch["key"], pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in numbers)],
            ["key", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", whole_characters: bool = False) -> DataFrame:
    """Cut every byte that lies in a 100-byte string which also starts earlier in the corpus.

    Earlier means in a document with a smaller key, or further ahead in the same one. Texts
    count as UTF-8 bytes, null ones as empty; strings never cross documents and are judged
    on the input. Returns the key, ``kept`` (binary), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (removed runs of bytes). Other columns are ignored.

    Every row is a document of its own. Of rows with equal keys, one has the key's place in
    the order; the others come after all usual keys, as do rows without a key.

    With ``whole_characters``, a character that would be cut in part goes as a whole, so
    ``kept`` is valid UTF-8.
    """
    slim = told_apart(docs.select(F.col(key).cast("long").alias("key"), text_or_empty(text).alias("text")), "key", "text")
    slim = slim.select(F.col("row_id").alias("id"), "key", "text")
    runs = slim.mapInArrow(_runs, "id long, start int, count int, anchor long, cover long, again boolean")
    before = lambda column, ordered: F.lag(column).over(ordered)

    def judged(runs: DataFrame, name: str) -> DataFrame:
        """The runs that repeat an earlier one, with its place, and those that differ from another
        with their anchor. Only the latter keep the anchor."""
        group = Window.partitionBy("anchor")
        ordered = group.orderBy("cover", "id", "start")
        known = F.coalesce(before("cover", ordered) == F.col("cover"), F.lit(False))
        runs = runs.select(
            "*", known.alias("known"), before("id", ordered).alias("previous"), before("start", ordered).alias("place"),
            F.min("cover").over(group).alias("low"), F.max("cover").over(group).alias("high"))
        # A repeat's source is the occurrence before it, so no text is the source of many. An
        # origin below 0 means that the bytes were compared already.
        return saved(runs.where("again or low < high or known").select(
            "id", "start", "count", F.when(~F.col("again") & ~F.col("known"), F.col("anchor")).alias("anchor"),
            F.when(F.col("known"), F.col("previous")).otherwise(0).alias("source"),
            F.when(F.col("known"), F.col("place")).otherwise(-1).alias("origin")), name)

    def pieces(wanted: DataFrame, key: str, start: str) -> DataFrame:
        texts = likely_in(slim.select(F.col("id").alias(key), "text"), wanted, key)
        piece = F.substring(F.col("text").cast("binary"), F.col(start) + 1, F.col("count") + LENGTH - 1)
        return wanted.join(texts, key).select(*wanted.columns, piece.alias("piece"))

    claim, place = ["id", "start", "count", "source", "origin"], ["id", "start", "count", "anchor"]
    runs = judged(runs, "runs")
    parts = pieces(runs.where("anchor is not null").select(place), "id", "start").mapInArrow(
        _parts, "id long, start int, count int, anchor long, cover long")
    parts = judged(parts.withColumn("again", F.lit(False)), "run-parts")
    strings = pieces(parts.where("anchor is not null").select(place), "id", "start").mapInArrow(
        _single_strings, "id long, start int, one long, two long")
    ordered = Window.partitionBy("one", "two").orderBy("id", "start")
    strings = strings.select("id", "start", F.lit(1).alias("count"), before("id", ordered).alias("source"),
                             before("start", ordered).alias("origin")).where("source is not null")
    found = runs.union(parts).where("anchor is null").select(claim).union(strings)
    found = saved(found.repartition("id").sortWithinPartitions("id", "start").mapInArrow(
        _joined, "id long, start int, count int, source long, origin int"), "repeats")
    checked = pieces(found.where("origin >= 0"), "source", "origin").union(
        found.where("origin < 0").select(*claim, F.lit(None).cast("binary")))
    spans = checked.groupBy("id").agg(F.collect_list(F.struct("start", "count", F.col("piece").alias("source"))).alias("spans"))
    # Texts without repeats stay where they are.
    schema = "key long, kept binary, n_bytes long, n_removed long, n_spans long"
    cut = likely_in(slim, found, "id").join(spans, "id", "left").mapInArrow(partial(_cut, whole_characters=whole_characters), schema)
    none = F.lit(0).cast("long")
    whole = likely_in(slim, found, "id", others=True).select(
        "key", F.col("text").cast("binary").alias("kept"), F.octet_length("text").cast("long").alias("n_bytes"),
        none.alias("n_removed"), none.alias("n_spans"))
    return cut.union(whole).withColumnRenamed("key", key)
