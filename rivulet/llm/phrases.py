"""Phrases that occur often as a whole, by dynamic itemset counting.

Texts are scanned shard by shard, round and round. Counting of a phrase starts as soon as both
of its longest parts are known to be frequent, wherever the scan is by then, and ends after one
full cycle. Its count is then exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.byte_hashes import PrefixHashes
from rivulet.llm.chunks import small_batches
from rivulet.llm.common import saved, use_small_batches

WORD, BETWEEN, BREAK = 0, 1, 2
#: What each byte is: part of a word, white space between words, or an end of a piece of text.
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = BETWEEN
KIND[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
ENDS = re.compile("[.,;:!?\n\x0b\x0c\r]")
#: Characters of text that a task counts at once, and rows that leave it together.
SLICE, ROWS = 1 << 21, 1 << 15
LOWER = np.array([x + 32 if 65 <= x <= 90 else x for x in range(256)], np.uint8)
STEP = np.uint64(0x9E3779B97F4A7C15)
COUNTS = "lang string, phrase string, words int, since int, count long"


def words_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts in order, lower-cased, and the number of the piece each lies in."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "\n")[0]
    data = np.frombuffer(joined.as_buffer() or b"", np.uint8)
    kind = KIND[data]
    inside = kind == WORD
    starts = np.flatnonzero(inside & np.append(True, ~inside[:-1])) if len(data) else np.zeros(0, np.int64)
    offsets = np.append(np.cumsum(inside, dtype=np.int32)[starts] - 1, inside.sum()).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(LOWER[data[inside]]))
    return words.dictionary_encode(), np.cumsum(kind == BREAK, dtype=np.int32)[starts]


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts as they are, but for one text longer than ``SLICE``: its pieces, in slices of
    about that size."""
    if len(texts) > 1 or not len(texts) or len(text := texts[0].as_py()) <= SLICE:
        yield texts
        return
    start = 0
    while start < len(text):
        found = ENDS.search(text, start + SLICE)
        end = found.end() if found else len(text)
        yield pa.array([text[start:end]])
        start = end


def string_hashes(strings: pa.Array) -> np.ndarray:
    strings = pa.concat_arrays([strings])
    offsets = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset:strings.offset + len(strings) + 1]
    return PrefixHashes(np.frombuffer(strings.buffers()[2] or b"", np.uint8)[:offsets[-1]]).of(offsets[:-1], offsets[1:])


def longer(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word at their end."""
    mixed = (hashes ^ following) * STEP
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + following


def place(hashes: np.ndarray, places: int) -> np.ndarray:
    """A number below ``places``, a power of 2, for each hash."""
    return ((hashes * STEP) >> np.uint64(65 - places.bit_length())).astype(np.int64)


def distinct(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct row of the columns (codes from 0 on) occurs first, and how often it does."""
    key, size = columns[0].astype(np.int64), int(columns[0].max()) + 1
    for column in columns[1:]:
        width = int(column.max()) + 1
        if size * width >= 1 << 62:
            values, key = np.unique(key, return_inverse=True)
            size = len(values)
        key, size = key * width + column, size * width
    return np.unique(key, return_index=True, return_counts=True)[1:]


def counted(texts: pa.Array, lang: str, since: np.ndarray, step: int, cycle: int, most: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that are due at ``step``. ``since`` has, by place, the step from
    which longer phrases may build on a frequent one; 0 stands for none."""
    coded, pieces = words_of(texts)
    if not len(coded):
        return
    codes, names = coded.indices.to_numpy(), coded.dictionary
    own = string_hashes(names)
    first = longer(string_hashes(pa.array([lang])), own)

    def rows(phrases: pa.Array, words: int, started: np.ndarray | int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        n = len(phrases)
        made = pa.RecordBatch.from_arrays([
            pa.array([lang]).take(pa.array(np.zeros(n, np.int32))), phrases, pa.array(np.full(n, words, np.int32)),
            pa.array(np.broadcast_to(np.int32(started), n)), pa.array(counts, pa.int64())], ["lang", "phrase", "words", "since", "count"])
        return (made.slice(k, ROWS) for k in range(0, n, ROWS))

    if step <= cycle:
        yield from rows(names, 1, 1, np.bincount(codes, minlength=len(names)))
        yield from rows(pa.array([""]), 0, 1, np.array([len(codes)]))
    # For the phrase that begins at each place: its hash, and since when longer ones build on it.
    at, hashes, base = np.arange(len(codes)), first[codes], since[place(first, len(since))][codes]
    for words in range(2, most + 1):
        both = np.flatnonzero((base[:-1] > 0) & (base[1:] > 0) & (at[1:] == at[:-1] + 1))
        both = both[pieces[at[both]] == pieces[at[both] + words - 1]]
        started = np.maximum(base[both], base[both + 1])
        at, hashes = at[both], longer(hashes[both], own[codes[at[both] + words - 1]])
        due = np.flatnonzero(started + cycle > step)
        if len(due):
            columns = [codes[at[due] + k] for k in range(words)]
            index, counts = distinct(columns)
            phrases = pc.binary_join_element_wise(*(names.take(pa.array(c[index])) for c in columns), " ")
            yield from rows(phrases, words, started[due][index], counts)
        known = since[place(hashes, len(since))]
        base = np.where(known > 0, np.maximum(known, started), 0)


def phrase_places(phrases: DataFrame, size: int) -> np.ndarray:
    """The places of all ``phrases``, gathered as a bit map of fixed size."""
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = pc.split_pattern(batch["phrase"], " ")
            hashes, words = string_hashes(batch["lang"]), string_hashes(split.flatten())
            starts, lengths = split.offsets.to_numpy()[:-1] - split.offsets[0].as_py(), pc.list_value_length(split).to_numpy()
            for k in range(lengths.max(initial=0)):
                more = lengths > k
                hashes[more] = longer(hashes[more], words[starts[more] + k])
            found = place(hashes, size)
            yield pa.RecordBatch.from_arrays([pa.array(found >> 6), pa.array(np.int64(1) << (found & 63))], ["word", "bits"])

    marks = phrases.select("lang", "phrase").mapInArrow(marked, "word long, bits long").groupBy("word").agg(F.bit_or("bits")).toArrow()
    bits = np.zeros(size >> 6, np.int64)
    bits[marks[0].to_numpy()] = marks[1].to_numpy()
    return np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))


def frequent_phrases(docs: DataFrame, least: int = 30, most: int = 4, shards: int = 2, places: int = 1 << 25,
                     lang: str = "lang", text: str = "text") -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``count`` of all phrases of up to ``most`` words that
    occur ``least`` times or more in their language, single words included.

    The empty phrase (0 words) has the number of all words. Phrases don't cross ``.,;:!?`` or
    line breaks; A to Z are lower-cased. A null text counts as empty, a null language as ``und``.

    Each task gets a table with one byte for each of ``places``, a power of 2, that says which
    phrases are frequent. Phrases that share a place with a frequent one are counted needlessly,
    so a larger table saves work; the counts are exact with any.
    """
    use_small_batches(docs.sparkSession)
    texts = saved(docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text")).where(
        "text is not null"), "phrase-texts")
    spark, files = docs.sparkSession, sorted(texts.inputFiles())
    parts = [files[k::shards] for k in range(min(shards, len(files)))]
    since, found, step, last_news = np.zeros(places, np.uint8), None, 0, 0
    while step < last_news + len(parts):
        step += 1
        table = spark.sparkContext.broadcast(since)

        def scan(batches: Iterator[pa.RecordBatch], step: int = step, table=table) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, "text", SLICE):
                for one in pc.unique(batch["lang"]).to_pylist():
                    for chosen in slices(batch["text"].filter(pc.equal(batch["lang"], one))):
                        yield from counted(chosen, one, table.value, step, len(parts), most)

        counts = spark.read.schema(texts.schema).parquet(*parts[(step - 1) % len(parts)]).mapInArrow(scan, COUNTS)
        counts = counts if found is None else found.union(counts)
        counts = counts.groupBy("lang", "phrase").agg(
            F.max("words").alias("words"), F.max("since").alias("since"), F.sum("count").alias("count"))
        # Phrases that have had their cycle and aren't frequent are done with.
        found = saved(counts.where((F.col("count") >= least) | (F.col("words") == 0) | (F.col("since") + len(parts) - 1 > step)), "phrase-counts")
        reached = phrase_places(found.where((F.col("count") >= least) & F.col("words").between(1, most - 1)), places)
        fresh = reached[since[reached] == 0]
        table.destroy()
        if len(fresh):
            since, last_news = since.copy(), step
            since[fresh] = step + 1
    if found is None:
        return spark.createDataFrame([], COUNTS).drop("since")
    return found.drop("since")


#: Copies of the counts, so that phrases with the same frequent word meet in several tasks.
SALTS = 8


def collocations(phrases: DataFrame, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    ``phrases`` come from :func:`frequent_phrases`. A phrase with count ``a`` is cut in two where
    its score, 2000000 a / (l + r) for parts with the counts ``l`` and ``r``, is lowest. Phrases
    inside a longer one that has ``covered_percent`` of their count or more are left out.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words) and ``score``.
    """
    def part(first: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice("parts", first, length), " ")

    counts = phrases.where("words > 0").select("lang", F.col("phrase").alias("part"), "count")
    # These tables grow with the vocabulary and are far larger than their files, by which Spark
    # would choose to broadcast them. Merge joins keep them out of the driver's memory.
    counts = counts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))).hint("merge")
    whole = phrases.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"), F.split("phrase", " ").alias("parts"))
    cuts = whole.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"),
        F.pmod(F.xxhash64("phrase"), F.lit(SALTS)).cast("int").alias("salt"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", "salt", F.col("part").alias(side), F.col("count").alias(name)), ["lang", "salt", side])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = whole.where("words > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1))).withColumn(
        "first", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
    inner = inner.groupBy("lang", part(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    left = scored.join(inner.hint("merge"), ["lang", "phrase"], "left").where(
        F.expr(f"longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {covered_percent}"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(phrases.where("words = 0").select("lang", F.col("count").alias("n")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
