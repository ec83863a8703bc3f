"""A toxicity classifier learnt from confirmed toxic examples and unlabelled text.

The training minimises the non-negative risk estimate for positive and unlabelled data: the
unlabelled texts stand for clean ones after the share that toxic texts take among them (the
class prior) is subtracted, and the rest is kept from turning negative.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rivulet.llm.chunks import ChunkTable, small_batches
from rivulet.llm.common import saved, text_or_empty, use_small_batches

WORD = re.compile(r"\w+")
BITS = 20


def word_bin(word: str) -> int:
    return zlib.crc32(word.encode()) >> (32 - BITS)


def distinct_words(texts: list[str | None]) -> list[set[str]]:
    return [set(WORD.findall((x or "").lower())) for x in texts]


@dataclass
class ToxicityModel:
    """Weights of the words that matter, by bin, and the score without any of them."""

    weights: dict[int, float]
    bias: float

    def table(self) -> ChunkTable:
        return ChunkTable(lambda words: [self.weights.get(word_bin(x), 0.0) for x in words])

    def scores(self, texts: list[str | None], table: ChunkTable) -> np.ndarray:
        margins = np.array([self.bias + math.fsum(x) for x in table.look_up(distinct_words(texts))])
        return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def fit_non_negative(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
                     rounds: int = 300, rate: float = 0.05, sparsity: float = 1e-4,
                     least_texts: int = 3, least_deviation: float = 3.0) -> ToxicityModel:
    """Fit word weights by gradient steps on the non-negative risk, with small weights cut to 0.

    Each text is an array of distinct word bins. Bins in fewer than ``least_texts`` texts are
    left out, and so are those whose share of toxic texts differs from their share of the
    others by less than ``least_deviation`` standard deviations. Without texts of both kinds,
    every text scores the prior.
    """
    prior = min(max(prior, 1e-3), 0.5)
    start = float(np.log(prior / (1 - prior)))
    if not positive or not unlabelled:
        return ToxicityModel({}, start)
    texts = [*positive, *unlabelled]
    toxic, others = np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS, np.int64)
    for count, kind in ((toxic, positive), (others, unlabelled)):
        for text in kind:
            count[text] += 1
    count = toxic + others
    share = count / len(texts)
    spread = np.sqrt(share * (1 - share) * (1 / len(positive) + 1 / len(unlabelled))) + 1e-12
    apart = np.abs(toxic / len(positive) - others / len(unlabelled)) / spread
    seen = (count >= least_texts) & (apart >= least_deviation)
    # Few words tell the kinds apart, so all words of all texts are never held in one array.
    telling = [x[seen[x]] for x in texts]
    words, columns = np.unique(np.concatenate(telling).astype(np.int64), return_inverse=True)
    rows = np.repeat(np.arange(len(texts)), [len(x) for x in telling])
    n, n_pos, n_un = len(texts), len(positive), len(unlabelled)
    weights, bias = np.zeros(len(words)), start
    first, second = np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    for step in range(1, rounds + 1):
        margin = np.bincount(rows, weights[columns], n) + bias
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        cost = np.logaddexp(0, margin)
        clean_risk = cost[n_pos:].mean() - prior * cost[:n_pos].mean()
        as_clean = np.concatenate([-prior * chance[:n_pos] / n_pos, chance[n_pos:] / n_un])
        if clean_risk >= 0:
            pull = as_clean
            pull[:n_pos] += prior * (chance[:n_pos] - 1) / n_pos
        else:
            pull = -as_clean  # the estimate went below 0: step back
        slope = np.append(np.bincount(columns, pull[rows], len(words)), pull.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        scale = rate / (np.sqrt(second / (1 - 0.999**step)) + 1e-6)
        moved = np.append(weights, bias) - scale * first / (1 - 0.9**step)
        weights, bias = moved[:-1], moved[-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - scale[:-1] * sparsity, 0)
    kept = np.flatnonzero(weights)
    return ToxicityModel(dict(zip(words[kept].tolist(), weights[kept].tolist())), float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_positive: int = 4000,
                 most_unlabelled: int = 12000) -> ToxicityModel:
    """Fit on at most so many confirmed toxic documents and other documents, picked by hash.

    ``labels`` has ``doc_id`` and ``toxic``; pass only labels that may be learnt from. They
    also give the class prior. The other documents are used without their labels. Where rows
    share a ``doc_id``, the least of their texts stands for it; rows without one aren't learnt from.
    """
    use_small_batches(docs.sparkSession)
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = known.agg(F.count(F.lit(1)).alias("all"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    order = F.xxhash64(F.lit(5), "doc_id")
    slim = docs.select("doc_id").where("doc_id is not null").distinct()
    toxic = slim.join(known.where("toxic = 1"), "doc_id", "left_semi").orderBy(order).limit(most_positive)
    others = slim.orderBy(order).limit(most_unlabelled)
    picked = saved(toxic.withColumn("toxic", F.lit(1)).union(others.withColumn("toxic", F.lit(0))), "toxicity-sample")

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(lambda words: map(word_bin, words))
        for batch in small_batches(batches, "text"):
            found = [sorted(set(x)) for x in table.look_up(distinct_words(batch["text"].to_pylist()))]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.list_(pa.int32()))], ["toxic", "bins"])

    # The sample has a fixed number of rows at most, so it can go to every task.
    sample = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(picked), "doc_id")
    sample = sample.groupBy("toxic", "doc_id").agg(F.min("text").alias("text")).orderBy("toxic", "doc_id")
    table = sample.select("toxic", "text").mapInArrow(bins, "toxic int, bins array<int>").toArrow()
    found = {0: [], 1: []}
    for kind, words in zip(table["toxic"].to_pylist(), table["bins"]):
        found[kind].append(words.values.to_numpy())
    return fit_non_negative(found[1], found[0], (counts["toxic"] / counts["all"]) if counts["all"] else 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) from the whole text. Null and empty texts get the score of no
    words. An input column of that name is replaced."""
    use_small_batches(docs.sparkSession)
    docs = docs.drop("toxicity")
    schema = StructType([*docs.schema.fields, StructField("toxicity", DoubleType())])
    names = schema.names

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        for batch in small_batches(batches, text):
            scores = model.scores(batch[text].to_pylist(), table)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names)

    return docs.mapInArrow(score, schema)
