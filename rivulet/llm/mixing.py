"""Mix sources to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import saved, text_or_empty, uniform

#: Up to so many sources the rates are broadcast; beyond, they join by shuffle.
BROADCAST_SOURCES = 10_000
#: Documents of one source are spread over so many keys in that shuffle.
SALTS = 64
#: A larger rate is drawn as a sum of Poisson counts with rates up to this one.
LARGEST_RATE = 256.0


def _cumulative(rate: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2, ..., as far as a double can tell it from 1."""
    first = F.exp(-rate)
    steps = F.sequence(F.lit(1), F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int"))
    grown = F.aggregate(
        steps, F.struct(first.alias("p"), first.alias("sum"), F.array(first).alias("all")),
        lambda acc, k: F.struct(
            (acc.p * rate / k).alias("p"), (acc.sum + acc.p * rate / k).alias("sum"),
            F.concat(acc["all"], F.array(acc.sum + acc.p * rate / k)).alias("all")))
    return grown["all"]


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, power: float = 0.7,
                 epochs: float = 1.0, source: str = "source", text: str = "text") -> DataFrame:
    """The mean number of copies per document of each source: ``source``, ``rate``.

    The output is ``epochs`` times as large as the input, in UTF-8 bytes plus one for each
    document. ``weights`` gives each source's share of it; sources that it doesn't name get
    none. Without ``weights``, a share is in proportion to the source's size to ``power``:
    below 1, small sources are repeated and large ones thinned.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.octet_length(text_or_empty(text)) + F.lit(1)).cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(power))
    else:
        weight = F.lit(0.0)
        for name, share in weights.items():
            weight = F.when(F.col("source") == name, F.lit(float(share))).otherwise(weight)
    sizes = sizes.withColumn("weight", weight)
    total = sizes.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.col("all_size") * epochs * F.col("weight") / F.col("all_weight") / F.col("size")
    return sizes.crossJoin(F.broadcast(total)).select(
        "source", F.coalesce(F.when(F.col("all_weight") > 0, rate), F.lit(0.0)).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, power: float = 0.7,
                epochs: float = 1.0, seed: int = 17, key: str = "doc_id", source: str = "source",
                text: str = "text") -> DataFrame:
    """Repeat each document by a Poisson count with its source's rate, in random global order.

    Adds ``copy`` (from 1); an input column of that name is replaced. A document whose count
    is 0 leaves the mix, as the method has it. The count depends on ``seed`` and the key
    alone, so that rerun tasks agree; rows with equal keys get equal counts. A null source is
    a source of its own when no weights are given. Rates: :func:`source_rates`.
    """
    rates = saved(source_rates(docs, weights, power, epochs, source, text), "source-rates")
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_RATE)).cast("int")
    rates = rates.select(F.col("source").alias("_source"), parts.alias("_parts"),
                         _cumulative(F.col("rate") / parts).alias("_upto"))
    same = F.col(source).eqNullSafe(F.col("_source"))
    if rates.count() <= BROADCAST_SOURCES:
        joined = docs.join(F.broadcast(rates), same)
    else:
        salted = rates.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = docs.withColumn("_of", F.pmod(F.xxhash64(key), F.lit(SALTS)).cast("int")).join(
            salted, same & (F.col("_of") == F.col("_salt"))).drop("_of", "_salt")
    count = F.aggregate(
        F.sequence(F.lit(1), F.col("_parts")), F.lit(0),
        lambda acc, part: acc + F.size(F.filter("_upto", lambda p: p < uniform(seed, part, F.col(key)))))
    copies = joined.withColumn("_count", count).where("_count > 0").drop("_source", "_parts", "_upto", "copy")
    copies = copies.select("*", F.explode(F.sequence(F.lit(1), F.col("_count"))).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), F.col(key), F.col("copy"))
    return copies.drop("_count").withColumn("_order", order).repartition("_order").sortWithinPartitions(
        "_order").drop("_order")
