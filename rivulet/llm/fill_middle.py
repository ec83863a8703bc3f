"""Fill-in-the-middle examples: the middle of a text moves behind what follows it.

Texts are split into units (white space and the word after it), and two cuts at unit ends give
a prefix, a middle and a suffix. Each step works on all texts of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rivulet.llm.chunks import small_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A unit ends where white space follows another character.
UNIT_END = r"([^\x20\x09-\x0D])([\x20\x09-\x0D])"


def unused_letter(texts: pa.Array) -> str:
    """A character that none of the texts holds."""
    return next(x for x in map(chr, range(0xE000, 0x110000)) if not pc.any(pc.match_substring(texts, x)).as_py())


def units(texts: pa.Array) -> pa.ListArray:
    """The units of each text; an empty text has none."""
    mark = unused_letter(texts)
    split = pc.split_pattern(pc.replace_substring_regex(texts, UNIT_END, rf"\1{mark}\2"), mark)
    return pc.if_else(pc.equal(texts, ""), pa.scalar([], split.type), split)


def joined(values: pa.Array, parents: np.ndarray, chosen: np.ndarray, texts: int) -> pa.Array:
    """The chosen units of each text, joined again."""
    offsets = np.append(0, np.cumsum(np.bincount(parents[chosen], minlength=texts)))
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values.filter(pa.array(chosen)))
    return pc.binary_join(lists, "")


def rearranged(texts: pa.Array, draws: list[np.ndarray], fim_percent: int, spm_percent: int) -> dict[str, pa.Array]:
    """The columns that ``fill_in_middle`` adds, for texts that are not null."""
    lists = units(texts)
    values, parents = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    counts = pc.list_value_length(lists).to_numpy().astype(np.int64)
    ordinals = np.arange(len(parents)) - (np.cumsum(counts) - counts)[parents]
    cuts = np.sort([draws[0] % (counts + 1), draws[1] % (counts + 1)], axis=0)
    first, second = cuts[:, parents]
    prefix, middle, suffix = (joined(values, parents, chosen, len(texts)) for chosen in (
        ordinals < first, (ordinals >= first) & (ordinals < second), ordinals >= second))
    plain = pc.or_(pc.equal(texts, ""), pc.match_substring_regex(texts, f"{PREFIX}|{SUFFIX}|{MIDDLE}"))
    plain = pc.or_(plain, pa.array(draws[2] % 100 >= fim_percent))
    spm = pa.array(draws[3] % 100 < spm_percent)
    moved = pc.if_else(spm, pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
                       pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, ""))
    none = pa.scalar(None, pa.int64())
    return {"units": pa.array(counts), "form": pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm")),
            "prefix_chars": pc.if_else(plain, none, pc.utf8_length(prefix).cast(pa.int64())),
            "middle_chars": pc.if_else(plain, none, pc.utf8_length(middle).cast(pa.int64())),
            "output": pc.if_else(plain, texts, moved)}


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42,
                   fim_percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """Add ``units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to each document.

    ``fim_percent`` of the texts are rearranged, and ``spm_percent`` of those with the suffix
    first. Cuts and forms depend only on ``seed`` and the key; all rows without a key draw
    alike. A null text counts as empty. Empty texts, and those that hold one of the marks, stay
    as they are (``plain``). Columns of ``docs`` with the names of new ones are replaced.
    """
    added = [StructField("units", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()),
             StructField("middle_chars", LongType()), StructField("output", StringType())]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)])
    rows = docs.select(*(F.col(c) for c in docs.columns if c not in {x.name for x in added} or c in (key, text)),
                       F.coalesce(F.col(text), F.lit("")).alias("_text"), draws.alias("_draws"))
    kept = [f for f in rows.schema if f.name not in {"_text", "_draws", *(x.name for x in added)}]
    schema = StructType([*kept, *added])

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "_text"):
            numbers = pc.list_flatten(batch["_draws"]).to_numpy().reshape(-1, 4).T
            found = rearranged(batch["_text"], list(numbers), fim_percent, spm_percent)
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), *(found[x.name] for x in added)], schema.names)

    return rows.mapInArrow(rearrange, schema)


def restored(form: Column, output: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(
        F.concat(parts[2], parts[3], parts[1]))
