"""Token ids of a vocabulary whose words end at spaces, with each distinct part encoded once.

Most of the tokenizers library's time goes into normalizing texts and splitting them, not into
the merges. Words of ASCII and Latin-1 letters, digits and signs don't change in ways that
depend on their neighbours, so they are lower-cased and split in bulk, and the library gets
their distinct parts ready for its merges. It encodes all other words from the start.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: How a tokenizer must normalize and split texts for words to be split here.
NORMAL = ["NFC", "Replace", "Lowercase"]
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Words with other characters are left to the library. Special tokens hold vertical bars.
UNUSUAL = "[^!-{}~À-ÖØ-öø-ÿ]"
#: The same split for lower-cased words, one on each line.
PARTS = re.compile("\n|'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9\n]+")
#: Longer texts are encoded in slices of about so many characters.
SLICE = 1 << 23


def byte_letters() -> np.ndarray:
    """The letter that stands for each byte in byte-level vocabularies, line feeds kept."""
    hidden = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    letters = np.arange(256, dtype="<u2")
    letters[hidden] = 256 + np.arange(len(hidden))
    letters[10] = 10
    return letters


class WordCodec:
    """Encodes texts exactly as the tokenizer in the file ``model`` does, without special tokens.

    Ids are little-endian unsigned integers of ``type``, the narrowest that will do. The ids of
    about ``limit`` distinct parts are kept, the most recent ones.
    """

    def __init__(self, model: str, limit: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        with open(model, encoding="utf-8") as file:
            spec = json.load(file)
        self.whole = Tokenizer.from_file(model)
        size = self.whole.get_vocab_size()
        self.type = np.dtype("<u2" if size < 0xFFFF else "<u4")
        self.gap = np.iinfo(self.type).max
        steps = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
        split = [x.get("pattern", {}).get("Regex") for x in (spec["pre_tokenizer"] or {}).get("pretokenizers", [])]
        suffix = spec["model"].get("end_of_word_suffix")
        self.unusual = UNUSUAL if (steps, split) == (NORMAL, [SPLIT, None]) and suffix else "."
        self.ends = np.zeros(size, bool)
        for token, number in spec["model"]["vocab"].items():
            self.ends[number] = bool(suffix) and token.endswith(suffix)
        self.merges = Tokenizer.from_str(json.dumps(spec | {"normalizer": None, "pre_tokenizer": None, "added_tokens": []}))
        self.letters, self.limit = byte_letters(), limit
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _merge(self, parts: list[str]) -> Iterator[bytes]:
        """The ids of parts, in each of which only the last id marks an end."""
        letters = self.letters[np.frombuffer("\n".join(parts).encode(), np.uint8)].tobytes().decode("utf-16-le")
        ids = np.array(self.merges.encode(letters.split("\n"), is_pretokenized=True, add_special_tokens=False).ids, self.type)
        ends, data = ((np.flatnonzero(self.ends[ids]) + 1) * self.type.itemsize).tolist(), ids.tobytes()
        return (data[a:b] for a, b in zip([0, *ends], ends))

    def _split(self, lines: str) -> np.ndarray:
        """The ids of all words in ``lines``, with ``gap`` between words."""
        found = PARTS.findall(lines.lower())
        if len(self.recent) > self.limit:
            self.recent, self.older = {}, self.recent
        fresh = set(found) - self.recent.keys()
        fresh.discard("\n")
        again = fresh & self.older.keys()
        self.recent.update((x, self.older[x]) for x in again)
        if missing := list(fresh - again):
            self.recent.update(zip(missing, self._merge(missing)))
        self.recent["\n"] = self.gap.to_bytes(self.type.itemsize, "little")
        return np.frombuffer(b"".join(map(self.recent.__getitem__, found)), self.type)

    def _distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of distinct words, and where each word's ids start and end."""
        unusual = np.flatnonzero(pc.match_substring_regex(words, self.unusual).to_numpy(zero_copy_only=False))
        others = words.take(pa.array(unusual)).to_pylist()
        if others:
            words = pc.if_else(pc.match_substring_regex(words, self.unusual), "", words)
        lines = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "\n")[0].as_py()
        ids = self._split(lines)
        ends = np.append(np.flatnonzero(ids == self.gap), len(ids))
        starts = np.append(0, ends[:-1] + 1)
        if others:
            more = [x.ids for x in self.whole.encode_batch(others, add_special_tokens=False)]
            edges = len(ids) + np.cumsum([0, *map(len, more)])
            starts[unusual], ends[unusual] = edges[:-1], edges[1:]
            ids = np.concatenate([ids, np.array([i for x in more for i in x], self.type)])
        return ids, starts, ends

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the places between texts. A null text
        counts as empty."""
        if len(texts) == 1 and len(text := texts[0].as_py() or "") > SLICE:
            ids = np.concatenate([self._encode(pa.array([x]))[0] for x in slices(text)])
            return ids, np.array([0, len(ids)])
        return self._encode(texts)

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        if not len(coded):
            return np.zeros(0, self.type), np.zeros(len(texts) + 1, np.int64)
        ids, starts, ends = self._distinct(coded.dictionary)
        codes = coded.indices.to_numpy()
        lengths = (ends - starts)[codes]
        after = np.append(0, np.cumsum(lengths))
        taken = np.arange(after[-1]) + np.repeat(starts[codes] - after[:-1], lengths)
        return ids[taken], after[words.offsets.to_numpy() - words.offsets[0].as_py()]


def slices(text: str) -> Iterator[str]:
    """The text cut after spaces, in slices of ``SLICE`` characters, or more where a word is longer."""
    start = 0
    while start < len(text):
        end = text.find(" ", start + SLICE - 1) + 1 or len(text)
        yield text[start:end]
        start = end


@lru_cache(maxsize=1)
def word_codec(model: str) -> WordCodec:
    """One codec for each Python worker, which keeps its parts between tasks."""
    return WordCodec(model)
