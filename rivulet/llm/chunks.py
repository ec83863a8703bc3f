"""Work done once for each distinct chunk of text, inside a Python task."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class ChunkTable:
    """The results of ``make`` for distinct chunks; ``make`` takes and returns a list.

    Beyond ``limit`` chunks only those that the present texts hold stay, so memory is bounded
    and the results are the same.
    """

    def __init__(self, make: Callable[[list[str]], Iterable], limit: int = 400_000):
        self.make, self.limit, self.known = make, limit, {}

    def look_up(self, texts: Sequence[Collection[str]]) -> list[list]:
        """For each text, given as its chunks, the results in the same order."""
        wanted = set().union(*texts)
        missing = list(wanted - self.known.keys())
        if len(self.known) + len(missing) > self.limit:
            self.known = {x: self.known[x] for x in wanted & self.known.keys()}
        if missing:
            self.known.update(zip(missing, self.make(missing)))
        return [list(map(self.known.__getitem__, chunks)) for chunks in texts]


def small_batches(batches: Iterator[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices with about ``size`` bytes of text, or list items, in
    ``column``; a longer row makes a slice of its own."""
    for batch in batches:
        start = used = 0
        listed = pa.types.is_list(batch[column].type)
        lengths = pc.list_value_length(batch[column]) if listed else pc.binary_length(batch[column])
        for row, length in enumerate(lengths.to_pylist()):
            if row > start and used + (length or 0) > size:
                yield batch.slice(start, row - start)
                start, used = row, 0
            used += length or 0
        if batch.num_rows > start:
            yield batch.slice(start)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.RecordBatch]:
    """Sorted batches joined and cut anew between groups of equal ``key``, each with ``rows``
    rows at least, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) < rows:
            continue
        whole = pa.concat_batches(held)
        keys = whole[key].to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield whole.slice(0, cut)
        held = [whole.slice(cut)]
    if held and sum(x.num_rows for x in held):
        yield pa.concat_batches(held)
