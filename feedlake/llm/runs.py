"""Reading sorted Arrow batches run by run inside one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def slices(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Cut batches wherever an integer key changes; True marks the first slice of a run."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys], axis=1)
        cuts = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            new = last is None or (key[start] != last).any()
            last = key[start]
            yield new, batch.slice(start, end - start)


def runs(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Each run of equal keys as one table."""
    held: list[pa.RecordBatch] = []
    for new, part in slices(batches, keys):
        if new and held:
            yield pa.Table.from_batches(held)
            held = []
        held.append(part)
    if held:
        yield pa.Table.from_batches(held)
