"""Arrow batches of texts, cut so that a task's memory does not depend on text length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES = 4 << 20


def by_bytes(batches: Iterable[pa.RecordBatch], column: int = 1,
             most: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold about ``most`` bytes; a longer text stands alone.

    For a column of lists, ``most`` counts their elements.
    """
    for batch in batches:
        length = pc.list_value_length if pa.types.is_list(batch.column(column).type) else pc.binary_length
        sizes = pc.fill_null(pc.cast(length(batch.column(column)), pa.int64()), 0)
        group = np.cumsum(sizes.to_numpy(zero_copy_only=False)) // most
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def texts(batch: pa.RecordBatch, column: int = 1) -> list[str]:
    """The texts of a batch; a null text counts as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]
