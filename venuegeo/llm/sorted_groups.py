"""Rows that arrive sorted by some key columns, in tables that hold whole groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def group_starts(table: pa.Table | pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Row numbers at which the values of ``keys`` change, with 0."""
    if table.num_rows == 0:
        return np.zeros(0, np.int64)
    fresh = np.zeros(table.num_rows, bool)
    fresh[0] = True
    for key in keys:
        values = table[key].to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) else table[key].to_numpy()
        fresh[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(fresh)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 1 << 16) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows or more, cut only where the ``keys`` change."""
    held: list[pa.Table] = []
    for batch in batches:
        held.append(pa.table(batch))
        if sum(t.num_rows for t in held) >= rows:
            table = pa.concat_tables(held).combine_chunks()
            last = int(group_starts(table, keys)[-1])
            if last:
                yield table.slice(0, last)
            held = [table.slice(last)]
    table = pa.concat_tables(held).combine_chunks() if held else None
    if table is not None and table.num_rows:
        yield table
