"""Reads sorted rows block by block inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa


def whole_blocks(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[tuple[pa.Table, bool]]:
    """(rows, False) with whole blocks only, from rows sorted by the numbers in ``column``.

    A block is a run of rows with the same number.  A block of more than ``most`` rows comes
    alone and in parts, as (rows, True), so that a task never holds more than ``most`` rows and
    one batch: the caller must have another way for it.
    """
    held: list[pa.RecordBatch] = []
    size, large = 0, None
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            size += batch.num_rows
            if size < most:
                continue
        if not size:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(column).to_numpy()
        first = 0
        if keys[0] == large:
            first = int(np.searchsorted(keys, large, side="right"))
            yield table.slice(0, first), True
        # The last block may go on in the next batch.
        last = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))
        if last > first:
            yield table.slice(first, last - first), False
        table = table.slice(max(first, last))
        if table.num_rows > most:
            large = keys[-1]
            yield table, True
            table = table.slice(table.num_rows)
        held, size = table.to_batches(), table.num_rows
