"""Groups of rows inside Arrow tasks, for groups too many for a call each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sorted_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, from batches sorted by an integer ``key``.

    Yields ``(rows, starts)``: rows of groups with two or more members, and
    where each group starts (with the end of the last).  Groups of one row
    are left out.  Only the group that reaches past a batch is carried over.
    """
    held: list[pa.RecordBatch] = []

    def whole(rows: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
        keys = rows[key].to_numpy()
        same = keys[1:] == keys[:-1]
        member = np.append(same, False) | np.insert(same, 0, False)
        if member.any():
            rows, keys = rows.filter(pa.array(member)), keys[member]
            yield rows, np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))

    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1], side="left"))
        if last == 0 and held and held[-1][key][-1].as_py() == keys[-1]:
            held.append(batch)
            continue
        yield from whole(pa.Table.from_batches([*held, batch.slice(0, last)], schema=batch.schema))
        held = [batch.slice(last)]
    if held:
        yield from whole(pa.Table.from_batches(held))
