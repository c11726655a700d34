"""Groups of rows in sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def runs(batches: Iterable[pa.RecordBatch], least: int = 1) -> Iterator[pa.Table]:
    """Runs of rows with equal values in the first column, which is sorted and not null.

    Runs of under ``least`` rows are left out.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1]) if len(keys) else np.empty(0, int)
        ends = np.append(starts[1:], len(keys))
        long = ends - starts >= least
        if len(long):  # the first and the last run may go on in other batches
            long[0] = long[-1] = True
        for start, end in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
            if held and held[0].column(0)[0].as_py() != keys[start]:
                if sum(b.num_rows for b in held) >= least:
                    yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if sum(b.num_rows for b in held) >= least:
        yield pa.Table.from_batches(held)
