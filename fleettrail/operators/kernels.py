"""Run a NumPy kernel over batches of small groups.

``applyInPandas`` would call Python once per trip, and the per-call overhead would dominate the computation.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Kernel = Callable[[pa.Table, np.ndarray], pa.Table]
"""A function that takes a table of complete groups and the starting row offset of each group."""


def map_groups(
    df: DataFrame, keys: Sequence[str], order_col: str, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` to groups of bounded size. ``df`` must already be partitioned by the integer ``keys``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            key_changed = np.any(
                [np.diff(table[key].to_numpy()) != 0 for key in keys], axis=0
            )
            starts = np.flatnonzero(np.append(True, key_changed))
            if len(starts) > 1:
                yield from kernel(table.slice(0, starts[-1]), starts[:-1]).to_batches()
            pending_batches = table.slice(starts[-1]).to_batches()
        if pending_batches:
            yield from kernel(
                pa.Table.from_batches(pending_batches), np.array([0])
            ).to_batches()

    return df.sortWithinPartitions(*keys, order_col).mapInArrow(process_batches, schema)
