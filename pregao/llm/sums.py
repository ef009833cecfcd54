"""Sums of arrays over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Tasks that add up the arrays of all others, and arrays that reach the driver.
LAST = 16


def _row(total: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    if total is not None:
        yield pa.RecordBatch.from_pydict({"total": pa.array([total.astype("<f8").tobytes()], pa.binary())})


def summed(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``measure(batch)``, an array of ``size`` numbers, over all
    batches of ``rows``; zeros if there are none. Each task sends one array."""

    def first(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                found = measure(batch)
                total = found if total is None else total + found
        yield from _row(total)

    def second(batches):
        total = None
        for batch in batches:
            for x in batch[0]:
                found = np.frombuffer(x.as_py(), "<f8")
                total = found if total is None else total + found
        yield from _row(total)

    parts = rows.mapInArrow(first, "total binary").repartition(LAST).mapInArrow(second, "total binary")
    return sum((np.frombuffer(r.total, "<f8") for r in parts.collect()), np.zeros(size))
