"""Weighted sums and averages of the fixed-size vectors produced by training tasks.

Each vector is encoded as indexed rows of a few columns, omitting all-zero rows. Spark aggregates
them by row index, so the driver collects a single total regardless of the number of tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.llm.sharing import broadcast_with_code

_VALUE_COLUMNS = [f"value_{index}" for index in range(16)]

VECTOR_ROW_SCHEMA = ", ".join(
    ["row bigint", *(f"{name} double" for name in _VALUE_COLUMNS)]
)


def train_and_average(
    examples: DataFrame,
    train: Callable[[Iterable[pa.RecordBatch], np.ndarray], int],
    state: np.ndarray,
) -> tuple[np.ndarray, int]:
    """Train a copy of ``state`` on each partition and return the weighted mean and total weight.

    ``train`` updates its copy in place and returns the amount of data it read, which is used as
    that copy's weight. A retried task restarts from ``state``.
    """
    broadcast = broadcast_with_code(examples.sparkSession, (train, state))

    def compute_delta(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        train_fn, initial_state = broadcast.value
        local_state = initial_state.copy()
        weight = train_fn(batches, local_state)
        yield vector_to_batch(local_state - initial_state, weight)

    delta_sum, total_weight = weighted_sum(
        examples.mapInArrow(compute_delta, VECTOR_ROW_SCHEMA), state.size
    )
    broadcast.destroy()
    return state + (delta_sum / max(total_weight, 1)).reshape(state.shape).astype(
        state.dtype
    ), int(total_weight)


def vector_to_batch(vector: np.ndarray, weight: float = 1.0) -> pa.RecordBatch:
    """Encode one task's weighted vector as ``VECTOR_ROW_SCHEMA`` rows. Row 0 holds the weight."""
    width = len(_VALUE_COLUMNS)
    matrix = np.pad(vector.ravel(), (width, -vector.size % width)).reshape(-1, width)
    matrix[0, 0] = 1
    nonzero_rows = np.flatnonzero(matrix.any(axis=1))
    values = matrix[nonzero_rows].astype(np.float64) * weight
    return pa.record_batch([nonzero_rows, *values.T.copy()], ["row", *_VALUE_COLUMNS])


def weighted_sum(df: DataFrame, size: int) -> tuple[np.ndarray, float]:
    """Return the sum of all weighted vectors of length ``size`` and their total weight."""
    totals = (
        df.groupBy("row")
        .agg(*[F.sum(name).alias(name) for name in _VALUE_COLUMNS])
        .toArrow()
    )
    width = len(_VALUE_COLUMNS)
    matrix = np.zeros((size // width + 2, width))
    matrix[totals["row"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in _VALUE_COLUMNS]
    )
    return matrix.ravel()[width : width + size], float(matrix[0, 0])
