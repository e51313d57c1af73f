"""Vector packing, with task-local normalization and clustering.

A *packed* vector is the raw bytes of its elements followed by one byte holding the element size.
Spark shuffles, stores and hashes it as a single value instead of iterating over array elements.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.llm.batches import (
    add_affixes,
    sizes_to_offsets,
    pack_binary_array,
    segment_sums,
    unpack_binary_array,
)


def with_packed_vectors(df: DataFrame, column: str = "vector") -> DataFrame:
    """Losslessly pack a numeric array column, keeping ``array<float>`` in single precision.

    Vectors that are null, empty or all zeros, or contain a null or non-finite element, become null.
    """

    def pack(vectors: pa.Array) -> pa.Array:
        # Adding zero normalizes -0.0 to 0.0, so both serialize to the same bytes.
        values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False) + 0.0
        offsets = sizes_to_offsets(
            np.asarray(pc.list_value_length(vectors).fill_null(0))
        )
        non_finite_counts = segment_sums(~np.isfinite(values), offsets)
        non_zero_counts = segment_sums(values != 0, offsets)
        packed = add_affixes(
            pack_binary_array(values, offsets * values.itemsize),
            after=bytes([values.itemsize]),
        )
        return pc.if_else(
            (non_finite_counts == 0) & (non_zero_counts > 0), packed, None
        )

    is_float32 = df.select(column).dtypes[0][1] == "array<float>"
    vectors = F.col(column).cast("array<float>" if is_float32 else "array<double>")
    # Mark the UDF non-deterministic so Spark does not re-evaluate it for a filter on its result.
    return df.withColumn(
        column, F.arrow_udf(pack, "binary").asNondeterministic()(vectors)
    )


def unpack_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unpack equal-length vectors into a float64 matrix with L2-normalized rows."""
    data = unpack_binary_array(
        vectors if isinstance(vectors, pa.Array) else vectors.combine_chunks()
    )[0]
    value_bytes = np.frombuffer(data, np.uint8).reshape(len(vectors), -1)[:, :-1].copy()
    matrix = value_bytes.view(f"f{data[-1]}").astype(np.float64, copy=False)
    if data[-1] == matrix.itemsize:
        # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
    return matrix / np.sqrt(np.vecdot(matrix, matrix))[:, None]


def group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct packed vector length."""
    lengths = np.asarray(pc.binary_length(vectors))
    for length in np.unique(lengths):
        row_indices = np.flatnonzero(lengths == length)
        yield row_indices, unpack_unit_vectors(vectors.take(row_indices))


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest centroids, or of all if there are fewer."""
    k = min(k, len(centroids))
    return np.argpartition(vectors @ -centroids.T, k - 1)[:, :k]


def fit_spherical_kmeans(
    vectors: np.ndarray, k: int, num_iterations: int = 5
) -> np.ndarray:
    """Fit up to ``k`` unit centroids with Lloyd's algorithm, initialized from the first vectors."""
    centroids = vectors[:k]
    for _ in range(num_iterations):
        membership = (vectors @ centroids.T).argmax(axis=1) == np.arange(
            len(centroids)
        )[:, None]
        sums = 1e-3 * centroids + membership @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids
