"""PCA whitening of embeddings: project onto principal components and scale to unit variance.

Raw embeddings are anisotropic, which makes all cosine similarities look alike. Spark sums the
vectors, and then their centred outer products. Only that scatter matrix is collected; its size
depends on the number of dimensions alone. ``tricorn.llm.eigenpairs`` does the eigendecomposition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tricorn.llm.batches import sizes_to_offsets
from tricorn.llm.columns import let
from tricorn.llm.eigenpairs import compute_eigenpairs
from tricorn.plans.scratch import materialize, temporary_tables


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform that can be pickled and applied to other tables."""

    count: int
    sums: tuple[float, ...]
    """The element-wise sum of the fitted vectors; exact integers for integer vectors."""
    mean: np.ndarray
    """Two rows that add up to the mean: its rounded value and the rounding residual."""
    components: np.ndarray
    """Unit eigenvectors of the covariance matrix as rows, in descending eigenvalue order."""
    spreads: np.ndarray
    """Each component's population standard deviation: the square root of its eigenvalue."""
    explained: np.ndarray
    """Each component's explained variance ratio, relative to the variance of all dimensions."""

    def transform(self, embeddings: DataFrame) -> DataFrame:
        """Add ``whitened``: the centred ``embedding``, projected and scaled to unit variance.

        It is null for a vector that is invalid or not of the fitted length. An input column named
        ``whitened`` is replaced, and all others pass through.
        """

        def whiten(vectors: pa.Array) -> pa.Array:
            values = self._project(_to_matrix(vectors, len(self.sums))).ravel()
            offsets = sizes_to_offsets(
                np.asarray(vectors.is_valid()) * len(self.spreads)
            )
            return pa.ListArray.from_arrays(offsets, values, mask=vectors.is_null())

        whiten_udf = F.arrow_udf(whiten, "array<double>").asNondeterministic()
        return embeddings.withColumn(
            "whitened", whiten_udf(_valid_embedding_or_null(len(self.sums)))
        )

    def identity_error(self, embeddings: DataFrame) -> float | None:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        On the fitted vectors this validates the fit, and on others it measures drift. Returns
        ``None`` if there are no valid vectors.
        """
        dim = len(self.spreads)
        count, _, scatter = _compute_scatter_stats(
            embeddings, len(self.sums), self._project, dim
        )
        return (
            float(np.abs(scatter / count - np.eye(dim)).max(initial=0))
            if count
            else None
        )

    def _project(self, vectors: np.ndarray) -> np.ndarray:
        return (
            (vectors - self.mean[0] - self.mean[1]) @ self.components.T / self.spreads
        )


def fit_whitening(embeddings: DataFrame, components: int | None = None) -> Whitening:
    """Fit the top ``components``, or all, on every valid ``embedding`` of a materialized table.

    A vector is invalid if it is null or empty, or has a null or non-finite entry. If lengths
    differ, the most common one is fitted, with ties going to the greatest. Rows are not
    deduplicated. Zero-variance directions yield no component, so an empty table or a single vector
    yields none. Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    """
    is_integral = isinstance(
        embeddings.select("embedding").schema[0].dataType.elementType, IntegralType
    )
    entries = embeddings.select(
        F.size("embedding").alias("length"), F.posexplode(_valid_embedding_or_null())
    )
    with temporary_tables():
        totals = materialize(
            entries.groupBy("length", "pos").agg(
                F.count("*").alias("vectors"),
                F.sum(
                    F.col("col").cast("decimal(28)" if is_integral else "double")
                ).alias("sum"),
                F.max(F.abs(F.col("col").cast("double"))).alias("largest"),
            )
        )
        count, dim = totals.agg(F.max(F.struct("vectors", "length"))).first()[0] or (
            0,
            0,
        )
        dim_stats = sorted(totals.filter(F.col("length") == dim).collect())
    sums = tuple(int(row["sum"]) if is_integral else row["sum"] for row in dim_stats)
    rounded_mean = np.array([value / count for value in sums])
    # Dividing by a power of two is exact, and prevents overflow and underflow in the products.
    scale = 2.0 ** (
        math.frexp(max((row["largest"] for row in dim_stats), default=0))[1] - 1
    )
    _, residual, scatter = _compute_scatter_stats(
        embeddings, dim, lambda x: (x - rounded_mean) / scale, dim
    )
    eigenvalues, eigenvectors = (
        array[:components] for array in compute_eigenpairs(scatter)
    )
    mean = np.stack([rounded_mean, residual * scale])
    stddevs = np.sqrt(eigenvalues / count) * scale
    return Whitening(
        count, sums, mean, eigenvectors, stddevs, eigenvalues / scatter.trace()
    )


def whitening_report(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """Fit on the distinct vectors and whiten the ``(vec_id, embedding)`` rows, in long format.

    There is a row for each valid vector and 1-based ``component``, with its ``whitened`` value and
    the component's ``explained`` variance ratio. ``n`` is the number of fitted vectors, and
    ``identity_error`` is measured on them. ``deviation`` is a vector's squared distance from their
    mean times ``n ** 2``; for integer vectors that is an exact integer, or null on 64-bit overflow.
    Ids may be null or duplicated, extra columns are ignored, and an empty table yields no rows.
    """
    input_df = embeddings.select("vec_id", "embedding")
    with temporary_tables():
        distinct_embeddings = materialize(input_df.select("embedding").distinct())
        model = fit_whitening(distinct_embeddings, components)
        error = model.identity_error(distinct_embeddings)
    dtype = (
        "bigint" if all(isinstance(value, int) for value in model.sums) else "double"
    )
    count = F.lit(model.count).cast("bigint")

    def squared_deviation(value: Column, total: Column) -> Column:
        diff = F.try_subtract(F.try_multiply(count, value.try_cast(dtype)), total)
        return let(diff, lambda x: F.try_multiply(x, x))

    sums = F.lit(list(map(str, model.sums))).try_cast(f"array<{dtype}>")
    squares = F.zip_with("embedding", sums, squared_deviation)
    deviation = F.aggregate(
        squares, F.lit(0).cast(dtype), lambda acc, x: F.try_add(acc, x)
    )
    whitened = model.transform(input_df.withColumn("deviation", deviation))
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        F.expr("pos + 1 AS component"),
        count.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("pos")]
        .alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def _valid_embedding_or_null(dim: int | None = None) -> Column:
    """Return ``embedding`` if all entries are finite and its length is ``dim`` (if set), else null."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda entry: F.abs(entry.cast("double")) < math.inf)
    return F.when(
        is_finite if dim is None else (F.size(vector) == dim) & is_finite, vector
    )


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert the non-null vectors to a matrix with one row per vector."""
    entries = np.asarray(pc.list_flatten(vectors), dtype=np.float64)
    return entries.reshape(len(vectors) - vectors.null_count, dim)


def _compute_scatter_stats(
    embeddings: DataFrame,
    input_dim: int,
    centre_fn: Callable[[np.ndarray], np.ndarray],
    output_dim: int,
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and scatter matrix of the vectors after applying ``centre_fn``.

    An extra column of ones yields the count and the residual mean, which corrects the scatter
    matrix. Each task emits the upper triangle of its partial sums, and Spark adds them element-wise.
    """

    def sum_outer_products(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((output_dim + 1, output_dim + 1))
        for batch in batches:
            matrix = centre_fn(_to_matrix(batch.column(0), input_dim))
            matrix = np.column_stack([matrix, np.ones(len(matrix))])
            sums += matrix.T @ matrix
        i, j = np.nonzero(np.triu(sums))
        yield pa.record_batch({"i": i, "j": j, "product": sums[i, j]})

    partial_sums = embeddings.select(
        _valid_embedding_or_null(input_dim).alias("vector")
    ).mapInArrow(sum_outer_products, "i bigint, j bigint, product double")
    i, j, totals = map(
        np.asarray, partial_sums.groupBy("i", "j").sum("product").toArrow().columns
    )
    sums = np.zeros((output_dim + 1, output_dim + 1))
    sums[i, j] = sums[j, i] = totals
    count = int(sums[output_dim, output_dim])
    mean = sums[output_dim, :output_dim] / max(count, 1)
    return count, mean, sums[:output_dim, :output_dim] - count * np.outer(mean, mean)
