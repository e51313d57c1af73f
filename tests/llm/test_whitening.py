"""Test whitening against LAPACK and exact integer arithmetic. All vectors are synthetic."""

from __future__ import annotations

import math
import pickle

import numpy as np
import pytest

from tests.llm import support
from tests.llm.support import create_df, records
from tricorn.llm.eigenpairs import compute_eigenpairs, pivoted_cholesky
from tricorn.llm.whitening import fit_whitening, whitening_report

REAL = "vec_id bigint, embedding array<double>"
WHOLE = "vec_id bigint, embedding array<bigint>"


def generate_correlated_vectors(seed, count, dim):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(count, dim)) @ rng.normal(size=(dim, dim))


def assert_report_matches_reference(report, rows, num_components):
    """Check the report against the valid ``(vec_id, integer vector)`` rows; equal IDs must have equal vectors."""
    distinct_vectors = np.array(
        sorted({tuple(vector) for _, vector in rows}), dtype=object
    )
    n = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0)
    centred = (n * distinct_vectors - sums).astype(float) / n
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    eigenvalues = eigenvalues[::-1]
    eigenvectors = eigenvectors.T[::-1]
    eigenvectors *= np.sign(
        eigenvectors[np.arange(len(eigenvalues)), np.abs(eigenvectors).argmax(axis=1)]
    )[:, None]
    expected_keys = [
        (vec_id, k) for vec_id, _ in rows for k in range(1, num_components + 1)
    ]
    actual_keys = [(row["vec_id"], row["component"]) for row in report]
    assert support.sort_rows(actual_keys) == support.sort_rows(expected_keys)
    scaled_deviations = {
        vec_id: n * np.array(vector, dtype=object) - sums for vec_id, vector in rows
    }
    for row in report:
        scaled_deviation, k = scaled_deviations[row["vec_id"]], row["component"] - 1
        whitened = (
            scaled_deviation.astype(float)
            / n
            @ eigenvectors[k]
            / math.sqrt(eigenvalues[k])
        )
        assert (row["n"], row["deviation"]) == (n, scaled_deviation @ scaled_deviation)
        assert math.isclose(row["whitened"], whitened, abs_tol=1e-9)
        assert math.isclose(
            row["explained"], eigenvalues[k] / eigenvalues.sum(), rel_tol=1e-9
        )
        assert 0 <= row["identity_error"] < 1e-10


def test_report_is_exact_with_large_offset_and_fits_on_distinct_vectors(cramped):
    vectors = (
        np.floor(50 * generate_correlated_vectors(0, 300, 9)).astype(np.int64) + 10**12
    ).tolist()
    rows = [*enumerate(vectors), (None, vectors[1]), (0, vectors[0])]
    rows += [(1000 + n, vectors[2]) for n in range(200)]
    invalid_rows = [
        (-1, None),
        (-2, []),
        (-3, [None, *vectors[0][1:]]),
        (-4, vectors[0][1:]),
    ]
    df = support.with_conflicting_columns(
        create_df(cramped, rows + invalid_rows, WHOLE), "n", "pos", "whitened"
    )
    assert_report_matches_reference(
        records(whitening_report(df.repartition(5), 4)), rows, 4
    )


@pytest.mark.parametrize("scale", [1e-200, 1, 1e200])
def test_whitened_vectors_have_identity_covariance_at_any_scale(spark, scale):
    rows = list(
        enumerate((scale * (generate_correlated_vectors(1, 200, 6) + 1000)).tolist())
    )
    invalid_vectors = [
        None,
        [],
        [1.0] * 5,
        *([entry] + [1.0] * 5 for entry in (None, math.nan, -math.inf)),
    ]
    df = create_df(spark, rows + [(None, vector) for vector in invalid_vectors], REAL)
    model = pickle.loads(pickle.dumps(fit_whitening(df)))
    actual = records(model.transform(support.with_conflicting_columns(df, "whitened")))
    assert support.preserves_conflicting_columns(actual)
    assert [row["whitened"] for row in actual if row["vec_id"] is None] == [None] * len(
        invalid_vectors
    )
    whitened = np.array(
        [row["whitened"] for row in actual if row["vec_id"] is not None]
    )
    assert whitened.T @ whitened / 200 == pytest.approx(np.eye(6), abs=1e-9)
    assert model.count == 200 and model.explained.sum() == pytest.approx(1)


def test_identity_error_measures_drift(spark):
    vectors = generate_correlated_vectors(2, 100, 4)
    model = fit_whitening(create_df(spark, enumerate(vectors.tolist()), REAL), 3)
    drifted_df = create_df(spark, enumerate((2 * vectors + 5).tolist()), REAL)
    assert model.identity_error(drifted_df) == pytest.approx(3)
    assert model.identity_error(create_df(spark, [], REAL)) is None


def test_drops_zero_variance_components(spark):
    low_rank_rows = [(n, [n, 7, 3 * n + n % 5, n % 5]) for n in range(40)]
    assert_report_matches_reference(
        records(whitening_report(create_df(spark, low_rank_rows, WHOLE))),
        low_rank_rows,
        2,
    )
    for rows in ([], [(1, None), (2, [])], [(1, [4, 5]), (2, [4, 5])]):
        assert not records(whitening_report(create_df(spark, rows, WHOLE)))


def test_deviation_is_null_on_int64_overflow(spark):
    rows = [(1, [2**62]), (2, [2**63 - 1])]
    report_df = whitening_report(create_df(spark, rows, WHOLE)).select(
        "vec_id", "deviation", "whitened"
    )
    assert support.collect_sorted_rows(report_df) == [
        (1, None, pytest.approx(-1)),
        (2, None, pytest.approx(1)),
    ]


@pytest.mark.parametrize(
    ("size", "rank"), [(1, 1), (2, 2), (7, 7), (64, 64), (64, 20), (5, 0)]
)
def test_eigenpairs_match_lapack(size, rank):
    vectors = generate_correlated_vectors(size, rank, size)
    matrix = vectors.T @ vectors
    factor, pivots = pivoted_cholesky(matrix)
    assert not np.tril(factor[:, pivots], -1).any()
    assert factor.T @ factor == pytest.approx(matrix, abs=1e-9)
    eigenvalues, eigenvectors = compute_eigenpairs(matrix)
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(matrix)[::-1][:rank], abs=1e-9
    )
    assert eigenvectors @ eigenvectors.T == pytest.approx(np.eye(rank), abs=1e-13)
    assert eigenvectors @ matrix == pytest.approx(
        eigenvalues[:, None] * eigenvectors, abs=1e-9
    )


def test_preserves_repeated_and_tiny_eigenvalues():
    assert compute_eigenpairs(3 * np.eye(4))[0] == pytest.approx([3] * 4)
    vectors = generate_correlated_vectors(3, 50, 5)
    scales = 10.0 ** np.array([-20, 0, -40, -10, -30])
    matrix = vectors.T @ vectors
    eigenvalues = compute_eigenpairs(matrix * np.outer(scales, scales))[0]
    assert eigenvalues.prod() / scales.prod() ** 2 == pytest.approx(
        np.linalg.det(matrix), rel=1e-9
    )
