"""Tests for spectrum slicing and whitening against full eigendecomposition and exact arithmetic."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from callmetrics.llm.jobs import whitened_embeddings
from callmetrics.llm.spectrum import InertiaCounter, leading_eigenpairs
from callmetrics.llm.whitening import exact_squared_deviation, fit_whitening, whiten
from tests.llm.support import get_sample_dir, read_sample_rows
from tests.support.compare import frame, to_tuples

# Covers repeated, tightly clustered, near-zero and zero eigenvalues.
SPECTRA = st.lists(
    st.sampled_from([0, 0, 1e-6, 1, 1, 1 + 1e-14, 1 + 1e-12, 1 + 1e-9, 2, 7])
    | st.floats(0.01, 9),
    min_size=1,
    max_size=24,
)


def create_embeddings_df(spark, rows, element_type: str = "float"):
    embeddings_df = frame(
        spark, f"vec_id bigint, embedding array<{element_type}>", rows
    ).repartition(3)
    conflicting_columns = ["count", "deviation", "entry", "length", "place", "whitened"]
    return embeddings_df.withColumns(dict.fromkeys(conflicting_columns, lit("clash")))


def assert_whitened(result_df, rows: list[tuple]) -> None:
    quantized = [
        (vec_id, tuple(math.floor(64 * c) + 1_000_000 for c in vector))
        for vec_id, vector in rows
    ]
    distinct = {vector for _, vector in quantized}
    count = len(distinct)
    sums = [sum(column) for column in zip(*distinct)]
    covariance = np.cov(np.array(list(distinct)).T, bias=True)
    eigenvalues, eigenvectors = (
        array[..., ::-1][..., :16] for array in np.linalg.eigh(covariance)
    )

    actual = result_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    quantized.sort()
    expected_rows = [
        (
            vec_id,
            component_idx + 1,
            count,
            sum((count * x - total) ** 2 for x, total in zip(vector, sums)),
        )
        for vec_id, vector in quantized
        for component_idx in range(len(eigenvalues))
    ]
    assert (
        to_tuples(actual.select(["vec_id", "component", "n", "deviation"]))
        == expected_rows
    )
    centered = np.array([vector for _, vector in quantized]) - np.array(sums) / count
    expected = centered @ eigenvectors / np.sqrt(eigenvalues)
    whitened = actual["whitened"].to_numpy().reshape(expected.shape)
    np.testing.assert_allclose(
        whitened * np.sign((whitened * expected).sum(0)), expected, atol=1e-9
    )
    explained_variance_ratios = np.tile(
        eigenvalues / covariance.trace(), len(quantized)
    )
    np.testing.assert_allclose(
        actual["explained"], explained_variance_ratios, rtol=1e-10
    )
    (identity_error,) = set(actual["identity_error"].to_pylist())
    assert identity_error < 1e-10


@given(SPECTRA, st.integers(0, 99))
@settings(deadline=None, max_examples=400)
def test_spectrum_slicing_returns_leading_eigenpairs_in_order(spectrum, seed):
    size = len(spectrum)
    basis, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    basis = basis if seed % 5 else np.eye(size)
    matrix = (basis * spectrum) @ basis.T
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, 16)
    np.testing.assert_allclose(
        eigenvalues, sorted(filter(None, spectrum))[::-1][:16], atol=1e-11
    )
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, atol=1e-11
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), atol=1e-13
    )


def test_inertia_counts_eigenvalues_above_shift_even_with_zero_pivot():
    random_matrix = np.random.default_rng(1).standard_normal((30, 30))
    matrix = random_matrix + random_matrix.T
    inertia = InertiaCounter(matrix)
    spectrum = np.linalg.eigvalsh(matrix)
    for shift in [matrix[0, 0], *(spectrum - 1e-9), *(spectrum + 1e-9)]:
        assert inertia.above(shift) == (spectrum > shift).sum()


def test_isolated_eigenvalues_converge_in_few_iterations(monkeypatch):
    solve_calls, original_solve = [], np.linalg.solve
    monkeypatch.setattr(
        np.linalg, "solve", lambda *args: solve_calls.append(1) or original_solve(*args)
    )
    leading_eigenpairs(np.cov(np.random.default_rng(2).standard_normal((64, 5000))), 16)
    assert len(solve_calls) <= 16 * 8


def test_whitened_embeddings_match_reference_on_sample_data(spark):
    rows = read_sample_rows("vec_id", "embedding", table="embeddings")
    assert_whitened(whitened_embeddings(spark, get_sample_dir()), rows)


def test_counts_duplicates_once_and_drops_invalid_vectors(spread, tmp_path):
    vectors = (
        np.random.default_rng(3).standard_normal((40, 5)).astype(np.float32).tolist()
    )
    valid_rows = list(enumerate(vectors + [vectors[0]] * 60))
    invalid_values = [None, math.nan, math.inf, -math.inf, 3e38]
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        *([0.0, 0.0, 0.0, 0.0, value] for value in invalid_values),
    ]
    rows = valid_rows + list(enumerate(invalid_vectors, start=1000))
    create_embeddings_df(spread, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_whitened(whitened_embeddings(spread, str(tmp_path)), valid_rows)


def test_separates_equal_variance_components_and_drops_zero_variance_directions(spark):
    rows = [(None, [1.0, 0, 5]), (1, [-1.0, 0, 5]), (1, [0, 1.0, 5]), (2, [0, -1.0, 5])]
    embeddings_df = create_embeddings_df(spark, rows, "double")
    model = fit_whitening(embeddings_df)
    assert model.explained == pytest.approx([0.5, 0.5]) and model.identity_error < 1e-12
    whitened = np.array(
        [row.whitened for row in whiten(embeddings_df, model).collect()]
    )
    np.testing.assert_allclose(whitened.T @ whitened / 4, np.eye(2), atol=1e-12)


def test_deviation_is_exact_near_int64_max_and_null_on_overflow(spark):
    def compute_deviations(*values: int) -> list:
        embeddings_df = create_embeddings_df(
            spark, [(vec_id, [value]) for vec_id, value in enumerate(values)], "bigint"
        )
        result_df = embeddings_df.select(
            "vec_id", exact_squared_deviation(fit_whitening(embeddings_df))
        )
        return [deviation for _, deviation in sorted(to_tuples(result_df))]

    assert compute_deviations(2**63 - 1, 2**63 - 2, 2**63 - 5) == [25, 4, 49]
    assert compute_deviations(0, 2**32) == [None, None]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 0.5]), (2, [0.5, 0.5])]])
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, tmp_path, rows):
    create_embeddings_df(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []
