"""Test the per-task ALS solver against its optimality (KKT) conditions."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.recommender import solver


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 10**6), st.integers(1, 25), st.sampled_from([1e-4, 0.01, 0.15]))
def test_all_solver_paths_return_optimal_factors(seed, rank, reg):
    rng = np.random.default_rng(seed)
    rating_counts = rng.integers(1, 40, size=12)
    row_indices = rng.permutation(np.repeat(np.arange(12), rating_counts))
    col_indices = rng.integers(0, 30, size=len(row_indices))
    ratings = rng.integers(-2, 11, size=len(row_indices)) / 2
    fixed_factors = rng.random((30, rank)) * (rng.random((30, rank)) < 0.7)
    batches = solver.batch_histories(row_indices, col_indices, ratings, rank)

    factors = solver.solve_factors(batches, fixed_factors, reg)
    residuals = np.vecdot(factors[row_indices], fixed_factors[col_indices]) - ratings
    gradient = reg * rating_counts[:, None] * factors
    np.add.at(gradient, row_indices, residuals[:, None] * fixed_factors[col_indices])
    assert factors.min() >= 0 and gradient.min() > -1e-7
    np.testing.assert_allclose(gradient * factors, 0, atol=1e-6)

    warm_start = rng.normal(size=factors.shape)
    np.testing.assert_allclose(
        solver.solve_factors(batches, fixed_factors, reg, warm_start),
        factors,
        atol=1e-6,
    )

    gram_sums = solver.compute_gram_sums(batches, fixed_factors)
    gram_factors, squared_error, penalty = solver.solve_from_gram_sums(
        gram_sums, rating_counts, rank, reg
    )
    np.testing.assert_allclose(gram_factors, factors, atol=1e-6)
    np.testing.assert_allclose(
        squared_error, np.bincount(row_indices, residuals**2), atol=1e-6
    )
    squared_norms = (
        np.square(factors[row_indices]).sum()
        + np.square(fixed_factors[col_indices]).sum()
    )
    np.testing.assert_allclose(penalty.sum(), reg * squared_norms, rtol=1e-6)


def test_initial_factors_depend_only_on_id_and_seed():
    ids = np.array([-3, 0, 2**40])
    initial_factors = solver.init_factors(ids, 4, seed=1)
    assert (
        initial_factors.min() > 0
        and len(np.unique(initial_factors)) == initial_factors.size
    )
    np.testing.assert_array_equal(
        solver.init_factors(ids[2:], 4, seed=1), initial_factors[2:]
    )
    assert not np.allclose(solver.init_factors(ids, 4, seed=2), initial_factors)
