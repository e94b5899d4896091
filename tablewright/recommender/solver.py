"""Batched least-squares solvers that run within a task on one block of ratings.

An *owner* is the user or movie being solved for, and its *neighbors* are the entities on the other
side of its ratings y. Each owner gets the vector x that minimizes ``|A x - y|^2 + ridge * |x|^2``,
where the rows of A are its neighbors' fixed factors. Nonnegative least squares (NNLS, x >= 0) uses
block principal pivoting (Kim and Park, 2011).
"""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Owner indices, rating counts, and neighbor indices and ratings padded to a common length.
Batch = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

_VALUES_PER_BATCH = 200_000
_LENGTH_CLASS_RATIO = 1.2
_PADDING = -1
_MAX_FULL_EXCHANGES = 12


def to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), width)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def init_factors(ids: np.ndarray, rank: int, seed: int) -> np.ndarray:
    """Generate pseudorandom positive unit vectors that depend only on the ID and the seed."""
    salts = hash_array(np.arange(rank) + seed * rank)
    salted_hashes = hash_array(ids.astype(np.int64))[:, None] + salts
    vectors = hash_array(salted_hashes.ravel()).reshape(len(ids), rank) + 1.0
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def batch_histories(
    owners: np.ndarray, neighbors: np.ndarray, ratings: np.ndarray, rank: int
) -> list[Batch]:
    """Group zero-indexed owners into cache-sized batches with similar rating counts."""
    order = np.argsort(owners, kind="stable")
    neighbors = np.append(neighbors[order], _PADDING).astype(np.int32)
    ratings = np.append(ratings[order], 0).astype(ratings.dtype)
    counts = np.bincount(owners)
    starts = np.cumsum(counts) - counts
    length_buckets = np.ceil(np.log(counts) / np.log(_LENGTH_CLASS_RATIO))
    batches = []
    for bucket in np.unique(length_buckets):
        bucket_owners = np.flatnonzero(length_buckets == bucket)
        offsets = np.arange(counts[bucket_owners].max())
        batch_size = max(1, _VALUES_PER_BATCH // (len(offsets) * rank))
        for indices in np.split(
            bucket_owners, range(batch_size, len(bucket_owners), batch_size)
        ):
            rows = np.where(
                offsets < counts[indices, None],
                starts[indices, None] + offsets,
                _PADDING,
            )
            batches.append((indices, counts[indices], neighbors[rows], ratings[rows]))
    return batches


def history_lengths(batches: list[Batch]) -> np.ndarray:
    """Return the number of ratings for each owner."""
    return _restore_owner_order(batches, [counts for _, counts, _, _ in batches])


def solve_factors(
    batches: list[Batch],
    fixed_factors: np.ndarray,
    reg: float | np.ndarray,
    warm_start: np.ndarray | None = None,
    nonnegative: bool = True,
) -> np.ndarray:
    """Solve for each owner's factors. ``warm_start`` speeds up convergence to the same solution."""
    rank = fixed_factors.shape[1]
    padded = np.pad(fixed_factors, ((0, 1), (0, 0)))
    solver = _solve_nnls if nonnegative else _solve_unconstrained
    solutions = []
    for owners, counts, neighbors, ratings in batches:
        design = padded.take(neighbors, axis=0)
        ridge = counts * (reg[owners] if np.ndim(reg) else reg)
        free = (
            np.ones((len(owners), rank), bool)
            if warm_start is None
            else warm_start[owners] > 0
        )
        if neighbors.shape[1] < rank:
            solutions.append(solver(_solve_dual, design, ratings, ridge, free))
        else:
            gram = design.mT @ design
            moment = np.vecmat(ratings, design)
            solutions.append(solver(_solve_primal, gram, moment, ridge, free))
    return _restore_owner_order(batches, solutions)


def compute_gram_sums(batches: list[Batch], fixed_factors: np.ndarray) -> np.ndarray:
    """Compute each owner's upper triangle of ``[A y]' [A y]``, which is additive across blocks."""
    padded = np.pad(fixed_factors, ((0, 1), (0, 1)))
    rows, columns = np.triu_indices(padded.shape[1])
    gram_sums = []
    for _, _, neighbors, ratings in batches:
        augmented = padded.take(neighbors, axis=0)
        augmented[:, :, -1] = ratings
        gram_sums.append((augmented.mT @ augmented)[:, rows, columns])
    return _restore_owner_order(batches, gram_sums)


def solve_from_gram_sums(
    gram_sums: np.ndarray,
    counts: np.ndarray,
    rank: int,
    reg: float | np.ndarray,
    nonnegative: bool = True,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each owner's optimal factor vector, squared error and regularization penalty."""
    augmented_gram = _unpack_symmetric(gram_sums, rank)
    gram = augmented_gram[:, :-1, :-1]
    moment = augmented_gram[:, -1, :-1]
    solver = _solve_nnls if nonnegative else _solve_unconstrained
    vectors = solver(
        _solve_primal, gram, moment, reg * counts, np.ones(moment.shape, bool)
    )
    penalty = reg * (np.linalg.trace(gram) + counts * np.vecdot(vectors, vectors))
    return vectors, squared_error_from_gram_sums(gram_sums, vectors), penalty


def squared_error_from_gram_sums(
    gram_sums: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Compute each owner's squared error over the ratings aggregated in its Gram sums."""
    augmented = np.pad(vectors, ((0, 0), (0, 1)), constant_values=-1)
    augmented_gram = _unpack_symmetric(gram_sums, vectors.shape[1])
    return np.maximum(np.vecdot(augmented, np.matvec(augmented_gram, augmented)), 0)


def _unpack_symmetric(packed: np.ndarray, rank: int) -> np.ndarray:
    rows, columns = np.triu_indices(rank + 1)
    matrices = np.empty((len(packed), rank + 1, rank + 1))
    matrices[:, rows, columns] = matrices[:, columns, rows] = packed
    return matrices


def _restore_owner_order(batches: list[Batch], results: list[np.ndarray]) -> np.ndarray:
    n_owners = sum(len(result) for result in results)
    ordered = np.empty((n_owners, *results[0].shape[1:]), results[0].dtype)
    for (owners, *_), result in zip(batches, results):
        ordered[owners] = result
    return ordered


def _solve_nnls(
    solve: Callable,
    matrix: np.ndarray,
    target: np.ndarray,
    ridge: np.ndarray,
    free: np.ndarray,
) -> np.ndarray:
    """Solve NNLS by pivoting variables between the free set and the active set (fixed at 0).

    ``solve`` returns the value of each free variable and the scaled negative gradient of each
    active one. A solution is optimal once no free entry is negative and no active one is positive.
    Exchanging all infeasible variables usually converges quickly; the fallback of exchanging one
    at a time guarantees convergence.
    """
    rank = free.shape[1]
    tolerance = 100 * np.finfo(matrix.dtype).eps
    solutions = np.empty(free.shape, matrix.dtype)
    pending = np.arange(len(free))
    for iteration in range(_MAX_FULL_EXCHANGES + rank * rank):
        values = solve(matrix, target, ridge, free)
        solutions[pending] = np.maximum(values, 0)
        infeasible = (free != (values > 0)) & (np.abs(values) > tolerance)
        unconverged = np.flatnonzero(infeasible.any(axis=1))
        if not unconverged.size:
            break
        pending, matrix, target, ridge, free, infeasible = (
            array[unconverged]
            for array in (pending, matrix, target, ridge, free, infeasible)
        )
        if iteration >= _MAX_FULL_EXCHANGES:
            infeasible &= infeasible.cumsum(axis=1) == 1
        free ^= infeasible
    return solutions


def _solve_unconstrained(solve, matrix, target, ridge, free) -> np.ndarray:
    return solve(matrix, target, ridge, np.ones_like(free))


def _solve_primal(gram, moment, ridge, free) -> np.ndarray:
    """Solve the normal equations, with one unknown per factor."""
    return _solve_with_ridge(gram * free[:, None, :].astype(gram.dtype), moment, ridge)


def _solve_dual(design, ratings, ridge, free) -> np.ndarray:
    """Solve the equivalent dual form, with one unknown per rating. Cheaper for short histories."""
    kernel = (design * free[:, None, :].astype(design.dtype)) @ design.mT
    return np.vecmat(_solve_with_ridge(kernel, ratings, ridge), design)


def _solve_with_ridge(
    system: np.ndarray, target: np.ndarray, ridge: np.ndarray
) -> np.ndarray:
    np.einsum("bii->bi", system)[:] += ridge[:, None]
    return np.linalg.solve(system, target[:, :, None])[:, :, 0]
