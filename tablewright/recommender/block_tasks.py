"""Executor tasks that run an ALS half iteration on one block of users or movies (its *owners*).

Blocks and messages are rows of one table, distinguished by ``kind``. Each block solves for its
owners' factors using those received from the opposite side (its *partners*), then sends the
results to the blocks that need them. A hot key (a *spread* owner) has its ratings distributed
across its partners' blocks, which send partial Gram sums instead of factors.
"""

import pickle
import sys
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tablewright.recommender import solver

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIGURES = ("n_ratings", "error", "penalty", "n_scored", "held_out_error")
MAIL = pa.schema(
    {
        "address": pa.int64(),
        "sender": pa.int64(),
        "kind": pa.string(),
        "content": pa.binary(),
        "id": pa.int64(),
        "n_ratings": pa.int64(),
        "numbers": pa.list_(pa.float64()),
    }
)
_RATINGS_AT_ONCE = 500_000
_SUMS_AT_ONCE = 2_000_000
# Sentinel factor value for an ID with no training ratings in a fit.
_UNSEEN = np.inf


class FitConfig(NamedTuple):
    """Regularisation parameter and optional held-out fold for one fit."""

    reg_param: float
    held_out: int = -1


class FitGroup(NamedTuple):
    """Fits that are trained together, sharing every task and shuffle."""

    rank: int
    seed: int
    nonnegative: bool
    fits: tuple[FitConfig, ...]
    precision: str = "float64"


class HalfIteration(NamedTuple):
    """The ``side`` to solve and the extra outputs to emit. Iteration 0 only initialises factors."""

    side: str
    iteration: int
    measures: bool = False
    publishes: bool = False
    sums_held_out: bool = False


class _RatingHistories(NamedTuple):
    """Ratings sorted by owner, with block-local owner and partner indices."""

    owners: np.ndarray
    partners: np.ndarray
    ratings: np.ndarray
    folds: np.ndarray


class _Block(NamedTuple):
    ids: np.ndarray
    partner_ids: np.ndarray
    histories: _RatingHistories
    routes: dict[int, np.ndarray]
    spread_ids: np.ndarray
    spread_homes: np.ndarray
    spread_histories: _RatingHistories


def gram_row_width(rank: int) -> int:
    """Return the length of a Gram sum row: one triangle of the matrix plus the rating count."""
    return (rank + 1) * (rank + 2) // 2 + 1


def pack_block(rows):
    """Build and serialise a block once, for reuse across iterations.

    A row without a partner is for routing only: it identifies a block that needs the owner's factors.
    """
    # Sort and filter row indices instead of rows to avoid copying the whole table.
    order = pc.sort_indices(rows, [("owner", "ascending"), ("partner", "ascending")])
    order = order.to_numpy().astype(np.int32)
    ids = np.sort(rows["owner"].unique().to_numpy())

    def take_column(name: str, indices: np.ndarray) -> np.ndarray:
        return rows[name].take(indices).to_numpy()

    def build_histories(
        indices: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, _RatingHistories]:
        partner_ids = np.unique(take_column("partner", indices))
        owners = np.searchsorted(ids, take_column("owner", indices)).astype(np.int32)
        partners = np.searchsorted(partner_ids, take_column("partner", indices)).astype(
            np.int32
        )
        addresses = np.empty_like(partner_ids)
        addresses[partners] = take_column("partner_home", indices)
        histories = _RatingHistories(
            owners,
            partners,
            take_column("rating", indices),
            take_column("fold", indices),
        )
        return partner_ids, addresses, histories

    has_hot_partner = take_column("partner_is_spread", order)
    partner_ids, _, owner_histories = build_histories(
        order[~take_column("owner_is_spread", order)]
    )
    hot_rows = order[has_hot_partner]
    hot_rows = hot_rows[np.argsort(take_column("partner", hot_rows), kind="stable")]
    hot_ids, hot_addresses, hot_histories = build_histories(hot_rows)
    hot_histories = hot_histories._replace(
        owners=hot_histories.partners, partners=hot_histories.owners
    )
    route_rows = rows.select(["partner_home", "owner"]).take(order[~has_hot_partner])
    route_rows = route_rows.group_by("partner_home", use_threads=False)
    routes = {
        dest.as_py(): np.searchsorted(ids, owners.values.to_numpy()).astype(np.int32)
        for dest, owners in zip(*route_rows.aggregate([("owner", "distinct")]).columns)
    }
    block = (
        ids,
        partner_ids,
        _downcast_histories(owner_histories),
        routes,
        hot_ids,
        hot_addresses,
        _downcast_histories(hot_histories),
    )
    address = rows["address"][0].as_py()
    return pa.table(_letter(address, address, "block", block))


def run_step(
    group: FitGroup, step: HalfIteration, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Solve a block for every fit in the group and yield its outgoing messages incrementally."""
    # Workers are reused, so release memory that Arrow retained from earlier tasks for NumPy to use.
    pa.default_memory_pool().release_unused()
    messages = pa.Table.from_batches(batches).cast(MAIL)
    address = messages["address"][0].as_py()
    kinds = messages["kind"].to_numpy()
    is_step_input = np.isin(kinds, ["block", "vectors", "sums", f"{step.side} guess"])
    yield from messages.filter(~is_step_input & (kinds != "start")).to_batches()
    payloads = defaultdict(list)
    for row in sorted(
        np.flatnonzero(is_step_input), key=messages["sender"].to_numpy().item
    ):
        payloads[kinds[row]].append(pickle.loads(messages["content"][row].as_buffer()))
    if not payloads["block"]:
        return
    block = _Block(*payloads["block"][0])
    block = block._replace(
        histories=_restore_histories(block.histories),
        spread_histories=_restore_histories(block.spread_histories),
    )

    if step.iteration:
        del messages
        factors, counts, metrics = _solve_block(group, block, payloads, step)
        yield _letter(address, address, f"{step.side} guess", np.packbits(factors > 0))
    else:
        factors = _start(group, block.ids, messages.filter(kinds == "start"))
    if step.measures:
        yield _rows(address, "figures", id=[step.iteration], numbers=[metrics.ravel()])
    if step.publishes:
        factor_lists = solver.to_list_array(factors[0].astype(float))
        yield _rows(
            address, step.side, id=block.ids, n_ratings=counts[0], numbers=factor_lists
        )
    for dest, owners in block.routes.items():
        yield _letter(dest, address, "vectors", (block.ids[owners], factors[:, owners]))
    for dest, ids, sums in _compute_hot_key_partial_sums(
        group, block, factors, step.sums_held_out
    ):
        yield _letter(dest, address, "sums", (ids, sums))


def relay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate one block's partial sums from a subset of senders; forward other messages."""
    messages = pa.Table.from_batches(batches).cast(MAIL)
    is_sums = messages["kind"].to_numpy() == "sums"
    yield from messages.filter(~is_sums).to_batches()
    if is_sums.any():
        sum_messages = messages.filter(is_sums).sort_by("content")
        total = _merge_partial_sums(
            [pickle.loads(content.as_buffer()) for content in sum_messages["content"]]
        )
        yield _letter(
            messages["address"][0].as_py(), messages["sender"][0].as_py(), "sums", total
        )


def _downcast_histories(
    histories: _RatingHistories,
) -> list[tuple[np.ndarray, np.dtype]]:
    """Downcast each column losslessly where possible and pair it with its original dtype."""

    def downcast(column: np.ndarray) -> np.ndarray:
        dtypes = (
            (np.float16, np.float32)
            if column.dtype.kind == "f"
            else (np.uint8, np.uint16)
        )
        with np.errstate(over="ignore"):
            return next(
                (c for c in map(column.astype, dtypes) if np.array_equal(c, column)),
                column,
            )

    return [(downcast(column), column.dtype) for column in histories]


def _restore_histories(columns: list[tuple[np.ndarray, np.dtype]]) -> _RatingHistories:
    return _RatingHistories(
        *(column.astype(dtype, copy=False) for column, dtype in columns)
    )


def _start(group: FitGroup, ids: np.ndarray, given: pa.Table) -> np.ndarray:
    factors = solver.init_factors(ids, group.rank, group.seed).astype(group.precision)
    given = given.filter(np.isin(given["id"].to_numpy(), ids))
    indices = np.searchsorted(ids, given["id"].to_numpy())
    factors[indices] = solver.to_matrix(given["numbers"], group.rank)
    return np.tile(factors, (len(group.fits), 1, 1))


def _solve_block(
    group: FitGroup, block: _Block, payloads: dict, step: HalfIteration
) -> tuple[np.ndarray, ...]:
    """Return owner factors, rating counts and block metrics, each with fits on the first axis."""
    shape = len(group.fits), len(block.ids), group.rank
    partners = np.empty((shape[0], len(block.partner_ids), group.rank), group.precision)
    while payloads["vectors"]:
        ids, received_factors = payloads["vectors"].pop()
        partners[:, np.searchsorted(block.partner_ids, ids)] = received_factors
    warm_start = np.ones(shape, np.uint8)
    for bits in payloads[f"{step.side} guess"]:
        warm_start = np.unpackbits(bits, count=warm_start.size).reshape(shape)

    factors = np.full(shape, _UNSEEN, group.precision)
    counts = np.zeros(shape[:2], np.int64)
    reg_params = np.array([fit.reg_param for fit in group.fits])
    for idx, batches in _stack_fit_batches(group, block.histories, partners):
        counts[idx] = solver.history_lengths(batches)
        factors[idx] = solver.solve_factors(
            batches,
            partners.reshape(-1, group.rank),
            reg_params[idx[0]],
            warm_start[idx],
            group.nonnegative,
        )
    metrics = np.zeros((len(group.fits), len(FIGURES)))
    if payloads["sums"]:
        ids, sums = _merge_partial_sums(payloads["sums"])
        owners = np.searchsorted(block.ids, ids)
        factors[:, owners], counts[:, owners], metrics = _solve_hot_keys(
            group, reg_params, sums
        )
    if step.measures:
        metrics += [
            _compute_metrics(*args, block.histories)
            for args in zip(group.fits, factors, partners)
        ]
    return factors, counts, metrics


def _stack_fit_batches(
    group: FitGroup,
    histories: _RatingHistories,
    partners: np.ndarray,
    held_out: bool = False,
) -> Iterator[tuple[tuple, list[solver.Batch]]]:
    """Stack several fits into one problem, with one owner per (fit, owner) pair that has ratings."""
    folds = np.array([fit.held_out for fit in group.fits])
    chunk_size = max(1, _RATINGS_AT_ONCE // max(1, len(histories.owners)))
    for start in range(0, len(folds), chunk_size):
        in_fold = folds[start : start + chunk_size, None] == histories.folds
        is_seen = partners[start : start + chunk_size, histories.partners, 0] != _UNSEEN
        fits, rows = np.nonzero((in_fold == held_out) & is_seen)
        if rows.size:
            fits = fits + start
            owners = histories.owners[rows]
            is_new_pair = np.diff(fits << 32 | owners, prepend=-1) > 0
            partner_idx = fits * partners.shape[1] + histories.partners[rows]
            ratings = histories.ratings[rows].astype(partners.dtype)
            batches = solver.batch_histories(
                is_new_pair.cumsum() - 1, partner_idx, ratings, group.rank
            )
            yield (fits[is_new_pair], owners[is_new_pair]), batches


def _compute_hot_key_partial_sums(
    group: FitGroup, block: _Block, factors: np.ndarray, with_held_out: bool
) -> Iterator[tuple]:
    """Yield ``(destination, ids, sums)`` for hot-key partners, in chunks split by destination block.

    The sums contain each fit's training Gram sums and, if requested, its held-out Gram sums.
    """
    width = gram_row_width(group.rank)
    n_splits = 1 + with_held_out
    chunk_size = max(1, _SUMS_AT_ONCE // (len(group.fits) * width))
    for start in range(0, len(block.spread_ids), chunk_size):
        dests = block.spread_homes[start : start + chunk_size]
        rows = slice(
            *np.searchsorted(block.spread_histories.owners, [start, start + chunk_size])
        )
        histories = _RatingHistories(
            *(column[rows] for column in block.spread_histories)
        )
        unique_partners, local_idx = np.unique(histories.partners, return_inverse=True)
        histories = histories._replace(partners=local_idx)
        factors_f64 = factors[:, unique_partners].astype(float)
        sums = np.zeros((len(dests), len(group.fits), n_splits, width), group.precision)
        for held_out in range(n_splits):
            for (fits, owners), batches in _stack_fit_batches(
                group, histories, factors_f64, bool(held_out)
            ):
                gram_sums = solver.compute_gram_sums(
                    batches, factors_f64.reshape(-1, group.rank)
                )
                counts = solver.history_lengths(batches)
                sums[owners - start, fits, held_out] = np.column_stack(
                    [gram_sums, counts]
                )
        for dest in np.unique(dests):
            yield dest, block.spread_ids[start : start + chunk_size][
                dests == dest
            ], sums[dests == dest]


def _merge_partial_sums(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    ids = np.unique(np.concatenate([ids for ids, _ in partials]))
    totals = np.zeros((len(ids), *partials[0][1].shape[1:]))
    for partial_ids, sums in partials:
        totals[np.searchsorted(ids, partial_ids)] += sums
    return ids, totals


def _solve_hot_keys(
    group: FitGroup, reg_params: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute factors, rating counts and metrics for hot keys from their merged Gram sums."""
    counts = sums[:, :, 0, -1].T
    fits, owners = np.nonzero(counts)
    train_sums = sums[owners, fits, 0]
    held_out_sums = sums[owners, fits, 1:].sum(axis=1)
    solved, error, penalty = solver.solve_from_gram_sums(
        train_sums[:, :-1],
        train_sums[:, -1],
        group.rank,
        reg_params[fits],
        group.nonnegative,
    )
    held_out_error = solver.squared_error_from_gram_sums(held_out_sums[:, :-1], solved)
    metrics = train_sums[:, -1], error, penalty, held_out_sums[:, -1], held_out_error
    factors = np.full((*counts.shape, group.rank), _UNSEEN)
    factors[fits, owners] = solved
    return (
        factors,
        counts,
        np.array([np.bincount(fits, x, len(reg_params)) for x in metrics], float).T,
    )


def _compute_metrics(
    fit: FitConfig,
    factors: np.ndarray,
    partners: np.ndarray,
    histories: _RatingHistories,
) -> list:
    squared_errors = np.empty(len(histories.ratings))
    is_seen = [side[:, 0] != _UNSEEN for side in (factors, partners)]
    sides = [
        np.where(side == _UNSEEN, 0, side).astype(float) for side in (factors, partners)
    ]
    chunk_size = max(1, _RATINGS_AT_ONCE // factors.shape[1])
    for rows in (
        slice(start, start + chunk_size)
        for start in range(0, len(squared_errors), chunk_size)
    ):
        predicted = np.vecdot(
            sides[0][histories.owners[rows]], sides[1][histories.partners[rows]]
        )
        squared_errors[rows] = np.square(predicted - histories.ratings[rows])
    is_train = histories.folds != fit.held_out
    is_scored = (
        ~is_train & is_seen[0][histories.owners] & is_seen[1][histories.partners]
    )
    squared_norm_sum = sum(
        np.vecdot(side, side)[ids[is_train]].sum()
        for side, ids in zip(sides, histories)
    )
    train_metrics = (
        is_train.sum(),
        squared_errors[is_train].sum(),
        fit.reg_param * squared_norm_sum,
    )
    return [*train_metrics, is_scored.sum(), squared_errors[is_scored].sum()]


def _letter(address: int, sender: int, kind: str, content: object) -> pa.RecordBatch:
    return _rows(
        address, kind, sender=[sender], content=[pickle.dumps(content, protocol=5)]
    )


def _rows(address: int, kind: str, **columns) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    null_columns = {field.name: pa.nulls(n_rows, field.type) for field in MAIL}
    addresses = np.full(n_rows, address)
    headers = {
        "address": addresses,
        "sender": addresses,
        "kind": pa.repeat(kind, n_rows),
    }
    return pa.record_batch(null_columns | headers | columns, schema=MAIL)
