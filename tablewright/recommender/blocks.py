"""Block-partitioned alternating least squares (ALS) that shuffles factors instead of ratings.

The ratings are partitioned once into user blocks and movie blocks, along with routing information
for each block's vectors. Each half-iteration then takes one shuffle of packed vectors, shared by
all fits in a group, and any number of iterations can be chained into one Spark job.

An id with very many ratings is a *hot key*: each block on the opposite side sends it one row of
partial sums, and these are tree-aggregated. A movie with a third of all ratings therefore costs no
more than any other. When many users share a smaller catalogue, nearly every movie is a hot key, so
user vectors stay in their blocks instead of being replicated more widely as the ratings grow.
"""

import math
from collections.abc import Container, Iterator
from contextlib import ExitStack
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablewright.functions.hashing import hash_bucket, fingerprint
from tablewright.functions.vectors import constant_array
from tablewright.operators.joins import ROW_OVERHEAD_BYTES, broadcast_if_small
from tablewright.recommender import block_tasks
from tablewright.recommender.block_tasks import (
    FIGURES,
    FitConfig,
    HalfIteration,
    FitGroup,
)
from tablewright.recommender.model import Settings
from tablewright.recommender.ratings import rating_counts
from tablewright.session import defaults_within
from tablewright.sources.scratch import cached, materialize

MAX_RATINGS_PER_BLOCK = 1_000_000
# With few ratings per id, task memory scales with the id count rather than the rating count.
MAX_IDS_PER_BLOCK = 25_000
# A block receives at most one vector per rating and fit.
MAX_VALUES_PER_BLOCK = 64_000_000
# Per id, a task sums up to this many rows or this many values, whichever allows more. Larger
# inputs use tree aggregation, where each level shuffles all messages again.
FAN_IN, MAX_VALUES_PER_ID = 128, 500_000
# Small inputs are still split into 2 to 8 blocks, provided each block has enough work.
_SMALL_INPUT_BLOCKS, _SMALLEST_BLOCK = 8, 20_000
# Above this many ratings per block and unit of rank, an id is a hot key regardless of cost.
_MIN_HOT_KEYS = 16
_ITERATIONS_PER_JOB = 5
_OPPOSITE_SIDE = {"user": "movie", "movie": "user"}
_MESSAGE_SCHEMA = from_arrow_schema(block_tasks.MAIL)
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_single_fit_group(settings: Settings) -> FitGroup:
    """Build a group containing a single fit that trains on all ratings."""
    return FitGroup(
        settings.rank,
        settings.seed,
        settings.nonnegative,
        (FitConfig(settings.reg_param),),
    )


class RatingBlocks:
    """Ratings partitioned into blocks for fits up to ``rank``, cached inside a ``with`` block.

    The ratings may include a ``fold`` column for fits that hold one out. A fit group's *state* is a
    DataFrame that the caller checkpoints periodically and can resume from using blocks with the
    same ``fingerprint``. ``vectors_per_block`` estimates how many vectors a block stores and
    receives per fit and iteration, counting partial sums by their equivalent size in vectors.
    ``fan_in`` sets how many partial-sum rows a task aggregates per id; by default it is derived
    from the row size. Pass materialized ``rating_counts`` as ``counts`` to save a shuffle.
    """

    def __init__(
        self,
        ratings: DataFrame,
        rank: int,
        block_size: int = MAX_RATINGS_PER_BLOCK,
        fan_in: int | None = None,
        counts: DataFrame | None = None,
    ):
        fold_expr = (
            "smallint(fold)" if "fold" in ratings.columns else "smallint(0) AS fold"
        )
        ratings = ratings.selectExpr(
            "bigint(userid)", "bigint(movieid)", "double(rating)", fold_expr
        )
        n_ratings, content_hash = ratings.agg(
            F.count("*"), fingerprint(ratings.columns)
        ).first()
        block_size = min(block_size, MAX_VALUES_PER_BLOCK // rank)
        if counts is None:
            counts = materialize(rating_counts(ratings))
        n_users, n_movies = counts.agg(
            *[F.count_if(counts.side == s) for s in _OPPOSITE_SIDE]
        ).first()
        self._smaller_side = "user" if n_users < n_movies else "movie"
        self._spark = ratings.sparkSession
        self._fan_in = fan_in
        self.n_blocks = max(
            2,
            math.ceil(n_ratings / block_size),
            math.ceil(max(n_users, n_movies) / MAX_IDS_PER_BLOCK),
            min(_SMALL_INPUT_BLOCKS, math.ceil(n_ratings / _SMALLEST_BLOCK)),
        )
        max_ratings = min(block_size // 4, self.n_blocks * rank * _MIN_HOT_KEYS)
        thresholds, self.vectors_per_block = _compute_hot_key_thresholds(
            counts, self.n_blocks, rank, max_ratings
        )
        self.fingerprint = (
            f"{content_hash}-{self.n_blocks}-{thresholds['user']}-{thresholds['movie']}"
        )

        # Choose block addresses that Spark hashes to distinct partitions.
        candidates = self._spark.range(40 * self.n_blocks, numPartitions=1)
        min_ids = (
            candidates.groupBy(F.pmod(F.hash("id"), self.n_blocks))
            .agg(F.min("id"))
            .collect()
        )
        self._addresses = sorted(address for _, address in min_ids)
        threshold = F.when(F.col("side") == "user", thresholds["user"]).otherwise(
            thresholds["movie"]
        )
        hot_keys = materialize(counts.where(F.col("n_ratings") > threshold))
        hot_keys = broadcast_if_small(hot_keys, ROW_OVERHEAD_BYTES)
        for side in _OPPOSITE_SIDE:
            hot_ids = hot_keys.where(F.col("side") == side).select(
                "entity_id", F.lit(True)
            )
            ratings = ratings.join(
                hot_ids.toDF(f"{side}id", f"{side}_is_spread"), f"{side}id", "left"
            )
        ratings = ratings.fillna(False)
        self._layouts = {
            side: self._lay_out(ratings, side, _OPPOSITE_SIDE[side])
            for side in _OPPOSITE_SIDE
        }

    def __enter__(self) -> "RatingBlocks":
        with ExitStack() as stack:
            for layout in self._layouts.values():
                stack.enter_context(cached(layout))
            stack.enter_context(defaults_within(self._spark, _SHUFFLE_CLEANUP_CONF))
            self._held = stack.pop_all()
        return self

    def __exit__(self, *error) -> None:
        self._held.close()

    def start(self, fit_group: FitGroup, movies: DataFrame | None = None) -> DataFrame:
        """Initialise the state from ``factors`` per ``movieid``; other movies get seeded factors."""
        messages = None
        if movies is not None:
            initial_factors = movies.select(
                self._home("movieid"), F.lit("start"), "movieid", "factors"
            )
            messages = initial_factors.toDF("address", "kind", "id", "numbers").to(
                _MESSAGE_SCHEMA
            )
        return self._run(fit_group, HalfIteration("movie", 0), messages)

    def advance(
        self,
        state: DataFrame,
        fit_group: FitGroup,
        iterations: range,
        measured: Container[int] = (),
        publish: bool = False,
    ) -> DataFrame:
        """Return the state after ``iterations``, each of which solves for users and then movies.

        The state includes metrics for the ``measured`` iterations (see ``figures``) and, with
        ``publish``, the final factors of the group's first fit (see ``vectors``).
        """
        state = state.where(~F.col("kind").isin("figures", "user", "movie"))
        for iteration in iterations:
            should_measure = iteration in measured
            should_publish = publish and iteration == iterations[-1]
            should_score = should_measure and any(
                fit.held_out >= 0 for fit in fit_group.fits
            )
            state = self._run(
                fit_group,
                HalfIteration("user", iteration, False, should_publish, should_score),
                state,
            )
            state = self._run(
                fit_group,
                HalfIteration("movie", iteration, should_measure, should_publish),
                state,
            )
        return state

    def fit(
        self, fit_group: FitGroup, movies: DataFrame, n_iterations: int
    ) -> DataFrame:
        """Train from these movie factors and return materialized ``vectors``, with no resumable state.

        Lineage is truncated after solving the side with fewer ids, which emits less message data.
        """
        state = self.start(fit_group, movies)
        for iteration, side in product(range(1, n_iterations + 1), _OPPOSITE_SIDE):
            is_last = iteration == n_iterations
            state = self._run(
                fit_group, HalfIteration(side, iteration, publishes=is_last), state
            )
            if (
                side == self._smaller_side
                and iteration % _ITERATIONS_PER_JOB == 0
                and not is_last
            ):
                state = materialize(state)
        return materialize(state.where(F.col("kind").isin(*_OPPOSITE_SIDE)))

    def best_users(self, movies: DataFrame | None, settings: Settings) -> DataFrame:
        """Return the user vectors that minimise the loss for the given movie vectors."""
        fit_group = build_single_fit_group(settings)
        state = self._run(
            fit_group,
            HalfIteration("user", 1, publishes=True),
            self.start(fit_group, movies),
        )
        return vectors(state, "user")

    def next_movies(self, movies: DataFrame | None, settings: Settings) -> DataFrame:
        """Return the movie vectors after one more iteration."""
        fit_group = build_single_fit_group(settings)
        state = self.advance(
            self.start(fit_group, movies), fit_group, range(1, 2), publish=True
        )
        return vectors(state, "movie")

    def _home(self, key: str) -> Column:
        return F.get(
            constant_array(self._addresses, "bigint"),
            hash_bucket(key, len(self._addresses)),
        )

    def _lay_out(self, ratings: DataFrame, side: str, opposite_side: str) -> DataFrame:
        rows = ratings.select(
            self._home(f"{side}id").alias("address"),
            F.col(f"{side}id").alias("owner"),
            F.col(f"{side}_is_spread").alias("owner_is_spread"),
            self._home(f"{opposite_side}id").alias("partner_home"),
            F.col(f"{opposite_side}_is_spread").alias("partner_is_spread"),
            F.col(f"{opposite_side}id").alias("partner"),
            "rating",
            "fold",
        )
        is_remote = F.col("owner_is_spread") & ~F.col("partner_is_spread")
        routes = rows.where(is_remote).drop("partner", "rating", "fold").distinct()
        return (
            rows.where(~is_remote)
            .unionByName(routes, allowMissingColumns=True)
            .repartition(self.n_blocks, "address")
            .groupBy("address")
            .applyInArrow(block_tasks.pack_block, _MESSAGE_SCHEMA)
            .repartition(self.n_blocks, "address")
        )

    def _run(
        self, fit_group: FitGroup, step: HalfIteration, messages: DataFrame | None
    ) -> DataFrame:
        def run_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return block_tasks.run_step(fit_group, step, batches)

        rows = self._layouts[step.side]
        n_senders = self.n_blocks
        values_per_row = block_tasks.gram_row_width(fit_group.rank) * len(
            fit_group.fits
        )
        fan_in = self._fan_in or max(FAN_IN, MAX_VALUES_PER_ID // values_per_row)
        while step.iteration and n_senders > fan_in:
            n_senders = math.ceil(n_senders / fan_in)
            messages = messages.withColumn("sender", F.col("sender") % n_senders)
            messages = messages.groupBy("address", "sender").applyInArrow(
                block_tasks.relay, _MESSAGE_SCHEMA
            )
        if messages is not None:
            # The inputs are co-partitioned, so Spark combines their partitions without a shuffle.
            rows = rows.union(messages.repartition(self.n_blocks, "address"))
        return rows.groupBy("address").applyInArrow(run_step, _MESSAGE_SCHEMA)


def vectors(state: DataFrame, side: str) -> DataFrame:
    """Return the published ``factors`` and ``n_ratings`` for the ``user`` or ``movie`` side."""
    rows = state.where(F.col("kind") == side).select("id", "n_ratings", "numbers")
    return rows.toDF(f"{side}id", "n_ratings", "factors")


def figures(state: DataFrame) -> dict[int, list[dict[str, float]]]:
    """Collect the counts, squared errors and penalty for each measured iteration and fit."""
    # One row per block and iteration; sort them so the floating-point sums are deterministic.
    rows = sorted(
        state.where("kind = 'figures'").select("id", "address", "numbers").collect()
    )
    totals = {}
    for iteration, _, metrics in rows:
        totals[iteration] = totals.get(iteration, 0) + np.reshape(
            metrics, (-1, len(FIGURES))
        )
    return {
        n: [dict(zip(FIGURES, fit)) for fit in fits.tolist()]
        for n, fits in totals.items()
    }


def _compute_hot_key_thresholds(
    counts: DataFrame, n_blocks: int, rank: int, max_ratings: int
) -> tuple[dict[str, int], int]:
    """Return each side's rating-count threshold for hot keys and the estimated vectors per block.

    An id needs either one vector per rating or one row of partial sums per block. Ids in a block
    share the vectors it receives, so partial sums only help when the opposite side has many ids.
    """
    break_even = min(max_ratings, n_blocks * block_tasks.gram_row_width(rank) // rank)
    totals = counts.groupBy("side").agg(
        F.count("*").alias("n_ids"),
        F.sum(F.least("n_ratings", F.lit(n_blocks))).alias("copies"),
        F.sum(F.least("n_ratings", F.lit(break_even))).alias("with_sums"),
    )
    totals = {row.side: row for row in totals.collect()}
    thresholds = dict.fromkeys(_OPPOSITE_SIDE, max_ratings)
    n_vectors = 0
    for side, side_totals in totals.items():
        without_sums = totals[_OPPOSITE_SIDE[side]].copies
        if side_totals.with_sums < without_sums:
            thresholds[side] = break_even
        n_vectors += side_totals.n_ids + min(side_totals.with_sums, without_sums)
    return thresholds, max(1, n_vectors // n_blocks)
