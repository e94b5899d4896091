"""Exact top-k ranking by dot product, with any number of excluded pairs.

MLlib's recommendations cannot exclude movies a user has already rated, and over-fetching fails for
a user who has rated nearly everything. Here query vectors (``seeker`` in column names) and
candidate vectors are split into blocks of bounded size, and each task ranks one tile using that
tile's exclusions. Scores are never fully materialized as rows: a tile emits only each query's top k.
"""

import math
import sys
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.hashing import hash_bucket
from tablewright.operators.joins import broadcast_if_small
from tablewright.operators.ordering import number_rows, top_per_group
from tablewright.recommender import solver
from tablewright.recommender.model import FactorModel
from tablewright.sources.scratch import materialize

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VECTORS_PER_BLOCK = 10_000

_SCORES_PER_CHUNK = 500_000
# Matrix multiplication can round equal scores differently, so scores within this relative
# tolerance of the top-k cutoff are rechecked.
_ROUNDING_MARGIN = 1e-9


def recommend(
    model: FactorModel,
    k: int = 10,
    users: DataFrame | None = None,
    movies: DataFrame | None = None,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top ``k`` movies as ``userid``, ``place``, ``movieid``, ``score``.

    ``users`` and ``movies`` restrict the model to the ids they contain, and ``exclude`` lists
    pairs that must not be recommended.
    """
    queries, candidates = model.users, model.movies
    if users is not None:
        queries = queries.join(users, "userid", "left_semi")
    if movies is not None:
        candidates = candidates.join(movies, "movieid", "left_semi")
    return rank_top_k(queries, "userid", candidates, "movieid", k, exclude)


def recommend_users(
    model: FactorModel, k: int = 10, exclude: DataFrame | None = None
) -> DataFrame:
    """Return each movie's top ``k`` users as ``movieid``, ``place``, ``userid``, ``score``."""
    return rank_top_k(model.movies, "movieid", model.users, "userid", k, exclude)


def recommend_popular_unseen(
    ratings: DataFrame, users: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most-rated movies that each user in ``users`` has not rated.

    Movies are ranked by popularity once. A user who has rated ``n`` movies only needs the first
    ``k + n`` positions. Positions are shuffled as a bitmap, 64 per ``word``, rather than as one row
    each.
    """
    counts = ratings.groupBy("movieid").agg(F.count("*").cast("double").alias("score"))
    ranked_movies = number_rows(counts, [F.desc("score"), "movieid"], "position").rows
    ranked_movies = broadcast_if_small(ranked_movies, row_bytes=32)
    seen = materialize(
        ratings.join(users, "userid", "left_semi")
        .join(ranked_movies, "movieid")
        .groupBy("userid", F.expr("position div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(position % 64)))").alias("bits"))
    )
    n_seen = seen.groupBy("userid").agg(F.sum(F.bit_count("bits")).alias("n_seen"))
    last_word = F.floor((F.coalesce("n_seen", F.lit(0)) + k - 1) / 64)
    unset_bits = F.expr(
        "filter(sequence(0, 63), bit -> getbit(coalesce(bits, 0L), bit) = 0)"
    )
    unseen = (
        users.join(n_seen, "userid", "left")
        .select("userid", F.explode(F.sequence(F.lit(0), last_word)).alias("word"))
        .join(seen, ["userid", "word"], "left")
        .select("userid", "word", F.explode(F.slice(unset_bits, 1, k)).alias("bit"))
        .selectExpr("userid", "word * 64 + bit AS position")
    )
    recommendations = top_per_group(unseen, ["userid"], ["position"], k).join(
        ranked_movies, "position"
    )
    return recommendations.select("userid", "place", "movieid", "score")


def rank_top_k(
    queries: DataFrame,
    query_key: str,
    candidates: DataFrame,
    candidate_key: str,
    k: int,
    exclude: DataFrame | None = None,
    vectors_per_block: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` candidates by ``factors`` dot product, breaking ties by lower id."""
    if k < 1:
        raise ValueError("A list needs at least one place")
    n_queries = queries.count()
    n_candidates = candidates.count()
    cores = queries.sparkSession.sparkContext.defaultParallelism
    n_columns = math.ceil(n_candidates / vectors_per_block) or 1
    target_tiles = min(cores, n_queries * n_candidates // _SCORES_PER_CHUNK)
    n_rows = max(1, math.ceil(n_queries / vectors_per_block), target_tiles // n_columns)

    row_start = hash_bucket(query_key, n_rows) * n_columns
    column = hash_bucket(candidate_key, n_columns)
    tiles_in_row = F.sequence(row_start, row_start + n_columns - 1)
    tiles_in_column = F.sequence(
        column, column + (n_rows - 1) * n_columns, F.lit(n_columns)
    )

    # Repartition before replicating a small side to many tiles, so a few tasks don't do all the work.
    if n_rows > cores:
        candidates = candidates.repartition(cores, candidate_key)
    if n_columns > cores:
        queries = queries.repartition(cores, query_key)

    def replicate_to_tiles(
        tiles: Column, df: DataFrame, key: str, is_query: bool
    ) -> DataFrame:
        return df.select(
            F.explode(tiles).alias("_tile"),
            F.lit(is_query).alias("is_seeker"),
            F.col(key).cast("long").alias("id"),
            F.col("factors").cast("array<double>"),
        )

    vectors = replicate_to_tiles(tiles_in_row, queries, query_key, True).unionByName(
        replicate_to_tiles(tiles_in_column, candidates, candidate_key, False)
    )
    tiles = vectors.repartitionById(n_rows * n_columns, "_tile").groupBy("_tile")
    schema = "seeker bigint, place int, candidate bigint, score double"
    if exclude is None:
        ranked = tiles.applyInArrow(lambda table: _rank_tile(k, table, None), schema)
    else:
        ruled_out = exclude.select(
            (row_start + column).alias("_tile"),
            F.col(query_key).cast("long").alias("seeker"),
            F.col(candidate_key).cast("long").alias("candidate"),
        ).repartitionById(n_rows * n_columns, "_tile")
        ranked = tiles.cogroup(ruled_out.groupBy("_tile")).applyInArrow(
            partial(_rank_tile, k), schema
        )
    if n_columns > 1:
        ranked = top_per_group(
            ranked.drop("place"), ["seeker"], [F.desc("score"), "candidate"], k
        )
    return ranked.select(
        F.col("seeker").alias(query_key),
        "place",
        F.col("candidate").alias(candidate_key),
        "score",
    )


def _rank_tile(k, vectors, ruled_out):
    queries = vectors.filter(vectors["is_seeker"])
    candidates = vectors.filter(pc.invert(vectors["is_seeker"])).sort_by("id")
    rank = len(vectors["factors"][0]) if len(vectors) else 1
    query_vectors = solver.to_matrix(queries["factors"], rank)
    candidate_vectors = solver.to_matrix(candidates["factors"], rank)

    excluded_cells = np.empty(0, np.int64)
    if ruled_out is not None:
        rows = pc.index_in(ruled_out["seeker"], queries["id"]).cast(pa.int64())
        columns = pc.index_in(ruled_out["candidate"], candidates["id"])
        cells = pc.add(pc.multiply(rows, len(candidates)), columns)
        excluded_cells = np.sort(cells.drop_null().to_numpy())

    rows, columns = _select_top_k_candidates(
        query_vectors, candidate_vectors, excluded_cells, k
    )
    scores = _deterministic_dot(query_vectors, rows, candidate_vectors, columns)
    order = np.lexsort((columns, -scores, rows))
    positions = np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)
    return pa.table(
        {
            "seeker": queries["id"].take(rows),
            "place": positions.astype(np.int32),
            "candidate": candidates["id"].take(columns[order]),
            "score": scores[order],
        }
    )


def _deterministic_dot(
    queries: np.ndarray, rows: np.ndarray, candidates: np.ndarray, columns: np.ndarray
):
    """Compute dot products in a fixed summation order, so equal vectors get identical scores."""
    return sum(q[rows] * c[columns] for q, c in zip(queries.T, candidates.T))


def _select_top_k_candidates(
    queries: np.ndarray, candidates: np.ndarray, excluded_cells: np.ndarray, k: int
):
    """Return row and column indices of each row's top ``k`` non-excluded scores, in row-major order."""
    n_candidates = len(candidates)
    selected_cells = [np.empty(0, np.int64)]
    if not n_candidates:
        return selected_cells[0], selected_cells[0]
    chunk_rows = max(1, _SCORES_PER_CHUNK // n_candidates)
    effective_k = min(k, n_candidates)
    for first_row in range(0, len(queries), chunk_rows):
        scores = queries[first_row : first_row + chunk_rows] @ candidates.T
        first_cell = first_row * n_candidates
        start, end = np.searchsorted(
            excluded_cells, [first_cell, first_cell + scores.size]
        )
        scores.put(excluded_cells[start:end] - first_cell, -np.inf)
        cutoff = np.partition(scores, -effective_k, axis=1)[:, [-effective_k]]
        cutoff = np.maximum(
            cutoff - _ROUNDING_MARGIN * np.abs(cutoff), np.finfo(float).min
        )
        top_k_mask = scores >= cutoff
        tied_rows = np.flatnonzero(top_k_mask.sum(axis=1) > k)
        if tied_rows.size:
            scores = _deterministic_dot(
                queries,
                first_row + tied_rows[:, None],
                candidates,
                np.arange(n_candidates),
            )
            scores[~top_k_mask[tied_rows]] = -np.inf
            cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
            above, tied = scores > cutoff, scores == cutoff
            n_remaining = k - above.sum(axis=1, keepdims=True)
            top_k_mask[tied_rows] = above | tied & (
                tied.cumsum(axis=1, dtype=np.int32) <= n_remaining
            )
        selected_cells.append(first_cell + np.flatnonzero(top_k_mask))
    return np.divmod(np.concatenate(selected_cells), n_candidates)
