"""Item-item adjusted cosine similarity, computed on ratings centred on each user's mean.

A self-join of the ratings would produce a row for every pair of movies that each user rated.
Instead, each task aggregates the products locally for one tile of two movie blocks and one user
block. It emits each movie pair once, and a user who rated everything is split across the tiles.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.hashing import hash_bucket
from tablewright.operators.joins import build_group_lookup
from tablewright.operators.ordering import top_per_group
from tablewright.recommender.ratings import RATING_KEY
from tablewright.sources.scratch import materialize

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOVIES_PER_BLOCK = 1_200
RATINGS_PER_TILE = 2_000_000
# Similarities that agree to this many decimals count as tied.
SIMILARITY_DIGITS = 9
_PRODUCTS_PER_BATCH = 2_000_000


def find_similar_movies(
    ratings: DataFrame,
    k: int = 10,
    min_common_users: int = 5,
    movies_per_block: int = MOVIES_PER_BLOCK,
    ratings_per_tile: int = RATINGS_PER_TILE,
) -> DataFrame:
    """Return each movie's ``k`` nearest neighbours, breaking ties by lower id.

    A pair needs a positive similarity and at least ``min_common_users`` users who rated both movies.
    ``ratings`` has one row per user and movie and is read twice, so pass a materialized DataFrame.
    """
    user_means = build_group_lookup(ratings, ["userid"], F.avg("rating").alias("mean"))
    centred = (F.col("rating") - F.col("mean")).alias("rating")
    ratings = materialize(
        ratings.join(user_means, "userid").select(*RATING_KEY, centred)
    )
    norm = F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("length")
    movies = build_group_lookup(ratings, ["movieid"], norm, F.count("*").alias("n"))
    movies = movies.filter((F.col("n") >= min_common_users) & (F.col("length") > 0))
    n_movies, n_ratings = movies.agg(F.count("*"), F.sum("n")).first()
    n_blocks = math.ceil(n_movies / movies_per_block) or 1
    n_user_blocks = math.ceil(2 * (n_ratings or 1) / n_blocks / ratings_per_tile)

    norms = movies.select("movieid", "length")
    symmetric_pairs = F.arrays_zip(F.array("one", "other"), F.array("other", "one"))
    pairs = (
        ratings.join(movies, "movieid", "left_semi")
        .withColumn("block", hash_bucket("movieid", n_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .groupBy(
            F.least("block", "partner"),
            F.greatest("block", "partner"),
            hash_bucket("userid", n_user_blocks),
        )
        .applyInArrow(
            _sum_products, "one long, other long, n_common long, product double"
        )
        .groupBy("one", "other")
        .agg(F.sum("n_common").alias("n_common"), F.sum("product").alias("product"))
        .filter((F.col("n_common") >= min_common_users) & (F.col("product") > 0))
        .join(norms.toDF("one", "one_length"), "one")
        .join(norms.toDF("other", "other_length"), "other")
        .withColumn(
            "similarity",
            F.col("product") / (F.col("one_length") * F.col("other_length")),
        )
        .select(
            F.inline(symmetric_pairs).alias("movieid", "similar_movieid"),
            "n_common",
            "similarity",
        )
    )
    rounded = F.round("similarity", SIMILARITY_DIGITS)
    return top_per_group(
        pairs.filter(rounded > 0), ["movieid"], [-rounded, "similar_movieid"], k
    )


def _sum_products(rows):
    """Compute co-rating counts and partial dot products for the movie pairs in a tile.

    For each user, pairs the lower block's movies with the higher block's, or a block with itself.
    """
    rows = rows.sort_by([("userid", "ascending"), ("movieid", "ascending")])
    users, movies, ratings, blocks = (
        rows[name].to_numpy() for name in [*RATING_KEY, "rating", "block"]
    )
    left = np.flatnonzero(blocks == blocks.min())
    right = np.flatnonzero(blocks == blocks.max())
    left_ids, left_codes = np.unique(movies[left], return_inverse=True)
    right_ids, right_codes = np.unique(movies[right], return_inverse=True)
    starts = np.searchsorted(users[right], users[left]) if np.ptp(blocks) else left + 1
    lengths = np.searchsorted(users[right], users[left], "right") - starts

    n_cells = len(left_ids) * len(right_ids)
    counts = np.zeros(n_cells, np.int64)
    sums = np.zeros(n_cells)
    split_points = np.flatnonzero(np.diff(lengths.cumsum() // _PRODUCTS_PER_BATCH)) + 1
    for chunk in np.split(np.arange(len(left)), split_points):
        left_idx = np.repeat(chunk, lengths[chunk])
        offsets = starts[chunk] + lengths[chunk] - lengths[chunk].cumsum()
        right_idx = np.repeat(offsets, lengths[chunk]) + np.arange(len(left_idx))
        cells = left_codes[left_idx] * len(right_ids) + right_codes[right_idx]
        counts += np.bincount(cells, minlength=n_cells)
        sums += np.bincount(
            cells, ratings[left[left_idx]] * ratings[right[right_idx]], n_cells
        )
    cells = np.flatnonzero(counts)
    pair_ids = left_ids[cells // len(right_ids)], right_ids[cells % len(right_ids)]
    columns = [*(ids.astype(np.int64) for ids in pair_ids), counts[cells], sums[cells]]
    return pa.table(columns, ["one", "other", "n_common", "product"])
