"""Train the ALS factor model in a single run."""

import math
from dataclasses import replace

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablewright.functions.names import col
from tablewright.operators.encoding import build_dictionary
from tablewright.operators.joins import ROW_OVERHEAD_BYTES, broadcast_if_small
from tablewright.recommender.blocks import RatingBlocks, build_single_fit_group, vectors
from tablewright.recommender.model import (
    FactorModel,
    RatingColumns,
    Settings,
    to_factor_table,
)
from tablewright.recommender.ratings import RATING_KEY, rating_counts
from tablewright.recommender.stepwise import train_with_checkpoints
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.scratch import materialize, scratch_folder
from tablewright.sources.tables import small_table

# In every iteration, MLlib copies each factor vector to every block that holds one of its ratings.
# Above this limit, MLlib only initializes the factors, and RatingBlocks runs the same iterations
# by exchanging partial sums.
MAX_RATINGS_IN_MLLIB = 1_000_000
RATINGS_PER_BLOCK = 2_000_000
# Small inputs are still partitioned into up to this many blocks, if each gets enough ratings.
_SMALL_INPUT_BLOCKS, _SMALLEST_BLOCK = 8, 12_000
_ENTITY = ["side", "entity_id"]


def fit_als(
    ratings: DataFrame,
    settings: Settings = Settings(),
    columns: RatingColumns = RatingColumns(),
) -> FactorModel:
    """Fit an ALS model using the trainer specified in ``settings``.

    ``ratings`` must have one rating per user-movie pair. It is scanned several times, so pass a
    materialized table.
    """
    ratings = ratings.select(*map(col, columns)).toDF(*RatingColumns())
    train = _fit_with_mllib if settings.trainer == "mllib" else _fit_in_blocks
    return replace(train(ratings, settings), columns=columns)


def _fit_in_blocks(ratings: DataFrame, settings: Settings) -> FactorModel:
    checkpoint_folder = OutputFolder(
        ratings.sparkSession, scratch_folder(ratings.sparkSession)
    )
    with RatingBlocks(ratings, settings.rank) as blocks:
        return train_with_checkpoints(blocks, settings, checkpoint_folder)


def _fit_with_mllib(ratings: DataFrame, settings: Settings) -> FactorModel:
    id_types = dict(ratings.drop("rating").dtypes)
    if id_types["userid"] != id_types["movieid"]:
        ratings = ratings.withColumns(
            {key: F.col(key).cast("string") for key in id_types}
        )
    id_dictionary = build_dictionary(
        rating_counts(ratings), "entity_id", "entity_index", _ENTITY
    )
    ids = id_dictionary.table

    def get_id_mapping(side: str, index_col: str = "entity_index") -> DataFrame:
        return ids.filter(F.col("side") == side).select(
            F.col("entity_id").alias(f"{side}id"),
            F.col(index_col).alias(side),
            "n_ratings",
        )

    def restore_original_ids(
        factors: DataFrame, side: str, index_col: str
    ) -> DataFrame:
        return (
            factors.toDF(side, "factors")
            .join(get_id_mapping(side, index_col), side)
            .select(
                F.col(f"{side}id").cast(id_types[f"{side}id"]), "n_ratings", "factors"
            )
        )

    def build_model(
        users: DataFrame, movies: DataFrame, index_col: str = "entity_index"
    ) -> FactorModel:
        users = restore_original_ids(users, "user", index_col)
        movies = restore_original_ids(movies, "movie", index_col)
        return FactorModel(settings, users, movies, ids.drop("n_ratings"))

    def get_rating_counts(index_col: str) -> DataFrame:
        return ids.dropna().select(
            "side", F.col(index_col).alias("entity_id"), "n_ratings"
        )

    if not id_dictionary.size:
        empty_factors = small_table(
            ratings.sparkSession, [], "id int, features array<float>"
        )
        return build_model(empty_factors, empty_factors)

    n_ratings = ids.agg(F.sum("n_ratings") / 2).first()[0]
    # MLlib's seeded initialization depends on the block count, so derive the count from the data
    # size rather than the cluster size.
    n_blocks = max(
        math.ceil(n_ratings / RATINGS_PER_BLOCK),
        min(_SMALL_INPUT_BLOCKS, math.ceil(n_ratings / _SMALLEST_BLOCK)),
    )
    als = ALS(
        userCol="user",
        itemCol="movie",
        ratingCol="rating",
        rank=settings.rank,
        maxIter=settings.max_iter,
        regParam=settings.reg_param,
        seed=settings.seed,
        nonnegative=settings.nonnegative,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
    )
    if n_ratings <= MAX_RATINGS_IN_MLLIB:
        encoded = ratings.join(get_id_mapping("user"), "userid").join(
            get_id_mapping("movie"), "movieid"
        )
        als_model = als.fit(encoded)
        return build_model(als_model.userFactors, als_model.itemFactors)
    # The initial factors depend on user indices, not ratings, so one row per user is enough.
    users = (
        get_id_mapping("user")
        .dropna()
        .selectExpr("user", "user AS movie", "0F AS rating")
    )
    initial_factors = als.setMaxIter(0).fit(users).userFactors
    if not isinstance(ids.schema["entity_id"].dataType, IntegralType):
        # Spark estimates the movie mapping at the size of the full user and movie dictionary.
        row_bytes = F.octet_length(F.col("movieid").cast("string")) + ROW_OVERHEAD_BYTES
        movies = broadcast_if_small(get_id_mapping("movie"), row_bytes)
        encoded = ratings.join(movies, "movieid").join(get_id_mapping("user"), "userid")
        encoded = materialize(encoded.select("user", "movie", "rating"))
        return build_model(
            *_run_als_iterations(
                initial_factors, encoded, get_rating_counts("entity_index"), settings
            )
        )
    # RatingBlocks accepts integer IDs directly, which avoids shuffling and materializing the ratings.
    initial_factors = restore_original_ids(
        initial_factors, "user", "entity_index"
    ).drop("n_ratings")
    ratings = ratings.dropna(subset=RATING_KEY).toDF("user", "movie", "rating")
    return build_model(
        *_run_als_iterations(
            initial_factors, ratings, get_rating_counts("entity_id"), settings
        ),
        "entity_id",
    )


def _run_als_iterations(
    users: DataFrame, ratings: DataFrame, counts: DataFrame, settings: Settings
) -> list[DataFrame]:
    """Run MLlib-equivalent ALS iterations and return the user and movie factors.

    ``users`` holds the initial user factors.
    """
    rating = F.col("rating").cast("float")
    rating = F.when(F.abs(rating) < math.inf, rating).otherwise(
        F.raise_error("Ratings must be finite numbers")
    )
    # MLlib solves for movies first and RatingBlocks solves for users first, so swap the two sides.
    swapped = ratings.select("movie", "user", rating).toDF(*RatingColumns())
    counts = counts.replace({"user": "movie", "movie": "user"}, subset="side")
    with RatingBlocks(swapped, settings.rank, counts=counts) as blocks:
        fit = blocks.fit(
            build_single_fit_group(settings),
            users.toDF("movieid", "factors"),
            settings.max_iter,
        )
    factor_tables = [
        to_factor_table(vectors(fit, side), f"{side}id") for side in ("movie", "user")
    ]
    return [table.drop("n_ratings") for table in factor_tables]
