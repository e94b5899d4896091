"""Validate, deduplicate and split the rating log for model training."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.merging import latest_per_key
from tablewright.operators.ordering import top_per_group
from tablewright.operators.sampling import assign_fold, is_sampled
from tablewright.sources.scratch import materialize
from tablewright.sources.tables import load_table

RATING_KEY = ["userid", "movieid"]
# Deduplication keeps each pair's latest rating, breaking timestamp ties by higher rating.
RECENCY_COLUMNS = ["rated_at", "rating"]
LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0

TRAIN_FRACTION = 0.8
SPLIT_SEED = 1234
N_FOLDS = 5
FOLD_SEED = 42

RATINGS_PER_TASK = 1_000_000


def is_valid_rating(rating: Column) -> Column:
    """Check whether a rating is within the allowed range."""
    return rating.between(LOWEST_RATING, HIGHEST_RATING)


def valid_ratings(log: DataFrame) -> DataFrame:
    """Return the rows with non-null ids and a rating within the allowed range."""
    has_ids = F.col("userid").isNotNull() & F.col("movieid").isNotNull()
    return log.filter(has_ids & is_valid_rating(F.col("rating"))).select(
        *RATING_KEY, "rating", "rated_at"
    )


def current_ratings(log: DataFrame) -> DataFrame:
    """Return the latest valid rating for each user and movie."""
    return latest_per_key(valid_ratings(log), RATING_KEY, RECENCY_COLUMNS)


def load_current_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the current ratings from the ``ratings`` table, without timestamps."""
    return current_ratings(load_table(spark, input_dir, "ratings")).drop("rated_at")


def with_split(ratings: DataFrame) -> DataFrame:
    """Add ``is_train``, derived deterministically from the user and movie ids."""
    return ratings.withColumn(
        "is_train", is_sampled(RATING_KEY, TRAIN_FRACTION, SPLIT_SEED)
    )


def with_folds(ratings: DataFrame) -> DataFrame:
    """Add ``is_train`` and a cross-validation ``fold``, which is null for test pairs."""
    fold = F.when(F.col("is_train"), assign_fold(RATING_KEY, N_FOLDS, FOLD_SEED))
    return with_split(ratings).withColumn("fold", fold)


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize ``df`` once and split it into training and test sets on ``is_train``."""
    df = materialize(df)
    return df.filter("is_train").drop("is_train"), df.filter("NOT is_train").drop(
        "is_train"
    )


def partition_by_user(ratings: DataFrame, n_ratings: int) -> DataFrame:
    """Repartition current ratings by user, scaling the partition count with ``n_ratings``.

    Even a shared account has at most one current rating per movie, which bounds partition skew.
    """
    cores = ratings.sparkSession.sparkContext.defaultParallelism
    return ratings.repartition(
        max(cores, math.ceil(n_ratings / RATINGS_PER_TASK)), "userid"
    )


def get_most_active_user(log: DataFrame) -> Column:
    """Return a scalar subquery for the user id with the most rows, breaking ties by lower id."""
    counts = log.dropna(subset="userid").groupBy("userid").count()
    return counts.orderBy(F.desc("count"), "userid").limit(1).select("userid").scalar()


def get_top_rated(ratings: DataFrame, n: int) -> DataFrame:
    """Return each user's top ``n`` ratings with their ``place``, breaking ties by lower movie id."""
    top_rated = top_per_group(ratings, ["userid"], [F.desc("rating"), "movieid"], n)
    return top_rated.select("userid", "place", "movieid", "rating")


def explode_by_side(ratings: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot each rating into a user row and a movie row, identified by ``side`` and ``entity_id``."""
    id_cols = [F.col("userid").alias("user"), F.col("movieid").alias("movie")]
    return ratings.unpivot(list(passthrough_cols), id_cols, "side", "entity_id")


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Count the ratings per ``side`` and ``entity_id`` as ``n_ratings``."""
    return (
        explode_by_side(ratings)
        .groupBy("side", "entity_id")
        .agg(F.count("*").alias("n_ratings"))
    )
