"""Jobs for profiling, encoding and splitting ratings before model training."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import month_start
from tablewright.functions.text import distinct_tokens
from tablewright.operators.encoding import assign_dense_ids
from tablewright.operators.joins import join_lookups
from tablewright.operators.ordering import group_medians
from tablewright.operators.sampling import add_random_flags
from tablewright.operators.sketches import approx_distinct, find_heavy_hitters
from tablewright.recommender.matrix import encode_matrix
from tablewright.recommender.ratings import (
    RATING_KEY,
    load_current_ratings,
    partition_by_user,
    rating_counts,
    get_top_rated,
    with_folds,
)
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.scratch import materialize, scratch_scope
from tablewright.sources.tables import load_table, small_table


def encode_rating_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot the wide rating matrix and assign user and movie IDs in name order.

    Writes ``user_dictionary`` and ``movie_dictionary``.
    """
    matrix = encode_matrix(load_table(spark, input_dir, "ratings_wide"))
    with OutputFolder(spark, output_dir).edition() as snapshot:
        matrix.save_dictionaries(snapshot)
    return matrix.ratings


def encode_ratings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add contiguous 32-bit user and movie indices to the rating log.

    Writes ``user_dictionary`` and ``movie_dictionary``, which map indices to the original IDs.
    """
    ratings = load_table(spark, input_dir, "ratings").select(
        *RATING_KEY, "rating", "rated_at"
    )
    user_dictionary = assign_dense_ids(ratings, "userid", "user_index")
    movie_dictionary = assign_dense_ids(ratings, "movieid", "movie_index")
    with OutputFolder(spark, output_dir).edition() as snapshot:
        snapshot.write("user_dictionary", user_dictionary.table)
        snapshot.write("movie_dictionary", movie_dictionary.table)
    return movie_dictionary.encode(user_dictionary.encode(ratings))


def split_ratings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the current ratings 80/20 by key hash and assign five cross-validation folds.

    Writes ``split_ratings`` in one pass, partitioned by ``is_train``.
    """
    split_df = with_folds(load_current_ratings(spark, input_dir))
    with OutputFolder(spark, output_dir).edition() as snapshot:
        return snapshot.write("split_ratings", split_df, ["is_train"]).select(
            *split_df.columns
        )


def sample_and_split_rating_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: str = "ratings",
    sample_share: float = 0.5,
    sample_seed: int = 42,
    train_share: float = 0.8,
    split_seed: int = 1234,
) -> DataFrame:
    """Sample and split a keyless table, assigning each row independently, including duplicates.

    Writes ``sample``, ``train`` and ``test``. Returns all rows with their two independent flags.
    """
    flags = {
        "in_sample": (sample_share, sample_seed),
        "is_train": (train_share, split_seed),
    }
    with scratch_scope(), OutputFolder(spark, output_dir).edition() as snapshot:
        flagged_df = add_random_flags(load_table(spark, input_dir, table), flags)
        snapshot.write("sample", flagged_df.filter("in_sample"))
        train = snapshot.write("train", flagged_df.filter("is_train"))
        return train.union(snapshot.write("test", flagged_df.filter("NOT is_train")))


def top_rated_per_user(spark: SparkSession, input_dir: str, n: int = 20) -> DataFrame:
    """Return each user's ``n`` top-rated movies with their titles."""
    titles = load_table(spark, input_dir, "movies").select("movieid", "title")
    return join_lookups(
        get_top_rated(load_current_ratings(spark, input_dir), n), (titles, "movieid")
    )


def rating_matrix_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the size, sparsity and skew of the current rating matrix."""
    counts = materialize(rating_counts(load_current_ratings(spark, input_dir)))
    totals = counts.groupBy("side").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.min("n_ratings").alias("min_ratings"),
        F.max("n_ratings").alias("max_ratings"),
    )
    is_user = F.col("side") == "user"
    n_cells = counts.agg(
        F.count_if(is_user).cast("double") * F.count_if(~is_user)
    ).scalar()
    return (
        small_table(spark, [("user",), ("movie",)], "side string")
        .join(totals, "side", "left")
        .join(group_medians(counts, ["side"], "n_ratings"), "side", "left")
        .select(
            "side",
            F.col("n_values").alias("n_keys"),
            "n_ratings",
            "min_ratings",
            F.col("median").alias("median_ratings"),
            "max_ratings",
            F.try_divide("n_ratings", n_cells).alias("fill_share"),
        )
        .fillna(0, ["n_keys", "n_ratings"])
    )


def user_genre_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate each user's current ratings by genre, for comparison with their recommendations.

    ``share`` is the fraction of all the user's ratings. A movie counts in each of its genres.
    """
    genres = load_table(spark, input_dir, "movies").select(
        "movieid", F.array_remove(distinct_tokens("genres", "|"), "").alias("genres")
    )
    # Append a null genre to every rating to compute the user's total in the same pass.
    genres_and_total = F.array_append(
        F.coalesce("genres", F.array()), F.lit(None).cast("string")
    )
    n_rated = F.max("n_movies").over(Window.partitionBy("userid"))
    ratings = load_current_ratings(spark, input_dir).join(genres, "movieid", "left")
    return (
        # Partition by user, or each task holds partial aggregates for nearly every user and genre.
        partition_by_user(ratings, load_table(spark, input_dir, "ratings").count())
        .withColumn("genre", F.explode(genres_and_total))
        .groupBy("userid", "genre")
        .agg(F.count("*").alias("n_movies"), F.avg("rating").alias("mean_rating"))
        # Aggregation leaves one row per user and genre, so the window partitions are small.
        .withColumn("share", F.col("n_movies") / n_rated)
        .dropna(subset="genre")
    )


def approx_distinct_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct counts of users, movies and user-movie pairs, per month and overall."""
    ratings = load_table(spark, input_dir, "ratings")
    keys = {
        "approx_users": ["userid"],
        "approx_movies": ["movieid"],
        "approx_pairs": RATING_KEY,
    }
    counts = approx_distinct(
        ratings.withColumn("period", month_start("rated_at")), "period", keys
    )
    return counts.withColumn("period", F.substring_index("period", "-", 2))


def approx_heavy_rating_keys(
    spark: SparkSession, input_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy-hitter users and movies in the rating log, such as a shared guest account."""
    keys_df = (
        load_table(spark, input_dir, "ratings")
        .select(*RATING_KEY)
        .toDF("user", "movie")
    )
    return (
        find_heavy_hitters(keys_df, keys_df.columns, share)
        .withColumnsRenamed({"column_name": "side", "key": "entity_id"})
        .select("side", "entity_id", "n_total", "approx_rows")
    )
