"""Recipes for each step of building a recommender, using the viewing panel's rating matrix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import statistics
from tablewright.operators.joins import join_lookups
from tablewright.operators.reshaping import wide_to_long
from tablewright.recommender import ranking, training, tuning
from tablewright.recommender.evaluation import with_training_means
from tablewright.recommender.matrix import EncodedMatrix, encode_matrix
from tablewright.recommender.model import Settings
from tablewright.recommender.ratings import split_train_test, with_folds, with_split
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.scratch import materialize, scratch_scope
from tablewright.sources.tables import load_table, small_table

# The panel has a few dozen movies, so only low ranks are worth trying.
PANEL_RANKS = (2, 5, 10)
PANEL_ITERATIONS = (5, 15)
_SETTING = "factor_rank int, max_iter int, reg_param double"


def fit_als(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Fit an ALS model and return each panel member's non-negative latent factors."""
    matrix = _load_encoded_matrix(spark, input_dir)
    model = training.fit_als(materialize(matrix.ratings), settings)
    return matrix.users.join(model.users, "userid").select(
        "user_name", "n_ratings", "factors"
    )


def predict_ratings(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Predict the panel's test ratings, keeping cold-start rows with a null prediction."""
    train, test = split_train_test(
        with_split(_load_encoded_matrix(spark, input_dir).ratings)
    )
    predictions = training.fit_als(train, settings).predict(test, cold_start="keep")
    return predictions.select("user_name", "movie", "rating", "prediction")


def rmse(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute per-movie test RMSE of the movie-mean baseline, a measure of rater disagreement."""
    train, test = split_train_test(
        with_split(_load_encoded_matrix(spark, input_dir).ratings)
    )
    baseline_rmse = statistics.rmse("rating", "movie_mean")
    return (
        with_training_means(test, train)
        .groupBy("movie")
        .agg(F.count("movie_mean").alias("n_scored"), baseline_rmse.alias("rmse"))
    )


def parameter_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the hyperparameter grid with ratings per fitted parameter; below 1, a model overfits."""
    matrix = load_table(spark, input_dir, "ratings_wide")
    n_ids = F.count_distinct("user_name") + F.count_distinct("movie")
    rating_stats = wide_to_long(matrix, ["user_name"], "movie", "rating").agg(
        F.try_divide(F.count("*"), n_ids).alias("ratings_per_id")
    )
    return (
        tuning.for_each_setting(rating_stats, tuning.parameter_grid())
        .withColumn("ratings_per_value", F.col("ratings_per_id") / F.col("factor_rank"))
        .drop("ratings_per_id")
    )


def cross_validate_als(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    ranks: Sequence[int] = PANEL_RANKS,
) -> DataFrame:
    """Run five-fold cross-validation over ranks and iteration counts, returning per-fold RMSE."""
    scores = _cross_validate_ranks(spark, input_dir, output_dir, ranks)
    schema = f"{_SETTING}, seed int, fold int, n_scored bigint, fold_rmse double"
    return small_table(spark, scores, f"{schema}, nonnegative boolean").drop(
        "seed", "nonnegative"
    )


def best_parameters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    ranks: Sequence[int] = PANEL_RANKS,
) -> DataFrame:
    """Return the best ``cross_validate_als`` hyperparameters, reusing scores in ``output_dir``."""
    scores = _cross_validate_ranks(spark, input_dir, output_dir, ranks)
    best = tuning.best_settings(scores)
    best_row = (
        best.rank,
        best.max_iter,
        best.reg_param,
        tuning.mean_errors(scores)[best],
    )
    return small_table(spark, [best_row], f"{_SETTING}, cv_rmse double")


def recommend(
    spark: SparkSession, input_dir: str, k: int = 10, settings: Settings = Settings()
) -> DataFrame:
    """Recommend each panel member's top ``k`` unrated movies, with user and movie names."""
    matrix = _load_encoded_matrix(spark, input_dir)
    ratings = materialize(matrix.ratings)
    recommendations = ranking.recommend(
        training.fit_als(ratings, settings), k, exclude=ratings
    )
    enriched_df = join_lookups(
        recommendations, (matrix.users, "userid"), (matrix.movies, "movieid")
    )
    return enriched_df.select("user_name", "place", "movie", "score")


def _load_encoded_matrix(spark: SparkSession, input_dir: str) -> EncodedMatrix:
    return encode_matrix(load_table(spark, input_dir, "ratings_wide"))


def _cross_validate_ranks(
    spark: SparkSession, input_dir: str, output_dir: str | None, ranks: Sequence[int]
) -> list[tuning.FoldScore]:
    grid = tuning.parameter_grid(ranks, PANEL_ITERATIONS, [Settings.reg_param])
    with scratch_scope():
        train, _ = split_train_test(
            with_folds(_load_encoded_matrix(spark, input_dir).ratings)
        )
        return tuning.cross_validate(train, grid, OutputFolder(spark, output_dir))
