"""Jobs for recommending movies to users and finding target users for movies.

Model-based jobs train on all current ratings and save the model, so every score can be traced
to its user and movie factor vectors.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.joins import join_lookups
from tablewright.operators.reshaping import union_labelled
from tablewright.recommender.model import FactorModel, Settings
from tablewright.recommender.neighbours import find_similar_movies
from tablewright.recommender.ranking import recommend_users, recommend
from tablewright.recommender.ratings import (
    RATING_KEY,
    load_current_ratings,
    get_top_rated,
)
from tablewright.recommender.training import fit_als
from tablewright.sources.outputs import PendingSnapshot, OutputFolder
from tablewright.sources.scratch import materialize, scratch_scope
from tablewright.sources.tables import load_table, small_table


def review_user_recommendations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    users: Sequence[int] = (60, 63),
    settings: Settings = Settings(),
) -> DataFrame:
    """Return each given user's 20 top-rated movies and 10 recommendations for manual review."""
    titles = _load_titles(spark, input_dir)
    with OutputFolder(spark, output_dir).edition() as snapshot:
        ratings, model = _train_on_all_ratings(spark, input_dir, settings, snapshot)
    selected_users = small_table(spark, [(user,) for user in users], "userid bigint")
    top_rated = get_top_rated(ratings.join(selected_users, "userid", "left_semi"), 20)
    rankings_by_kind = {
        "rated": top_rated.withColumnRenamed("rating", "score"),
        "recommended": recommend(model, 10, users=selected_users),
    }
    return join_lookups(
        union_labelled("kind", rankings_by_kind), (titles, "movieid")
    ).select("userid", "kind", "place", "movieid", "title", "score")


def recommend_for_all_users(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return each user's top ``k`` recommendations, with their existing rating if any."""
    with OutputFolder(spark, output_dir).edition() as snapshot:
        ratings, model = _train_on_all_ratings(spark, input_dir, settings, snapshot)
    return (
        recommend(model, k)
        .join(ratings, RATING_KEY, "left")
        .select(
            "userid", "place", "movieid", "score", F.col("rating").alias("own_rating")
        )
    )


def publish_unseen_recommendations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish each user's top ``k`` catalogue movies, excluding those they have already rated.

    ``recommendations`` and the trained model atomically replace the previous snapshot.
    """
    titles = _load_titles(spark, input_dir)
    with scratch_scope(), OutputFolder(spark, output_dir).edition() as snapshot:
        ratings, model = _train_on_all_ratings(spark, input_dir, settings, snapshot)
        recommendations = recommend(model, k, movies=titles, exclude=ratings)
        enriched_df = join_lookups(recommendations, (titles, "movieid"))
        return snapshot.write(
            "recommendations",
            enriched_df.select("userid", "place", "movieid", "title", "score"),
        )


def audience_for_each_movie(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return each movie's top ``k`` users by predicted score, excluding those who have rated it."""
    with OutputFolder(spark, output_dir).edition() as snapshot:
        ratings, model = _train_on_all_ratings(spark, input_dir, settings, snapshot)
    return recommend_users(model, k, exclude=ratings)


def similar_movies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    min_common: int = 5,
) -> DataFrame:
    """Find each movie's nearest neighbours by rating similarity, for "more like this" lists.

    Requires no trained model. Writes the results to ``similar_movies``.
    """
    titles = _load_titles(spark, input_dir).withColumnRenamed(
        "movieid", "similar_movieid"
    )
    columns = ["movieid", "place", "similar_movieid", "title", "n_common", "similarity"]
    with scratch_scope(), OutputFolder(spark, output_dir).edition() as snapshot:
        ratings = materialize(load_current_ratings(spark, input_dir))
        neighbours = find_similar_movies(ratings, k, min_common)
        enriched_df = join_lookups(neighbours, (titles, "similar_movieid"))
        return snapshot.write("similar_movies", enriched_df.select(*columns))


def _load_titles(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_table(spark, input_dir, "movies").select("movieid", "title")


def _train_on_all_ratings(
    spark: SparkSession, input_dir: str, settings: Settings, draft: PendingSnapshot
) -> tuple[DataFrame, FactorModel]:
    ratings = materialize(load_current_ratings(spark, input_dir))
    return ratings, fit_als(ratings, settings).save(draft)
