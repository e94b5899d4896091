"""Incremental updates to a published recommender between full retrains.

A snapshot contains ``current_ratings``, the model's tables and ``suggestions``, which has one row
per user with an array of their recommended ``movies``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.merging import filter_newer_changes, upsert_by_key
from tablewright.operators.ordering import top_per_group
from tablewright.recommender.blocks import RatingBlocks
from tablewright.recommender.model import FactorModel, Settings, to_factor_table
from tablewright.recommender.ranking import recommend
from tablewright.recommender.ratings import RATING_KEY, RECENCY_COLUMNS, current_ratings
from tablewright.recommender.training import fit_als
from tablewright.sources.outputs import PendingSnapshot
from tablewright.sources.scratch import materialize

# ALS iterations used to fit a new movie's factors from their random initialization.
NEW_MOVIE_ITERATIONS = 2


def retrain(
    draft: PendingSnapshot,
    ratings: DataFrame,
    settings: Settings,
    catalogue: DataFrame,
    k: int,
) -> None:
    """Write the ratings, train on all of them and regenerate every user's recommendations."""
    ratings = draft.write("current_ratings", ratings)
    model = fit_als(ratings, settings).save(draft)
    draft.write(
        "suggestions", _build_recommendation_lists(model, ratings, catalogue, k)
    )
    draft.report(n_trained_on=ratings.count(), n_changes_since=0)


def refresh(
    arrivals: DataFrame,
    draft: PendingSnapshot,
    catalogue: DataFrame,
    k: int,
    retrain_share: float,
) -> None:
    """Fold in a batch of rating events, or retrain once cumulative changes exceed the threshold."""
    stored_ratings = draft.read("current_ratings")
    model = FactorModel.load(draft)
    changes = materialize(
        filter_newer_changes(
            current_ratings(arrivals), stored_ratings, RATING_KEY, RECENCY_COLUMNS
        ).drop("replaced")
    )
    n_changes = changes.count()
    if not n_changes:
        return
    n_changes += draft.notes["n_changes_since"]
    if n_changes > retrain_share * draft.notes["n_trained_on"]:
        retrain(
            draft,
            upsert_by_key(stored_ratings, changes, RATING_KEY),
            model.settings,
            catalogue,
            k,
        )
        return

    previous_ratings = stored_ratings.join(
        changes.select("userid").distinct(), "userid", "left_semi"
    )
    user_ratings = materialize(upsert_by_key(previous_ratings, changes, RATING_KEY))
    users, new_movies = fold_in(model, user_ratings)
    updated_model = FactorModel(
        model.settings, users, model.movies.unionByName(new_movies)
    )
    draft.upsert("current_ratings", changes, RATING_KEY)
    draft.upsert("user_factors", users, ["userid"])
    draft.append("movie_factors", new_movies)
    recommendations = _build_recommendation_lists(
        updated_model, user_ratings, catalogue, k
    )
    if not new_movies.isEmpty():
        inactive_users = model.users.join(users, "userid", "left_anti")
        candidates = recommend(
            FactorModel(model.settings, inactive_users, new_movies), k, movies=catalogue
        )
        recommendations = recommendations.union(
            _merge_new_candidates(draft.read("suggestions"), candidates, k)
        )
    draft.upsert("suggestions", recommendations, ["userid"])
    draft.report(n_changes_since=n_changes)


def fold_in(model: FactorModel, user_ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit factors for the users in ``user_ratings`` and any of its movies not yet in the model.

    ``user_ratings`` must contain all current ratings of those users. Existing movie factors are
    fixed, so the cost scales with the number of active users and other users' factors stay valid.
    """
    known_movies = model.movies
    settings = model.settings
    new_movies = known_movies.filter(F.lit(False))
    with RatingBlocks(user_ratings, settings.rank) as blocks:
        if not user_ratings.join(known_movies, "movieid", "left_anti").isEmpty():
            for _ in range(NEW_MOVIE_ITERATIONS):
                movie_factors = blocks.next_movies(
                    known_movies.unionByName(new_movies), settings
                )
                new_movie_factors = movie_factors.join(
                    known_movies, "movieid", "left_anti"
                )
                new_movies = materialize(to_factor_table(new_movie_factors, "movieid"))
        users = blocks.best_users(known_movies.unionByName(new_movies), settings)
        return materialize(to_factor_table(users, "userid")), new_movies


def _build_recommendation_lists(
    model: FactorModel, ratings: DataFrame, catalogue: DataFrame, k: int
) -> DataFrame:
    """Return one row per user, so a user with no candidates left has their stale list cleared."""
    top_k = recommend(model, k, movies=catalogue, exclude=ratings)
    recommendations = top_k.groupBy("userid").agg(_collect_recommendations())
    return model.users.select("userid").join(recommendations, "userid", "left")


def _merge_new_candidates(
    existing: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return the top-k lists that gain a new movie. Existing scores remain valid and are reused."""
    entries = existing.select("userid", F.inline("movies")).withColumn(
        "is_new", F.lit(False)
    )
    entries = entries.unionByName(candidates.withColumn("is_new", F.lit(True))).drop(
        "place"
    )
    top_k = top_per_group(entries, ["userid"], [F.desc("score"), "movieid"], k)
    recommendations = top_k.groupBy("userid").agg(
        _collect_recommendations(), F.max("is_new").alias("has_changed")
    )
    return recommendations.filter("has_changed").drop("has_changed")


def _collect_recommendations() -> Column:
    return F.sort_array(F.collect_list(F.struct("place", "movieid", "score"))).alias(
        "movies"
    )
