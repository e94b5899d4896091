"""Test the recommender jobs for held-out accuracy and against brute-force top-k results."""

from collections import Counter
from datetime import datetime
from itertools import pairwise

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tablewright.catalog import get_all_jobs, get_job_sql
from tablewright.plans import rating_data_sql, suggestions, training
from tablewright.plans.sql_terms import (
    CURRENT_RATINGS,
    MATRIX_CELLS,
    TRAIN_AND_TEST,
    VALID_RATINGS,
    draw,
)
from tablewright.recipes import models
from tablewright.recommender import solver
from tablewright.recommender.matrix import encode_matrix
from tablewright.recommender.model import FactorModel, Settings
from tablewright.recommender.neighbours import find_similar_movies
from tablewright.recommender.ratings import load_current_ratings
from tablewright.recommender.training import fit_als
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.scratch import materialize
from tablewright.sources.tables import load_table
from tablewright.streaming import ratings as streams
from tablewright.streaming.runner import Pace
from tests import made_up
from tests.helpers import (
    assert_same_rows,
    brute_force_top_k,
    compute_loss,
    to_sorted_rows,
    run_sql,
    stopping,
    collect_factors,
)

FAST_SETTINGS = Settings(rank=4, max_iter=2)


def read_ratings_split(
    input_dir: str, split_name: str = "split"
) -> dict[tuple[int, int], float]:
    query = f"WITH {TRAIN_AND_TEST} SELECT userid, movieid, rating FROM {split_name}"
    return {
        (user, movie): rating
        for user, movie, rating in to_sorted_rows(run_sql(input_dir, query))
    }


def read_valid_rows(input_dir: str) -> list[tuple]:
    query = f"WITH {VALID_RATINGS} SELECT rated_at, rating, userid, movieid FROM valid_ratings"
    return to_sorted_rows(run_sql(input_dir, query))


def read_titles(input_dir: str) -> dict[int, str]:
    return dict(to_sorted_rows(run_sql(input_dir, "SELECT movieid, title FROM movies")))


def load_saved_factors(spark, output_dir: str) -> tuple[dict, dict]:
    return collect_factors(FactorModel.load(OutputFolder(spark, output_dir)))


def rms(errors) -> float | None:
    return float(np.sqrt(np.mean(np.square(errors)))) if len(errors) else None


def test_matrix_recommender_beats_mean_baseline(spark, sample_dir, output_dir):
    result_df = training.train_recommender_from_matrix(spark, sample_dir, output_dir)
    expected = run_sql(sample_dir, rating_data_sql.ENCODE_RATING_MATRIX)
    assert_same_rows(result_df.select(expected.column_names), expected)
    ratings = result_df.toPandas()
    train = ratings[ratings.is_train]
    scored = ratings.dropna(subset="prediction")
    assert len(train) == pytest.approx(0.8 * len(ratings), abs=2 * len(ratings) ** 0.5)
    is_known = ratings.userid.isin(train.userid) & ratings.movieid.isin(train.movieid)
    assert ratings.prediction.notna().equals(is_known & ~ratings.is_train)
    rmse = rms(scored.prediction - scored.rating)
    assert ratings.rmse.unique() == pytest.approx([rmse])
    assert rmse < 0.8 * rms(scored.rating - train.rating.mean())
    assert OutputFolder(spark, output_dir).read("test_predictions").count() == len(
        scored
    )


def test_fitted_user_factors_minimize_loss(spark, awkward_dir, output_dir):
    factors = training.fit_rating_factors(spark, awkward_dir, output_dir).collect()
    ratings = [
        (*pair, rating) for pair, rating in read_ratings_split(awkward_dir).items()
    ]
    counts = Counter(key for row in ratings for key in zip(["user", "movie"], row))
    assert {(row.side, row.entity_id): row.n_ratings for row in factors} == counts
    assert all(len(row.factors) == 10 and min(row.factors) >= 0 for row in factors)

    users, movies = load_saved_factors(spark, output_dir)
    user_ids, movie_ids, rating_values = map(np.array, zip(*ratings))
    indices = np.searchsorted(sorted(users), user_ids), np.searchsorted(
        sorted(movies), movie_ids
    )
    batches = solver.batch_histories(*indices, rating_values, 10)
    optimal_factors = solver.solve_factors(
        batches, np.array([movies[key] for key in sorted(movies)]), 0.1
    )
    min_loss = compute_loss(ratings, dict(zip(sorted(users), optimal_factors)), movies)
    assert compute_loss(ratings, users, movies) == pytest.approx(min_loss, rel=1e-4)


def test_saved_model_scores_ratings_after_cutoff(spark, awkward_dir, output_dir):
    scored_df = training.score_with_saved_model(
        spark, awkward_dir, output_dir, settings=FAST_SETTINGS
    )
    users, movies = load_saved_factors(spark, output_dir)
    ratings = to_sorted_rows(
        run_sql(awkward_dir, f"WITH {CURRENT_RATINGS} FROM current_ratings")
    )
    assert set(users) == {row[0] for row in ratings if row[3] < datetime(2024, 7, 1)}
    expected = []
    for user, movie, rating, rated_at in ratings:
        if rated_at >= datetime(2024, 7, 1):
            known_flags = (user in users, movie in movies)
            prediction = (
                np.dot(users[user], movies[movie]) if all(known_flags) else None
            )
            expected.append((user, movie, rating, *known_flags, prediction))
    assert_same_rows(scored_df, expected)


def test_models_beat_mean_baseline_on_temporal_holdout(spark, sample_dir):
    scored = training.score_with_saved_model(spark, sample_dir).dropna().toPandas()
    assert rms(scored.prediction - scored.rating) < scored.rating.std(ddof=0)
    metrics = streams.stream_model_error(spark, sample_dir).toPandas()
    assert (
        metrics.n_scored @ metrics.model_rmse**2
        < metrics.n_scored @ metrics.baseline_rmse**2
    )


def test_loss_is_non_increasing_across_resumed_training(spark, small_dir, output_dir):
    history = training.resumable_factor_training(spark, small_dir, output_dir).collect()
    assert [row.iteration_no for row in history] == list(range(1, 16))
    assert all(current.loss <= previous.loss for previous, current in pairwise(history))
    assert history[-1].train_rmse < np.std(list(read_ratings_split(small_dir).values()))
    n_versions = OutputFolder(spark, output_dir).number
    assert (
        training.resumable_factor_training(spark, small_dir, output_dir).collect()
        == history
    )
    assert OutputFolder(spark, output_dir).number == n_versions


def test_recommend_for_all_users_matches_brute_force(spark, awkward_dir, output_dir):
    actual = suggestions.recommend_for_all_users(
        spark, awkward_dir, output_dir, settings=FAST_SETTINGS
    )
    ratings = read_ratings_split(awkward_dir)
    expected = brute_force_top_k(*load_saved_factors(spark, output_dir), 10)
    assert_same_rows(
        actual, [(*row, ratings.get((row[0], row[2]))) for row in expected]
    )


def test_published_recommendations_contain_only_unseen_catalog_movies(
    spark, awkward_dir, output_dir
):
    suggestions.publish_unseen_recommendations(
        spark, awkward_dir, output_dir, settings=FAST_SETTINGS
    )
    users, movies = load_saved_factors(spark, output_dir)
    titles = read_titles(awkward_dir)
    catalog_movies = {
        movie: vector for movie, vector in movies.items() if movie in titles
    }
    expected = brute_force_top_k(
        users, catalog_movies, 10, read_ratings_split(awkward_dir)
    )
    assert_same_rows(
        OutputFolder(spark, output_dir).read("recommendations"),
        [
            (user, rank, movie, titles[movie], score)
            for user, rank, movie, score in expected
        ],
    )


def test_audience_for_each_movie_matches_brute_force(spark, awkward_dir, output_dir):
    actual = suggestions.audience_for_each_movie(
        spark, awkward_dir, output_dir, settings=FAST_SETTINGS
    )
    users, movies = load_saved_factors(spark, output_dir)
    seen = {(movie, user) for user, movie in read_ratings_split(awkward_dir)}
    assert_same_rows(actual, brute_force_top_k(movies, users, 10, seen))


def test_selected_users_get_top_rated_and_recommended_movies(
    spark, awkward_dir, output_dir
):
    actual = suggestions.review_user_recommendations(
        spark, awkward_dir, output_dir, users=[1, 1, -3, 777], settings=FAST_SETTINGS
    )
    users, movies = load_saved_factors(spark, output_dir)
    top_rated = to_sorted_rows(run_sql(awkward_dir, rating_data_sql.TOP_RATED_PER_USER))
    rows_by_kind = {
        "rated": [row[:4] for row in top_rated],
        "recommended": brute_force_top_k(users, movies, 10),
    }
    titles = read_titles(awkward_dir)
    expected = [
        (user, kind, rank, movie, titles.get(movie), score)
        for kind, rows in rows_by_kind.items()
        for user, rank, movie, score in rows
        if user in (1, -3)
    ]
    assert_same_rows(actual, expected)


def test_als_beats_mean_baseline_with_and_without_nonnegativity(spark, sample_dir):
    rows = training.compare_factor_constraints(spark, sample_dir).collect()
    query = f"WITH {MATRIX_CELLS} SELECT *, {draw(42, 'user_name', 'movie')} < 0.8 FROM cells"
    cells = to_sorted_rows(run_sql(sample_dir, query))
    train, test = (
        [cell[:3] for cell in cells if cell[3] == is_train]
        for is_train in (True, False)
    )
    counts = Counter(key for cell in train for key in zip(["member", "film"], cell))
    for nonnegative in (True, False):
        by_entity = {
            (row.side, row.entity): row
            for row in rows
            if row.nonnegative == nonnegative
        }
        assert {key: row.n_ratings for key, row in by_entity.items()} == counts
        assert (min(min(row.factors) for row in by_entity.values()) >= 0) == nonnegative
        scorable = [
            (by_entity["member", u], by_entity["film", m], r)
            for u, m, r in test
            if ("member", u) in by_entity
        ]
        rmse = rms([np.dot(u.factors, m.factors) - r for u, m, r in scorable])
        assert scorable[0][0].test_rmse == pytest.approx(rmse)
        assert rmse < 0.8 * np.std([cell[2] for cell in test])


def test_tiled_movie_similarity_matches_reference_sql(spark, small_dir):
    ratings_df = materialize(load_current_ratings(spark, small_dir))
    tiled_df = find_similar_movies(
        ratings_df, movies_per_block=60, ratings_per_tile=500
    )
    expected = run_sql(small_dir, get_job_sql(suggestions.similar_movies)).drop_columns(
        "title"
    )
    assert len(expected) > 100
    assert_same_rows(tiled_df.select(expected.column_names), expected)


def test_model_error_stream_restart_reuses_model_and_counts_exactly_once(
    spark, tmp_path, output_dir
):
    events = made_up.make_edge_case_tables()["ratings"]
    input_dir = made_up.write_tables(tmp_path / "input", {"ratings": events[::2]})
    options = {"settings": FAST_SETTINGS, "pace": Pace(files_per_batch=1)}
    with stopping("after", "batch_id"), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        streams.stream_model_error(spark, input_dir, output_dir, **options)
    users, movies = load_saved_factors(spark, output_dir)
    train_rows = sorted(
        row for row in read_valid_rows(input_dir) if row[0] < datetime(2024, 1, 1)
    )
    mean = np.mean(
        list({(user, movie): rating for _, rating, user, movie in train_rows}.values())
    )

    made_up.write_tables(tmp_path / "input", {"ratings": events[1::2]}, n_files=2)
    metrics_df = streams.stream_model_error(spark, input_dir, output_dir, **options)
    test_rows = [
        row for row in read_valid_rows(input_dir) if row[0] >= datetime(2024, 1, 1)
    ]
    expected = []
    for month in {row[0].date().replace(day=1) for row in test_rows}:
        month_rows = [
            row[1:] for row in test_rows if row[0].date().replace(day=1) == month
        ]
        scored = [
            (r, np.dot(users[u], movies[m]))
            for r, u, m in month_rows
            if u in users and m in movies
        ]
        rmses = rms([r - mean for r, _ in scored]), rms(
            [r - prediction for r, prediction in scored]
        )
        expected.append((month, len(scored), len(month_rows) - len(scored), *rmses))
    assert_same_rows(metrics_df, expected)


def test_refresh_folds_in_new_users_and_movies_and_retrains_when_due(
    spark, tmp_path, output_dir
):
    def ingest_and_refresh(year: int, pairs: list[tuple[int, int]]) -> list[tuple]:
        rated_at = datetime(year, 1, 1)
        rows = [
            dict(userid=u, movieid=m, rating=1 + u * m % 5, rated_at=rated_at)
            for u, m in pairs
        ]
        made_up.write_tables(tmp_path, {"ratings": rows})
        top_k_df = streams.stream_refresh_recommender(
            spark, str(tmp_path), output_dir, settings=FAST_SETTINGS
        )
        return to_sorted_rows(top_k_df.drop("title"))

    def compute_expected_top_k() -> list[tuple]:
        return brute_force_top_k(
            *load_saved_factors(spark, output_dir),
            10,
            read_ratings_split(str(tmp_path)),
        )

    made_up.write_tables(
        tmp_path, {"movies": [{"movieid": movie} for movie in range(12)]}
    )
    first = ingest_and_refresh(
        2023, [(u, m) for u in range(20) for m in range(10) if (u + m) % 3]
    )
    assert_same_rows(first, compute_expected_top_k())

    # User 0 rates movies 0-10, user 50 is new, and new user 51 rates only a new movie.
    second = ingest_and_refresh(
        2025, [*[(0, movie) for movie in range(11)], (50, 1), (51, 10)]
    )
    assert OutputFolder(spark, output_dir).notes["n_changes_since"] == 13
    assert_same_rows(second, compute_expected_top_k())
    for user in (7, 50):
        assert any(row[0] == user and row[2] == 10 and row[3] > 0 for row in second)

    third = ingest_and_refresh(
        2026, [(user, movie) for user in range(60, 70) for movie in range(8, 12)]
    )
    assert OutputFolder(spark, output_dir).notes["n_changes_since"] == 0
    assert_same_rows(third, compute_expected_top_k())


def test_als_recipes_fit_recommend_and_tune_on_rating_matrix(
    spark, awkward_dir, output_dir
):
    cells = to_sorted_rows(run_sql(awkward_dir, rating_data_sql.ENCODE_RATING_MATRIX))
    rating_counts = Counter(name for name, *_ in cells)
    factor_rows = models.fit_als(spark, awkward_dir, FAST_SETTINGS).collect()
    assert {row.user_name: row.n_ratings for row in factor_rows} == rating_counts

    top_k_rows = models.recommend(
        spark, awkward_dir, k=3, settings=FAST_SETTINGS
    ).collect()
    assert not {(row.user_name, row.movie) for row in top_k_rows} & {
        cell[:2] for cell in cells
    }
    n_movies = len({cell[1] for cell in cells})
    assert len(top_k_rows) == sum(
        min(3, n_movies - count) for count in rating_counts.values()
    )

    users_by_name = {row.user_name: row.factors for row in factor_rows}
    matrix = encode_matrix(load_table(spark, awkward_dir, "ratings_wide"))
    users, movies = collect_factors(fit_als(materialize(matrix.ratings), FAST_SETTINGS))
    assert_same_rows(
        users_by_name.items(),
        [(n, users[key]) for n, key in to_sorted_rows(matrix.users)],
        1e-4,
    )
    movies_by_name = {name: movies[key] for name, key in to_sorted_rows(matrix.movies)}
    assert_same_rows(
        top_k_rows,
        brute_force_top_k(users_by_name, movies_by_name, 3, {c[:2] for c in cells}),
        1e-4,
    )

    folds = models.cross_validate_als(spark, awkward_dir, output_dir).toPandas()
    mean_rmse = folds.groupby(["factor_rank", "max_iter", "reg_param"]).fold_rmse.mean()
    best_params = models.best_parameters(spark, awkward_dir, output_dir).first()
    assert best_params == pytest.approx((*mean_rmse.idxmin(), mean_rmse.min()))


@pytest.mark.parametrize(
    "job", [models.predict_ratings, training.train_recommender_from_matrix]
)
def test_als_recovers_synthetic_low_rank_matrix(spark, tmp_path, job):
    movies = list(enumerate(made_up.MATRIX_MOVIES))
    valid_rows = [
        {
            "user_name": f"u{user}",
            **{movie: 1 + user % 3 * (i % 3) for i, movie in movies},
        }
        for user in range(90)
    ]
    blank_name_rows = [
        {"user_name": " " * n, "zebra": 1, "Apple": np.nan} for n in range(20)
    ]
    input_dir = made_up.write_tables(
        tmp_path, {"ratings_wide": valid_rows + blank_name_rows}
    )
    scored = job(spark, input_dir).toPandas().dropna(subset="prediction")
    assert scored.user_name.str.startswith("u").all()
    assert rms(scored.prediction - scored.rating) < 0.5 * scored.rating.std()


TRAINING_JOBS = {
    name: job
    for name, job in get_all_jobs().items()
    if "settings" in job.__annotations__
    and not get_job_sql(job)
    and job.__module__ != models.__name__
}
