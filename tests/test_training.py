"""Tests for ALS training: parity with a reference implementation and checkpoint recovery."""

from dataclasses import replace
from math import nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.functions.statistics import rmse
from tablewright.recommender import solver, training
from tablewright.recommender.blocks import RatingBlocks
from tablewright.recommender.model import FactorModel, RatingColumns, Settings
from tablewright.recommender.ratings import (
    load_current_ratings,
    split_train_test,
    with_folds,
    with_split,
)
from tablewright.recommender.stepwise import load_loss_history, train_with_checkpoints
from tablewright.sources.outputs import OutputFolder
from tests.helpers import (
    Stop,
    assert_same_rows,
    compute_loss,
    to_sorted_rows,
    stopping,
    table,
    collect_factors,
)

FAST_SETTINGS = Settings(rank=3, max_iter=3)


@pytest.fixture(scope="module")
def ratings(spark, awkward_dir):
    train, _ = split_train_test(with_folds(load_current_ratings(spark, awkward_dir)))
    return train


def fit_reference_als(rows: list[tuple], settings: Settings) -> tuple[dict, dict]:
    """Fit ALS in memory, without block partitioning or partial aggregation."""
    user_col, movie_col, rating_col = map(np.array, zip(*rows))
    user_ids, user_idx = np.unique(user_col, return_inverse=True)
    movie_ids, movie_idx = np.unique(movie_col, return_inverse=True)

    def solve(
        target_idx: np.ndarray, fixed_idx: np.ndarray, fixed: np.ndarray
    ) -> np.ndarray:
        batches = solver.batch_histories(
            target_idx, fixed_idx, rating_col, settings.rank
        )
        return solver.solve_factors(
            batches, fixed, settings.reg_param, None, settings.nonnegative
        )

    movie_factors = solver.init_factors(movie_ids, settings.rank, settings.seed)
    for _ in range(settings.max_iter):
        user_factors = solve(user_idx, movie_idx, movie_factors)
        movie_factors = solve(movie_idx, user_idx, user_factors)
    return dict(zip(user_ids, user_factors)), dict(zip(movie_ids, movie_factors))


def test_iteration_is_invariant_to_block_size_split_users_and_tree_aggregation(ratings):
    with RatingBlocks(ratings, FAST_SETTINGS.rank) as default_blocks:
        expected_users = to_sorted_rows(default_blocks.best_users(None, FAST_SETTINGS))
        expected_movies = to_sorted_rows(
            default_blocks.next_movies(None, FAST_SETTINGS)
        )
    block_size = max(n_ratings for _, n_ratings, _ in expected_users) - 1
    with RatingBlocks(ratings, FAST_SETTINGS.rank, block_size, fan_in=4) as blocks:
        assert_same_rows(
            blocks.best_users(None, FAST_SETTINGS), expected_users, tolerance=1e-7
        )
        assert_same_rows(
            blocks.next_movies(None, FAST_SETTINGS), expected_movies, tolerance=1e-7
        )


def test_interrupted_training_resumes_to_same_model(spark, ratings, output_dir):
    baseline_output = OutputFolder(spark)
    with RatingBlocks(ratings, FAST_SETTINGS.rank, block_size=200) as blocks:
        expected = train_with_checkpoints(blocks, FAST_SETTINGS, baseline_output)
        with stopping("after"), pytest.raises(Stop):
            train_with_checkpoints(
                blocks, FAST_SETTINGS, OutputFolder(spark, output_dir), save_every=1
            )
        with stopping("before"), pytest.raises(Stop):
            train_with_checkpoints(
                blocks, FAST_SETTINGS, OutputFolder(spark, output_dir), save_every=1
            )
        output = OutputFolder(spark, output_dir)
        assert output.notes["iteration"] == 1
        model = train_with_checkpoints(blocks, FAST_SETTINGS, output, save_every=1)
    assert output.number == FAST_SETTINGS.max_iter + 1
    assert to_sorted_rows(model.all_factors()) == to_sorted_rows(expected.all_factors())
    assert to_sorted_rows(load_loss_history(output)) == to_sorted_rows(
        load_loss_history(baseline_output)
    )
    expected_loss = compute_loss(
        to_sorted_rows(ratings.drop("fold")), *collect_factors(model)
    )
    assert to_sorted_rows(load_loss_history(output))[-1][2] == pytest.approx(
        expected_loss
    )


def test_checkpoint_from_different_ratings_is_not_resumed(spark, ratings):
    output = OutputFolder(spark)
    settings = replace(FAST_SETTINGS, max_iter=1)
    for df in (ratings, ratings.where("userid = 1")):
        with RatingBlocks(df, settings.rank) as blocks:
            model = train_with_checkpoints(blocks, settings, output)
    assert model.users.count() == 1


def test_both_trainers_learn_latent_factors_with_skewed_movie_popularity(spark):
    rng = np.random.default_rng(1)
    user_factors = rng.uniform(0.3, 1.5, (1_500, 2))
    movie_factors = rng.uniform(0.3, 1.5, (12, 2))
    pairs = [
        (u, m) for u in range(1_500) for m in range(12) if m == 0 or rng.random() < 0.18
    ]
    rows = [(u, m, float(user_factors[u] @ movie_factors[m])) for u, m in pairs]
    ratings_df = table(spark, "userid long, movieid long, rating double", *rows)
    train, test = split_train_test(with_split(ratings_df))
    models = [
        training.fit_als(train, Settings(2, 10, trainer=t)) for t in ("mllib", "blocks")
    ]
    mllib_rmse, blocks_rmse = (
        model.predict(test).agg(rmse()).first()[0] for model in models
    )
    assert blocks_rmse == pytest.approx(mllib_rmse, rel=0.1)
    assert blocks_rmse < 0.5 * np.std([row[2] for row in rows])


def test_high_rank_and_large_catalogue_do_not_increase_block_count(spark):
    rows = [
        (movie * n % 301, movie, 1.0 + movie % 5)
        for movie in range(5_200)
        for n in (1, 2)
    ]
    rows = sorted(set(rows))
    settings = Settings(rank=100, max_iter=1)
    ratings_df = table(spark, "userid long, movieid long, rating double", *rows)
    with RatingBlocks(ratings_df, settings.rank) as blocks:
        assert blocks.n_blocks == 2
        actual = to_sorted_rows(blocks.next_movies(None, settings))
    _, expected = fit_reference_als(rows, settings)
    assert len(actual) == len(expected)
    for movie, _, vector in actual:
        np.testing.assert_allclose(vector, expected[movie], atol=1e-9)


@pytest.mark.parametrize(
    ("trainer", "id_type"), [("mllib", "string"), ("blocks", "long")]
)
def test_columns_and_nonnegativity_are_configurable(
    spark, ratings, output_dir, trainer, id_type
):
    columns = RatingColumns("the.member", "film", "stars")
    centred = ratings.select(
        F.col("userid").cast(id_type), "movieid", F.col("rating") - 3
    )
    renamed = centred.toDF(*columns)
    with OutputFolder(spark, output_dir).edition() as staged_output:
        settings = replace(FAST_SETTINGS, nonnegative=False, trainer=trainer)
        training.fit_als(renamed, settings, columns).save(staged_output)
    scored = (
        FactorModel.load(OutputFolder(spark, output_dir)).predict(renamed).toPandas()
    )
    assert len(scored) == ratings.count() and scored.prediction.min() < -0.5
    assert (scored.prediction - scored.stars).std() < 0.9 * scored.stars.std()
