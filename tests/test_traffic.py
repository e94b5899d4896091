"""Tests for shuffle volume, task memory and driver result size in the recommender jobs."""

from collections import Counter
from collections.abc import Callable
from datetime import datetime
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from tablewright.plans.rating_data import user_genre_profiles
from tablewright.plans.training import predict_held_out_ratings, score_with_saved_model
from tablewright.recommender import block_tasks, training
from tablewright.recommender.biases import fit_biases
from tablewright.recommender.blocks import RatingBlocks
from tablewright.recommender.model import Settings
from tablewright.recommender.ranking import recommend_popular_unseen
from tablewright.recommender.ratings import rating_counts
from tablewright.sources.scratch import materialize
from tablewright.streaming.ratings import stream_model_error
from tests import helpers, made_up
from tests.helpers import assert_same_rows, finished_stages, to_sorted_rows


def make_synthetic_ratings(
    spark, n_users: int, n_movies: int, ratings_per_user: int
) -> DataFrame:
    """Generate ratings in which each user rates ``ratings_per_user`` distinct movies."""
    ratings = spark.range(n_users * ratings_per_user).selectExpr(
        f"id div {ratings_per_user} AS userid",
        f"pmod(hash(id div {ratings_per_user}) + id % {ratings_per_user}, {n_movies}) AS movieid",
        "double(1 + pmod(hash(id), 5)) AS rating",
        "pmod(hash(id, 1), 5) AS fold",
    )
    return materialize(ratings)


def sum_shuffle_write_bytes(stages: list) -> int:
    return sum(stage.shuffleWriteBytes() for stage in stages)


@pytest.fixture
def no_automatic_broadcasts(spark):
    """Disable automatic broadcast joins so that small tables are shuffled like large ones."""
    with helpers.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_users_per_block_is_bounded_for_short_histories(spark):
    blocks = RatingBlocks(make_synthetic_ratings(spark, 300_000, 30, 1), rank=10)
    assert 300_000 / blocks.n_blocks <= 25_000


@pytest.mark.parametrize(
    ("nonnegative", "id_type"), [(True, "bigint"), (False, "string")]
)
def test_large_fit_matches_mllib_factors_with_fewer_shuffle_bytes(
    spark, monkeypatch, nonnegative, id_type
):
    ratings = make_synthetic_ratings(spark, 8_000, 40, 6).selectExpr(
        f"{id_type}(userid + 5000000000) AS userid", "movieid", "rating"
    )

    def fit_and_measure_shuffle() -> tuple[list[tuple], int]:
        with finished_stages(spark) as stages:
            model = training.fit_als(
                ratings, Settings(max_iter=7, nonnegative=nonnegative)
            )
            rows = to_sorted_rows(model.all_factors())
        return rows, sum_shuffle_write_bytes(stages)

    expected, mllib_shuffle_bytes = fit_and_measure_shuffle()
    monkeypatch.setattr(training, "MAX_RATINGS_IN_MLLIB", 1_000, raising=False)
    rows, block_shuffle_bytes = fit_and_measure_shuffle()
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3] for row in rows], [row[3] for row in expected], atol=1e-4
    )
    assert block_shuffle_bytes < 0.7 * mllib_shuffle_bytes


def test_genre_profile_task_count_scales_with_ratings(spark, tmp_path, monkeypatch):
    ratings = [
        dict(
            userid=user, movieid=movie, rating=2 + movie, rated_at=datetime(2024, 1, 1)
        )
        for user in range(200)
        for movie in range(4)
    ]
    movies = [dict(movieid=0, genres="Drama|War"), dict(movieid=1, genres="Drama")]
    input_dir = made_up.write_tables(tmp_path, {"ratings": ratings, "movies": movies})
    monkeypatch.setattr(
        "tablewright.recommender.ratings.RATINGS_PER_TASK", 100, raising=False
    )
    with finished_stages(spark) as stages:
        profiles = to_sorted_rows(user_genre_profiles(spark, input_dir))
    expected = [("Drama", 2, 2.5, 0.5), ("War", 1, 2.0, 0.25)]
    assert profiles == to_sorted_rows(
        (user, *row) for user in range(200) for row in expected
    )
    assert max(stage.numTasks() for stage in stages) == 8


def test_user_biases_are_not_collected_to_driver(spark):
    ratings = make_synthetic_ratings(spark, 100_000, 50, 2)
    with finished_stages(spark) as stages:
        assert fit_biases(ratings, iterations=3).count() == 100_050
    assert 0 < sum(stage.resultSize() for stage in stages) < 100_000 * 4


def test_pack_block_does_not_retain_input_copies(monkeypatch):
    indices = np.arange(100_000)[::-1]
    allocated_bytes = []
    rows = pa.table(
        {
            "address": indices * 0,
            "owner": indices // 50,
            "owner_is_spread": indices < 0,
            "partner_home": indices % 8,
            "partner_is_spread": indices % 8 > 0,
            "partner": indices % 400,
            "rating": indices % 5 + 1.0,
            "fold": (indices % 5).astype(np.int16),
        }
    )
    baseline_bytes = pa.total_allocated_bytes()
    build_message = block_tasks._letter

    def build_message_spy(*args) -> pa.RecordBatch:
        allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
        return build_message(*args)

    monkeypatch.setattr(block_tasks, "_letter", build_message_spy)
    assert block_tasks.pack_block(rows).num_rows == 1
    assert max(allocated_bytes) < rows.nbytes


def test_shuffle_count_is_independent_of_block_count_for_small_partial_sums(spark):
    ratings = make_synthetic_ratings(spark, 260, 20, 5)
    settings = Settings()

    def run_iteration(block_size: int) -> tuple[int, list[tuple], int]:
        with RatingBlocks(ratings, settings.rank, block_size) as blocks:
            with finished_stages(spark) as stages:
                rows = to_sorted_rows(blocks.next_movies(None, settings))
        return (
            blocks.n_blocks,
            rows,
            sum(stage.shuffleWriteBytes() > 0 for stage in stages),
        )

    baseline_n_blocks, expected, baseline_n_shuffles = run_iteration(1_000)
    n_blocks, rows, n_shuffles = run_iteration(10)
    assert (baseline_n_blocks, n_blocks) == (2, 130)
    assert_same_rows(rows, expected, tolerance=1e-7)
    assert 0 < n_shuffles == baseline_n_shuffles


@pytest.mark.parametrize("id_type", ["int", "bigint"])
def test_fit_with_integer_ids_does_not_write_indexed_ratings(
    spark, monkeypatch, id_type
):
    null_id_ratings = spark.sql("VALUES (NULL, 3L, 2D), (7L, NULL, 4D)")
    raw_ratings = (
        make_synthetic_ratings(spark, 500, 40, 12).drop("fold").union(null_id_ratings)
    )
    ratings = raw_ratings.selectExpr(
        f"{id_type}(userid * 7 - 900) AS userid",
        f"{id_type}(movieid) AS movieid",
        "rating",
    )
    settings = Settings(max_iter=2)
    baseline = training.fit_als(ratings, settings)
    monkeypatch.setattr(training, "MAX_RATINGS_IN_MLLIB", 1_000)
    with finished_stages(spark) as stages:
        model = training.fit_als(ratings, settings)
    actual = to_sorted_rows(model.all_factors())
    expected = to_sorted_rows(baseline.all_factors())
    assert model.all_factors().dtypes == baseline.all_factors().dtypes
    assert to_sorted_rows(model.id_dictionary) == to_sorted_rows(baseline.id_dictionary)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3] for row in actual], [row[3] for row in expected], atol=1e-4
    )
    assert 0 < sum(stage.outputRecords() for stage in stages) < 500 * 12


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_large_fit_computes_rating_counts_once(spark, monkeypatch, id_type):
    ratings = make_synthetic_ratings(spark, 500, 40, 6).selectExpr(
        f"{id_type}(userid)", "movieid", "rating"
    )
    counts_spy = Mock(wraps=rating_counts)
    blocks_spy = Mock(wraps=RatingBlocks)
    monkeypatch.setattr("tablewright.recommender.blocks.rating_counts", counts_spy)
    monkeypatch.setattr(training, "rating_counts", counts_spy)
    monkeypatch.setattr(training, "RatingBlocks", blocks_spy)
    monkeypatch.setattr(training, "MAX_RATINGS_IN_MLLIB", 1_000)
    training.fit_als(ratings, Settings(max_iter=1))
    assert counts_spy.call_count == 1
    call = blocks_spy.call_args
    assert to_sorted_rows(call.kwargs["counts"]) == to_sorted_rows(
        rating_counts(call.args[0])
    )


def test_large_fit_writes_less_than_factors_plus_one_iteration_of_partial_sums(
    spark, monkeypatch
):
    ratings = make_synthetic_ratings(spark, 4_000, 500, 40)
    monkeypatch.setattr(training, "MAX_RATINGS_IN_MLLIB", 1_000)
    with finished_stages(spark) as stages:
        training.fit_als(ratings, Settings(max_iter=6))
    factor_bytes = 4_500 * 10 * 8
    eight_block_sum_bytes = 8 * 500 * block_tasks.gram_row_width(10) * 8
    assert (
        0
        < sum(stage.outputBytes() for stage in stages)
        < factor_bytes + eight_block_sum_bytes
    )


def test_popularity_recommendations_shuffle_ratings_once(
    spark, no_automatic_broadcasts
):
    heavy_user = spark.range(197).selectExpr("300L AS userid", "id AS movieid")
    ratings = (
        make_synthetic_ratings(spark, 300, 200, 150)
        .select("userid", "movieid")
        .union(heavy_user)
    )
    with finished_stages(spark) as stages:
        actual = to_sorted_rows(
            recommend_popular_unseen(ratings, spark.range(302).toDF("userid"), 5)
        )
    seen = set(to_sorted_rows(ratings))
    ranking = sorted(
        Counter(movie for _, movie in seen).items(), key=lambda e: (-e[1], e[0])
    )
    assert actual == to_sorted_rows(
        (user, rank, movie, float(n))
        for user in range(302)
        for rank, (movie, n) in enumerate(
            [e for e in ranking if (user, e[0]) not in seen][:5], 1
        )
    )
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 1.5 * len(seen)


@pytest.fixture
def shuffles_of_scored_ratings(spark, tmp_path, no_automatic_broadcasts):
    """Return a function that runs a job and counts shuffles of the scored 20% of the ratings."""
    ratings = [
        dict(
            userid=user,
            movieid=movie,
            rating=1 + hash((user, movie)) % 5,
            rated_at=datetime(2023 if (user + movie) % 5 else 2024, 8, 1),
        )
        for user in range(200)
        for movie in range(100)
    ]
    input_dir = made_up.write_tables(tmp_path, {"ratings": ratings})

    def count_shuffles(job: Callable) -> int:
        with finished_stages(spark) as stages:
            assert to_sorted_rows(job(spark, input_dir, settings=Settings(max_iter=1)))
        return sum(
            0.18 < stage.shuffleWriteRecords() / len(ratings) < 0.22 for stage in stages
        )

    return count_shuffles


def test_held_out_predictions_shuffle_test_ratings_once(shuffles_of_scored_ratings):
    assert shuffles_of_scored_ratings(predict_held_out_ratings) == 1


def test_saved_model_scoring_shuffles_new_ratings_once(shuffles_of_scored_ratings):
    assert shuffles_of_scored_ratings(score_with_saved_model) == 1


def test_packed_block_uses_under_16_bytes_per_rating():
    indices = np.arange(100_000)
    columns = {
        "address": indices * 0,
        "owner": indices // 50,
        "owner_is_spread": indices < 0,
        "partner_home": indices % 8,
        "partner_is_spread": indices >= 0,
        "partner": indices % 400,
        "rating": indices % 10 / 2 + 0.5,
        "fold": (indices % 5).astype(np.int16),
    }
    assert block_tasks.pack_block(pa.table(columns)).nbytes < 16 * len(indices)


@pytest.mark.parametrize("rating", [4.5, 2049.0, 0.1, 1e300, np.nan])
def test_downcast_round_trip_is_lossless(rating):
    ids = np.array([[0, 256], [255, 65_536]], np.int32)
    histories = block_tasks._RatingHistories(
        *ids, np.array([1, rating]), np.array([-1, 4], np.int16)
    )
    for actual, expected in zip(
        block_tasks._restore_histories(block_tasks._downcast_histories(histories)),
        histories,
    ):
        np.testing.assert_array_equal(actual, expected, strict=True)


def test_string_ids_are_indexed_with_one_shuffle(
    spark, monkeypatch, no_automatic_broadcasts
):
    ratings = make_synthetic_ratings(spark, 500, 40, 12).selectExpr(
        "string(userid)", "string(movieid)", "rating"
    )
    monkeypatch.setattr(training, "MAX_RATINGS_IN_MLLIB", 1_000)
    with finished_stages(spark) as stages:
        training.fit_als(ratings, Settings(max_iter=1))
    # One shuffle indexes the IDs; the other partitions the ratings into blocks.
    assert sum(stage.shuffleWriteRecords() >= 500 * 12 for stage in stages) == 2


def test_stream_model_error_shuffles_each_batch_once(shuffles_of_scored_ratings):
    assert shuffles_of_scored_ratings(stream_model_error) == 1
