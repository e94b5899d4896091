"""Compare top-k ranking with a brute-force sort, covering ties, exclusions and multiple tiles."""

import random

import numpy as np
import pytest

from tablewright.recommender.ranking import _select_top_k_candidates, rank_top_k
from tests.helpers import assert_same_rows, brute_force_top_k, table


@pytest.mark.parametrize("vectors_per_block", [5, 1000])
@pytest.mark.parametrize("with_exclusions", [False, True])
def test_top_k_matches_brute_force(spark, vectors_per_block, with_exclusions):
    rng = random.Random(3)
    users, movies = (
        {
            key: [float(rng.randrange(3)) for _ in range(2)]
            for key in [*range(-2, n), 2**40]
        }
        for n in (9, 14)
    )
    seen = {
        (user, movie)
        for user in users
        for movie in movies
        if user == 0 or rng.random() < 0.3
    }
    seen |= {(1, movie) for movie in movies if movie != 5} | {(99, 1), (1, 99)}
    top_k_df = rank_top_k(
        table(spark, "userid bigint, factors array<float>", *users.items()),
        "userid",
        table(spark, "movieid bigint, factors array<float>", *movies.items()),
        "movieid",
        k=6,
        exclude=(
            table(spark, "userid bigint, movieid bigint", *seen)
            if with_exclusions
            else None
        ),
        vectors_per_block=vectors_per_block,
    )
    assert_same_rows(
        top_k_df, brute_force_top_k(users, movies, 6, seen if with_exclusions else ())
    )


def test_top_k_is_empty_when_either_input_is_empty(spark):
    schema = "a bigint, b bigint, factors array<float>"
    empty_df = table(spark, schema)
    single_row_df = table(spark, schema, (1, 1, [1.0]))
    assert rank_top_k(
        empty_df, "a", single_row_df, "b", 3, exclude=single_row_df
    ).isEmpty()
    assert rank_top_k(single_row_df, "a", empty_df, "b", 3).isEmpty()
    assert rank_top_k(empty_df, "a", empty_df, "b", 3, exclude=single_row_df).isEmpty()


def test_candidate_selection_breaks_ties_by_lowest_id():
    rows, columns = _select_top_k_candidates(
        np.ones((900, 4)), np.ones((900, 4)), np.array([1]), k=3
    )
    assert len(rows) == 900 * 3
    assert columns[:6].tolist() == [0, 2, 3, 0, 1, 2]
