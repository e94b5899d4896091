"""Test jobs that have no exact SQL equivalent against brute-force reference results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import isfinite

import numpy as np
import pytest

from tablewright.operators import sketches
from tablewright.operators.sketches import approx_distinct, find_heavy_hitters
from tablewright.plans import exploration, features, pricing, rating_data
from tablewright.plans.sql_terms import FEATURES
from tests.helpers import assert_same_rows, executed_plan, to_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "constant_dir", "empty_dir"])
def input_dir(request) -> str:
    return request.getfixturevalue(request.param)


def rank_error(sorted_values: list[float], value: float, target_rank: float) -> float:
    """Return the distance from the target rank to the nearest 1-based rank of the value."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert min_rank <= max_rank
    return max(min_rank - target_rank, target_rank - max_rank, 0)


def test_city_quantiles_are_observed_prices_within_rank_tolerance(spark, input_dir):
    prices_by_city = defaultdict(list)
    sales_query = (
        "SELECT city, salescloseprice AS p FROM listings WHERE isfinite(p) AND p > 0"
    )
    for city, price in to_sorted_rows(
        run_sql(input_dir, f"{sales_query} AND city IS NOT NULL")
    ):
        prices_by_city[city].append(price)
    estimates = to_sorted_rows(
        exploration.approx_city_price_quantiles(spark, input_dir)
    )
    assert len(estimates) == 5 * len(prices_by_city)
    for city, pct, n, price in estimates:
        assert n == len(prices_by_city[city])
        assert (
            rank_error(sorted(prices_by_city[city]), price, n * pct / 100)
            <= 0.01 * n + 1
        )


def test_price_buckets_have_approximately_equal_frequency(spark, input_dir):
    rows = to_sorted_rows(features.equal_frequency_price_buckets(spark, input_dir))
    prices = sorted(row[1] for row in rows if row[1] is not None and isfinite(row[1]))
    tolerance = 0.005 * len(prices) + 1
    for _, price, bucket, low, high in rows:
        if price is None or not isfinite(price):
            assert (bucket, low, high) == (None, None, None)
            continue
        assert (low is None, high is None) == (bucket == 0, bucket == 9)
        if low is not None:
            assert (
                low <= price
                and rank_error(prices, low, len(prices) * bucket / 10) <= tolerance
            )
        if high is not None:
            target_rank = len(prices) * (bucket + 1) / 10
            assert price < high and rank_error(prices, high, target_rank) <= tolerance


def test_approx_distinct_counts_are_within_tolerance(spark, input_dir):
    query = """
        SELECT coalesce(month, 'all'), count(*), count(DISTINCT userid), count(DISTINCT movieid),
            count(DISTINCT userid || ':' || movieid)
        FROM (SELECT *, strftime(rated_at, '%Y-%m') AS month FROM ratings) GROUP BY ROLLUP (month)
    """
    estimates = to_sorted_rows(rating_data.approx_distinct_counts(spark, input_dir))
    for estimate, exact in zip(
        estimates, to_sorted_rows(run_sql(input_dir, query)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_approx_distinct_is_invariant_to_duplicates_and_partitioning(spark):
    df = spark.range(0, 200_000, numPartitions=1).selectExpr(
        "id", "string(id % 2) AS g"
    )
    expected_df = approx_distinct(df, "g", {"ids": ["id"]})
    actual_df = approx_distinct(df.union(df).repartition(5), "g", {"ids": ["id"]})
    assert to_sorted_rows(expected_df.drop("n_rows")) == to_sorted_rows(
        actual_df.drop("n_rows")
    )


def test_finds_all_heavy_hitter_rating_keys(spark, input_dir):
    rows = to_sorted_rows(rating_data.approx_heavy_rating_keys(spark, input_dir))
    for entity in ("user", "movie"):
        ids = (
            run_sql(input_dir, f"SELECT {entity}id FROM ratings")
            .drop_null()[0]
            .to_pylist()
        )
        counts, heavy_hitters = Counter(ids), {
            row[1]: row[2:] for row in rows if row[0] == entity
        }
        assert {key for key, n in counts.items() if n >= 0.01 * len(ids)} <= set(
            heavy_hitters
        )
        for key, (n_total, estimate) in heavy_hitters.items():
            assert n_total == len(ids) and counts[key] >= 0.005 * n_total
            assert abs(estimate - counts[key]) <= 0.005 * n_total


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_size(spark):
    key_expr = "CASE WHEN id < 4000 THEN -1 WHEN id % 201 = 0 THEN -2 ELSE id END AS k"
    ((_, _, key, estimate),) = to_sorted_rows(
        find_heavy_hitters(spark.range(400_000).selectExpr(key_expr), ["k"])
    )
    assert key == -1 and estimate == pytest.approx(4000, abs=400)


def test_price_regression_matches_least_squares(spark, input_dir):
    terms = [*pricing.MODEL_FEATURES, "intercept"]
    query = (
        f"WITH {FEATURES} SELECT {', '.join(terms[:-1])}, 1, log_price FROM features"
    )
    rows = np.array(
        to_sorted_rows(run_sql(input_dir, query).drop_null()), float
    ).reshape(-1, 7)
    design_matrix, target = rows[:, :-1], rows[:, -1]
    scales = np.abs(design_matrix).max(axis=0, initial=1)
    weights, _, rank, _ = np.linalg.lstsq(design_matrix / scales, target)
    expected = [(term, None, len(rows), None, None) for term in terms]
    if rank == len(terms):
        mse = np.mean((design_matrix / scales @ weights - target) ** 2)
        metrics = (len(rows), mse**0.5, 1 - mse / target.var())
        expected = [
            (term, weight, *metrics) for term, weight in zip(terms, weights / scales)
        ]
    assert_same_rows(
        pricing.price_regression(spark, input_dir), expected, tolerance=1e-7
    )


def test_sketches_are_merged_per_batch_of_partitions_first(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_SKETCHES_PER_MERGE", 3)
    df = spark.range(0, 9_000, numPartitions=9).selectExpr(
        "if(id % 3 = 0, -1, id % 900) AS key"
    )
    heavy_hitters_df = find_heavy_hitters(df, ["key"])
    assert to_sorted_rows(heavy_hitters_df) == [("key", 9_000, -1, 3_000)]
    assert "hashpartitioning(_batch" in executed_plan(heavy_hitters_df)


def test_sample_keeps_about_half_of_each_large_city_and_id_decile(spark, sample_dir):
    sampled_ids = {
        row.listing_no
        for row in exploration.sample_listings(spark, sample_dir).collect()
    }
    query = (
        "SELECT listing_no, city, ntile(10) OVER (ORDER BY listing_no) FROM listings"
    )
    groups = defaultdict(set)
    for listing_no, city, decile in to_sorted_rows(run_sql(sample_dir, query)):
        groups[city].add(listing_no)
        groups[decile].add(listing_no)
    for group in (group for group in groups.values() if len(group) >= 100):
        assert abs(len(group & sampled_ids) - len(group) / 2) <= 2.5 * len(group) ** 0.5
