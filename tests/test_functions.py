"""Test column expressions against hand-computed values."""

import hashlib
from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.linalg import SparseVector

from tablewright.functions import (
    dates,
    hashing,
    names,
    numeric,
    statistics,
    text,
    vectors,
)
from tests.helpers import table


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on column ``x`` for a list of values."""

    def evaluate_expression(expression, dtype: str, values: list) -> list:
        df = table(spark, f"x {dtype}", *[(value,) for value in values])
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_finite_nulls_only_non_finite_values(evaluate):
    finite_values = [-1.7976931348623157e308, -2.5, 0.0, 5e-324, 1e300]
    assert evaluate(numeric.finite("x"), "double", finite_values) == finite_values
    assert evaluate(numeric.finite("x"), "double", [nan, inf, -inf, None]) == [None] * 4


def test_safe_divide_returns_null_for_invalid_divisor(evaluate):
    assert evaluate(numeric.safe_divide("x", "x"), "double", [4.0, 0.0, inf]) == [
        1.0,
        None,
        None,
    ]


def test_linear_combination_avoids_integer_overflow(evaluate):
    sum_expr = numeric.linear_combination([(1, "x"), (1, "x")], offset=2)
    assert evaluate(sum_expr, "int", [2**31 - 1, None]) == [2**32, None]


def test_to_double_parses_only_plain_decimals(evaluate):
    valid = ["44.1", " +44.10 ", "-007", "5.", ".5"]
    assert evaluate(numeric.to_double("x"), "string", valid) == [
        44.1,
        44.1,
        -7.0,
        5.0,
        0.5,
    ]
    invalid = [
        "",
        ".",
        "-",
        "1.2.3",
        "1e3",
        "NaN",
        "Infinity",
        "2d",
        "4,5",
        "1\n",
        "+ 1",
        "9" * 400,
    ]
    assert evaluate(numeric.to_double("x"), "string", invalid) == [None] * len(invalid)


def test_round_to_rounds_decimal_ties_away_from_zero(evaluate):
    assert evaluate(numeric.round_to("x", 2), "double", [1.005, -2.675, nan]) == [
        1.01,
        -2.68,
        None,
    ]


def test_binarize_uses_exclusive_threshold_and_never_returns_null(evaluate):
    assert evaluate(numeric.binarize("x", 5), "double", [5.0, 6.0, None, nan]) == [
        0,
        1,
        0,
        0,
    ]


def test_bucketize_includes_lower_bounds_and_final_upper_bound(evaluate):
    bucket = numeric.bucketize("x", [0, 1, 1, 5])
    assert evaluate(bucket, "double", [0.0, 0.9, 1.0, 5.0, None]) == [0, 0, 2, 2, None]


@pytest.mark.parametrize("value", [-1.0, 5.5, nan])
def test_bucketize_returns_null_or_raises_for_out_of_range_value(evaluate, value):
    assert evaluate(
        numeric.bucketize("x", [0, 5], invalid="null"), "double", [value]
    ) == [None]
    with pytest.raises(SparkRuntimeException, match="No bucket holds"):
        evaluate(numeric.bucketize("x", [0, 5]), "double", [value])


def test_bucketize_requires_ascending_splits():
    with pytest.raises(ValueError, match="ascending"):
        numeric.bucketize("x", [1, 0])


def test_parse_date_requires_valid_iso_date_prefix(evaluate):
    leap_day = date(2024, 2, 29)
    valid = ["2024-02-29", "2024-02-29T23:59", "2024-02-29x"]
    assert evaluate(dates.parse_date("x"), "string", valid) == [leap_day] * 3
    invalid = ["2023-02-29", "2024-2-9", "2024", " 2024-02-29", "0000-01-01", "", None]
    assert evaluate(dates.parse_date("x"), "string", invalid) == [None] * len(invalid)
    end_of_day = datetime(2024, 2, 29, 23, 59)
    assert evaluate(dates.parse_date("x"), "timestamp_ntz", [end_of_day]) == [leap_day]


def test_from_epoch_seconds_uses_utc_regardless_of_session_timezone(evaluate):
    timestamps = evaluate(dates.from_epoch_seconds("x"), "bigint", [0, 1727577000])
    assert timestamps == [datetime(1970, 1, 1), datetime(2024, 9, 29, 2, 30)]


@pytest.mark.parametrize("separator", ["|", ".", ", ", "\\"])
def test_split_tokens_uses_literal_separator_and_keeps_empty_tokens(
    evaluate, separator
):
    joined = separator.join(["a", "", "b", ""])
    tokens = evaluate(text.split_tokens("x", separator), "string", [joined, "", None])
    assert tokens == [["a", "", "b", ""], [""], None]


def test_flag_by_pattern_uses_first_match(evaluate):
    flag = text.flag_by_pattern("x", {"%a%": 1, "%b%": 0})
    assert evaluate(flag, "string", ["ba", "b", "A", None]) == [1, 0, None, None]


def test_truncate_text_counts_code_points(evaluate):
    assert evaluate(text.truncate_text("x", 5), "string", ["🏠" * 5, "🏠" * 6]) == [
        "🏠" * 5,
        "🏠🏠...",
    ]


def test_hash_sampling_is_reproducible_without_spark(evaluate):
    keys = [-3, 0, 2**40]
    draws = [
        int(hashlib.md5(f"9:{key}".encode()).hexdigest()[:8], 16) / 2**32
        for key in keys
    ]
    digest = hashing.key_digest(["x"], 9)
    assert evaluate(hashing.digest_to_uniform(digest), "bigint", keys) == draws
    for fraction in (0, draws[0], draws[0] + 1e-12, 1):
        in_sample = evaluate(hashing.is_in_sample(digest, fraction), "bigint", keys)
        assert in_sample == [draw < fraction for draw in draws]


def test_one_hot_vectors_are_mllib_vectors(evaluate):
    encoded = evaluate(vectors.one_hot_vector("x", 2), "int", [1, 2, None])
    assert encoded == [SparseVector(2, [1], [1.0]), SparseVector(2, [], []), None]


def test_generated_column_names_are_unique_ignoring_case():
    columns = names.make_unique_column_names(
        ["A.b", "a b", "", "a_b_2", "City"], "", taken=["CITY"]
    )
    assert columns == ["a_b", "a_b_2", "blank", "a_b_2_2", "city_2"]


def test_statistics_match_known_values(spark):
    df = table(
        spark, "x double, y double", (1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (10.0, None)
    )
    stats = df.agg(
        statistics.skewness("x"),
        statistics.std_dev("y"),
        statistics.correlation("x", "y"),
        statistics.rmse("x", "y"),
    ).first()
    assert stats == pytest.approx([1.018234, 2.0, 1.0, (14 / 3) ** 0.5])


def test_constant_column_has_zero_variance_across_partitions(spark):
    df = spark.range(0, 1001, numPartitions=7).selectExpr("0.1D * 3 AS x", "id AS y")
    stats_df = df.agg(
        statistics.std_dev("x"),
        statistics.skewness("x"),
        statistics.correlation("x", "y"),
    )
    assert tuple(stats_df.first()) == (0.0, None, None)


def test_split_tokens_uses_regex_only_when_enabled(evaluate):
    assert evaluate(
        text.split_tokens("x", "[.;] ?", regex=True), "string", ["a. b;"]
    ) == [["a", "b", ""]]
    assert evaluate(text.split_tokens("x", "."), "string", ["a.b"]) == [["a", "b"]]
