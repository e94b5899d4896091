"""Edge-case tests for the DataFrame operators, using small inputs."""

from collections import Counter
from math import inf, nan

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from tablewright.operators import (
    audits,
    columns,
    correlation,
    encoding,
    filters,
    joins,
    outliers,
    reshaping,
    sampling,
    scaling,
)
from tablewright.operators.nearest import join_nearest
from tablewright.operators.regression import fit_least_squares
from tablewright.sources.tables import SchemaError
from tests.helpers import assert_same_rows, to_sorted_rows, settings, table, values


def test_exclude_values_keeps_nulls(spark):
    filtered_df = filters.exclude_values(
        values(spark, "string", "a", "b", None), "x", ["a", None]
    )
    assert_same_rows(filtered_df, [("b",), (None,)])


def test_outlier_bounds_are_exclusive(spark):
    filtered_df = outliers.filter_outliers(
        values(spark, "double", -1.0, 0.0, 1.0, nan, inf), "x", 1
    )
    assert to_sorted_rows(filtered_df) == [(0.0,)]


def test_outlier_bounds_can_be_fitted_on_another_dataframe(spark):
    train_df = values(spark, "int", 0, 10, 20)
    filtered_df = outliers.filter_outliers(
        values(spark, "int", 39, 40), "x", fit_on=train_df
    )
    assert to_sorted_rows(filtered_df) == [(39,)]


def test_iterative_clipping_removes_masked_outliers(spark):
    clipped_df, passes = outliers.clip_until_stable(
        values(spark, "int", *[1] * 20, 50, 9000), "x"
    )
    assert [(p.rows_before, p.rows_after) for p in passes] == [
        (22, 21),
        (21, 20),
        (20, 20),
    ]
    assert passes[-1].low_bound is None
    assert to_sorted_rows(clipped_df) == [(1,)] * 20


def test_drop_sparse_columns_keeps_column_at_threshold(spark):
    df = table(spark, "`a.b` double, c int", (nan, 1), (0.0, None), *[(None, None)] * 3)
    assert columns.drop_sparse_columns(df, 0.6).columns == ["a.b"]


def test_min_max_scaling_handles_range_that_overflows_double(spark):
    scaled_df = scaling.scale_min_max(
        values(spark, "double", -1.5e308, 0.0, 1.5e308), ["x"]
    )
    assert [row.scaled_x for row in scaled_df.collect()] == [0.0, 0.5, 1.0]


def test_percentages_round_half_up(spark):
    value_range = scaling.ValueRange(0.0, 200.0)
    percent_df = values(spark, "int", 29, 57, 99, 100).select(
        value_range.percent("x"), value_range.percent("x", round_first=True)
    )
    assert list(map(tuple, percent_df.collect())) == [
        (15, 0),
        (29, 0),
        (50, 0),
        (50, 100),
    ]


def test_output_column_name_collision_raises(spark):
    df = table(spark, "x int, SCALED_X int", (1, 2))
    with pytest.raises(ValueError, match="already in use"):
        scaling.scale_min_max(df, ["x"])
    with pytest.raises(ValueError, match="already in use"):
        joins.left_join(df, df, ["x"])


def test_splits_cover_every_row_once_regardless_of_partitioning(spark):
    df = spark.range(3000)
    splits = [
        to_sorted_rows(split)
        for split in sampling.split_rows(df, [6, 0, 3, 1], keys=["id"])
    ]
    assert to_sorted_rows(sum(splits, [])) == to_sorted_rows(df)
    assert [len(split) for split in splits] == pytest.approx(
        [1800, 0, 900, 300], abs=90
    )
    assert (
        to_sorted_rows(sampling.sample_rows(df.repartition(5), 0.6, keys=["id"]))
        == splits[0]
    )
    assert (
        to_sorted_rows(sampling.sample_rows(df, 0.6, seed=1, keys=["id"])) != splits[0]
    )


def test_duplicate_rows_are_sampled_independently_without_keys(spark):
    bedrooms_df = spark.range(9_000).selectExpr("id % 3 AS bedrooms")

    def count_by_value(df) -> np.ndarray:
        return np.bincount([value for (value,) in to_sorted_rows(df)])

    assert count_by_value(sampling.sample_rows(bedrooms_df)) == pytest.approx(
        [1_500] * 3, abs=140
    )
    train_counts, test_counts = map(count_by_value, sampling.split_rows(bedrooms_df))
    assert train_counts == pytest.approx([2_400] * 3, abs=110)
    assert list(train_counts + test_counts) == [3_000] * 3
    flags = {"one": (0.5, 1), "other": (0.5, 1)}
    flagged_rows = to_sorted_rows(sampling.add_random_flags(bedrooms_df, flags))
    assert list(Counter(flagged_rows).values()) == pytest.approx([750] * 12, abs=120)
    assert to_sorted_rows(sampling.add_random_flags(bedrooms_df, flags)) == flagged_rows


def test_wide_to_long_rejects_string_value_column(spark):
    with pytest.raises(SchemaError, match="note"):
        reshaping.wide_to_long(
            table(spark, "id int, a double, note string"), ["id"], "k", "v"
        )


def test_multi_hot_matches_explode_and_pivot(spark):
    df = table(spark, "id int, tags string", (1, "a.b, z"), (2, "z, z"), (3, None))
    exploded_df = reshaping.explode_tokens(df, "tags", "tag").withColumn(
        "one", F.lit(1)
    )
    pivoted_df = joins.left_join(
        df, reshaping.pivot_first(exploded_df, ["id"], "tag", "one"), ["id"]
    )
    encoded = encoding.multi_hot(df, "tags", "tag_")
    assert encoded.columns == {"a.b": "tag_a_b", "z": "tag_z"}
    assert_same_rows(encoded.table, columns.fill_nulls(pivoted_df, ["a.b", "z"]))


def test_multi_hot_vocabulary_can_exceed_pivot_max_values(spark):
    with settings(spark, {"spark.sql.pivotMaxValues": "2"}):
        encoded = encoding.multi_hot(values(spark, "string", "c, a", "b"), "x", "has_")
    assert to_sorted_rows(encoded.table) == [("b", 0, 1, 0), ("c, a", 1, 0, 1)]


def test_encode_token_sets_handles_large_vocabulary(spark):
    df = spark.range(12_000).selectExpr(
        "id", "array('all', string(id), 'all') AS tokens"
    )
    encoded_df, vocabulary = encoding.encode_token_sets(df, "id", "tokens", "vector")
    assert vocabulary.size == 12_001
    assert encoded_df.filter("id = 10").first().vector == SparseVector(
        12_001, {0: 1, 3: 1}
    )


def test_join_nearest_matches_across_antimeridian_and_pole(spark):
    origins = [
        (1, 0.0, 179.999),
        (2, 89.999, 0.0),
        (3, 10.0, 10.0),
        (4, 20.0, 20.0),
        (5, 91.0, 0),
    ]
    candidates = [
        (0.0, -179.999, 1),
        (89.999, 180.0, 2),
        (91.0, 0.0, 9),
        (20.01, 20.0, 9),
    ]
    candidates += [
        (10.0, 10.0, None),
        (10.001, 10.0, 3),
        (9.999, 10.0, 4),
        (10.002, 10.0, 9),
    ]
    joined_df = join_nearest(
        table(spark, "id int, latitude double, longitude double", *origins),
        table(spark, "latitude double, longitude double, score int", *candidates),
        "score",
    )
    expected = [(1, 1, 222), (2, 2, 222), (3, 4, 111), (4, None, None), (5, None, None)]
    assert to_sorted_rows(joined_df.select("id", "score", "distance_m")) == expected


def test_categorical_encoding_matches_mllib(spark):
    df = values(spark, "string", "b", "a", "c", "c")
    indexed_df = StringIndexer(inputCol="x", outputCol="number").fit(df).transform(df)
    expected = (
        OneHotEncoder(inputCol="number", outputCol="vector")
        .fit(indexed_df)
        .transform(indexed_df)
    )
    encoded_df = encoding.index_strings(df, "x", "number").one_hot(df, "vector")
    assert encoded_df.orderBy("x").collect() == expected.orderBy("x").collect()
    assembler = VectorAssembler(
        inputCols=["number", "vector"], outputCol="f", handleInvalid="skip"
    )
    assert assembler.transform(encoded_df).first().f.size == 3


def test_encode_handles_unseen_categories_in_each_mode(spark):
    dictionary = encoding.index_strings(values(spark, "string", "a"), "x", "number")
    new_df = values(spark, "string", "a", "new")
    assert to_sorted_rows(dictionary.encode(new_df)) == [("a", 0), ("new", None)]
    assert to_sorted_rows(dictionary.encode(new_df, "keep")) == [("a", 0), ("new", 1)]
    with pytest.raises(SparkRuntimeException, match="Unknown x: new"):
        dictionary.encode(new_df, "error").collect()


def test_build_dictionary_raises_on_int32_overflow(spark):
    keys_df = values(spark, "string", "a", "b")
    dictionary = encoding.build_dictionary(
        keys_df, "x", "number", ["x"], start=2**31 - 2
    )
    assert to_sorted_rows(dictionary.table) == [("a", 2**31 - 2), ("b", 2**31 - 1)]
    with pytest.raises(OverflowError):
        encoding.build_dictionary(keys_df, "x", "number", ["x"], start=2**31 - 1)


def test_left_join_with_hot_right_keys_matches_plain_join(spark):
    left_df = values(spark, "int", 1, 1, 2, 3, None)
    right_df = table(spark, "x int, y int", *[(1, 7)] * 5, (2, None), (None, 9))
    assert_same_rows(
        joins.left_join(left_df, right_df, ["x"], hot_right_keys=True),
        left_df.join(right_df, "x", "left"),
    )


def test_audit_join_computes_cardinality_without_materializing_join(spark):
    single_key_df = spark.range(1_000_000).select(F.lit(1).alias("x"))
    audit = audits.audit_join(single_key_df, single_key_df, ["x"]).first()
    assert (audit.n_joined, audit.n_multiplied, audit.max_matches) == (
        10**12,
        10**6,
        10**6,
    )


def test_correlation_is_numerically_stable_with_large_offset_and_many_batches(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=500)
    b = a + rng.normal(size=500)
    df = table(spark, "a double, b double, c double", *zip(a + 1e8, b, [0.1] * 500))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        matrix = to_sorted_rows(
            correlation.correlation_matrix(df.repartition(3), ["c", "b", "a"])
        )
    expected = {"ab": np.corrcoef(a, b)[0, 1], "ac": None, "bc": None}
    assert_same_rows(
        matrix, [(*pair, 500, value) for pair, value in expected.items()], 1e-7
    )


def test_zero_filled_correlation_matches_dataframe_corr(spark):
    df = table(
        spark, "x double, y double", (1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (None, 50.0)
    )
    actual = correlation.correlate_with_target(df, ["x"], "y")
    assert_same_rows(actual, [("x", 3, 1.0, df.corr("x", "y"))])


@pytest.mark.parametrize("second", ["3 * a + 1", "7", "if(id < 2, id, null)"])
def test_rank_deficient_regression_has_no_coefficients(spark, second):
    df = spark.range(50).selectExpr("sqrt(id) AS a", f"{second} AS b", "id % 7 AS y")
    model = fit_least_squares(df, ["a", "b"], "y")
    assert model.n_rows > 0
    assert (model.coefficients, model.rmse, model.r2) == (
        {"a": None, "b": None},
        None,
        None,
    )


def test_regression_with_constant_target_has_undefined_r2(spark):
    model = fit_least_squares(spark.range(9).selectExpr("id", "2.5D AS y"), ["id"], "y")
    assert (model.coefficients, model.intercept, model.rmse, model.r2) == (
        {"id": 0},
        2.5,
        0,
        None,
    )
