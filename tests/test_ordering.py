"""Compare the skew-resistant ordering operators with plain window functions on skewed data."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.operators import ordering
from tests.helpers import assert_same_rows, executed_plan, settings


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where half the rows share a group and a third a value (both nullable)."""
    with settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        yield spark.range(0, 600, numPartitions=4).selectExpr(
            "id",
            "if(id % 2 = 0, 1, nullif(id % 41, 3)) AS g",
            "if(id % 3 = 0, 50, nullif(pmod(hash(id), 100), 7)) AS v",
        )


def test_row_numbers_are_consecutive_across_range_partitions(skewed):
    order_by = [F.desc("v"), F.col("id")]
    numbered_df, n_rows = ordering.number_rows(skewed, order_by, "n", start=5)
    assert n_rows == 600
    expected = skewed.withColumn("n", F.row_number().over(Window.orderBy(order_by)) + 4)
    assert_same_rows(numbered_df, expected)


@pytest.mark.parametrize("partition_by", [[], ["g"]])
@pytest.mark.parametrize("rows_per_chunk", [1, 7])
def test_lag_columns_matches_window_lag_across_chunks(
    skewed, partition_by, rows_per_chunk
):
    lags = {"one": ("v", 1), "five": ("v", 5)}
    window = Window.partitionBy(*partition_by).orderBy("id")
    assert_same_rows(
        ordering.lag_columns(skewed, lags, ["id"], partition_by, rows_per_chunk),
        skewed.withColumns(
            {name: F.lag(*lag).over(window) for name, lag in lags.items()}
        ),
    )


def test_day_gaps_treats_null_key_as_separate_group(skewed):
    df = skewed.withColumn("day", F.date_from_unix_date("v"))
    prev_day = F.lag("day").over(
        Window.partitionBy("g", F.isnull("day")).orderBy("day", "id")
    )
    assert_same_rows(
        ordering.day_gaps(df, "day", "id", "gap", ["g"]),
        df.select(
            "*",
            prev_day.alias("previous_day"),
            F.datediff("day", prev_day).alias("gap"),
        ),
    )


@pytest.mark.parametrize("value", ["v", "id"])
def test_group_medians_are_exact_across_range_partitions(skewed, value):
    expected = skewed.groupBy("g").agg(F.count(value), F.median(value))
    assert_same_rows(ordering.group_medians(skewed, ["g"], value), expected)


def test_top_per_group_applies_limit_before_shuffle_for_small_k(skewed):
    plan = executed_plan(ordering.top_per_group(skewed, ["g"], ["id"], 3))
    assert "3, Partial" in plan[plan.index("Exchange") :]


def test_top_per_group_uses_salting_and_matches_window_for_large_k(spark, skewed):
    order_by = [F.desc("v"), F.col("id")]
    expected = skewed.withColumn(
        "place", F.row_number().over(Window.partitionBy("g").orderBy(order_by))
    ).filter("place <= 9")
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        salted_df = ordering.top_per_group(skewed, ["g"], order_by, 9)
        assert "xxhash64" in executed_plan(salted_df)
        assert_same_rows(salted_df, expected)


def test_running_totals_match_global_window(skewed):
    window = Window.orderBy("g", F.desc("id"))
    expected = {"sum": F.sum(F.coalesce("v", F.lit(0))), "n": F.count("*")}
    actual = ordering.running_totals(
        skewed, ["g", F.desc("id")], {"sum": "v", "n": F.lit(1)}
    )
    assert_same_rows(
        actual, skewed.withColumns({k: v.over(window) for k, v in expected.items()})
    )
    assert "SinglePartition" not in executed_plan(actual)
