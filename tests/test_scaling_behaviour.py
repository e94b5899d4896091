"""Scalability tests covering Spark job counts, pushdown, column pruning, shuffles and skew."""

import pytest

from tablewright.catalog import get_all_jobs, get_job_sql
from tablewright.operators.columns import sparse_columns
from tablewright.operators.encoding import assign_dense_ids
from tablewright.operators.outliers import find_group_outliers
from tablewright.operators.profiling import describe_columns
from tablewright.operators.scaling import fit_ranges
from tablewright.plans import pricing
from tablewright.recommender.blocks import RatingBlocks
from tablewright.recommender.evaluation import with_training_means
from tablewright.recommender.model import Settings
from tablewright.recommender.ratings import load_current_ratings
from tablewright.sources.scratch import materialize
from tests.helpers import assert_same_rows, executed_plan, run_sql, settings


@pytest.mark.parametrize(
    "measure",
    [
        lambda df: fit_ranges(df, df.columns),
        lambda df: describe_columns(df, df.columns).collect(),
        sparse_columns,
    ],
)
def test_spark_job_count_is_independent_of_column_count(spark, request, measure):
    def count_jobs(n_columns: int) -> int:
        job_group = f"{request.node.name}-{n_columns}"
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        measure(
            spark.range(100).selectExpr(
                *[f"id + {i} AS c{i}" for i in range(n_columns)]
            )
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_jobs(20) == count_jobs(1)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(pricing.city_price_vs_prior_median(spark, small_dir))
    assert "GreaterThan(salescloseprice,0.0)" in plan and "In(assumablemortgage" in plan
    assert "remarks" not in plan


def test_als_iteration_does_not_shuffle_ratings(spark, small_dir):
    ratings_df = materialize(load_current_ratings(spark, small_dir))
    with RatingBlocks(ratings_df, Settings.rank, block_size=2000) as blocks:
        movie_factors_df = materialize(blocks.next_movies(None, Settings()))
        plan = executed_plan(blocks.best_users(movie_factors_df, Settings()))
    assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]


@pytest.mark.parametrize(
    "name",
    [
        "enrich_walk_scores",
        "mortgage_report_gaps",
        "city_year_medians",
        "encode_ratings",
    ],
)
def test_results_match_sql_without_auto_broadcast_aqe_or_ansi_mode(
    spark, awkward_dir, name
):
    job = get_all_jobs()[name]
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.ansi.enabled": "false",
    }
    with settings(spark, conf_overrides):
        assert_same_rows(
            job(spark, awkward_dir), run_sql(awkward_dir, get_job_sql(job))
        )


@pytest.mark.parametrize(
    "join_back",
    [
        lambda df: find_group_outliers(df, ["movieid"], "rating"),
        lambda df: with_training_means(df, df),
        lambda df: assign_dense_ids(df, "movieid", "number").encode(df),
    ],
)
def test_hot_key_triggers_aqe_skew_join(spark, join_back):
    skewed_df = spark.range(0, 30_000, numPartitions=6).selectExpr(
        "id AS userid",
        "if(id % 3 = 0, 0, id % 500) AS movieid",
        "double(hash(id)) AS rating",
    )
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "10",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, low_threshold_conf):
        joined_df = join_back(skewed_df)
        joined_df.toArrow()
        assert "skew=true" in executed_plan(joined_df)
