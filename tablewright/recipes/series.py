"""Recipes for operations that depend on row order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.housing.reports import get_lender_rates
from tablewright.operators import encoding, ordering, profiling
from tablewright.recommender import ratings
from tablewright.sources.tables import load_table


def lag_column(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the listing's previous list price to each deduplicated update."""
    updates = load_table(spark, input_dir, "listing_updates")
    return ordering.lag_columns(
        updates.select("update_id", "listing_no", "changed_at", "listprice").distinct(),
        {"previous_listprice": ("listprice", 1)},
        order_by=["changed_at", "update_id"],
        partition_by=["listing_no"],
    )


def report_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count reports by the number of days since the same lender's previous report."""
    reports = get_lender_rates(load_table(spark, input_dir, "mortgage_reports"))
    daily = reports.groupBy("lender_id", "report_day").count()
    daily = ordering.lag_columns(
        daily, {"before": ("report_day", 1)}, ["report_day"], ["lender_id"]
    )
    # Each day's first report gets the gap since the previous report day; the rest get a gap of 0.
    gaps = F.array(F.datediff("report_day", "before"), F.lit(0))
    counts = F.array(F.lit(1), F.col("count") - 1)
    return (
        daily.select(
            F.inline(F.arrays_zip(gaps, counts)).alias("gap_days", "n_reports")
        )
        .filter(F.col("gap_days").isNotNull() & (F.col("n_reports") > 0))
        .groupBy("gap_days")
        .agg(F.sum("n_reports").alias("n_reports"))
    )


def assign_dense_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign consecutive zero-based IDs to all users in the rating matrix, ordered by name."""
    matrix = load_table(spark, input_dir, "ratings_wide")
    return encoding.assign_dense_ids(matrix, "user_name", "userid").table


def top_rated(
    spark: SparkSession, input_dir: str, userid: int | None = None, n: int = 20
) -> DataFrame:
    """Return a user's top ``n`` current ratings, defaulting to the user with the most rows."""
    log = load_table(spark, input_dir, "ratings")
    user_log = log.filter(
        F.col("userid")
        == (ratings.get_most_active_user(log) if userid is None else userid)
    )
    return ratings.get_top_rated(ratings.current_ratings(user_log), n)


def preview(
    spark: SparkSession, input_dir: str, n: int = 100, width: int = 50
) -> DataFrame:
    """Return the latest ``n`` lines of the raw rating export, truncated to ``width`` characters."""
    lines = load_table(spark, input_dir, "rating_lines")
    return profiling.preview(lines, [F.desc("line_id")], n, width)
