"""Recipes for summarising and reshaping tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import statistics
from tablewright.functions.numeric import finite
from tablewright.housing.features import (
    NUMERIC_COLUMNS,
    with_calendar_features,
    with_row_features,
)
from tablewright.operators import correlation, distributions, profiling, reshaping
from tablewright.operators.scaling import fit_ranges, ranges_to_dataframe
from tablewright.sources.tables import SCHEMAS, load_table


def row_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows of every input table."""
    n_rows = F.count("*").alias("n_rows")
    counts = {name: load_table(spark, input_dir, name).agg(n_rows) for name in SCHEMAS}
    return reshaping.union_labelled("table_name", counts)


def distinct_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct (city, school district) pairs."""
    listings = load_table(spark, input_dir, "listings")
    return listings.select("city", "schooldistrictnumber").distinct()


def mean_stddev(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean and sample standard deviation of each lender's rates."""
    rate = finite("rate")
    return (
        load_table(spark, input_dir, "mortgage_reports")
        .groupBy("lender_id")
        .agg(F.avg(rate).alias("mean_rate"), statistics.std_dev(rate).alias("std_dev"))
    )


def min_max(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the minimum and maximum of each numeric column in the change feed."""
    updates = load_table(spark, input_dir, "listing_updates")
    return ranges_to_dataframe(spark, fit_ranges(updates, NUMERIC_COLUMNS))


def skewness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the skewness of days on market for each listing year."""
    listings = with_calendar_features(load_table(spark, input_dir, "listings"))
    return listings.groupBy("list_year").agg(
        statistics.skewness("daysonmarket").alias("skew")
    )


def correlate_with_target(
    spark: SparkSession, input_dir: str, target: str = "daysonmarket"
) -> DataFrame:
    """Correlate ``target`` (days on market by default) with the other numeric listing columns."""
    listings = load_table(spark, input_dir, "listings")
    features = [name for name in NUMERIC_COLUMNS if name != target]
    return correlation.correlate_with_target(listings, features, target)


def describe_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute summary statistics for each movie column in the wide rating matrix."""
    matrix = load_table(spark, input_dir, "ratings_wide").drop("user_name")
    return profiling.describe_columns(matrix, matrix.columns)


def pivot_first(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot on bedroom bucket, taking the earliest list price per city and year."""
    listings = with_row_features(load_table(spark, input_dir, "listings"))
    return reshaping.pivot_first(
        listings.filter(
            F.col("list_date").isNotNull() & finite("listprice").isNotNull()
        ),
        keys=["city", "list_year"],
        heading=F.concat(F.lit("bedrooms_"), "bedroom_bucket"),
        value="listprice",
        order_by=["list_date", "listing_no"],
        headings=[f"bedrooms_{bucket}" for bucket in range(6)],
    )


def wide_to_long(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot the wide rating matrix into one row per rating."""
    matrix = load_table(spark, input_dir, "ratings_wide")
    return reshaping.wide_to_long(matrix, ["user_name"], "movie", "rating")


def linear_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit separate linear regressions of sale price on list price and on assessed value."""
    listings = load_table(spark, input_dir, "listings")
    return correlation.fit_univariate_regressions(
        listings, ["listprice", "assessedvaluation"], "salescloseprice"
    )


def value_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute value counts for the listings' bedroom and bathroom columns."""
    listings = load_table(spark, input_dir, "listings")
    return profiling.value_counts(listings, ["bedrooms", "bathstotal"])


def histogram(spark: SparkSession, input_dir: str, bins: int = 30) -> DataFrame:
    """Compute an equal-width histogram of the reported mortgage rates."""
    reports = load_table(spark, input_dir, "mortgage_reports")
    return distributions.histograms(reports, ["rate"], bins)


def density_curve(
    spark: SparkSession, input_dir: str, bandwidth: float = 0.25
) -> DataFrame:
    """Compute a kernel density estimate of the reported mortgage rates using ``bandwidth``."""
    reports = load_table(spark, input_dir, "mortgage_reports")
    return distributions.density_curves(
        reports, ["rate"], points=50, bandwidth=bandwidth
    )
