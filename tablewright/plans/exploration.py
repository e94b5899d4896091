"""Exploratory data analysis of the listings, run before cleaning and feature selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numeric import finite, natural_log
from tablewright.functions.statistics import skewness
from tablewright.housing.features import (
    NUMERIC_COLUMNS,
    with_calendar_features,
    with_size_features,
)
from tablewright.housing.rules import is_sold
from tablewright.operators import distributions, profiling
from tablewright.operators.reshaping import aggregate_columns, union_labelled
from tablewright.operators.sampling import sample_rows
from tablewright.operators.scaling import fit_ranges
from tablewright.operators.sketches import approx_percentiles
from tablewright.sources.tables import load_table

PROFILED_TABLES = (
    "listings",
    "walk_scores",
    "median_prices",
    "mortgage_reports",
    "ratings",
    "ratings_wide",
)
CATEGORIES = ("city", "assumablemortgage", "schooldistrictnumber", "pooldescription")
HISTOGRAM_COLUMNS = ("bedrooms", "daysonmarket", "yearbuilt", "sqftaboveground")
SKEWED_COLUMNS = ("yearbuilt", "salescloseprice", "acres", "daysonmarket")


def preview_listings(spark: SparkSession, input_dir: str, n: int = 20) -> DataFrame:
    """Return the first ``n`` listings by ``listing_no``, truncating strings to 20 characters."""
    listings = load_table(spark, input_dir, "listings")
    selected = listings.select(
        "listing_no", "city", "listprice", "garagedescription", "remarks"
    )
    return profiling.preview(selected, ["listing_no"], n)


def sample_listings(
    spark: SparkSession, input_dir: str, fraction: float = 0.5, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of listings, regardless of partitioning or row order."""
    listings = load_table(spark, input_dir, "listings")
    return sample_rows(listings, fraction, seed, ["listing_no"]).select(
        "listing_no", "city", "listdate", "salescloseprice", "bedrooms"
    )


def null_profile(
    spark: SparkSession, input_dir: str, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Count the nulls in every column of the source tables, and flag columns over 60% null."""
    profiles = {
        name: profiling.null_profile(load_table(spark, input_dir, name))
        for name in tables
    }
    return union_labelled("table_name", profiles).drop("column_no", "n_filled")


def category_counts(
    spark: SparkSession, input_dir: str, columns: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return value counts and relative frequencies for categorical columns, including nulls."""
    listings = load_table(spark, input_dir, "listings")
    return profiling.value_counts(listings, columns).select(
        "column_name",
        "category",
        F.col("n_rows").alias("n_listings"),
        (F.col("n_rows") / listings.agg(F.count("*")).scalar()).alias("share"),
    )


def describe_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and skewness for each numeric feature."""
    listings = with_size_features(load_table(spark, input_dir, "listings"))
    return profiling.describe_columns(
        listings, [*NUMERIC_COLUMNS, "baths_per_1000sqft"]
    )


def weekday_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count listings by day of week, showing where the two weekend flags differ."""
    flags = ["listed_on_weekend", "saturday_or_sunday"]
    return (
        with_calendar_features(load_table(spark, input_dir, "listings"))
        .groupBy("list_day_of_week", *flags)
        .agg(F.count("*").alias("n_listings"))
        .select("list_day_of_week", "n_listings", *flags)
    )


def listing_histograms(
    spark: SparkSession,
    input_dir: str,
    columns: Sequence[str] = HISTOGRAM_COLUMNS,
    bins: int = 20,
) -> DataFrame:
    """Compute equal-width histograms to identify features that need bucketing or a transform."""
    return distributions.histograms(
        load_table(spark, input_dir, "listings"), columns, bins
    )


def density_curves(
    spark: SparkSession,
    input_dir: str,
    columns: Sequence[str] = ("bedrooms", "listprice"),
) -> DataFrame:
    """Compute a kernel density estimate for each feature, evaluated at 100 points."""
    return distributions.density_curves(
        load_table(spark, input_dir, "listings"), columns
    )


def skew_correction_report(
    spark: SparkSession, input_dir: str, columns: Sequence[str] = SKEWED_COLUMNS
) -> DataFrame:
    """Compute each feature's skewness before and after log and reflect-inverse-log transforms."""
    listings = load_table(spark, input_dir, "listings")
    transformed_cols = {}
    for name, value_range in fit_ranges(listings, columns).items():
        transformed_cols[name, "none"] = finite(name)
        transformed_cols[name, "log"] = natural_log(name)
        transformed_cols[name, "reflect_inverse_log"] = value_range.reflect_inverse_log(
            name
        )
    agg_exprs = {"n_values": F.count("x"), "skew": skewness("x")}
    return aggregate_columns(
        listings, ["column_name", "treatment"], transformed_cols, agg_exprs
    )


def approx_city_price_quantiles(
    spark: SparkSession, input_dir: str, percents: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate sale price percentiles per city, a summary that is robust to outliers."""
    sales = load_table(spark, input_dir, "listings").filter(
        F.col("city").isNotNull() & is_sold()
    )
    return (
        approx_percentiles(sales, ["city"], "salescloseprice", percents)
        .select("city", "pct", "n_values", "approx_value")
        .withColumnsRenamed({"n_values": "n_sales", "approx_value": "approx_price"})
    )
