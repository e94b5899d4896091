"""Recipes for selecting columns and for filtering, sampling and splitting rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numeric import linear_combination, safe_divide
from tablewright.housing.rules import ASSUMABLE, log_price
from tablewright.operators import columns, filters, outliers, sampling
from tablewright.operators.reshaping import union_labelled
from tablewright.recommender.ratings import get_most_active_user
from tablewright.sources.tables import load_table


def project(
    spark: SparkSession,
    input_dir: str,
    names: Sequence[str] = ("listing_no", "assessedvaluation", "taxes", "listprice"),
) -> DataFrame:
    """Select the given listing columns; column pruning avoids reading the rest."""
    return load_table(spark, input_dir, "listings").select(*names)


def derive_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive total square footage, then use it to compute the list price per square foot."""
    return columns.derive_columns(
        load_table(spark, input_dir, "listings"),
        {
            "total_sqft": linear_combination(
                [(1, "sqftbelowground"), (1, "sqftaboveground")]
            )
        },
        {"price_per_sqft": safe_divide("listprice", "total_sqft")},
    ).select("listing_no", "total_sqft", "price_per_sqft")


def filter_equals(
    spark: SparkSession, input_dir: str, userid: int | None = None
) -> DataFrame:
    """Filter the rating log to one user, defaulting to the most active user."""
    ratings = load_table(spark, input_dir, "ratings")
    return ratings.filter(
        F.col("userid") == (get_most_active_user(ratings) if userid is None else userid)
    )


def exclude_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop listings with an assumable mortgage, keeping rows where the value is null."""
    listings = load_table(spark, input_dir, "listings").select(
        "listing_no", "assumablemortgage"
    )
    return filters.exclude_values(listings, "assumablemortgage", ASSUMABLE)


def filter_nulls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return active listings: those with a list price and a null sale price."""
    listings = load_table(spark, input_dir, "listings")
    is_active = F.col("salescloseprice").isNull() & F.col("listprice").isNotNull()
    return listings.filter(is_active).select(
        "listing_no", "city", "listprice", "daysonmarket"
    )


def filter_open_range(
    spark: SparkSession, input_dir: str, low: float = 0, high: float = 90
) -> DataFrame:
    """Keep listings whose days on market are strictly between ``low`` and ``high``."""
    listings = load_table(spark, input_dir, "listings").select(
        "listing_no", "daysonmarket"
    )
    return filters.filter_open_range(listings, "daysonmarket", low, high)


def filter_outliers(
    spark: SparkSession, input_dir: str, sigmas: float = 3.0
) -> DataFrame:
    """Keep sales whose log price is strictly within ``sigmas`` standard deviations of the mean."""
    listings = load_table(spark, input_dir, "listings").select(
        "listing_no", "salescloseprice"
    )
    return outliers.filter_outliers(listings, log_price(), sigmas)


def sample_rows(
    spark: SparkSession, input_dir: str, fraction: float = 0.5, seed: int = 0
) -> DataFrame:
    """Sample the rating log by user, preserving each sampled user's full history."""
    return sampling.sample_rows(
        load_table(spark, input_dir, "ratings"), fraction, seed, ["userid"]
    )


def split_rows(spark: SparkSession, input_dir: str, seed: int = 42) -> DataFrame:
    """Split the listings 80/10/10 into training, validation and test sets."""
    listings = load_table(spark, input_dir, "listings").select(
        "listing_no", "salescloseprice"
    )
    splits = sampling.split_rows(listings, [8, 1, 1], seed, ["listing_no"])
    return union_labelled("part", dict(zip(["train", "validation", "test"], splits)))
