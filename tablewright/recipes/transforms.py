"""Recipes for scaling and encoding features."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from tablewright.functions import numeric
from tablewright.housing.features import BEDROOM_SPLITS
from tablewright.operators import encoding
from tablewright.operators.scaling import fit_ranges
from tablewright.recommender.ratings import load_current_ratings
from tablewright.sources.tables import load_table

GARAGE_TYPES = ("Attached Garage", "Detached Garage", "Carport")


def scale_percent(spark: SparkSession, input_dir: str) -> DataFrame:
    """Min-max scale days on market to an integer percentage, and to the nearer of 0 and 100."""
    listings = load_table(spark, input_dir, "listings")
    (days_range,) = fit_ranges(listings, ["daysonmarket"]).values()
    return listings.select(
        "listing_no",
        days_range.percent("daysonmarket").alias("percent_days"),
        days_range.percent("daysonmarket", round_first=True).alias("nearer_end"),
    )


def reflect_inverse_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correct the left skew of year built by reflecting it and applying ``1 / ln(x)``."""
    listings = load_table(spark, input_dir, "listings")
    (year_range,) = fit_ranges(listings, ["yearbuilt"]).values()
    return listings.select(
        "listing_no",
        year_range.reflect("yearbuilt").alias("reflect_yearbuilt"),
        year_range.reflect_inverse_log("yearbuilt").alias("adj_yearbuilt"),
    )


def multi_hot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Multi-hot encode the change feed's garage types; a fixed vocabulary keeps the schema stable."""
    updates = load_table(spark, input_dir, "listing_updates").select(
        "update_id", "garagedescription"
    )
    deduped = updates.distinct()
    return encoding.multi_hot(
        deduped, "garagedescription", "has_", vocabulary=GARAGE_TYPES
    ).table


def binarize(spark: SparkSession, input_dir: str, threshold: float = 3.5) -> DataFrame:
    """Flag each current rating as 1 if it is strictly above ``threshold`` and 0 otherwise."""
    ratings = load_current_ratings(spark, input_dir)
    return ratings.withColumn("liked", numeric.binarize("rating", threshold))


def bucketize(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bucket listings by bedroom count, with one bucket for five or more; null if negative."""
    bucket = numeric.bucketize("bedrooms", BEDROOM_SPLITS, invalid="null").alias(
        "bedroom_bucket"
    )
    return load_table(spark, input_dir, "listings").select(
        "listing_no", "bedrooms", bucket
    )


def index_strings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode each listing's city as a zero-based index, ordered by descending frequency."""
    listings = load_table(spark, input_dir, "listings").select("listing_no", "city")
    return encoding.index_strings(listings, "city", "city_index").encode(listings)


def one_hot(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-hot encode non-null ``assumablemortgage`` values, returning the vectors as arrays."""
    listings = load_table(spark, input_dir, "listings").select(
        "listing_no", "assumablemortgage"
    )
    indexer = encoding.index_strings(listings, "assumablemortgage", "mortgage_index")
    encoded = indexer.one_hot(listings.dropna(), "mortgage_vector")
    return encoded.withColumn(
        "mortgage_vector", vector_to_array(encoded["mortgage_vector"])
    )
