"""Recipes for numeric, date and string column expressions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import dates, numeric, text
from tablewright.housing.features import GARAGE_TYPE_PATTERNS, SQFT_PER_ACRE
from tablewright.operators import columns, reshaping
from tablewright.operators.joins import COORDINATE_DIGITS, COORDINATES
from tablewright.sources.tables import load_table


def linear_combination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each listing's yard size and discount (list price minus sale price)."""
    acres, list_price, sale_price = map(
        numeric.finite, ("acres", "listprice", "salescloseprice")
    )
    yard_size = numeric.linear_combination(
        [(SQFT_PER_ACRE, acres), (-1, "foundationsize")]
    )
    discount = numeric.linear_combination([(1, list_price), (-1, sale_price)])
    return _select_from_listings(
        spark, input_dir, yard_size=yard_size, discount=discount
    )


def ratio(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the sale-to-list price ratio; null when the list price is 0."""
    sale_to_list = numeric.safe_divide("salescloseprice", "listprice")
    return _select_from_listings(spark, input_dir, sale_to_list=sale_to_list)


def rate_per(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each listing's annual tax per 1,000 of assessed value."""
    tax_rate = numeric.rate_per("taxes", "assessedvaluation", 1000)
    return _select_from_listings(spark, input_dir, tax_per_1000=tax_rate)


def round_to(
    spark: SparkSession, input_dir: str, digits: int = COORDINATE_DIGITS
) -> DataFrame:
    """Round listing coordinates to ``digits`` decimal places, with ties away from zero."""
    rounded = {name: numeric.round_to(name, digits) for name in COORDINATES}
    return _select_from_listings(spark, input_dir, **rounded)


def to_double(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse walk score coordinates as doubles (null if invalid), keeping the raw strings."""
    scores = load_table(spark, input_dir, "walk_scores").select(*COORDINATES)
    return scores.withColumns(
        {f"{name}_value": numeric.to_double(name) for name in COORDINATES}
    )


def natural_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the natural log of sale price and lot size; null for non-positive values."""
    log_price, log_acres = map(numeric.natural_log, ("salescloseprice", "acres"))
    return _select_from_listings(
        spark, input_dir, log_price=log_price, log_acres=log_acres
    )


def parse_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse listing dates, recovering ``MM/dd/yyyy`` values into a separate column."""
    return _select_from_listings(
        spark,
        input_dir,
        list_date=dates.parse_date("listdate"),
        recovered_date=dates.parse_date("listdate", "MM/dd/yyyy"),
    )


def day_of_week(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rating log rows by day of week (1 = Sunday, 7 = Saturday)."""
    rating_log = load_table(spark, input_dir, "ratings")
    weekday = F.dayofweek("rated_at").alias("day_of_week")
    return rating_log.groupBy(weekday).agg(F.count("*").alias("n_rows"))


def year_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the listing year and compute each home's age when listed."""
    year = F.year(dates.parse_date("listdate"))
    age = numeric.linear_combination([(1, year), (-1, "yearbuilt")])
    return _select_from_listings(spark, input_dir, list_year=year, age_when_listed=age)


def days_between(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the days from the listing date to each change feed update, dropping duplicates."""
    days = F.datediff("changed_at", dates.parse_date("listdate")).alias(
        "days_since_listing"
    )
    updates = load_table(spark, input_dir, "listing_updates")
    return updates.select("update_id", "listing_no", days).distinct()


def matches_like(
    spark: SparkSession, input_dir: str, pattern: str = "%Heated%"
) -> DataFrame:
    """Match the garage and pool descriptions against a case-sensitive SQL LIKE pattern."""
    garage = F.col("garagedescription").like(pattern)
    pool = F.col("pooldescription").like(pattern)
    return _select_from_listings(
        spark, input_dir, garage_matches=garage, pool_matches=pool
    )


def flag_by_pattern(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag the garage type as 1 for attached, 0 for detached and null otherwise."""
    attached_flag = text.flag_by_pattern("garagedescription", GARAGE_TYPE_PATTERNS)
    return _select_from_listings(spark, input_dir, has_attached_garage=attached_flag)


def split_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each garage description into an array of features."""
    return _select_from_listings(
        spark, input_dir, garage_features=text.split_tokens("garagedescription")
    )


def explode_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode garage descriptions into one row per listing and feature."""
    listings = load_table(spark, input_dir, "listings")
    exploded = reshaping.explode_tokens(listings, "garagedescription", "garage_feature")
    return exploded.select("listing_no", "garage_feature")


def first_non_null(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each listing's assessed value, falling back to the list price if it is missing."""
    value = numeric.first_non_missing("assessedvaluation", "listprice")
    return _select_from_listings(spark, input_dir, value_before_sale=value)


def fill_nulls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill null and NaN values in the rating matrix with 0."""
    matrix = load_table(spark, input_dir, "ratings_wide")
    return columns.fill_nulls(matrix, matrix.drop("user_name").columns)


def _select_from_listings(
    spark: SparkSession, input_dir: str, **values: Column
) -> DataFrame:
    aliased_cols = [value.alias(name) for name, value in values.items()]
    return load_table(spark, input_dir, "listings").select("listing_no", *aliased_cols)
