"""Row-level listing features. Spark prunes any that a job does not select."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.dates import SATURDAY, SUNDAY, THURSDAY, parse_date
from tablewright.functions.numeric import (
    binarize,
    bucketize,
    finite,
    linear_combination,
    rate_per,
    safe_divide,
)
from tablewright.functions.text import flag_by_pattern
from tablewright.operators.columns import derive_columns

# Numeric measures of a home, excluding its listing id and coordinates.
NUMERIC_COLUMNS = (
    "salescloseprice",
    "listprice",
    "assessedvaluation",
    "taxes",
    "acres",
    "foundationsize",
    "sqftbelowground",
    "sqftaboveground",
    "bedrooms",
    "bathstotal",
    "daysonmarket",
    "yearbuilt",
    "associationfee",
)

SQFT_PER_ACRE = 43560
# Garage type by description. The first match wins, so a home with both counts as attached.
GARAGE_TYPE_PATTERNS = {"%Attached Garage%": 1, "%Detached Garage%": 0}
# Bucket boundaries for bedroom count. Homes with five or more share the last bucket.
BEDROOM_SPLITS = (0, 1, 2, 3, 4, 5, math.inf)


def with_size_features(listings: DataFrame) -> DataFrame:
    """Add lot size, yard size, total living area and baths per 1,000 square feet."""
    return derive_columns(
        listings,
        {
            "lot_size_sqft": finite(linear_combination([(SQFT_PER_ACRE, "acres")])),
            "total_sqft": linear_combination(
                [(1, "sqftbelowground"), (1, "sqftaboveground")]
            ),
        },
        {
            "yard_size": linear_combination(
                [(1, "lot_size_sqft"), (-1, "foundationsize")]
            ),
            "baths_per_1000sqft": rate_per("bathstotal", "total_sqft", 1000),
        },
    )


def with_ratio_features(listings: DataFrame) -> DataFrame:
    """Add the ratios of assessed value and tax to list price, and of bedrooms to baths."""
    return listings.withColumns(
        {
            "assessed_to_list": safe_divide("assessedvaluation", "listprice"),
            "tax_to_list": safe_divide("taxes", "listprice"),
            "bed_to_baths": safe_divide("bedrooms", "bathstotal"),
        }
    )


def with_calendar_features(listings: DataFrame) -> DataFrame:
    """Add the listing's date, year and day of week (Sunday is 1), and two weekend flags.

    ``listed_on_weekend`` binarizes the day of week, so it flags Friday and Saturday.
    ``saturday_or_sunday`` flags the actual weekend. Both are 0 if the listing has no valid date.
    """
    is_weekend = F.col("list_day_of_week").isin(SATURDAY, SUNDAY)
    return derive_columns(
        listings,
        {"list_date": parse_date("listdate")},
        {
            "list_year": F.year("list_date"),
            "list_day_of_week": F.dayofweek("list_date"),
        },
        {
            "listed_on_weekend": binarize("list_day_of_week", THURSDAY),
            "saturday_or_sunday": F.when(is_weekend, 1).otherwise(0),
        },
    )


def with_layout_features(listings: DataFrame) -> DataFrame:
    """Add the garage type and bedroom bucket, each null if it cannot be determined."""
    return listings.withColumns(
        {
            "has_attached_garage": flag_by_pattern(
                "garagedescription", GARAGE_TYPE_PATTERNS
            ),
            "bedroom_bucket": bucketize("bedrooms", BEDROOM_SPLITS, invalid="null"),
        }
    )


def with_row_features(listings: DataFrame) -> DataFrame:
    """Add the size, ratio, calendar and layout features."""
    return (
        listings.transform(with_size_features)
        .transform(with_ratio_features)
        .transform(with_calendar_features)
        .transform(with_layout_features)
    )
