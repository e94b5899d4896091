"""Filters and data quality checks that select listings for price model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_date
from tablewright.functions.numeric import is_positive, natural_log
from tablewright.operators.filters import is_not_in
from tablewright.operators.outliers import filter_outliers

# The values of assumablemortgage that let a buyer take over the loan, which distorts the price.
ASSUMABLE = ("Yes w/ Qualifying", "Yes w/No Qualifying")


def is_not_assumable() -> Column:
    """Check that a listing's mortgage is not assumable. Unknown values count as not assumable."""
    return is_not_in("assumablemortgage", ASSUMABLE)


def is_sold() -> Column:
    """Check whether a listing has a positive, finite sale price."""
    return is_positive("salescloseprice")


def log_price() -> Column:
    """Return the log sale price, which unlike the raw price is roughly normally distributed."""
    return natural_log("salescloseprice")


def typical_sales(listings: DataFrame) -> DataFrame:
    """Return sold listings with no assumable mortgage, excluding 3-sigma log price outliers."""
    return filter_outliers(listings.filter(is_not_assumable() & is_sold()), log_price())


def failed_listing_checks() -> Column:
    """Return an array of the names of a listing's failed checks, empty if the listing is valid."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    is_in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    is_placeholder = (latitude == 0) & (longitude == 0)
    failures = {
        "date": parse_date("listdate").isNull(),
        "price": ~is_positive("salescloseprice") | ~is_positive("listprice"),
        "bedrooms": F.col("bedrooms") < 0,
        "coordinates": ~F.coalesce(is_in_range & ~is_placeholder, F.lit(False)),
    }
    return F.array_compact(
        F.array(*[F.when(failed, name) for name, failed in failures.items()])
    )
