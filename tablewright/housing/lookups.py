"""Features from lookup tables: walk scores and median home values by city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numeric import finite
from tablewright.operators import joins


def best_walk_scores(walk_scores: DataFrame) -> DataFrame:
    """Deduplicate to the highest score per location, so that a join cannot fan out listings."""
    scores = joins.numeric_coordinates(walk_scores)
    return joins.build_group_lookup(
        scores, joins.COORDINATES, F.max("walkscore").alias("walkscore")
    )


def with_prior_median(listings: DataFrame, median_prices: DataFrame) -> DataFrame:
    """Add the city's ``medianhomevalue`` for the year before the listing, or null if not finite."""
    medians = median_prices.select(
        "city", "price_year", finite("medianhomevalue").alias("medianhomevalue")
    )
    return joins.join_prior_year(listings, medians, ["city"], "listdate", "price_year")
