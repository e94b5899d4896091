"""DuckDB reference queries for the pricing jobs."""

from itertools import combinations

from tablewright.housing.features import NUMERIC_COLUMNS
from tablewright.plans.sql_terms import (
    FEATURES,
    INLIER_SALES,
    correlation,
    draw,
    finite_or_null,
    safe_divide,
)

_FEATURES_WITH_TARGET = f"{FEATURES}, priced AS (SELECT *, {finite_or_null('salescloseprice')} AS y FROM features)"

_FEATURE_CORRELATIONS = f"""
SELECT '{{0}}' AS feature, count(x + y) AS n_pairs, {correlation("x", "y")} AS corr_complete,
    {correlation("coalesce(x, 0)", "coalesce(y, 0)")} AS corr_zero_filled
FROM (SELECT {finite_or_null("{0}")} AS x, y FROM priced)
"""

PRICE_CORRELATIONS = f"""
WITH {_FEATURES_WITH_TARGET}
{_FEATURE_CORRELATIONS.format("acres")}
UNION ALL {_FEATURE_CORRELATIONS.format("foundationsize")}
UNION ALL {_FEATURE_CORRELATIONS.format("yard_size")}
UNION ALL {_FEATURE_CORRELATIONS.format("assessed_to_list")}
UNION ALL {_FEATURE_CORRELATIONS.format("tax_to_list")}
UNION ALL {_FEATURE_CORRELATIONS.format("bed_to_baths")}
UNION ALL {_FEATURE_CORRELATIONS.format("total_sqft")}
UNION ALL {_FEATURE_CORRELATIONS.format("baths_per_1000sqft")}
"""

CORRELATION_MATRIX = " UNION ALL ".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(x + y) AS n_pairs,
        {correlation("x", "y")} AS correlation
    FROM (SELECT {finite_or_null(a)} AS x, {finite_or_null(b)} AS y FROM listings)
    """ for a, b in combinations(sorted(NUMERIC_COLUMNS), 2))

_LINEAR_FIT = f"""
SELECT '{{0}}' AS scope, '{{1}}' AS feature, count(*) AS n_pairs,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    {correlation("x", "y")} ** 2 AS r2
FROM (SELECT listing_no, {{1}}::DOUBLE AS x, y FROM priced)
WHERE x + y IS NOT NULL AND ('{{0}}' = 'all' OR {draw(0, "listing_no")} < 0.5)
"""

PRICE_LINEAR_FITS = f"""
WITH {_FEATURES_WITH_TARGET}
{_LINEAR_FIT.format("all", "total_sqft")}
UNION ALL {_LINEAR_FIT.format("all", "baths_per_1000sqft")}
UNION ALL {_LINEAR_FIT.format("half", "total_sqft")}
UNION ALL {_LINEAR_FIT.format("half", "baths_per_1000sqft")}
"""

PRICE_BY_GARAGE_FEATURE = f"""
WITH {_FEATURES_WITH_TARGET},
sales AS (SELECT y, string_split(garagedescription, ', ') AS own FROM priced WHERE y > 0),
vocabulary AS (SELECT list(DISTINCT token) FROM (SELECT unnest(own) AS token FROM sales)),
flags AS (
    SELECT token, y, if(list_contains(own, token), 1, 0) AS x
    FROM (SELECT *, unnest((FROM vocabulary)) AS token FROM sales)
)
SELECT token, count(*) FILTER (x = 1) AS n_with, count(*) FILTER (x = 0) AS n_without,
    avg(y) FILTER (x = 1) AS mean_price_with, avg(y) FILTER (x = 0) AS mean_price_without,
    {correlation("x", "y")} AS correlation
FROM flags GROUP BY 1
"""

CITY_PRICE_VS_PRIOR_MEDIAN = f"""
WITH {INLIER_SALES}
SELECT s.city, list_year, count(*) AS n_listings, {finite_or_null("medianhomevalue")} AS prior_median,
    avg({safe_divide("listprice", "medianhomevalue")}) AS mean_ratio
FROM typical_sales AS s
LEFT JOIN median_prices AS m ON m.city = s.city AND price_year = list_year - 1
GROUP BY 1, 2, 4
"""

CITY_YEAR_MEDIANS = f"""
WITH {_FEATURES_WITH_TARGET},
medians AS (
    SELECT city, list_year, count(*) AS n_sales, median(y) AS median_price
    FROM priced WHERE y > 0 AND city IS NOT NULL AND list_year IS NOT NULL GROUP BY 1, 2
)
SELECT this.*, earlier.median_price AS prior_median_price,
    this.median_price / earlier.median_price AS growth_factor, medianhomevalue AS published_median
FROM medians AS this
LEFT JOIN medians AS earlier ON earlier.city = this.city AND earlier.list_year = this.list_year - 1
LEFT JOIN median_prices AS m ON m.city = this.city AND price_year = this.list_year
"""
