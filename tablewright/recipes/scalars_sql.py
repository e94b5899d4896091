"""DuckDB reference queries for the column expression recipes."""

from tablewright.plans.sql_terms import (
    FEATURES,
    GARAGE_TYPE,
    ROUNDED_LISTINGS,
    day,
    parse_decimal,
    finite_or_null,
    log,
    safe_divide,
)

LINEAR_COMBINATION = f"""
WITH {FEATURES}
SELECT listing_no, yard_size, {finite_or_null("listprice")} - {finite_or_null("salescloseprice")} AS discount
FROM features
"""

RATIO = f"SELECT listing_no, {safe_divide('salescloseprice', 'listprice')} AS sale_to_list FROM listings"

RATE_PER = f"""
SELECT listing_no, 1000 * {safe_divide("taxes", "assessedvaluation")} AS tax_per_1000 FROM listings
"""

ROUND_TO = f"WITH {ROUNDED_LISTINGS} FROM homes"

TO_DOUBLE = f"""
SELECT latitude, longitude,
    {parse_decimal("latitude")} AS latitude_value, {parse_decimal("longitude")} AS longitude_value
FROM walk_scores
"""

NATURAL_LOG = f"""
SELECT listing_no, {log("salescloseprice")} AS log_price, {log("acres")} AS log_acres FROM listings
"""

PARSE_DATE = f"""
SELECT listing_no, {day("listdate")} AS list_date,
    try_strptime(listdate, '%m/%d/%Y')::DATE AS recovered_date
FROM listings
"""

DAY_OF_WEEK = """
SELECT (dayofweek(rated_at) + 1)::INT AS day_of_week, count(*) AS n_rows FROM ratings GROUP BY 1
"""

YEAR_OF = f"""
WITH {FEATURES}
SELECT listing_no, list_year, list_year::BIGINT - yearbuilt AS age_when_listed FROM features
"""

DAYS_BETWEEN = f"""
SELECT update_id, listing_no, (changed_at::DATE - {day("listdate")})::INT AS days_since_listing
FROM (SELECT DISTINCT * FROM listing_updates)
"""

MATCHES_LIKE = """
SELECT listing_no, contains(garagedescription, 'Heated') AS garage_matches,
    contains(pooldescription, 'Heated') AS pool_matches
FROM listings
"""

FLAG_BY_PATTERN = (
    f"SELECT listing_no, {GARAGE_TYPE} AS has_attached_garage FROM listings"
)

SPLIT_TOKENS = """
SELECT listing_no, string_split(garagedescription, ', ') AS garage_features FROM listings
"""

EXPLODE_TOKENS = """
SELECT listing_no, unnest(string_split(garagedescription, ', ')) AS garage_feature FROM listings
"""

FIRST_NON_NULL = """
SELECT listing_no,
    coalesce(nullif(assessedvaluation, 'NaN'), nullif(listprice, 'NaN')) AS value_before_sale
FROM listings
"""

FILL_NULLS = """
SELECT user_name, coalesce(nullif(COLUMNS(* EXCLUDE user_name), 'NaN'), 0) FROM ratings_wide
"""
