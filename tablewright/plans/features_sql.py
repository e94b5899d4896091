"""DuckDB reference queries for the feature engineering jobs."""

from tablewright.housing.features import NUMERIC_COLUMNS
from tablewright.plans.sql_terms import (
    DISTRICTS,
    FEATURES,
    GARAGE_TYPE,
    ROUNDED_LISTINGS,
    INLIER_SALES,
    WALK_LOCATIONS,
    draw,
    finite_or_null,
    log,
    min_max_scale,
    std_dev,
)

BUILD_LISTING_FEATURES = f"""
WITH {FEATURES}, {DISTRICTS}
SELECT listing_no, lot_size_sqft, yard_size, assessed_to_list, tax_to_list, bed_to_baths,
    total_sqft, baths_per_1000sqft, list_date, list_day_of_week,
    if(list_day_of_week > 5, 1, 0) AS listed_on_weekend,
    {finite_or_null("medianhomevalue")} AS medianhomevalue, {GARAGE_TYPE} AS has_attached_garage,
    CASE WHEN bedrooms >= 0 THEN least(bedrooms, 5) END AS bedroom_bucket, school_index
FROM features AS f
LEFT JOIN median_prices AS m ON m.city = f.city AND price_year = list_year - 1
LEFT JOIN districts USING (schooldistrictnumber)
"""

SCALE_MIN_MAX = f"""
SELECT listing_no, {", ".join(f"{min_max_scale(name)} AS scaled_{name}" for name in NUMERIC_COLUMNS)}
FROM listings
"""

GARAGE_VOCABULARY = """
SELECT token, count(*) AS n_mentions, count(DISTINCT listing_no) AS n_listings
FROM (SELECT listing_no, unnest(string_split(garagedescription, ', ')) AS token FROM listings)
GROUP BY 1
"""

GARAGE_MULTI_HOT = """
WITH described AS (SELECT listing_no, string_split(garagedescription, ', ') AS own FROM listings),
vocabulary AS (
    SELECT coalesce(list(DISTINCT token ORDER BY token), []) AS tokens
    FROM (SELECT unnest(own) AS token FROM described)
),
flagged AS (
    SELECT listing_no, list_transform(tokens, lambda t: if(list_contains(own, t), 1, 0)) AS flags
    FROM (SELECT *, (FROM vocabulary) AS tokens FROM described)
)
SELECT *, coalesce(list_sum(flags), 0)::INT AS n_features FROM flagged
"""

ONE_HOT_SCHOOL_DISTRICTS = f"""
WITH {DISTRICTS},
sized AS (SELECT *, max(school_index) OVER () AS vector_size FROM districts),
vectors AS (
    SELECT *, if(school_index < vector_size, [school_index], []) AS hot_positions FROM sized
)
SELECT listing_no, schooldistrictnumber, school_index, vector_size, hot_positions
FROM listings LEFT JOIN vectors USING (schooldistrictnumber)
"""

_SCALED_BY_TRAIN_RANGE = """coalesce(({0} - min({0}) FILTER (is_train) OVER ()) / nullif(
    max({0}) FILTER (is_train) OVER () - min({0}) FILTER (is_train) OVER (), 0
), 0) AS scaled_{0}"""

MODEL_READY_LISTINGS = f"""
WITH {INLIER_SALES}, {ROUNDED_LISTINGS}, {WALK_LOCATIONS},
best_scores AS (
    SELECT listing_no, max(walkscore) AS walkscore
    FROM homes JOIN walks USING (latitude, longitude) GROUP BY 1
),
examples AS (
    SELECT listing_no, {draw(42, "listing_no")} < 0.8 AS is_train, log_price, total_sqft, walkscore,
        {finite_or_null("medianhomevalue")} AS median
    FROM typical_sales AS s LEFT JOIN best_scores USING (listing_no)
    LEFT JOIN median_prices AS m ON m.city = s.city AND price_year = list_year - 1
)
SELECT listing_no, is_train, log_price, {_SCALED_BY_TRAIN_RANGE.format("total_sqft")},
    {_SCALED_BY_TRAIN_RANGE.format("walkscore")}, {_SCALED_BY_TRAIN_RANGE.format("median")}
FROM examples
"""

APPLY_SAVED_TRANSFORMS = f"""
WITH {FEATURES}, {DISTRICTS},
fitted AS (
    SELECT min(daysonmarket)::BIGINT AS low, nullif(max(daysonmarket) - low, 0) AS span,
        avg(log_price) AS mean, {std_dev("log_price")} AS sd
    FROM features
)
SELECT DISTINCT update_id, listing_no,
    (daysonmarket - (SELECT low FROM fitted)) / (SELECT span FROM fitted) AS scaled_daysonmarket,
    abs({log("salescloseprice")} - (SELECT mean FROM fitted)) < (SELECT 3 * sd FROM fitted)
        AS price_in_range,
    coalesce(d.school_index, (SELECT count(*) FROM districts))::INT AS school_index,
    schooldistrictnumber IS NOT NULL AND d.school_index IS NULL AS unseen_district
FROM listing_updates LEFT JOIN districts AS d USING (schooldistrictnumber)
"""

ENCODE_REMARK_PHRASES = r"""
WITH split AS (
    SELECT listing_no, [piece FOR piece IN string_split_regex(
        coalesce(remarks, ''), '[.;!?]+[ \t\r\n]*') IF trim(piece, ' ') != ''] AS phrases
    FROM listings
),
mentions AS (SELECT DISTINCT listing_no, unnest(phrases) AS phrase FROM split),
numbered AS (
    SELECT phrase, (row_number() OVER (ORDER BY count(*) DESC, phrase) - 1)::INT AS number
    FROM mentions GROUP BY 1
),
hot AS (
    SELECT listing_no, list(number ORDER BY number) AS numbers
    FROM mentions JOIN numbered USING (phrase) GROUP BY 1
)
SELECT listing_no, phrases, coalesce(numbers, []) AS hot_positions,
    (SELECT count(*) FROM numbered)::INT AS vector_size
FROM split LEFT JOIN hot USING (listing_no)
"""
