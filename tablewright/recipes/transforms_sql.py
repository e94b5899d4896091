"""DuckDB reference queries for the scaling and encoding recipes."""

from tablewright.plans.sql_terms import CURRENT_RATINGS

SCALE_PERCENT = """
SELECT listing_no, ((200 * above_least + span) // (2 * span))::INT AS percent_days,
    100 * (2 * above_least >= span)::INT AS nearer_end
FROM (
    SELECT listing_no, daysonmarket::BIGINT - min(daysonmarket) OVER () AS above_least,
        nullif(max(daysonmarket::BIGINT) OVER () - min(daysonmarket) OVER (), 0) AS span
    FROM listings
)
"""

REFLECT_INVERSE_LOG = """
SELECT listing_no, max(yearbuilt::DOUBLE) OVER () + 1 - yearbuilt AS reflect_yearbuilt,
    1 / nullif(ln(reflect_yearbuilt), 0) AS adj_yearbuilt
FROM listings
"""

MULTI_HOT = """
SELECT update_id, garagedescription,
    if(list_contains(own, 'Attached Garage'), 1, 0) AS has_attached_garage,
    if(list_contains(own, 'Detached Garage'), 1, 0) AS has_detached_garage,
    if(list_contains(own, 'Carport'), 1, 0) AS has_carport
FROM (SELECT DISTINCT *, string_split(garagedescription, ', ') AS own FROM listing_updates)
"""

BINARIZE = f"""
WITH {CURRENT_RATINGS}
SELECT userid, movieid, rating, (rating > 3.5)::INT AS liked FROM current_ratings
"""

BUCKETIZE = """
SELECT listing_no, bedrooms, if(bedrooms >= 0, least(bedrooms, 5), NULL) AS bedroom_bucket
FROM listings
"""

_FREQUENCY_INDEX = """(
    SELECT {0}, (row_number() OVER (ORDER BY count(*) DESC, {0}) - 1)::INT AS place,
        count(*) OVER () AS n_categories
    FROM listings WHERE {0} IS NOT NULL GROUP BY 1
)"""

INDEX_STRINGS = f"""
SELECT listing_no, city, place AS city_index
FROM listings LEFT JOIN {_FREQUENCY_INDEX.format("city")} USING (city)
"""

ONE_HOT = f"""
SELECT listing_no, assumablemortgage, place AS mortgage_index,
    list_transform(range(n_categories - 1), lambda i: (i = place)::DOUBLE) AS mortgage_vector
FROM listings JOIN {_FREQUENCY_INDEX.format("assumablemortgage")} USING (assumablemortgage)
"""
