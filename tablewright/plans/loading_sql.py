"""DuckDB reference queries for the loading jobs."""

from tablewright.plans.sql_terms import (
    CURRENT_RATINGS,
    FEATURES,
    IS_CURRENT,
    log,
    min_max_scale,
)

LOAD_RATING_LINES = """
WITH fields AS (
    SELECT *, list_transform(string_split(raw_line, ','), lambda field: trim(field, ' ')) AS f
    FROM rating_lines
)
SELECT line_id,
    CASE WHEN trim(coalesce(raw_line, ''), ' ') = '' THEN 'blank'
        WHEN raw_line = 'userid,movieid,rating,rated_at' THEN 'header'
        WHEN len(f) <> 4 THEN 'field_count'
        WHEN NOT regexp_full_match(f[1] || ',' || f[2], '[0-9]{1,18},[0-9]{1,18}') THEN 'bad_id'
        WHEN NOT regexp_full_match(f[3], '[0-9]+([.][0-9]+)?') THEN 'bad_rating'
        WHEN try_cast(f[3] AS DOUBLE) NOT BETWEEN 0.5 AND 5 THEN 'bad_rating'
        WHEN NOT regexp_full_match(f[4], '[0-9]{1,10}') THEN 'bad_time'
        ELSE 'ok' END AS status,
    if(status = 'ok', f[1], NULL)::BIGINT AS userid,
    if(status = 'ok', f[2], NULL)::BIGINT AS movieid,
    if(status = 'ok', f[3], NULL)::DOUBLE AS rating,
    make_timestamp(if(status = 'ok', f[4], NULL)::BIGINT * 1000000) AS rated_at
FROM fields
"""

LOAD_LISTINGS_BY_YEAR = f"""
WITH {FEATURES},
checked AS (
    SELECT listing_no, list_year, list_concat(
        if(list_date IS NULL, ['date'], []),
        if(salescloseprice IS NOT NULL AND log_price IS NULL
            OR listprice IS NOT NULL AND {log("listprice")} IS NULL, ['price'], []),
        if(bedrooms < 0, ['bedrooms'], []),
        if(abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0),
            [], ['coordinates'])
    ) AS problems
    FROM features
)
SELECT listing_no, list_year, len(problems) = 0 AS accepted, problems FROM checked
"""

_MERGED_LISTINGS = """
winners AS (
    FROM listing_updates
    QUALIFY row_number() OVER (PARTITION BY listing_no ORDER BY changed_at DESC, update_id DESC) = 1
),
merged AS (
    SELECT *, 'kept' AS origin FROM listings ANTI JOIN winners USING (listing_no)
    UNION ALL BY NAME
    SELECT *, if(listing_no IN (SELECT listing_no FROM listings), 'updated', 'inserted') AS origin
    FROM winners WHERE NOT withdrawn
)"""

MERGE_LISTING_UPDATES = f"""
WITH {_MERGED_LISTINGS}
SELECT listing_no, origin, update_id, city, listdate, listprice, salescloseprice, daysonmarket
FROM merged
"""

MERGE_NEW_RATINGS = f"""
WITH {CURRENT_RATINGS},
merged AS (
    FROM (
        FROM current_ratings
        UNION ALL
        SELECT userid, movieid, rating, rated_at FROM ({LOAD_RATING_LINES}) WHERE status = 'ok'
    )
    QUALIFY {IS_CURRENT}
)
SELECT merged.*,
    CASE WHEN stored.rating IS NULL THEN 'inserted'
        WHEN stored.rating = merged.rating AND stored.rated_at = merged.rated_at THEN 'kept'
        ELSE 'updated' END AS origin
FROM merged LEFT JOIN current_ratings AS stored USING (userid, movieid)
"""

REFRESH_SCALED_LISTINGS = f"""
WITH {_MERGED_LISTINGS}
SELECT listing_no, {min_max_scale("daysonmarket")} AS scaled_daysonmarket,
    {min_max_scale("listprice")} AS scaled_listprice, {min_max_scale("yearbuilt")} AS scaled_yearbuilt
FROM merged
"""

EXTEND_USER_DICTIONARY = """
SELECT userid, (row_number() OVER (ORDER BY first_year, userid) - 1)::INT AS user_index, first_year
FROM (SELECT userid, min(year(rated_at))::INT AS first_year FROM ratings GROUP BY 1)
WHERE userid IS NOT NULL
"""
