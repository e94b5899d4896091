"""DuckDB reference queries for the join recipes."""

from tablewright.plans.sql_terms import FEATURES, ROUNDED_LISTINGS, WALK_LOCATIONS

JOIN_ON_COORDINATES = f"""
WITH {ROUNDED_LISTINGS}, {WALK_LOCATIONS}
SELECT homes.*, max(walkscore) AS walkscore
FROM homes LEFT JOIN walks USING (latitude, longitude) GROUP BY ALL
"""

SQL_JOIN = f"""
SELECT city, count(*) AS n_listings, count(walkscore) AS n_scored, avg(walkscore) AS mean_walkscore
FROM listings JOIN ({JOIN_ON_COORDINATES}) USING (listing_no) GROUP BY 1
"""

JOIN_PRIOR_YEAR = f"""
WITH {FEATURES}
SELECT listing_no, f.city, listdate,
    one.medianhomevalue AS median_1_before, two.medianhomevalue AS median_2_before
FROM features AS f
LEFT JOIN median_prices AS one ON one.city = f.city AND one.price_year = list_year - 1
LEFT JOIN median_prices AS two ON two.city = f.city AND two.price_year = list_year - 2
"""

JOIN_LOOKUPS = """
SELECT ratings.*, title, nullif(count(userid) OVER (PARTITION BY userid), 0) AS n_user_rows
FROM ratings LEFT JOIN movies USING (movieid)
"""

AUDIT_JOIN_COVERAGE = """
SELECT count(*) AS n_joined, count(*) - count(movies.movieid) AS n_unmatched,
    count(*) - count(title) AS n_null_value, count(title) AS n_with_value
FROM ratings LEFT JOIN movies USING (movieid)
"""

_JOINED_ROWS = """
SELECT '{0}' AS key_set, count(DISTINCT listing_no) AS n_left, count(*) AS n_joined
FROM (SELECT listing_no, city, list_year - 1 AS price_year FROM features)
LEFT JOIN median_prices USING ({1})
"""

AUDIT_JOIN_FANOUT = f"""
WITH {FEATURES}
{_JOINED_ROWS.format("both", "city, price_year")}
UNION ALL {_JOINED_ROWS.format("city", "city")}
UNION ALL {_JOINED_ROWS.format("year", "price_year")}
"""
