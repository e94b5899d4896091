"""DuckDB reference queries for the reading recipes."""

from tablewright.plans.sql_terms import CURRENT_RATINGS

LOAD_TABLE = "SELECT * FROM listings"

REGISTER_VIEWS = f"""
WITH {CURRENT_RATINGS}
SELECT movieid, title, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM current_ratings LEFT JOIN movies USING (movieid) GROUP BY 1, 2
"""

MATERIALIZE = f"""
WITH {CURRENT_RATINGS}
SELECT userid, movieid, rating, avg(rating) OVER (PARTITION BY userid) AS user_mean,
    rating - user_mean AS centred
FROM current_ratings
"""
