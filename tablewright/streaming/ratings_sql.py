"""DuckDB reference queries for the final output of the rating streaming jobs."""

from tablewright.plans.sql_terms import CURRENT_RATINGS, VALID_RATINGS, std_dev

STREAM_CURRENT_RATINGS = f"WITH {CURRENT_RATINGS} FROM current_ratings"

STREAM_MONTHLY_MOVIE_RATINGS = f"""
WITH {VALID_RATINGS}
SELECT movieid, date_trunc('month', rated_at)::DATE AS month_start, count(*) AS n_ratings,
    avg(rating) AS mean_rating, {std_dev("rating")} AS std_dev
FROM (SELECT DISTINCT * FROM valid_ratings) GROUP BY 1, 2
"""
