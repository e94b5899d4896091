"""DuckDB reference queries for the training jobs that involve no randomness."""

from tablewright.plans.sql_terms import CURRENT_RATINGS

_ITERATIONS = ", ".join(f"""
    movies_{i} AS MATERIALIZED (
        SELECT movieid, count(*) AS n, avg(rating - mean - bias) / 1.1 AS bias
        FROM centred JOIN users_{i - 1} USING (userid) GROUP BY 1
    ),
    users_{i} AS MATERIALIZED (
        SELECT userid, count(*) AS n, avg(rating - mean - bias) / 1.1 AS bias
        FROM centred JOIN movies_{i} USING (movieid) GROUP BY 1
    )
    """ for i in range(1, 16))

RATING_BIAS_MODEL = f"""
WITH {CURRENT_RATINGS},
centred AS MATERIALIZED (SELECT *, avg(rating) OVER () AS mean FROM current_ratings),
users_0 AS (SELECT DISTINCT userid, 0::DOUBLE AS bias FROM centred),
{_ITERATIONS},
biases(side, entity_id, n_ratings, bias) AS (
    SELECT 'user', * FROM users_15 UNION ALL SELECT 'movie', * FROM movies_15
)
SELECT side, entity_id, n_ratings, global_mean, global_mean + bias AS adjusted_mean
FROM (SELECT *, (SELECT avg(rating) FROM centred) AS global_mean FROM biases)
"""
