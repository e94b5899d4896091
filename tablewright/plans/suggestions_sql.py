"""DuckDB reference queries for the recommendation jobs that require no model."""

from tablewright.plans.sql_terms import CURRENT_RATINGS

SIMILAR_MOVIES = f"""
WITH {CURRENT_RATINGS},
centred AS (
    SELECT userid, movieid, rating - avg(rating) OVER (PARTITION BY userid) AS x
    FROM current_ratings
),
measured AS (SELECT *, sqrt(sum(x * x) OVER (PARTITION BY movieid)) AS length FROM centred),
pairs AS (
    SELECT a.movieid, b.movieid AS similar_movieid, count(*) AS n_common,
        sum(a.x * b.x) / any_value(a.length * b.length) AS similarity
    FROM measured AS a JOIN measured AS b USING (userid)
    WHERE a.movieid != b.movieid AND a.length > 0 AND b.length > 0
    GROUP BY 1, 2 HAVING n_common >= 5 AND round(similarity, 9) > 0
)
SELECT pairs.movieid, row_number() OVER (
        PARTITION BY pairs.movieid ORDER BY round(similarity, 9) DESC, similar_movieid
    )::INT AS place, similar_movieid, title, n_common, similarity
FROM pairs LEFT JOIN movies ON movies.movieid = similar_movieid
QUALIFY place <= 10
"""
