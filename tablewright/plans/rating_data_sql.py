"""DuckDB reference queries for the rating preparation jobs."""

from tablewright.plans.sql_terms import CURRENT_RATINGS, MATRIX_CELLS, TRAIN_AND_TEST

ENCODE_RATING_MATRIX = f"""
WITH {MATRIX_CELLS}
SELECT *, (dense_rank() OVER (ORDER BY user_name) - 1)::INT AS userid,
    (dense_rank() OVER (ORDER BY movie) - 1)::INT AS movieid
FROM cells
"""

ENCODE_RATINGS = """
SELECT *,
    if(userid IS NULL, NULL, dense_rank() OVER (ORDER BY userid) - 1)::INT AS user_index,
    if(movieid IS NULL, NULL, dense_rank() OVER (ORDER BY movieid) - 1)::INT AS movie_index
FROM ratings
"""

SPLIT_RATINGS = f"WITH {TRAIN_AND_TEST} FROM split"

TOP_RATED_PER_USER = f"""
WITH {CURRENT_RATINGS}
SELECT userid,
    (row_number() OVER (PARTITION BY userid ORDER BY rating DESC, movieid))::INT AS place,
    movieid, rating, title
FROM current_ratings LEFT JOIN movies USING (movieid) QUALIFY place <= 20
"""

_SIDE_PROFILE = """
SELECT '{0}' AS side, count(*) AS n_keys, coalesce(sum(n), 0)::BIGINT AS n_ratings,
    min(n) AS min_ratings, median(n) AS median_ratings, max(n) AS max_ratings,
    sum(n) / (SELECT count(DISTINCT userid) * count(DISTINCT movieid) FROM current_ratings)
        AS fill_share
FROM (SELECT count(*) AS n FROM current_ratings GROUP BY {0}id)
"""

RATING_MATRIX_PROFILE = f"""
WITH {CURRENT_RATINGS} {_SIDE_PROFILE.format("user")} UNION ALL {_SIDE_PROFILE.format("movie")}
"""

USER_GENRE_PROFILES = f"""
WITH {CURRENT_RATINGS},
kinds AS (SELECT DISTINCT movieid, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT userid, genre, count(*) AS n_movies, avg(rating) AS mean_rating,
    count(*) / any_value(n_rated) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY userid) AS n_rated FROM current_ratings)
JOIN kinds USING (movieid) WHERE genre <> '' GROUP BY 1, 2
"""
