"""DuckDB reference queries for the recommender recipes that do not train a model."""

from tablewright.plans.rating_data_sql import ENCODE_RATING_MATRIX
from tablewright.plans.sql_terms import MATRIX_CELLS, draw

RMSE = f"""
WITH split AS (
    SELECT *, {draw(1234, "userid", "movieid")} < 0.8 AS is_train FROM ({ENCODE_RATING_MATRIX})
),
guessed AS (SELECT *, avg(rating) FILTER (is_train) OVER (PARTITION BY movie) AS guess FROM split)
SELECT movie, count(guess) AS n_scored, sqrt(avg((guess - rating) ** 2)) AS rmse
FROM guessed WHERE NOT is_train GROUP BY 1
"""

PARAMETER_GRID = f"""
WITH {MATRIX_CELLS},
sizes AS (
    SELECT count(*) / nullif(count(DISTINCT user_name) + count(DISTINCT movie), 0) AS per_id
    FROM cells
),
by_reg AS (SELECT unnest([0.01, 0.05, 0.1, 0.15]::DOUBLE[]) AS reg_param, * FROM sizes),
by_iterations AS (SELECT unnest([5, 50, 100, 200]) AS max_iter, * FROM by_reg),
by_rank AS (SELECT unnest([10, 50, 75, 100]) AS factor_rank, * FROM by_iterations)
SELECT * EXCLUDE per_id, per_id / factor_rank AS ratings_per_value FROM by_rank
"""
