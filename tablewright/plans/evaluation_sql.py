"""DuckDB reference queries for the evaluation jobs that do not train a model."""

from tablewright.plans.sql_terms import TRAIN_AND_TEST

_ERROR = """
SELECT '{0}' AS predictor, count(guess) AS n_scored, count(*) - count(guess) AS n_dropped,
    sqrt(avg((guess - rating) ** 2)) AS rmse
FROM (SELECT rating, (SELECT avg(train.rating) FROM train WHERE {1}) AS guess FROM test)
"""

BASELINE_RMSE = f"""
WITH {TRAIN_AND_TEST}
{_ERROR.format("global_mean", "true")}
UNION ALL {_ERROR.format("user_mean", "train.userid = test.userid")}
UNION ALL {_ERROR.format("movie_mean", "train.movieid = test.movieid")}
"""

COLD_START_AUDIT = f"""
WITH {TRAIN_AND_TEST},
judged AS (
    SELECT *, CASE WHEN userid IN (SELECT userid FROM train)
        THEN if(movieid IN (SELECT movieid FROM train), 'scorable', 'new_movie')
        ELSE if(movieid IN (SELECT movieid FROM train), 'new_user', 'new_both') END AS status
    FROM test
)
SELECT status, count(rating) AS n_pairs, count(DISTINCT userid) AS n_users,
    count(DISTINCT movieid) AS n_movies, avg(rating) AS mean_rating
FROM unnest(['scorable', 'new_user', 'new_movie', 'new_both']) AS statuses(status)
LEFT JOIN judged USING (status) GROUP BY 1
"""

_FOLD = """
SELECT {0} AS fold, count(*) AS n_fit, (SELECT count(*) FROM train WHERE fold = {0}) AS n_held_out,
    (
        SELECT count(*) FROM train WHERE fold = {0}
            AND userid IN (SELECT userid FROM train WHERE fold <> {0})
            AND movieid IN (SELECT movieid FROM train WHERE fold <> {0})
    ) AS n_scorable,
    count(DISTINCT userid) + count(DISTINCT movieid) AS n_ids
FROM train WHERE train.fold <> {0}
"""

TUNING_SCHEDULE = f"""
WITH {TRAIN_AND_TEST},
folds AS ({" UNION ALL ".join(_FOLD.format(fold) for fold in range(5))}),
by_reg AS (SELECT unnest([0.01, 0.05, 0.1, 0.15]::DOUBLE[]) AS reg_param, * FROM folds),
by_iterations AS (SELECT unnest([5, 50, 100, 200]) AS max_iter, * FROM by_reg),
by_rank AS (SELECT unnest([10, 50, 75, 100]) AS factor_rank, * FROM by_iterations)
SELECT * EXCLUDE n_ids, factor_rank * n_ids AS n_factor_values FROM by_rank
"""
