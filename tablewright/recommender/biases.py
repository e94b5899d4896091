"""A baseline that explains a rating by the user's generosity and the movie's quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.reshaping import union_labelled
from tablewright.recommender.evaluation import mean_rating
from tablewright.recommender.ratings import partition_by_user
from tablewright.sources.scratch import cached, materialize, materialize_result


def fit_biases(
    ratings: DataFrame, iterations: int = 15, reg_param: float = 0.1
) -> DataFrame:
    """Fit one ``offset`` from the ``global_mean`` per ``side`` and ``entity_id``.

    From offsets of 0, each iteration sets the movies' and then the users' to the mean of what the
    other side leaves unexplained, shrunk by ``reg_param`` per rating. Nothing is random.
    """
    if iterations < 1:
        raise ValueError("Offsets need at least one iteration")
    global_mean = F.lit(mean_rating(ratings)).cast("double")
    new_offset = F.avg(
        (F.col("rating") - global_mean - F.col("offset")) / (1 + reg_param)
    )

    def offsets(key: str, rows: DataFrame) -> DataFrame:
        return rows.groupBy(key).agg(
            F.count("*").alias("n_ratings"), new_offset.alias("offset")
        )

    def alternate() -> DataFrame:
        movies = offsets("movieid", by_user.withColumn("offset", F.lit(0.0)))
        for _ in range(iterations - 1):
            # Movie offsets are written before they are joined, so a dominant movie can be split.
            users = offsets("userid", by_user.join(materialize(movies), "movieid"))
            # User offsets lie beside their ratings; a broadcast would send them all around.
            movies = offsets(
                "movieid", by_user.join(users.hint("shuffle_hash"), "userid")
            )
        return movies

    with cached(partition_by_user(ratings, ratings.count())) as by_user:
        movies = materialize_result(ratings.sparkSession, alternate)
    users = offsets("userid", ratings.join(movies, "movieid"))
    sides = {
        "user": users.withColumnRenamed("userid", "entity_id"),
        "movie": movies.withColumnRenamed("movieid", "entity_id"),
    }
    return union_labelled("side", sides).withColumn("global_mean", global_mean)
