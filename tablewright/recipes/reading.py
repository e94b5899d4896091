"""Recipes for loading tables, registering views and materializing DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.joins import build_group_lookup
from tablewright.recommender.ratings import load_current_ratings
from tablewright.sources import scratch, tables


def load_table(
    spark: SparkSession, input_dir: str, name: str = "listings"
) -> DataFrame:
    """Load a table and validate its schema, failing on missing columns or type mismatches."""
    return tables.load_table(spark, input_dir, name)


def register_views(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register the current ratings and catalogue as views, and query each movie's mean rating."""
    tables.register_views(
        current_ratings=load_current_ratings(spark, input_dir),
        catalogue=tables.load_table(spark, input_dir, "movies"),
    )
    return spark.sql("""
        SELECT movieid, title, n_ratings, mean_rating
        FROM (
            SELECT movieid, count(*) AS n_ratings, avg(rating) AS mean_rating
            FROM current_ratings GROUP BY movieid
        )
        LEFT JOIN catalogue USING (movieid)
        """)


def materialize(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean-centre the current ratings per user, materializing them to avoid recomputation."""
    ratings = scratch.materialize(load_current_ratings(spark, input_dir))
    means = build_group_lookup(ratings, ["userid"], F.avg("rating").alias("user_mean"))
    return ratings.join(means, "userid").withColumn(
        "centred", F.col("rating") - F.col("user_mean")
    )
