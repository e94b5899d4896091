"""Recipes for joining tables and auditing joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.housing.lookups import best_walk_scores
from tablewright.operators import audits, joins
from tablewright.sources.tables import load_table


def join_on_coordinates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each listing to the highest walk score at its coordinates, without fan-out."""
    listings = load_table(spark, input_dir, "listings").select(
        "listing_no", *joins.COORDINATES
    )
    scores = best_walk_scores(load_table(spark, input_dir, "walk_scores"))
    return joins.join_on_coordinates(listings, scores)


def sql_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate listing walk scores by city using a Spark SQL join."""
    listings = load_table(spark, input_dir, "listings")
    return joins.sql_join(
        spark,
        """
        SELECT city, count(*) AS n_listings, count(walkscore) AS n_scored,
               avg(walkscore) AS mean_walkscore
        FROM rounded_listings LEFT JOIN best_walk_scores USING (latitude, longitude)
        GROUP BY city
        """,
        rounded_listings=joins.numeric_coordinates(listings, joins.COORDINATE_DIGITS),
        best_walk_scores=best_walk_scores(load_table(spark, input_dir, "walk_scores")),
    )


def join_prior_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each listing to its city's median home value, lagged by one and two years."""
    listings = load_table(spark, input_dir, "listings").select(
        "listing_no", "city", "listdate"
    )
    medians = load_table(spark, input_dir, "median_prices")
    for lag_years in (1, 2):
        median_lookup = medians.withColumnRenamed(
            "medianhomevalue", f"median_{lag_years}_before"
        )
        listings = joins.join_prior_year(
            listings, median_lookup, ["city"], "listdate", "price_year", lag_years
        )
    return listings


def join_lookups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich the rating log with movie titles and per-user row counts."""
    ratings = load_table(spark, input_dir, "ratings")
    titles = load_table(spark, input_dir, "movies").select("movieid", "title")
    user_counts = joins.build_group_lookup(
        ratings, ["userid"], F.count("*").alias("n_user_rows")
    )
    return joins.join_lookups(ratings, (titles, "movieid"), (user_counts, "userid"))


def audit_join_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count ratings that would have no title after the join: unmatched keys or null titles."""
    ratings = load_table(spark, input_dir, "ratings")
    movies = load_table(spark, input_dir, "movies")
    return audits.audit_join(ratings, movies, ["movieid"], fetched="title").select(
        "n_joined", "n_unmatched", "n_null_value", "n_with_value"
    )


def audit_join_fanout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the median-price join's fan-out when city or year is omitted from the join key."""
    listings = load_table(spark, input_dir, "listings")
    return audits.audit_key_sets(
        listings.withColumn("price_year", joins.earlier_year("listdate")),
        load_table(spark, input_dir, "median_prices"),
        {"both": ["city", "price_year"], "city": ["city"], "year": ["price_year"]},
    ).select("key_set", "n_left", "n_joined")
