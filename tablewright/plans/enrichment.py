"""Jobs that enrich listings with walk scores and audit join quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.audits import (
    audit_join,
    audit_key_sets,
    audit_precisions,
    audit_rounding,
)
from tablewright.operators.joins import (
    COORDINATE_DIGITS,
    COORDINATES,
    earlier_year,
    build_group_lookup,
    join_on_coordinates,
    left_join,
    numeric_coordinates,
    sql_join,
)
from tablewright.operators.nearest import join_nearest
from tablewright.operators.reshaping import union_labelled
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.scratch import scratch_scope
from tablewright.sources.tables import load_table

# A left join written as inner + anti join: Spark only splits a skewed right side in inner joins.
WALK_SCORE_QUERY = """
    SELECT home.listing_no, home.latitude, home.longitude,
           walk.latitude AS walk_latitude, walk.longitude AS walk_longitude, walk.walkscore
    FROM rounded_listings AS home
    JOIN walk_locations AS walk ON walk.latitude = home.latitude AND walk.longitude = home.longitude
    UNION ALL
    SELECT listing_no, latitude, longitude, NULL, NULL, NULL
    FROM rounded_listings LEFT ANTI JOIN surveyed_locations USING (latitude, longitude)
"""


def enrich_walk_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Left join listings to walk scores on rounded coordinates, keeping all matches.

    Writes ``enriched_listings``. Reports row counts with and without a score, along with the
    counts for two common mistakes: joining on unrounded coordinates and joining on longitude only.
    """
    listings, scores = _load_with_numeric_coordinates(spark, input_dir)
    audits = audit_rounding(listings, scores, COORDINATE_DIGITS, "walkscore")
    longitude_audit, rounded_audit, unrounded_audit = sorted(audits.collect())
    enriched = join_on_coordinates(
        listings,
        scores.select(*COORDINATES, "walkscore", F.lit(True).alias("is_matched")),
        hot_right_keys=True,
    ).fillna({"is_matched": False})
    with OutputFolder(spark, output_dir).edition() as writer:
        written = writer.write("enriched_listings", enriched)
        writer.report(
            rows_with_score=rounded_audit.n_with_value,
            rows_without_score=rounded_audit.n_null_value,
            rows_without_score_if_unrounded=unrounded_audit.n_null_value,
            rows_if_joined_on_longitude=longitude_audit.n_joined,
        )
    return written.select("listing_no", *COORDINATES, "walkscore", "is_matched")


def walk_scores_by_sql(
    spark: SparkSession, input_dir: str, query: str = WALK_SCORE_QUERY
) -> DataFrame:
    """Run a SQL query against the ``rounded_listings`` and ``walk_locations`` views.

    Their coordinates are normalized for use as join keys. A third view, ``surveyed_locations``, has
    one row per scored location. The default query returns every listing with the coordinates from
    both sides of the join.
    """
    listings, scores = _load_with_numeric_coordinates(
        spark, input_dir, COORDINATE_DIGITS
    )
    locations = build_group_lookup(scores, COORDINATES, F.count("*").alias("n_rows"))
    views = {
        "rounded_listings": listings,
        "walk_locations": scores,
        "surveyed_locations": locations,
    }
    return sql_join(spark, query, **views)


def nearest_walk_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_distance_m: int = 1_000,
) -> DataFrame:
    """Join each listing to the nearest walk score, covering listings with no exact match.

    Writes ``scored_listings`` with the original listing columns, the walk score and its distance
    from the listing's rounded coordinates.
    """
    listings = load_table(spark, input_dir, "listings")
    rounded = numeric_coordinates(
        listings.withColumn("_row", F.struct("*")), COORDINATE_DIGITS
    )
    scores = numeric_coordinates(load_table(spark, input_dir, "walk_scores"))
    with scratch_scope(), OutputFolder(spark, output_dir).edition() as writer:
        scored = join_nearest(rounded, scores, "walkscore", max_distance_m)
        written = writer.write(
            "scored_listings", scored.select("_row.*", "walkscore", "distance_m")
        )
    return written.select("listing_no", "walkscore", "distance_m")


def join_coverage_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each enrichment join's coverage, distinguishing unmatched rows from matched nulls."""
    listings, scores = _load_with_numeric_coordinates(spark, input_dir)
    rounded = numeric_coordinates(listings, COORDINATE_DIGITS)
    audits = {
        "walk_unrounded": audit_join(listings, scores, COORDINATES, "walkscore"),
        "walk_rounded": audit_join(rounded, scores, COORDINATES, "walkscore"),
        "prior_year": audit_join(
            listings.withColumn("price_year", earlier_year("listdate")),
            load_table(spark, input_dir, "median_prices"),
            ["city", "price_year"],
            "medianhomevalue",
        ),
    }
    return (
        union_labelled("join_name", audits)
        .withColumnRenamed("n_joined", "n_rows")
        .select("join_name", "n_rows", "n_unmatched", "n_null_value", "n_with_value")
    )


def join_fanout_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure walk-score join fan-out using both coordinates or just one as the join key."""
    listings, scores = _load_with_numeric_coordinates(
        spark, input_dir, COORDINATE_DIGITS
    )
    key_sets = {
        "both": COORDINATES,
        "longitude": ["longitude"],
        "latitude": ["latitude"],
    }
    return audit_key_sets(listings, scores, key_sets).select(
        "key_set",
        F.col("n_left").alias("n_listings"),
        "n_joined",
        "n_multiplied",
        "max_matches",
    )


def coordinate_precision_sweep(
    spark: SparkSession, input_dir: str, precisions: Sequence[int] = (2, 3, 4, 5, 6, 7)
) -> DataFrame:
    """Count listings with zero, one or multiple walk-score matches at each coordinate precision."""
    listings, scores = _load_with_numeric_coordinates(spark, input_dir)
    return (
        audit_precisions(listings, scores, precisions)
        .withColumnRenamed("n_multiplied", "n_ambiguous")
        .select("n_digits", "n_unmatched", "n_single", "n_ambiguous", "n_joined")
    )


def repeated_walk_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate walk-score locations and count the extra rows each adds to the join."""
    listings, scores = _load_with_numeric_coordinates(
        spark, input_dir, COORDINATE_DIGITS
    )
    duplicates = (
        scores.groupBy(*COORDINATES)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("walkscore").alias("n_scores"),
            F.min("walkscore").alias("min_score"),
            F.max("walkscore").alias("max_score"),
        )
        .filter(F.col("n_rows") > 1)
        .dropna(subset=COORDINATES)
    )
    listing_counts = listings.groupBy(*COORDINATES).agg(
        F.count("*").alias("n_listings")
    )
    return (
        left_join(duplicates, listing_counts, COORDINATES)
        .fillna({"n_listings": 0})
        .withColumn("extra_rows", F.col("n_listings") * (F.col("n_rows") - 1))
    )


def _load_with_numeric_coordinates(
    spark: SparkSession, input_dir: str, listing_digits: int | None = None
) -> tuple[DataFrame, DataFrame]:
    return (
        numeric_coordinates(load_table(spark, input_dir, "listings"), listing_digits),
        numeric_coordinates(load_table(spark, input_dir, "walk_scores")),
    )
