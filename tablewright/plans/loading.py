"""Idempotent jobs that ingest raw input and merge changes into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_date
from tablewright.housing.rules import failed_listing_checks
from tablewright.operators.encoding import build_dictionary
from tablewright.operators.merging import (
    latest_per_key,
    filter_newer_changes,
    upsert_by_key,
)
from tablewright.operators.scaling import (
    fit_ranges,
    ranges_to_dataframe,
    ranges_from_dataframe,
    scale_min_max,
)
from tablewright.recommender.ratings import RATING_KEY, RECENCY_COLUMNS, current_ratings
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.rating_export import FIELDS, parse_rating_lines
from tablewright.sources.scratch import materialize, scratch_scope
from tablewright.sources.tables import load_table

LISTING_KEY = ["listing_no"]
# Keep the latest change for each listing, breaking timestamp ties by arrival order.
CHANGE_ORDER = ["changed_at", "update_id"]
SCALED_COLUMNS = ["daysonmarket", "listprice", "yearbuilt"]


def load_rating_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw rating export and quarantine invalid lines.

    Writes typed records to ``ratings``, and the raw text and rejection reason of invalid lines
    to ``quarantine``. Returns all lines with their status.
    """
    lines = parse_rating_lines(load_table(spark, input_dir, "rating_lines"))
    is_valid = F.col("status") == "ok"
    with scratch_scope(), OutputFolder(spark, output_dir).edition() as snapshot:
        lines = materialize(
            lines.withColumn("raw_line", F.when(~is_valid, F.col("raw_line")))
        )
        valid = snapshot.write(
            "ratings", lines.filter(is_valid).select("line_id", *FIELDS)
        )
        quarantined = snapshot.write(
            "quarantine", lines.filter(~is_valid).drop(*FIELDS)
        )
    return (
        valid.withColumn("status", F.lit("ok"))
        .unionByName(quarantined, allowMissingColumns=True)
        .select("line_id", "status", *FIELDS)
    )


def load_listings_by_year(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate listings against the feature jobs' requirements and partition them by year.

    Writes valid rows to ``listings``, partitioned by ``list_year``, and invalid rows with their
    failed checks to ``quarantine``. Returns each listing's year and validation result.
    """
    listings = load_table(spark, input_dir, "listings").withColumns(
        {
            "list_year": F.year(parse_date("listdate")),
            "problems": failed_listing_checks(),
        }
    )
    is_valid = F.size("problems") == 0
    with OutputFolder(spark, output_dir).edition() as snapshot:
        valid = snapshot.write(
            "listings", listings.filter(is_valid).drop("problems"), ["list_year"]
        )
        quarantined = snapshot.write("quarantine", listings.filter(~is_valid))
    return (
        valid.withColumn("problems", F.array().cast("array<string>"))
        .unionByName(quarantined)
        .select("listing_no", "list_year", is_valid.alias("accepted"), "problems")
    )


def merge_listing_updates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed: upsert new and changed listings and delete withdrawn ones.

    Writes the merged ``listings``. ``latest_changes`` stores the latest change per listing,
    including withdrawals, so the feed can arrive in batches and stale changes are ignored.
    """
    listings = load_table(spark, input_dir, "listings")
    feed = load_table(spark, input_dir, "listing_updates")
    with OutputFolder(spark, output_dir).edition() as snapshot:
        if "latest_changes" in snapshot:
            feed = feed.unionByName(snapshot.read("latest_changes"))
        changes = snapshot.write(
            "latest_changes", latest_per_key(feed, LISTING_KEY, CHANGE_ORDER)
        )
        matched_keys = listings.join(changes, LISTING_KEY, "left_semi").select(
            *LISTING_KEY, F.lit("updated").alias("origin")
        )
        upserts = (
            changes.filter(~F.col("withdrawn"))
            .drop("changed_at", "withdrawn")
            .join(matched_keys, LISTING_KEY, "left")
            .fillna({"origin": "inserted"})
        )
        unchanged = listings.join(changes, LISTING_KEY, "left_anti").withColumn(
            "origin", F.lit("kept")
        )
        merged = snapshot.write(
            "listings", unchanged.unionByName(upserts, allowMissingColumns=True)
        )
    output_columns = [
        "city",
        "listdate",
        "listprice",
        "salescloseprice",
        "daysonmarket",
    ]
    return merged.select("listing_no", "origin", "update_id", *output_columns)


def merge_new_ratings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the rating export into ``current_ratings``, creating the table on the first run.

    Only new user-movie pairs and newer ratings are written, so late-arriving records never
    overwrite newer data. ``origin`` gives each pair's status relative to the initial load.
    """
    output = OutputFolder(spark, output_dir)
    if "current_ratings" not in output:
        with output.edition() as snapshot:
            initial_ratings = current_ratings(load_table(spark, input_dir, "ratings"))
            snapshot.write(
                "current_ratings", initial_ratings.withColumn("origin", F.lit("kept"))
            )

    lines = parse_rating_lines(load_table(spark, input_dir, "rating_lines"))
    in_initial_load = F.col("replaced.origin") != "inserted"
    origin = F.when(in_initial_load, "updated").otherwise("inserted")
    with scratch_scope(), output.edition() as snapshot:
        # Invalid lines have null fields, so they deduplicate to one row before being dropped.
        incoming = materialize(
            latest_per_key(lines.select(*FIELDS), RATING_KEY, RECENCY_COLUMNS)
        ).dropna()
        changes = filter_newer_changes(
            incoming, snapshot.read("current_ratings"), RATING_KEY, RECENCY_COLUMNS
        )
        snapshot.upsert(
            "current_ratings",
            changes.select(*FIELDS, origin.alias("origin")),
            RATING_KEY,
        )
    return output.read("current_ratings")


def refresh_scaled_listings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh ``scaled_listings`` and ``scaling_ranges`` from the change feed.

    The first run initializes both from the base listings. If the ranges are unchanged, only changed
    rows are upserted; otherwise the whole table is rescaled. Withdrawn listings are retained as
    tombstones so that a late-arriving, stale change cannot restore them.
    """
    output = OutputFolder(spark, output_dir)
    if "scaled_listings" not in output:
        initial_listings = load_table(spark, input_dir, "listings").select(
            *LISTING_KEY,
            F.lit(None).cast("timestamp_ntz").alias("changed_at"),
            F.lit(None).cast("long").alias("update_id"),
            F.lit(False).alias("withdrawn"),
            *SCALED_COLUMNS,
        )
        _write_scaled(output, initial_listings)

    feed = load_table(spark, input_dir, "listing_updates").select(
        *LISTING_KEY, *CHANGE_ORDER, "withdrawn", *SCALED_COLUMNS
    )
    existing = output.read("scaled_listings").select(*feed.columns)
    latest = latest_per_key(feed, LISTING_KEY, CHANGE_ORDER)
    with scratch_scope():
        changes = materialize(
            filter_newer_changes(latest, existing, LISTING_KEY, CHANGE_ORDER).drop(
                "replaced"
            )
        )
        if not changes.isEmpty():
            _write_scaled(
                output, upsert_by_key(existing, changes, LISTING_KEY), changes
            )
    active_listings = output.read("scaled_listings").filter(~F.col("withdrawn"))
    return active_listings.select(
        *LISTING_KEY, *[f"scaled_{name}" for name in SCALED_COLUMNS]
    )


def extend_user_dictionary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index new users from the ratings and append them to ``user_dictionary`` in yearly batches.

    User indices are stable, so models trained on earlier loads remain usable.
    """
    output = OutputFolder(spark, output_dir)
    ratings = load_table(spark, input_dir, "ratings").filter(
        F.col("userid").isNotNull()
    )
    # Find each user's first year in one pass to avoid rescanning the ratings for every batch.
    new_users = ratings.groupBy("userid").agg(
        F.year(F.min("rated_at")).alias("first_year")
    )
    if "user_dictionary" in output:
        new_users = new_users.join(
            output.read("user_dictionary"), "userid", "left_anti"
        )
    with scratch_scope():
        n_users = output.notes.get("n_users", 0)
        entries = build_dictionary(
            new_users, "userid", "user_index", ["first_year", "userid"], start=n_users
        ).table.select("userid", "user_index", "first_year")
        for year, n_new_users in sorted(
            entries.groupBy("first_year").count().collect()
        ):
            with output.edition() as snapshot:
                snapshot.append(
                    "user_dictionary", entries.filter(F.col("first_year") == year)
                )
                n_users += n_new_users
                snapshot.report(loaded_year=year, n_users=n_users)
        if "user_dictionary" not in output:
            with output.edition() as snapshot:
                snapshot.write("user_dictionary", entries)
    return output.read("user_dictionary")


def _write_scaled(
    output: OutputFolder, rows: DataFrame, changes: DataFrame | None = None
) -> None:
    """Scale and write ``rows``, or upsert only ``changes`` if the scaling ranges are unchanged."""
    ranges = fit_ranges(rows.filter(~F.col("withdrawn")), SCALED_COLUMNS)
    with output.edition() as snapshot:
        if changes is not None and ranges == ranges_from_dataframe(
            snapshot.read("scaling_ranges")
        ):
            scaled_changes = scale_min_max(changes, SCALED_COLUMNS, ranges=ranges)
            snapshot.upsert("scaled_listings", scaled_changes, LISTING_KEY)
        else:
            snapshot.write(
                "scaled_listings", scale_min_max(rows, SCALED_COLUMNS, ranges=ranges)
            )
            snapshot.write("scaling_ranges", ranges_to_dataframe(output.spark, ranges))
