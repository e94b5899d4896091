"""Feature engineering jobs for housing listings."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numeric import bucketize, finite
from tablewright.functions.text import split_tokens
from tablewright.functions.vectors import constant_array
from tablewright.housing.features import (
    NUMERIC_COLUMNS,
    with_row_features,
    with_size_features,
)
from tablewright.housing.lookups import best_walk_scores, with_prior_median
from tablewright.housing.rules import log_price, typical_sales
from tablewright.housing.transforms import ListingTransforms
from tablewright.operators import encoding, scaling
from tablewright.operators.columns import fill_nulls
from tablewright.operators.correlation import correlate_with_target
from tablewright.operators.joins import join_on_coordinates
from tablewright.operators.profiling import describe_columns
from tablewright.operators.sampling import is_sampled
from tablewright.operators.sketches import equal_frequency_splits
from tablewright.sources.outputs import PendingSnapshot, OutputFolder
from tablewright.sources.scratch import materialize, scratch_scope
from tablewright.sources.tables import load_table, small_table

SCALAR_FEATURES = (
    "lot_size_sqft",
    "yard_size",
    "assessed_to_list",
    "tax_to_list",
    "bed_to_baths",
    "total_sqft",
    "baths_per_1000sqft",
    "list_date",
    "list_day_of_week",
    "listed_on_weekend",
    "medianhomevalue",
    "has_attached_garage",
    "bedroom_bucket",
    "school_index",
)


def build_listing_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive size, ratio, calendar, market, garage and school features for every listing.

    Writes ``listing_features``, which also includes the original columns, multi-hot garage columns
    and ``school_vector``. The mappings for those encodings are written to ``garage_columns`` and
    ``school_districts``. Reports price correlations for yard size and its source columns, and
    summary statistics for ``baths_per_1000sqft``. Returns the scalar features.
    """
    listings = load_table(spark, input_dir, "listings")
    median_prices = load_table(spark, input_dir, "median_prices")
    with scratch_scope(), OutputFolder(spark, output_dir).edition() as snapshot:
        features = with_prior_median(with_row_features(listings), median_prices)
        features = _encode_districts(features, listings, snapshot)
        written = snapshot.write(
            "listing_features", _encode_garages(features, listings, snapshot).table
        )
        correlations = correlate_with_target(
            written, ["acres", "foundationsize", "yard_size"], "salescloseprice"
        )
        snapshot.report(
            price_correlations=[row.asDict() for row in sorted(correlations.collect())],
            bath_rate=describe_columns(written, ["baths_per_1000sqft"])
            .first()
            .asDict(),
        )
    return written.select("listing_no", *SCALAR_FEATURES)


def scale_min_max(
    spark: SparkSession,
    input_dir: str,
    columns: Sequence[str] = NUMERIC_COLUMNS,
    originals: bool = False,
) -> DataFrame:
    """Min-max scale numeric listing columns to [0, 1] so that none dominates due to its units.

    If ``originals`` is true, the result also includes all original columns.
    """
    scaled = scaling.scale_min_max(load_table(spark, input_dir, "listings"), columns)
    if originals:
        return scaled
    return scaled.select("listing_no", *[f"scaled_{name}" for name in columns])


def garage_vocabulary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct garage description tokens and their frequencies."""
    counts = encoding.token_counts(
        load_table(spark, input_dir, "listings"), "garagedescription"
    )
    return counts.withColumnRenamed("n_rows", "n_listings")


def garage_multi_hot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Multi-hot encode garage descriptions as one 0/1 column per feature.

    Writes the encoded ``listings`` and the token-to-column mapping ``garage_columns``.
    Returns each listing's flags as an array, ordered by position in that mapping.
    """
    listings = load_table(spark, input_dir, "listings")
    with OutputFolder(spark, output_dir).edition() as snapshot:
        encoded, flag_columns = _encode_garages(listings, listings, snapshot)
        written = snapshot.write("listings", encoded)
    flags = F.array(*flag_columns.values()).cast("array<int>")
    return written.select("listing_no", flags.alias("flags")).withColumn(
        "n_features", F.size(F.array_remove("flags", 0))
    )


def one_hot_school_districts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index school districts by frequency and one-hot encode each listing's district.

    Writes ``school_vectors``, with an MLlib-compatible ``school_vector`` column, and the index
    mapping ``school_districts``. Returns each vector's size and nonzero indices as plain columns.
    """
    listings = load_table(spark, input_dir, "listings").select(
        "listing_no", "schooldistrictnumber"
    )
    with scratch_scope(), OutputFolder(spark, output_dir).edition() as snapshot:
        written = snapshot.write(
            "school_vectors", _encode_districts(listings, listings, snapshot)
        )
    vector = F.unwrap_udt("school_vector")
    return written.withColumns(
        {"vector_size": vector["size"], "hot_positions": vector["indices"]}
    ).drop("school_vector")


def encode_remark_phrases(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    text: str = "remarks",
    separator: str = r"[.;!?]+[ \t\r\n]*",
) -> DataFrame:
    """Split free text into phrases on a regex separator and multi-hot encode them.

    Writes the indexed ``phrases`` vocabulary and ``listings`` with a sparse ``phrase_vector``.
    Returns each listing's phrases with its vector's nonzero indices and size.
    """
    phrases = F.filter(
        split_tokens(text, separator, regex=True), lambda phrase: F.trim(phrase) != ""
    )
    listings = load_table(spark, input_dir, "listings")
    tokenized = listings.withColumn("phrases", F.coalesce(phrases, F.array()))
    with scratch_scope(), OutputFolder(spark, output_dir).edition() as snapshot:
        encoded, vocabulary = encoding.encode_token_sets(
            tokenized, "listing_no", "phrases", "phrase_vector"
        )
        snapshot.write("phrases", vocabulary.table.withColumnRenamed("token", "phrase"))
        written = snapshot.write("listings", encoded)
    vector = F.unwrap_udt("phrase_vector")
    vector_columns = vector["indices"].alias("hot_positions"), vector["size"].alias(
        "vector_size"
    )
    return written.select("listing_no", "phrases", *vector_columns)


def equal_frequency_price_buckets(
    spark: SparkSession, input_dir: str, n_buckets: int = 10
) -> DataFrame:
    """Bin list prices into approximately equal-frequency buckets with inclusive lower bounds."""
    listings = load_table(spark, input_dir, "listings")
    splits = equal_frequency_splits(listings, "listprice", n_buckets)
    bucket = bucketize(finite("listprice"), [-math.inf, *splits, math.inf])
    edges = constant_array([None, *splits, None], "double")
    return listings.select(
        "listing_no", "listprice", bucket.alias("price_bucket")
    ).withColumns(
        {
            "bucket_low": F.get(edges, F.col("price_bucket")),
            "bucket_high": F.get(edges, F.col("price_bucket") + 1),
        }
    )


def model_ready_listings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    train_share: float = 0.8,
    seed: int = 42,
) -> DataFrame:
    """Build train and test sets of log price, living area, walk score and prior-year median price.

    Scaling ranges are fitted on training rows only to prevent data leakage. Null features are
    filled with 0 after scaling. Writes ``train``, ``test`` and ``scaling_ranges``.
    """
    sales = with_size_features(typical_sales(load_table(spark, input_dir, "listings")))
    sales = with_prior_median(sales, load_table(spark, input_dir, "median_prices"))
    walk_scores = best_walk_scores(load_table(spark, input_dir, "walk_scores"))
    features = ["total_sqft", "walkscore", "median"]
    examples = (
        join_on_coordinates(sales, walk_scores)
        .withColumnRenamed("medianhomevalue", "median")
        .select(
            "listing_no",
            is_sampled(["listing_no"], train_share, seed).alias("is_train"),
            log_price().alias("log_price"),
            *features,
        )
    )
    with scratch_scope(), OutputFolder(spark, output_dir).edition() as snapshot:
        examples = materialize(examples)
        ranges = scaling.fit_ranges(examples.filter("is_train"), features)
        scaled = scaling.scale_min_max(examples, features, ranges=ranges).drop(
            *features
        )
        scaled = fill_nulls(scaled, [f"scaled_{name}" for name in features])
        snapshot.write("scaling_ranges", scaling.ranges_to_dataframe(spark, ranges))
        train = snapshot.write("train", scaled.filter("is_train"))
        return train.unionByName(snapshot.write("test", scaled.filter("NOT is_train")))


def apply_saved_transforms(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    refit: bool = False,
) -> DataFrame:
    """Transform listing updates using statistics fitted on the existing listings.

    The first run fits the transforms on ``listings`` and saves them. Later runs reuse the saved
    transforms without reading ``listings``, unless ``refit`` is true.
    """
    output = OutputFolder(spark, output_dir)
    if refit or not ListingTransforms.is_saved(output):
        with scratch_scope(), output.edition() as snapshot:
            ListingTransforms.fit(load_table(spark, input_dir, "listings")).save(
                snapshot
            )
    updates = (
        load_table(spark, input_dir, "listing_updates")
        .select("update_id", "listing_no", *ListingTransforms.INPUTS)
        .distinct()
    )
    return ListingTransforms.load(output).apply(updates).drop(*ListingTransforms.INPUTS)


def _encode_garages(
    rows: DataFrame, listings: DataFrame, snapshot: PendingSnapshot
) -> encoding.MultiHot:
    """Multi-hot encode ``rows`` with the garage tokens in ``listings`` and write the mapping."""
    vocabulary = encoding.fit_vocabulary(listings, "garagedescription")
    encoded = encoding.multi_hot(
        rows, "garagedescription", "garage_", vocabulary=vocabulary
    )
    column_mapping = [
        (position, *entry) for position, entry in enumerate(encoded.columns.items())
    ]
    schema = "position int, token string, column_name string"
    snapshot.write(
        "garage_columns", small_table(snapshot.spark, column_mapping, schema)
    )
    return encoded


def _encode_districts(
    rows: DataFrame, listings: DataFrame, snapshot: PendingSnapshot
) -> DataFrame:
    """Index the districts in ``listings``, write the mapping and one-hot encode ``rows``."""
    district_index = encoding.index_strings(
        listings, "schooldistrictnumber", "school_index"
    )
    snapshot.write("school_districts", district_index.table)
    return district_index.one_hot(rows, "school_vector")
