"""Streaming jobs over listing updates and mortgage reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numeric import finite
from tablewright.housing.features import with_row_features
from tablewright.housing.lookups import best_walk_scores, with_prior_median
from tablewright.housing.reports import get_lender_rates
from tablewright.operators.joins import COORDINATES, join_on_coordinates
from tablewright.operators.scaling import ValueRange, fit_ranges
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.scratch import scratch_scope
from tablewright.sources.tables import load_table, stream_table
from tablewright.streaming.runner import Pace, deduplicate_stream, upsert_stream

STREAMED_FEATURES = ("total_sqft", "tax_to_list", "has_attached_garage")
WATCHED_COLUMNS = ("listprice", "acres", "sqftaboveground", "daysonmarket")


def stream_listing_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append each listing update's features to ``listing_features``, deduplicated by ``update_id``.

    Withdrawals are filtered out. Walk scores and median prices are loaded once at startup.
    """
    output_columns = ["update_id", "listing_no", *STREAMED_FEATURES]
    updates = stream_table(spark, input_dir, "listing_updates", pace.files_per_batch)
    features = with_row_features(updates.filter(~F.col("withdrawn")))
    deduplicated = deduplicate_stream(
        features.select(*output_columns, "city", "listdate", *COORDINATES),
        ["update_id"],
    )
    median_prices = load_table(spark, input_dir, "median_prices")
    output = OutputFolder(spark, output_dir)
    with scratch_scope():
        walk_scores = best_walk_scores(load_table(spark, input_dir, "walk_scores"))

        def enrich(batch: DataFrame) -> DataFrame:
            enriched = join_on_coordinates(
                with_prior_median(batch, median_prices), walk_scores
            )
            return enriched.select(*output_columns, "medianhomevalue", "walkscore")

        return upsert_stream(deduplicated, output, "listing_features", (), pace, enrich)


def stream_feed_profile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = WATCHED_COLUMNS,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``feed_profile``: daily counts of missing and out-of-range values per column.

    Ranges are fitted on ``listings`` and saved on the first run, so every day has the same baseline.
    Out-of-range values would scale outside [0, 1], so a high count means the ranges need refitting.
    """
    output = OutputFolder(spark, output_dir)
    if "watched_ranges" not in output.notes:
        with output.edition() as snapshot:
            snapshot.note(
                watched_ranges=fit_ranges(
                    load_table(spark, input_dir, "listings"), columns
                )
            )
    ranges = output.notes["watched_ranges"]
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            finite(name).alias("value"),
            ValueRange(*bounds).excludes(name).alias("is_outside"),
        )
        for name, bounds in ranges.items()
    ]
    updates = stream_table(spark, input_dir, "listing_updates", pace.files_per_batch)
    daily_profile = (
        deduplicate_stream(
            updates.select("update_id", "changed_at", *ranges), ["update_id"]
        )
        .select(
            F.col("changed_at").cast("date").alias("change_day"),
            F.inline(F.array(*column_structs)),
        )
        .groupBy("change_day", "column_name")
        .agg(
            F.count("*").alias("n_updates"),
            F.count_if(F.col("value").isNull()).alias("n_missing"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.count_if("is_outside").alias("n_outside"),
        )
    )
    return upsert_stream(
        daily_profile, output, "feed_profile", ["change_day", "column_name"], pace
    )


def stream_lender_gaps(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``lender_gaps``: a per-lender histogram of days between consecutive reports.

    State holds each lender's report count and distinct dates, so its size is bounded by the number
    of days, not reports. Any new report, including a late one, rewrites that lender's gaps.
    """
    reports = stream_table(spark, input_dir, "mortgage_reports", pace.files_per_batch)
    report_days = F.sort_array(F.collect_set("report_day"))
    lenders = (
        get_lender_rates(reports)
        .groupBy("lender_id")
        .agg(F.count("*").alias("n_reports"), report_days.alias("days"))
    )
    output = OutputFolder(spark, output_dir)
    return upsert_stream(
        lenders, output, "lender_gaps", ["lender_id"], pace, _count_gaps
    )


def _count_gaps(lenders: DataFrame) -> DataFrame:
    n_days = F.size("days")
    start_days = F.slice("days", 1, n_days - 1)
    end_days = F.slice("days", 2, n_days - 1)

    def make_gap_struct(gap_days: Column, count: Column) -> Column:
        return F.struct(gap_days.alias("gap_days"), count.cast("long").alias("n_gaps"))

    cross_day_gaps = F.zip_with(
        end_days,
        start_days,
        lambda end, start: make_gap_struct(F.datediff(end, start), F.lit(1)),
    )
    same_day_gaps = make_gap_struct(F.lit(0), F.col("n_reports") - n_days)
    return (
        lenders.select(
            "lender_id", F.inline(F.array_append(cross_day_gaps, same_day_gaps))
        )
        .filter(F.col("n_gaps") > 0)
        .groupBy("lender_id", "gap_days")
        .agg(F.sum("n_gaps").alias("n_gaps"))
    )
