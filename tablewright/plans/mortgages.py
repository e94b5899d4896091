"""Time series jobs for lender mortgage reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_date
from tablewright.housing.reports import (
    aggregate_daily_rates,
    get_lender_rates,
    with_report_day,
)
from tablewright.operators.joins import join_lookups
from tablewright.operators.ordering import day_gaps, lag_columns
from tablewright.operators.reshaping import pivot_first
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.scratch import scratch_scope
from tablewright.sources.tables import load_table


def mortgage_report_gaps(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the days between consecutive reports, treating all lenders as one series.

    Writes ``report_series`` and reports the distinct gaps, which show how regular the series is.
    Reports with unparseable dates are retained with a null gap.
    """
    reports = with_report_day(load_table(spark, input_dir, "mortgage_reports"))
    with scratch_scope(), OutputFolder(spark, output_dir).edition() as snapshot:
        series = day_gaps(reports, "report_day", "report_id", "days_between_report")
        written = snapshot.write("report_series", series)
        # Safe to collect: gaps sum to at most 10,000 years, so fewer than 3,000 are distinct.
        gaps = written.select("days_between_report").dropna().distinct().collect()
        snapshot.report(distinct_gaps=sorted(row.days_between_report for row in gaps))
    return written.select(
        "report_id", "report_day", "previous_day", "days_between_report"
    )


def lender_rate_lags(
    spark: SparkSession, input_dir: str, offsets: Sequence[int] = (1, 4)
) -> DataFrame:
    """Add lagged rates and the days since the previous report, partitioned by lender."""
    reports = get_lender_rates(load_table(spark, input_dir, "mortgage_reports"))
    lags = {f"rate_lag_{offset}": ("rate", offset) for offset in offsets}
    lags["previous_day"] = ("report_day", 1)
    return (
        lag_columns(
            reports, lags, ["report_day", "report_id"], partition_by=["lender_id"]
        )
        .withColumn("days_between_report", F.datediff("report_day", "previous_day"))
        .drop("previous_day")
    )


def pivot_lender_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot to one row per lender and year, with the first reported rate in each quarter."""
    reports = get_lender_rates(load_table(spark, input_dir, "mortgage_reports")).dropna(
        subset="rate"
    )
    return pivot_first(
        reports.withColumn("report_year", F.year("report_day")),
        keys=["lender_id", "report_year"],
        heading=F.concat(F.lit("q"), F.quarter("report_day")),
        value="rate",
        order_by=["report_day", "report_id"],
        headings=["q1", "q2", "q3", "q4"],
    )


def listing_market_rates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    valid_days: int = 28,
) -> DataFrame:
    """Join listings to mortgage rates as of the listing date and the mean rate a week earlier.

    Only reports dated before the listing are used, to prevent look-ahead bias. Writes
    ``listings_with_rates``, which also includes the original listing columns.
    """
    listings = load_table(spark, input_dir, "listings")
    dated_listings = listings.withColumn("list_date", parse_date("listdate"))
    with scratch_scope(), OutputFolder(spark, output_dir).edition() as snapshot:
        daily_rates = aggregate_daily_rates(
            load_table(spark, input_dir, "mortgage_reports"), valid_days
        )
        current_rates = daily_rates.withColumnRenamed("day", "list_date")
        lagged_rates = daily_rates.select(F.date_add("day", 7), "market_rate")
        lagged_rates = lagged_rates.toDF("list_date", "week_before_rate")
        enriched = join_lookups(
            dated_listings, (current_rates, "list_date"), (lagged_rates, "list_date")
        )
        written = snapshot.write(
            "listings_with_rates", enriched.fillna({"n_lenders": 0})
        )
    return written.select("listing_no", *current_rates.columns, "week_before_rate")
