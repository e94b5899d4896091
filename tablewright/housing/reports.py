"""Time series built from mortgage rate reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_date
from tablewright.functions.numeric import finite
from tablewright.operators.joins import build_group_lookup
from tablewright.operators.ordering import lag_columns


def with_report_day(reports: DataFrame) -> DataFrame:
    """Add ``report_day``, which is null if the report date cannot be parsed."""
    return reports.withColumn("report_day", parse_date("report_date"))


def get_lender_rates(reports: DataFrame) -> DataFrame:
    """Return reports that have a lender and a valid date, with non-finite rates set to null."""
    return (
        with_report_day(reports)
        .filter(F.col("lender_id").isNotNull() & F.col("report_day").isNotNull())
        .select("report_id", "lender_id", "report_day", finite("rate").alias("rate"))
    )


def aggregate_daily_rates(reports: DataFrame, valid_days: int) -> DataFrame:
    """Return the daily count of lenders with a rate in effect, and their mean and minimum rates.

    A rate takes effect the day after it is reported and lasts for ``valid_days``, or until the
    lender's next rate supersedes it. Only the latest report per lender and day is used. Rates are
    pre-aggregated by validity interval, so only distinct intervals are exploded into daily rows.
    """
    grouped = (
        get_lender_rates(reports)
        .dropna(subset="rate")
        .groupBy("lender_id", "report_day")
    )
    latest = grouped.agg(F.max_by("rate", "report_id").alias("rate"))
    interval_days = (
        lag_columns(
            latest,
            {"next_day": ("report_day", 1)},
            [F.desc("report_day")],
            ["lender_id"],
        )
        .withColumn(
            "n_days", F.least(F.datediff("next_day", "report_day"), F.lit(valid_days))
        )
        .groupBy("report_day", "n_days")
        .agg(
            F.count("*").alias("n"),
            F.sum("rate").alias("total"),
            F.min("rate").alias("lowest"),
        )
        .withColumn("age", F.explode(F.sequence(F.lit(1), "n_days")))
    )
    return build_group_lookup(
        interval_days.withColumn("day", F.date_add("report_day", "age")),
        ["day"],
        F.sum("n").alias("n_lenders"),
        (F.sum("total") / F.sum("n")).alias("market_rate"),
        F.min("lowest").alias("lowest_rate"),
    )
