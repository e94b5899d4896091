"""Data cleaning jobs that remove listing rows and columns unsuitable for modelling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.names import col
from tablewright.functions.numeric import finite, first_non_missing, is_missing
from tablewright.functions.statistics import skewness, total
from tablewright.housing.rules import (
    is_not_assumable,
    is_sold,
    log_price,
    typical_sales,
)
from tablewright.operators import columns
from tablewright.operators.outliers import (
    clip_until_stable,
    fit_bounds,
    find_group_outliers,
)
from tablewright.operators.profiling import SPARSE_THRESHOLD, null_profile
from tablewright.operators.reshaping import aggregate_rows
from tablewright.operators.scaling import ValueRange
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import load_table, small_table

# Columns where a missing value means zero.
ZERO_FILLED = ("acres", "taxes", "associationfee", "sqftbelowground")


def clean_listings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter to typical sales, scale ``daysonmarket`` and correct the skew of ``yearbuilt``.

    Writes ``clean_listings`` (original and derived columns, except those over 60% null) and
    ``mortgage_values`` (mortgage value counts). Reports row counts before and after the mortgage
    filter and the skewness of ``yearbuilt``. Returns all derived columns, including any dropped
    from the written table as sparse.
    """
    listings = load_table(spark, input_dir, "listings")
    sales = typical_sales(listings)
    profile = sales.agg(
        columns.sparse_column_names(sales.columns).alias("sparse"),
        F.array(F.min(finite("daysonmarket")), F.max(finite("daysonmarket"))).alias(
            "days"
        ),
        F.array(F.min(finite("yearbuilt")), F.max(finite("yearbuilt"))).alias("years"),
        skewness("yearbuilt").alias("skew"),
    ).first()
    days_range = ValueRange(*profile.days)
    year_range = ValueRange(*profile.years)
    derived_cols = {
        "log_salescloseprice": log_price(),
        "scaled_daysonmarket": days_range.scale("daysonmarket"),
        "percentagescaleddays": days_range.percent("daysonmarket", round_first=True),
        "percent_days": days_range.percent("daysonmarket"),
        "reflect_yearbuilt": year_range.reflect("yearbuilt").cast("long"),
        "adj_yearbuilt": year_range.reflect_inverse_log("yearbuilt"),
    }
    cleaned = sales.withColumns(derived_cols)
    with OutputFolder(spark, output_dir).edition() as writer:
        written = writer.write("clean_listings", cleaned.drop(*profile.sparse))
        if sparse_derived := written.agg(
            columns.sparse_column_names(list(derived_cols))
        ).first()[0]:
            writer.write("clean_listings", written.drop(*sparse_derived))
        mortgage_counts = writer.write(
            "mortgage_values", listings.groupBy("assumablemortgage").count()
        )
        non_assumable_count = F.when(is_not_assumable(), F.col("count"))
        n_listings, n_non_assumable = mortgage_counts.agg(
            total("count"), total(non_assumable_count)
        ).first()
        writer.report(
            rows_before_mortgage_filter=n_listings,
            rows_after_mortgage_filter=n_non_assumable,
            yearbuilt_skewness=profile.skew,
            dropped_columns=profile.sparse + sparse_derived,
        )
    return (cleaned if sparse_derived else written).select("listing_no", *derived_cols)


def cleaning_row_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return row counts before and after each cleaning filter, along with the outlier bounds."""
    listings = load_table(spark, input_dir, "listings")
    bounds = fit_bounds(listings.filter(is_not_assumable()), log_price())
    filters = [
        ("mortgage", is_not_assumable(), None, None),
        ("price", is_sold(), None, None),
        ("outlier", bounds.contain(log_price()), bounds.low, bounds.high),
    ]
    stages, prior_conditions = [], F.lit(True)
    for stage, (name, condition, low, high) in enumerate(filters, start=1):
        stages.append(
            {
                "stage": stage,
                "filter_name": name,
                "rows_before": F.count_if(prior_conditions),
                "rows_after": F.count_if(prior_conditions & condition),
                "low_bound": F.lit(low).cast("double"),
                "high_bound": F.lit(high).cast("double"),
            }
        )
        prior_conditions &= condition
    return aggregate_rows(listings, stages)


def clip_outliers_until_stable(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove price outliers iteratively, since extreme outliers widen the bounds and mask others.

    Writes the inliers to ``clipped_listings`` and returns one row per iteration.
    """
    inliers, iterations = clip_until_stable(
        load_table(spark, input_dir, "listings"), log_price()
    )
    with OutputFolder(spark, output_dir).edition() as writer:
        writer.write("clipped_listings", inliers)
    return small_table(
        spark,
        [(round_no, *stats) for round_no, stats in enumerate(iterations, start=1)],
        "round_no int, rows_before bigint, rows_after bigint, low_bound double, high_bound double",
    )


def city_price_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find sales whose log price is at least three standard deviations from their city's mean."""
    sales = load_table(spark, input_dir, "listings").filter(is_sold())
    return find_group_outliers(sales, ["city"], log_price()).select(
        "listing_no",
        "city",
        "salescloseprice",
        F.col("n_group").alias("n_city"),
        "z_score",
    )


def drop_sparse_columns(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = ("listings", "ratings_wide"),
    threshold: float = SPARSE_THRESHOLD,
) -> DataFrame:
    """Drop columns whose null fraction exceeds ``threshold`` and list the retained columns.

    Writes each pruned table under its original name.
    """
    summary_rows = []
    with OutputFolder(spark, output_dir).edition() as writer:
        for name in tables:
            df = load_table(spark, input_dir, name, check_schema=False)
            retained_cols = sorted(
                null_profile(df, threshold).filter("NOT is_sparse").collect()
            )
            writer.write(
                name, df.select(*[col(row.column_name) for row in retained_cols])
            )
            for column_no, row in enumerate(retained_cols, start=1):
                summary_rows.append(
                    (name, row.column_name, column_no, row.n_rows, row.n_filled)
                )
    schema = "table_name string, column_name string, column_no int, n_rows bigint, n_filled bigint"
    return small_table(spark, summary_rows, schema)


def fill_missing_numbers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill missing ``ZERO_FILLED`` values with 0 and coalesce the prices into ``best_price``."""
    listings = load_table(spark, input_dir, "listings").withColumns(
        {
            "n_replaced": sum(is_missing(name).cast("int") for name in ZERO_FILLED),
            "best_price": first_non_missing(
                "salescloseprice", "listprice", "assessedvaluation"
            ),
        }
    )
    return columns.fill_nulls(listings, ZERO_FILLED).select(
        "listing_no", *ZERO_FILLED, "n_replaced", "best_price", "yearbuilt"
    )
