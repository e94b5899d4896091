"""Jobs that model sale prices and analyze them by feature, garage, city and year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.numeric import safe_divide
from tablewright.housing.features import (
    NUMERIC_COLUMNS,
    with_calendar_features,
    with_row_features,
    with_size_features,
)
from tablewright.housing.lookups import with_prior_median
from tablewright.housing.rules import is_sold, log_price, typical_sales
from tablewright.housing.valuation import PriceModel, build_valuation_inputs
from tablewright.operators import correlation
from tablewright.operators.joins import left_join
from tablewright.operators.ordering import group_medians
from tablewright.operators.outliers import fit_bounds
from tablewright.operators.regression import fit_least_squares
from tablewright.operators.reshaping import union_labelled
from tablewright.operators.sampling import sample_rows
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.scratch import materialize, scratch_scope
from tablewright.sources.tables import load_table, small_table

SCREENED_FEATURES = (
    "acres",
    "foundationsize",
    "yard_size",
    "assessed_to_list",
    "tax_to_list",
    "bed_to_baths",
    "total_sqft",
    "baths_per_1000sqft",
)
SIZE_FEATURES = ("total_sqft", "baths_per_1000sqft")
MODEL_FEATURES = (*SIZE_FEATURES, "yard_size", "bedrooms", "yearbuilt")


def price_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlate raw and derived features with the sale price to guide feature selection."""
    listings = with_row_features(load_table(spark, input_dir, "listings"))
    return correlation.correlate_with_target(
        listings, SCREENED_FEATURES, "salescloseprice"
    )


def correlation_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pairwise correlations of numeric listing columns to identify redundant features."""
    return correlation.correlation_matrix(
        load_table(spark, input_dir, "listings"), NUMERIC_COLUMNS
    )


def price_linear_fits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Regress sale price on each size feature, using all listings and a 50% sample as a check."""
    listings = with_size_features(load_table(spark, input_dir, "listings"))
    scopes = {
        "all": listings,
        "half": sample_rows(listings, 0.5, seed=0, keys=["listing_no"]),
    }
    fits = {
        scope: correlation.fit_univariate_regressions(
            df, SIZE_FEATURES, "salescloseprice"
        )
        for scope, df in scopes.items()
    }
    return union_labelled("scope", fits)


def price_by_garage_feature(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the prices of sold homes with and without each garage feature."""
    sales = load_table(spark, input_dir, "listings").filter(is_sold())
    return correlation.correlate_tokens(
        sales, "garagedescription", "salescloseprice"
    ).withColumnsRenamed(
        {"mean_with": "mean_price_with", "mean_without": "mean_price_without"}
    )


def price_regression(
    spark: SparkSession, input_dir: str, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Fit a multiple linear regression of log sale price and return coefficients and metrics."""
    listings = with_row_features(load_table(spark, input_dir, "listings"))
    model = fit_least_squares(
        listings.withColumn("log_price", log_price()), features, "log_price"
    )
    terms = {**model.coefficients, "intercept": model.intercept}
    return small_table(
        spark,
        [
            (term, value, model.n_rows, model.rmse, model.r2)
            for term, value in terms.items()
        ],
        "term string, coefficient double, n_rows bigint, rmse double, r2 double",
    )


def city_price_vs_prior_median(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare list prices of non-outlier sales with the prior-year median, by city and year."""
    sales = with_calendar_features(
        typical_sales(load_table(spark, input_dir, "listings"))
    )
    return (
        with_prior_median(sales, load_table(spark, input_dir, "median_prices"))
        .groupBy("city", "list_year")
        .agg(
            F.count("*").alias("n_listings"),
            F.max("medianhomevalue").alias("prior_median"),
            F.avg(safe_divide("listprice", "medianhomevalue")).alias("mean_ratio"),
        )
    )


def city_year_medians(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a lookup of exact median sale prices by city and year, joined to published medians.

    Writes ``city_year_medians``. ``growth_factor`` is the ratio to the previous calendar year's
    median, or null if that year is missing.
    """
    group_keys = ["city", "list_year"]
    listings = with_calendar_features(load_table(spark, input_dir, "listings"))
    sales = listings.filter(is_sold()).dropna(subset=group_keys)
    published = load_table(spark, input_dir, "median_prices").select(
        "city",
        F.col("price_year").alias("list_year"),
        F.col("medianhomevalue").alias("published_median"),
    )
    # Each city has one row per year after aggregation, so the window partitions are small.
    prior_year_window = (
        Window.partitionBy("city").orderBy("list_year").rangeBetween(-1, -1)
    )
    medians = (
        group_medians(sales, group_keys, "salescloseprice")
        .withColumnsRenamed({"n_values": "n_sales", "median": "median_price"})
        .withColumn("prior_median_price", F.max("median_price").over(prior_year_window))
        .withColumn("growth_factor", F.try_divide("median_price", "prior_median_price"))
    )
    with OutputFolder(spark, output_dir).edition() as snapshot:
        return snapshot.write(
            "city_year_medians", left_join(medians, published, group_keys)
        )


def predict_sale_prices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    test_from: int = 2024,
) -> DataFrame:
    """Predict every listing's sale price with a model trained on sales listed before ``test_from``.

    Later sales form the test set, and price outliers are excluded from training. Writes the model
    and ``valuations``. Reports the median absolute error in log price on the test set, for both
    the model and a baseline that predicts the training mean.
    """
    tables = [
        load_table(spark, input_dir, name)
        for name in ("listings", "walk_scores", "median_prices")
    ]
    year = F.year("list_date")
    target = F.col("log_price")
    with scratch_scope(), OutputFolder(spark, output_dir).edition() as snapshot:
        inputs = materialize(build_valuation_inputs(*tables))
        bounds = fit_bounds(inputs.filter(year < test_from), target)
        is_train = (year < test_from) & bounds.contain(target)
        is_test = (year >= test_from) & target.isNotNull()
        model = PriceModel.fit(inputs.filter(is_train)).save(snapshot)
        train_mean = F.lit(inputs.filter(is_train).agg(F.avg(target)).first()[0]).cast(
            "double"
        )
        predictions = model.predict(inputs).select(
            "listing_no",
            F.when(is_train, "train")
            .when(is_test, "test")
            .otherwise("other")
            .alias("role"),
            "predicted_price",
            F.when(is_test, F.log("predicted_price") - target).alias("log_error"),
            F.when(is_test, train_mean - target).alias("mean_log_error"),
        )
        written = snapshot.write("valuations", predictions)
        median_errors = [
            F.percentile_approx(F.abs(name), 0.5) for name in predictions.columns[-2:]
        ]
        model_error, baseline_error = written.agg(*median_errors).first()
        snapshot.report(
            median_test_error=model_error, median_test_error_of_mean=baseline_error
        )
    return written.drop("mean_log_error")
