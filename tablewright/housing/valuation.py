"""Log sale price model. To avoid leakage, it uses only features known before pricing or sale."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numeric import finite, natural_log
from tablewright.functions.text import distinct_tokens
from tablewright.housing.features import with_row_features
from tablewright.housing.lookups import best_walk_scores, with_prior_median
from tablewright.housing.rules import log_price
from tablewright.operators.joins import (
    build_group_lookup,
    join_on_coordinates,
    left_join,
)
from tablewright.operators.profiling import describe_columns
from tablewright.sources.outputs import PendingSnapshot, Snapshot

DISTRICT = "schooldistrictnumber"
# Features are clipped to this many standard deviations from their training mean.
_CLIP_SIGMAS = 4.0
_RIDGE = 0.003
# Shrink each district's offset toward zero as if it had this many extra sales with zero residual.
_DISTRICT_PRIOR_SALES = 10


class Term(NamedTuple):
    """A feature's training statistics, and the weights of its value and its missing indicator."""

    name: str
    mean: float
    std_dev: float
    weight: float = 0.0
    weight_if_missing: float = 0.0

    def inputs(self) -> tuple[Column, Column]:
        """Return the feature's mean-imputed, clipped z-score and its missing indicator."""
        z = F.coalesce(
            F.try_divide(F.col(self.name) - self.mean, F.lit(self.std_dev)), F.lit(0.0)
        )
        clipped = F.greatest(F.lit(-_CLIP_SIGMAS), F.least(F.lit(_CLIP_SIGMAS), z))
        return clipped, F.col(self.name).isNull().cast("double")


@dataclass(frozen=True)
class PriceModel:
    """Ridge regression with school district offsets. The intercept is None if fit on no rows."""

    intercept: float | None
    terms: list[Term]
    districts: DataFrame

    @classmethod
    def fit(cls, sales: DataFrame) -> "PriceModel":
        """Fit imputation values, scaling, weights and district offsets.

        ``sales`` should be materialized output of ``build_valuation_inputs``.
        """
        summaries = sorted(describe_columns(sales, list(_features())).collect())
        terms = [
            Term(s.column_name, s.mean_value or 0.0, s.std_dev or 0.0)
            for s in summaries
        ]
        intercept = None
        if not sales.isEmpty():
            features = array_to_vector(
                F.array(*[column for term in terms for column in term.inputs()])
            )
            regression = LinearRegression(
                labelCol="log_price", regParam=_RIDGE, solver="normal"
            )
            model = regression.fit(
                sales.select("log_price", features.alias("features"))
            )
            weights = model.coefficients.toArray().reshape(-1, 2).tolist()
            terms = [Term(*term[:3], *pair) for term, pair in zip(terms, weights)]
            intercept = model.intercept
        residual_sum = F.sum(F.col("log_price") - _linear_predictor(intercept, terms))
        offset = (residual_sum / (F.count("*") + _DISTRICT_PRIOR_SALES)).alias(
            "district_offset"
        )
        return cls(intercept, terms, build_group_lookup(sales, [DISTRICT], offset))

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add ``predicted_price``, using a zero offset for unknown districts."""
        offset = F.coalesce("district_offset", F.lit(0.0))
        price = F.exp(_linear_predictor(self.intercept, self.terms) + offset)
        joined = left_join(listings, self.districts, [DISTRICT])
        return joined.withColumn("predicted_price", price).drop("district_offset")

    def save(self, snapshot: PendingSnapshot) -> "PriceModel":
        """Write the model to a pending snapshot and return the reloaded copy."""
        snapshot.write("district_offsets", self.districts)
        snapshot.note(price_intercept=self.intercept, price_terms=self.terms)
        return self.load(snapshot)

    @classmethod
    def load(cls, snapshot: Snapshot) -> "PriceModel":
        """Load a saved model from a snapshot."""
        terms = [Term(*values) for values in snapshot.notes["price_terms"]]
        return cls(
            snapshot.notes["price_intercept"], terms, snapshot.read("district_offsets")
        )


def build_valuation_inputs(
    listings: DataFrame, walk_scores: DataFrame, median_prices: DataFrame
) -> DataFrame:
    """Return one row per listing with its date, ``log_price`` label and all model features."""
    enriched = with_prior_median(with_row_features(listings), median_prices)
    return join_on_coordinates(enriched, best_walk_scores(walk_scores)).select(
        "listing_no",
        "list_date",
        DISTRICT,
        log_price().alias("log_price"),
        *[finite(value).alias(name) for name, value in _features().items()],
    )


def _features() -> dict[str, Column]:
    passthrough_cols = [
        "bedroom_bucket",
        "bathstotal",
        "yearbuilt",
        "has_attached_garage",
        "walkscore",
    ]
    area_cols = ["total_sqft", "sqftaboveground", "foundationsize", "lot_size_sqft"]
    return {
        **{name: F.col(name) for name in passthrough_cols},
        **{
            f"log_{name}": natural_log(name) for name in [*area_cols, "medianhomevalue"]
        },
        "list_day": F.unix_date("list_date"),
        "n_garage_features": F.array_size(distinct_tokens("garagedescription")),
    }


def _linear_predictor(intercept: float | None, terms: list[Term]) -> Column:
    weighted_inputs = (
        weight * column
        for term in terms
        for weight, column in zip(term[3:], term.inputs())
    )
    return sum(weighted_inputs, F.lit(intercept).cast("double"))
