"""Outlier detection and removal using z-scores and sigma clipping."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, validate_new_column_names
from tablewright.functions.numeric import finite
from tablewright.functions.statistics import std_dev
from tablewright.operators.filters import filter_open_range, is_strictly_between
from tablewright.operators.joins import build_group_lookup
from tablewright.sources.scratch import cached

SIGMAS = 3.0


@dataclass(frozen=True)
class SigmaBounds:
    """Exclusive bounds at ``sigmas`` sample standard deviations from the mean.

    The bounds are undefined for fewer than two values.
    """

    n_values: int
    mean: float | None
    std_dev: float | None
    sigmas: float = SIGMAS

    @property
    def low(self) -> float | None:
        return None if self.std_dev is None else self.mean - self.sigmas * self.std_dev

    @property
    def high(self) -> float | None:
        return None if self.std_dev is None else self.mean + self.sigmas * self.std_dev

    def contain(self, column: ColumnOrName) -> Column:
        """Return whether a value is strictly in bounds; null for null input or undefined bounds."""
        return is_strictly_between(column, self.low, self.high)


class ClippingPass(NamedTuple):
    """Row counts and bounds for one sigma-clipping iteration."""

    rows_before: int
    rows_after: int
    low_bound: float | None
    high_bound: float | None


def fit_bounds(
    df: DataFrame, column: ColumnOrName, sigmas: float = SIGMAS
) -> SigmaBounds:
    """Compute sigma bounds from a column's finite values in one pass."""
    values_df = df.select(finite(column).alias("x"))
    return SigmaBounds(
        *values_df.agg(F.count("x"), F.avg("x"), std_dev("x")).first(), sigmas
    )


def filter_outliers(
    df: DataFrame,
    column: ColumnOrName,
    sigmas: float = SIGMAS,
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Keep rows strictly within the sigma bounds. Fitting on a constant column drops every row.

    ``fit_on`` fits the bounds on another DataFrame, such as the training set.
    """
    bounds = fit_bounds(df if fit_on is None else fit_on, column, sigmas)
    return df.filter(bounds.contain(column))


def clip_until_stable(
    df: DataFrame, column: ColumnOrName, sigmas: float = SIGMAS
) -> tuple[DataFrame, list[ClippingPass]]:
    """Sigma-clip until a pass removes no rows; return the remaining rows and per-pass statistics.

    The filters always reduce to one interval, so each pass is a single aggregate over one cached
    column and the query plan does not grow. A constant column is treated as converged.
    """
    low, high = -math.inf, math.inf
    passes = []
    with cached(df.select(finite(column).alias("x")).dropna()) as values_df:
        bounds = fit_bounds(values_df, "x", sigmas)
        while bounds.std_dev:
            low, high = max(low, bounds.low), min(high, bounds.high)
            next_bounds = fit_bounds(
                filter_open_range(values_df, "x", low, high), "x", sigmas
            )
            passes.append(
                ClippingPass(
                    bounds.n_values, next_bounds.n_values, bounds.low, bounds.high
                )
            )
            if next_bounds.n_values == bounds.n_values:
                break
            bounds = next_bounds
        else:
            passes.append(ClippingPass(bounds.n_values, bounds.n_values, None, None))
    return filter_open_range(df, column, low, high), passes


def find_group_outliers(
    df: DataFrame, keys: Sequence[str], column: ColumnOrName, sigmas: float = SIGMAS
) -> DataFrame:
    """Return rows at least ``sigmas`` standard deviations from their group's mean.

    Adds ``n_group`` and ``z_score``; rows with a null key are excluded. The statistics are
    aggregated and joined back, because a window would send a skewed group to a single task.
    """
    validate_new_column_names(df, ["n_group", "z_score"])
    values_df = df.withColumn("_x", finite(column))
    aggs = (
        F.count("_x").alias("n_group"),
        F.avg("_x").alias("_mean"),
        std_dev("_x").alias("_sd"),
    )
    return (
        values_df.join(build_group_lookup(values_df, keys, *aggs), list(keys))
        .withColumn("z_score", F.try_divide(F.col("_x") - F.col("_mean"), F.col("_sd")))
        .filter(F.abs("z_score") >= sigmas)
        .drop("_x", "_mean", "_sd")
    )
