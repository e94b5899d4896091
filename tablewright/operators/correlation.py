"""Correlation and univariate regression, with pairwise deletion of missing values."""

import sys
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.names import col
from tablewright.functions.numeric import finite
from tablewright.functions.statistics import (
    correlation,
    pairwise_complete,
    varies,
    clip_correlation,
)
from tablewright.functions.text import distinct_tokens
from tablewright.operators.reshaping import aggregate_columns
from tablewright.sources.tables import small_table

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIR_SCHEMA = "column_a string, column_b string"
_MOMENTS_SCHEMA = f"{_PAIR_SCHEMA}, n bigint, mean_a double, mean_b double, aa double, bb double, ab double"


def correlate_with_target(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Correlate each feature with a target, handling missing values in two ways.

    ``corr_complete`` uses the ``n_pairs`` rows that have both values. ``corr_zero_filled`` treats a
    missing value as 0, which is what ``DataFrame.corr`` does and can even flip the sign.
    """
    values = {(name,): finite(name) for name in features}
    y, zero = finite(target), F.lit(0.0)
    aggregations = {
        "n_pairs": F.regr_count("y", "x"),
        "corr_complete": correlation("x", "y"),
        "corr_zero_filled": correlation(F.coalesce("x", zero), "y_or_0"),
    }
    return aggregate_columns(
        df, ["feature"], values, aggregations, y=y, y_or_0=F.coalesce(y, zero)
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate every pair of columns, with ``column_a`` before ``column_b`` alphabetically.

    The pairs would need hundreds of aggregates, more than Spark's codegen handles well. Instead,
    NumPy reduces each partition to a few centred sums per pair, and Spark merges those.
    """
    names = sorted(columns)
    pair_keys = ["column_a", "column_b"]
    moments_df = df.select(*[finite(name).alias(name) for name in names]).mapInArrow(
        _partition_moments, _MOMENTS_SCHEMA
    )

    # Shift by one partition's mean, not the pooled mean, so a constant column gives exactly 0.
    reference_means = {
        side: F.min(f"mean_{side}").over(Window.partitionBy(*pair_keys))
        for side in "ab"
    }
    mean_deltas = {
        side: F.col(f"mean_{side}") - reference
        for side, reference in reference_means.items()
    }

    def merge_comoments(sides: str) -> Column:
        n = F.col("n")
        x = F.col(sides[0])
        y = F.col(sides[1])
        return F.sum(F.col(sides) + n * x * y) - F.sum(n * x) * F.sum(n * y) / F.sum(n)

    coefficient = F.try_divide(
        merge_comoments("ab"),
        F.sqrt(merge_comoments("aa")) * F.sqrt(merge_comoments("bb")),
    )
    correlations_df = (
        moments_df.withColumns(mean_deltas)
        .groupBy(*pair_keys)
        .agg(
            F.sum("n").alias("n_pairs"),
            clip_correlation(coefficient).alias("correlation"),
        )
    )
    all_pairs_df = small_table(df.sparkSession, combinations(names, 2), _PAIR_SCHEMA)
    return all_pairs_df.join(correlations_df, pair_keys, "left").fillna({"n_pairs": 0})


def fit_univariate_regressions(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Fit a simple linear regression of the target on each feature."""
    values = {(name,): finite(name) for name in features}
    x, y = pairwise_complete("x", "y")
    slope = F.when(varies(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x))) * varies(
        y
    ).cast("int")
    aggregations = {
        "n_pairs": F.count(x),
        "slope": slope,
        "intercept": F.avg(y) - slope * F.avg(x),
        "r2": F.pow(correlation("x", "y"), 2),
    }
    return aggregate_columns(df, ["feature"], values, aggregations, y=finite(target))


def correlate_tokens(
    df: DataFrame, text: str, target: str, separator: str = ", "
) -> DataFrame:
    """Compare a target between the rows with and without each token of a text column.

    Statistics for rows without a token are derived from the overall totals, so no indicator column
    is built and the vocabulary can be any size. Rows without a finite target are excluded.
    """
    valid_df = df.select(col(text).alias("text"), finite(target).alias("y")).dropna(
        subset="y"
    )
    n, mean, stddev = valid_df.agg(
        F.count("y"), F.avg("y"), F.when(varies("y"), F.stddev_pop("y"))
    ).first()
    mean = F.lit(mean).cast("double")
    stddev = F.lit(stddev).cast("double")
    n_with = F.col("n_with")
    deviation_sum = F.col("excess")
    n_without = n - n_with
    coefficient = F.try_divide(
        deviation_sum, stddev * F.sqrt(n_with.cast("double") * n_without)
    )
    return (
        valid_df.select(
            F.explode(distinct_tokens("text", separator)).alias("token"), "y"
        )
        .groupBy("token")
        .agg(
            F.count("*").alias("n_with"),
            F.avg("y").alias("mean_with"),
            F.sum(F.col("y") - mean).alias("excess"),
        )
        .select(
            "token",
            "n_with",
            n_without.alias("n_without"),
            "mean_with",
            (mean - F.try_divide(deviation_sum, n_without)).alias("mean_without"),
            clip_correlation(coefficient).alias("correlation"),
        )
    )


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a partition's count, means and centred sums over each column pair's complete rows."""
    moments = {}
    for batch in batches:
        values = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        is_valid = {name: ~np.isnan(column) for name, column in values.items()}
        for a, b in combinations(values, 2):
            complete_rows = np.flatnonzero(is_valid[a] & is_valid[b])
            if complete_rows.size:
                pair_values = np.stack(
                    [values[a][complete_rows], values[b][complete_rows]]
                )
                moments[a, b] = _update_moments(
                    *moments.get((a, b), (0, pair_values[:, 0], 0.0)), pair_values
                )
    records = [
        dict(
            column_a=a,
            column_b=b,
            n=n,
            mean_a=mean_a,
            mean_b=mean_b,
            aa=aa,
            bb=bb,
            ab=ab,
        )
        for (a, b), (n, (mean_a, mean_b), ((aa, ab), (_, bb))) in moments.items()
    ]
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _update_moments(
    n: int, means: np.ndarray, comoments: np.ndarray, values: np.ndarray
) -> tuple:
    deltas = values - means[:, None]
    n = n + values.shape[1]
    delta_sum = deltas.sum(axis=1)
    return (
        n,
        means + delta_sum / n,
        comoments + deltas @ deltas.T - np.outer(delta_sum, delta_sum) / n,
    )
