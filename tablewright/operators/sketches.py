"""Approximate aggregations using mergeable sketches, which keep shuffles small despite skew."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, col, quote_identifier
from tablewright.functions.numeric import finite
from tablewright.functions.statistics import total
from tablewright.operators.filters import all_present
from tablewright.sources.tables import small_table

# A theta sketch of 2^14 entries is exact up to that count, with a standard error of 0.8% above it.
_THETA_LOG_ENTRIES = 14
# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2_000
# Counters per potential heavy hitter. Keeps the count error below 10% of the frequency threshold.
_COUNTERS_PER_HEAVY_KEY = 30
_SKETCHES_PER_MERGE = 1_000


def approx_distinct(
    df: DataFrame,
    group_col: str,
    keys: Mapping[str, Sequence[str]],
    total_label: str = "all",
) -> DataFrame:
    """Estimate distinct key counts per group and overall in a single pass.

    ``keys`` maps each output column to its key columns; keys with a null component are not
    counted. ``group_col`` is cast to string, and ``n_rows`` is exact. The grand total row, labelled
    ``total_label``, merges the per-group sketches. A theta sketch retains the lowest hashes, so
    estimates are unaffected by row order or duplicate rows.
    """
    sketches = []
    for name, key_cols in keys.items():
        key_hash = F.when(all_present(key_cols), F.xxhash64(*map(col, key_cols)))
        sketches.append(F.theta_sketch_agg(key_hash, _THETA_LOG_ENTRIES).alias(name))
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(col(name), _THETA_LOG_ENTRIES)).alias(
            name
        )
        for name in keys
    ]
    total_row = small_table(
        df.sparkSession, [(total_label,)], f"{quote_identifier(group_col)} string"
    )
    return (
        _tree_aggregate(df, [group_col], F.count("*").alias("n_rows"), *sketches)
        .withColumn(
            group_col,
            F.explode(F.array(col(group_col).cast("string"), F.lit(total_label))),
        )
        .unionByName(total_row, allowMissingColumns=True)
        .groupBy(col(group_col))
        .agg(total("n_rows").alias("n_rows"), *estimates)
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find frequent keys in columns of the same type, in a single pass without shuffling by key.

    ``support`` is a fraction of the column's ``n_total`` non-null rows. Every key at or above this
    threshold is returned, and no key below half of it.
    """
    top_k = math.ceil(2 / support)
    n_counters = math.ceil(_COUNTERS_PER_HEAVY_KEY / support)
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(col(name)).alias("n_total"),
            # Request one extra item: null is counted outside the sketch but can take a top-k slot.
            F.expr(
                f"approx_top_k({quote_identifier(name)}, {top_k + 1}, {n_counters})"
            ).alias("frequent"),
        )
        for name in columns
    ]
    return (
        _tree_aggregate(df, [], F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .select(
            "column_name", "n_total", F.inline("frequent").alias("key", "approx_rows")
        )
        .filter(
            F.col("key").isNotNull()
            & (F.col("approx_rows") >= 0.75 * support * F.col("n_total"))
        )
    )


def approx_percentiles(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName, percents: Sequence[int]
) -> DataFrame:
    """Estimate percentiles without interpolation: one row per group and ``pct``, with ``n_values``."""
    fractions = [percent / 100 for percent in percents]
    count = F.count(finite(value)).alias("n_values")
    quantiles = F.percentile_approx(finite(value), fractions, _QUANTILE_ACCURACY).alias(
        "approx_value"
    )
    return (
        _tree_aggregate(df, keys, count, quantiles)
        .withColumn("pct", F.lit(list(percents)))
        .select(
            *map(col, keys), "n_values", F.inline(F.arrays_zip("pct", "approx_value"))
        )
    )


def equal_frequency_splits(
    df: DataFrame, value: ColumnOrName, n_buckets: int
) -> list[float]:
    """Return approximate equal-frequency bucket boundaries; empty if there are no finite values."""
    fractions = [i / n_buckets for i in range(1, n_buckets)]
    splits = F.percentile_approx(finite(value), fractions, _QUANTILE_ACCURACY)
    return _tree_aggregate(df, [], splits).first()[0] or []


def _tree_aggregate(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate in two levels so no single task merges a group's sketches from every partition.

    When an aggregation includes a distinct count, Spark first merges the other aggregates per
    distinct value. Counting distinct partition batch IDs therefore merges sketches within each
    batch before merging across batches.
    """
    batch_id = F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
    return (
        df.withColumn("_batch", batch_id)
        .groupBy(*map(col, keys))
        .agg(*agg_exprs, F.count_distinct("_batch").alias("_n_batches"))
        .filter(F.col("_n_batches") >= 0)
        .drop("_n_batches")
    )
