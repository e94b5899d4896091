"""Histograms and kernel density estimates, computed on the full dataset without sampling.

The first pass computes one row of bin or grid parameters per column; the second broadcasts them.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import col
from tablewright.operators.profiling import describe_columns
from tablewright.operators.reshaping import wide_to_long
from tablewright.sources.tables import small_table

# Grid padding beyond the minimum and maximum, in bandwidths.
_MARGIN = 3
# A mean kernel value below this threshold is reported as 0.
_NEGLIGIBLE = 1e-15
# Truncation radius in bandwidths. Beyond it the kernel is under 1e-31, too small to affect results.
_KERNEL_CUTOFF = 12


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Count each column's finite values in equal-width bins, including empty bins.

    The last bin includes the maximum, and ``density`` is normalized to a total area of 1. A
    constant column yields one bin with null density; a column with no finite values yields no rows.
    """
    bin_params = small_table(
        df.sparkSession,
        [
            (
                row.column_name,
                row.n_values,
                row.min_value,
                row.max_value - row.min_value,
            )
            for row in describe_columns(df, columns).collect()
            if row.n_values
        ],
        "column_name string, n bigint, low double, span double",
    )
    low = F.col("low")
    span = F.col("span")
    bin_index = F.col("bin")
    last_bin = F.when(span > 0, bins - 1).otherwise(0)
    assigned_bin = F.least(
        F.floor(F.try_divide(bins * (F.col("x") - low), span)), last_bin
    )
    counts = (
        _values(df, columns)
        .join(F.broadcast(bin_params), "column_name")
        .groupBy("column_name", assigned_bin.cast("int").alias("bin"))
        .count()
    )
    n_values = F.coalesce("count", F.lit(0))
    return (
        bin_params.withColumn("bin", F.explode(F.sequence(F.lit(0), last_bin)))
        .join(counts, ["column_name", "bin"], "left")
        .select(
            "column_name",
            "bin",
            (low + bin_index * span / bins).alias("bin_low"),
            (low + (bin_index + 1) * span / bins).alias("bin_high"),
            n_values.alias("n_values"),
            F.try_divide(n_values / F.col("n"), span / bins).alias("density"),
        )
    )


def density_curves(
    df: DataFrame,
    columns: Sequence[str],
    points: int = 100,
    bandwidth: float | None = None,
) -> DataFrame:
    """Evaluate each column's Gaussian kernel density estimate on an evenly spaced grid.

    The bandwidth defaults to Scott's rule, which yields no curve for a constant column. Rows are
    pre-aggregated by value, and each value contributes only to points within the kernel cutoff.
    """
    grid_rows = []
    for row in describe_columns(df, columns).filter("n_values > 0").collect():
        bw = bandwidth or (row.std_dev or 0.0) * row.n_values ** (-1 / 5)
        if bw:
            start = row.min_value - _MARGIN * bw
            end = row.max_value + _MARGIN * bw
            step = (end - start) / (points - 1)
            grid_rows.append((row.column_name, row.n_values, bw, start, step))
    grid_params = small_table(
        df.sparkSession,
        grid_rows,
        "column_name string, n bigint, bandwidth double, start double, step double",
    )

    x, h = F.col("x"), F.col("bandwidth")
    point_value = F.col("start") + F.col("point_no") * F.col("step")
    position = (x - F.col("start")) / F.col("step")
    radius = _KERNEL_CUTOFF * h / F.col("step")
    points_in_radius = F.sequence(
        F.greatest(F.floor(position - radius), F.lit(0)).cast("int"),
        F.least(F.ceil(position + radius), F.lit(points - 1)).cast("int"),
    )
    z = (point_value - x) / h
    kernel_sums = (
        _values(df, columns)
        .groupBy("column_name", "x")
        .count()
        .join(F.broadcast(grid_params), "column_name")
        .withColumn("point_no", F.explode(points_in_radius))
        .groupBy("column_name", "point_no")
        .agg(F.sum(F.col("count") * F.exp(-z * z / 2)).alias("height"))
    )
    kernel_mean = F.col("height") / F.col("n") / math.sqrt(2 * math.pi)
    return (
        grid_params.withColumn(
            "point_no", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
        )
        .join(kernel_sums, ["column_name", "point_no"], "left")
        .select(
            "column_name",
            "point_no",
            point_value.alias("point_value"),
            "bandwidth",
            F.when(kernel_mean >= _NEGLIGIBLE, kernel_mean / h)
            .otherwise(0.0)
            .alias("density"),
        )
    )


def _values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return wide_to_long(df.select(*map(col, columns)), [], "column_name", "x")
