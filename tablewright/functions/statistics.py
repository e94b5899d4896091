"""Aggregate expressions with defined results for empty and constant input.

Merging partial moments introduces floating-point error, so a constant column can have a tiny
nonzero variance. Constant columns are therefore always detected by comparing min and max.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, col


def varies(value: ColumnOrName) -> Column:
    """Check whether the group has at least two distinct values."""
    return F.min(col(value)) < F.max(col(value))


def total(value: ColumnOrName) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(col(value)), F.lit(0))


def std_dev(value: ColumnOrName) -> Column:
    """Return the sample standard deviation: exactly 0 if constant, null for fewer than 2 values."""
    return F.stddev_samp(col(value)) * varies(value).cast("int")


def skewness(value: ColumnOrName) -> Column:
    """Return the population skewness, or null for fewer than two distinct values."""
    return F.when(varies(value), F.skewness(col(value)))


def pairwise_complete(x: ColumnOrName, y: ColumnOrName) -> tuple[Column, Column]:
    """Return ``x`` and ``y``, with both set to null on rows where either is null."""
    return F.when(col(y).isNotNull(), col(x)), F.when(col(x).isNotNull(), col(y))


def clip_correlation(coefficient: Column) -> Column:
    """Clip a correlation to ``[-1, 1]`` to correct for floating-point error."""
    return F.when(F.abs(coefficient) > 1, F.signum(coefficient)).otherwise(coefficient)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation of complete pairs, or null if their x or y is constant."""
    x, y = pairwise_complete(x, y)
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varies(x) & varies(y), clip_correlation(coefficient))


def rmse(
    label: ColumnOrName = "rating", prediction: ColumnOrName = "prediction"
) -> Column:
    """Return the root mean squared error over rows that have a prediction."""
    error = col(prediction) - col(label)
    return F.sqrt(F.avg(error * error))
