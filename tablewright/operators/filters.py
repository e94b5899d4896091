"""Row filters with explicit null and boundary handling."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, col


def all_present(columns: Iterable[str]) -> Column:
    """Return whether all of the columns are non-null."""
    return reduce(and_, [col(name).isNotNull() for name in columns])


def is_not_in(column: ColumnOrName, excluded: Iterable) -> Column:
    """Return whether the value is not in ``excluded``. Unlike ``NOT IN``, this is true for null."""
    non_null_values = [item for item in excluded if item is not None]
    return col(column).isNull() | ~col(column).isin(non_null_values)


def is_strictly_between(
    column: ColumnOrName, low: float | None, high: float | None
) -> Column:
    """Return whether ``low < column < high``. Unlike ``BETWEEN``, the bounds are exclusive."""
    return (col(column) > F.lit(low)) & (col(column) < F.lit(high))


def exclude_values(
    df: DataFrame, column: ColumnOrName, excluded: Iterable
) -> DataFrame:
    """Drop rows whose value is in ``excluded``, keeping nulls."""
    return df.filter(is_not_in(column, excluded))


def filter_open_range(
    df: DataFrame, column: ColumnOrName, low: float, high: float
) -> DataFrame:
    """Keep rows whose value is strictly between the bounds, dropping nulls."""
    return df.filter(is_strictly_between(column, low, high))
