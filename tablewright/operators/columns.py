"""Adding, filling and dropping columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import col
from tablewright.functions.numeric import is_missing
from tablewright.operators.profiling import SPARSE_THRESHOLD


def derive_columns(df: DataFrame, *steps: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns step by step; a step may reference columns from earlier steps."""
    for step in steps:
        df = df.withColumns(dict(step))
    return df


def fill_nulls(df: DataFrame, columns: Sequence[str], value: float = 0) -> DataFrame:
    """Replace null and NaN in the given numeric columns, preserving their data types."""
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}

    def fill_column(name: str) -> Column:
        fill_value = F.lit(value).cast(dtypes[name.lower()])
        return F.when(is_missing(name), fill_value).otherwise(col(name))

    return df.withColumns({name: fill_column(name) for name in columns})


def sparse_column_names(
    names: Sequence[str], threshold: float = SPARSE_THRESHOLD
) -> Column:
    """Build an aggregate listing the columns whose null ratio is strictly above the threshold."""
    null_ratios = {
        name: F.try_divide(F.count("*") - F.count(col(name)), F.count("*"))
        for name in names
    }
    return F.array_compact(
        F.array(*[F.when(null_ratios[name] > threshold, name) for name in names])
    )


def sparse_columns(df: DataFrame, threshold: float = SPARSE_THRESHOLD) -> list[str]:
    """Return the names of the sparse columns, computed in one pass."""
    return df.agg(sparse_column_names(df.columns, threshold)).first()[0]


def drop_sparse_columns(
    df: DataFrame, threshold: float = SPARSE_THRESHOLD
) -> DataFrame:
    """Drop the columns returned by ``sparse_columns``. An empty DataFrame keeps all its columns."""
    return df.drop(*sparse_columns(df, threshold))
