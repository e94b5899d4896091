"""Data profiling. Each profile runs in a single pass, regardless of the number of columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, col
from tablewright.functions.numeric import finite
from tablewright.functions.statistics import skewness, std_dev
from tablewright.functions.text import truncate_text
from tablewright.operators.reshaping import aggregate_columns, aggregate_rows

# Null fraction above which a column is considered too sparse to keep.
SPARSE_THRESHOLD = 0.6


def null_profile(df: DataFrame, threshold: float = SPARSE_THRESHOLD) -> DataFrame:
    """Count nulls per column and flag columns whose null fraction exceeds ``threshold``.

    NaN and empty strings do not count as null. ``column_no`` is the 1-based position in the schema.
    """
    n_rows = F.count("*")
    counts = [
        {
            "column_no": index,
            "column_name": name,
            "n_rows": n_rows,
            "n_filled": F.count(col(name)),
        }
        for index, name in enumerate(df.columns, start=1)
    ]
    n_null = F.col("n_rows") - F.col("n_filled")
    null_fraction = F.try_divide(n_null, F.col("n_rows"))
    is_sparse = F.coalesce(null_fraction > threshold, F.lit(False))
    return aggregate_rows(df, counts).withColumns(
        {"n_null": n_null, "null_share": null_fraction, "is_sparse": is_sparse}
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarise each column's finite values. Unlike ``describe``, the statistics are numeric."""
    values = {(name,): finite(name) for name in columns}
    aggs = {
        "n_values": F.count("x"),
        "mean_value": F.avg("x"),
        "std_dev": std_dev("x"),
        "min_value": F.min("x"),
        "max_value": F.max("x"),
        "skew": skewness("x"),
    }
    return aggregate_columns(df, ["column_name"], values, aggs)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per column and ``category``, including null. The columns must share a type."""
    return (
        df.unpivot([], list(map(col, columns)), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("n_rows"))
    )


def preview(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int = 20, width: int = 20
) -> DataFrame:
    """Return the first ``n`` rows with strings truncated to ``width``, without a full sort."""
    str_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    first_rows = df.orderBy(*map(col, order_by)).limit(n)
    return first_rows.withColumns(
        {name: truncate_text(name, width) for name in str_cols}
    )
