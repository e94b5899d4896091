"""Enrichment joins that preserve all input rows.

A side is broadcast only when its measured size is small. Otherwise the join shuffles, and
adaptive query execution (AQE) splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_date
from tablewright.functions.names import (
    col,
    make_unique_column_names,
    validate_new_column_names,
)
from tablewright.functions.numeric import finite, round_to, to_double
from tablewright.sources.scratch import materialize
from tablewright.sources.tables import register_views

COORDINATES = ("latitude", "longitude")
# Five decimal places of a degree give a precision of about one metre.
COORDINATE_DIGITS = 5
MAX_BROADCAST_BYTES = 16 << 20
# Estimated in-memory size of a narrow row, excluding strings and arrays.
ROW_OVERHEAD_BYTES = 48


def build_group_lookup(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Aggregate by key and materialize the result so it can be joined back to skewed data.

    Joining an aggregate directly reuses its partitioning, which prevents AQE from splitting hot
    keys. Materializing avoids this and lets Spark broadcast a small result up front.
    """
    return materialize(df.groupBy(*map(col, keys)).agg(*aggs))


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Mark a materialized DataFrame for broadcast if its total ``row_bytes`` fits the limit."""
    total_bytes = df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df


def join_groups(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join rows to their group's aggregates using null-safe equality on the join keys."""
    aliases = make_unique_column_names(keys, "_key_", [*df.columns, *agg_df.columns])
    join_conditions = [
        col(key).eqNullSafe(F.col(alias)) for key, alias in zip(keys, aliases)
    ]
    renamed_df = agg_df.withColumnsRenamed(dict(zip(keys, aliases)))
    return df.join(renamed_df, join_conditions, how).drop(*aliases)


def left_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], hot_right_keys: bool = False
) -> DataFrame:
    """Left join and append the right side's non-key columns, repeating left rows per match.

    AQE can split skewed partitions only on the left side of a left outer join. ``hot_right_keys``
    unions an inner join with an anti join instead, so that both sides can be split.
    """
    added_cols = right.drop(*on).columns
    validate_new_column_names(left, added_cols)
    if hot_right_keys:
        unmatched_df = left.join(
            build_group_lookup(right, on, F.count("*")), list(on), "left_anti"
        )
        joined_df = left.join(right, list(on)).unionByName(
            unmatched_df, allowMissingColumns=True
        )
    else:
        joined_df = left.join(right, list(on), "left")
    return joined_df.select(*map(col, (*left.columns, *added_cols)))


def join_lookups(df: DataFrame, *lookups: tuple[DataFrame, str]) -> DataFrame:
    """Left join each ``(lookup_df, key)`` pair in order, keeping one copy of the join key."""
    for lookup_df, key in lookups:
        df = left_join(df, lookup_df, [key])
    return df


def numeric_coordinates(
    df: DataFrame, digits: int | None = None, coordinates: Sequence[str] = COORDINATES
) -> DataFrame:
    """Cast string or numeric coordinates to finite doubles or null, rounding to any ``digits``."""
    str_cols = {name.lower() for name, dtype in df.dtypes if dtype == "string"}
    df = df.withColumns(
        {name: to_double(name) for name in coordinates if name.lower() in str_cols}
    )
    if digits is not None:
        return df.withColumns({name: round_to(name, digits) for name in coordinates})
    return df.withColumns(
        {name: finite(name) for name in coordinates if name.lower() not in str_cols}
    )


def join_on_coordinates(
    left: DataFrame,
    right: DataFrame,
    digits: int = COORDINATE_DIGITS,
    coordinates: Sequence[str] = COORDINATES,
    hot_right_keys: bool = False,
) -> DataFrame:
    """Left join on coordinates, rounding the left side to the right's precision (``digits``)."""
    return left_join(
        numeric_coordinates(left, digits, coordinates),
        numeric_coordinates(right, None, coordinates),
        coordinates,
        hot_right_keys,
    )


def earlier_year(date_col: str, years: int = 1) -> Column:
    """Return the calendar year of a date or date string, minus ``years``."""
    return F.year(parse_date(date_col)) - years


def join_prior_year(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    date_col: str,
    year_col: str,
    years: int = 1,
) -> DataFrame:
    """Left join the records from exactly ``years`` calendar years before each row's ``date_col``.

    This avoids look-ahead bias, since data for the row's own year was not yet available. A missing
    year yields null instead of falling back to an older one.
    """
    keyed_df = left.withColumn("_year", earlier_year(date_col, years))
    return left_join(
        keyed_df, right.withColumnRenamed(year_col, "_year"), [*keys, "_year"]
    ).drop("_year")


def sql_join(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register the DataFrames as views and run a SQL query against them."""
    register_views(**tables)
    return spark.sql(query)
