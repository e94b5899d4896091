"""Reshaping operators: pivot, unpivot, explode, union and long-format aggregation."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tablewright.functions.names import ColumnOrName, col, validate_new_column_names
from tablewright.functions.numeric import finite
from tablewright.functions.text import split_tokens
from tablewright.functions.vectors import constant_array
from tablewright.sources.tables import SchemaError, small_table


def wide_to_long(
    df: DataFrame, keys: Sequence[str], name_col: str, value_col: str
) -> DataFrame:
    """Unpivot all non-key columns, which must be numeric, into one row per finite value."""
    schema = df.drop(*keys).schema
    non_numeric = [
        field.name for field in schema if not isinstance(field.dataType, NumericType)
    ]
    if non_numeric or not schema.names:
        raise SchemaError(
            f"A matrix needs cell columns that are all numeric, unlike {non_numeric}"
        )
    return (
        df.unpivot(
            list(map(col, keys)), list(map(col, schema.names)), name_col, value_col
        )
        .withColumn(value_col, finite(value_col))
        .filter(col(value_col).isNotNull())
    )


def explode_tokens(
    df: DataFrame, text_col: str, output_col: str, separator: str = ", "
) -> DataFrame:
    """Explode a delimited string column into one row per token, dropping rows where it is null."""
    validate_new_column_names(df, [output_col])
    return df.withColumn(output_col, F.explode(split_tokens(text_col, separator)))


def pivot_first(
    df: DataFrame,
    keys: Sequence[str],
    heading: ColumnOrName,
    value: str,
    order_by: Sequence[str] = (),
    headings: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot on ``heading``, taking the first value per group, or null if there is none.

    Values are ordered by ``order_by`` and then by ``value``, so the result is deterministic. If
    ``headings`` is omitted, Spark infers them and fails above ``spark.sql.pivotMaxValues``.
    """
    sort_key = F.struct(*map(col, order_by), col(value).alias("_value"))
    wide_df = (
        df.withColumn("_heading", col(heading))
        .groupBy(*map(col, keys))
        .pivot("_heading", None if headings is None else list(headings))
        .agg(F.min(sort_key))
    )
    return wide_df.withColumns(
        {name: col(name)["_value"] for name in wide_df.columns[len(keys) :]}
    )


def union_labelled(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, prepending a column that labels each row's source."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def aggregate_rows(
    df: DataFrame, rows: Iterable[Mapping[str, Column | str | int]]
) -> DataFrame:
    """Compute multiple rows of labels and global aggregates in one pass.

    All rows are returned even for empty input. Spark disables whole-stage code generation beyond
    about 100 aggregation buffer fields; ``aggregate_columns`` does not have that limit.
    """
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return df.agg(F.array(*structs).alias("_rows")).select(F.inline("_rows"))


def aggregate_columns(
    df: DataFrame,
    label_cols: Sequence[str],
    values: Mapping[tuple[str, ...], Column],
    aggs: Mapping[str, Column],
    **shared: Column,
) -> DataFrame:
    """Apply the same aggregations to multiple expressions of the same type in one pass.

    Each key of ``values`` holds one string per label column. ``aggs`` refer to the expression as
    ``x`` and to ``shared`` expressions by name. A placeholder row of nulls gives every expression
    an output row even for empty input, so ``aggs`` must ignore all-null rows.
    """
    long_df = df.select(
        F.posexplode(F.array(*values.values())).alias("_value_no", "x"),
        *[expression.alias(name) for name, expression in shared.items()],
    )
    placeholders = small_table(
        df.sparkSession, [(i,) for i in range(len(values))], "_value_no int"
    )
    label_exprs = [
        F.get(constant_array(labels, "string"), "_value_no").alias(label_col)
        for label_col, labels in zip(label_cols, zip(*values), strict=True)
    ]
    return (
        long_df.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("_value_no")
        .agg(*[agg.alias(name) for name, agg in aggs.items()])
        .select(*label_exprs, *aggs)
    )
