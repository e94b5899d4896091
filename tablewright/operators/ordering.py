"""Row numbers, running totals, lags, medians and top-k without sorting a group in a single task.

A partitioned window sends each group to one task, and an unpartitioned window sends all rows to
one task. These operators use range partitioning on the sort order instead, so a group with a
third of the rows spans a third of the partitions.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, col, validate_new_column_names
from tablewright.functions.vectors import constant_array
from tablewright.operators.joins import join_groups
from tablewright.sources.scratch import materialize

ROWS_PER_LAG_CHUNK = 4_096


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its row count."""

    rows: DataFrame
    size: int


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 0
) -> NumberedRows:
    """Assign consecutive row numbers from ``start``. ``order_by`` should have no ties.

    The sorted range partitions are materialized, so their sampled boundaries cannot change on a
    task retry. Only one summary row per partition is collected to the driver.
    """
    validate_new_column_names(df, [output_col])
    sort_cols = [col(term) for term in order_by]
    partitioned_df = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    offsets, total_rows = [], 0
    for range_id, min_id, n_rows in sorted(
        partitioned_df.groupBy("_range")
        .agg(F.min(col(output_col)), F.count("*"))
        .collect()
    ):
        offsets += [0] * (range_id - len(offsets)) + [start + total_rows - min_id]
        total_rows += n_rows
    offset = F.get(constant_array(offsets, "bigint"), "_range")
    return NumberedRows(
        partitioned_df.withColumn(output_col, col(output_col) + offset).drop("_range"),
        total_rows,
    )


def running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], totals: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Add cumulative sums of integer columns in global sort order, including the current row.

    ``totals`` maps each output name to the column to sum. Each range partition is summed separately
    and offset by the total of the preceding partitions; only partition totals are collected.
    """
    validate_new_column_names(df, totals)
    sort_cols = [col(term) for term in order_by]
    partitioned_df = materialize(
        df.repartitionByRange(*sort_cols).withColumn("_range", F.spark_partition_id())
    )
    sums = {
        name: F.sum(F.coalesce(col(value), F.lit(0))) for name, value in totals.items()
    }
    subtotals = {
        row[0]: row[1:]
        for row in partitioned_df.groupBy("_range").agg(*sums.values()).collect()
    }
    range_ids = range(max(subtotals, default=0) + 1)
    window = (
        Window.partitionBy("_range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns = {}
    for i, (name, agg) in enumerate(sums.items()):
        offsets = accumulate(
            (subtotals[n][i] if n in subtotals else 0 for n in range_ids), initial=0
        )
        columns[name] = agg.over(window) + F.get(
            constant_array(list(offsets), "bigint"), "_range"
        )
    return (
        partitioned_df.repartitionById(len(range_ids), "_range")
        .withColumns(columns)
        .drop("_range")
    )


def lag_columns(
    df: DataFrame,
    lags: Mapping[str, tuple[str, int]],
    order_by: Sequence[ColumnOrName],
    partition_by: Sequence[str] = (),
    rows_per_chunk: int = ROWS_PER_LAG_CHUNK,
) -> DataFrame:
    """Add lagged columns; ``lags`` maps each output name to ``(column, offset)``.

    The sorted rows are split into equal-sized chunks, each overlapping the end of the previous
    chunk. This bounds the size of a window partition regardless of series length.
    """
    validate_new_column_names(df, lags)
    offsets = [offset for _, offset in lags.values()]
    if min(offsets) < 1:
        raise ValueError("A lag looks at least one row back")
    max_offset = max(offsets)
    chunk_size = max(rows_per_chunk, max_offset)
    primary_chunk = F.expr(f"_position div {chunk_size}")
    last_overlap_chunk = F.expr(f"(_position + {max_offset}) div {chunk_size}")
    window = Window.partitionBy("_chunk", *map(col, partition_by)).orderBy("_position")
    lag_cols = {
        name: F.lag(col(src), offset).over(window)
        for name, (src, offset) in lags.items()
    }
    return (
        number_rows(df, [*partition_by, *order_by], "_position")
        .rows.withColumn(
            "_chunk", F.explode(F.sequence(primary_chunk, last_overlap_chunk))
        )
        .withColumns(lag_cols)
        .filter(F.col("_chunk") == primary_chunk)
        .drop("_chunk", "_position")
    )


def day_gaps(
    df: DataFrame,
    date_col: str,
    tiebreaker: str,
    output_col: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous_day`` and the days since the previous row in the series (``output_col``).

    ``tiebreaker`` is a unique column that orders rows within a date. Rows with a null date are
    skipped in the series and get nulls. Only the first row of each date refers to an earlier date,
    so only the distinct dates need sorting.
    """
    validate_new_column_names(df, ["previous_day", output_col])
    group_cols = [col(name) for name in (*partition_by, date_col)]
    dates_df = (
        df.filter(col(date_col).isNotNull())
        .groupBy(*group_cols)
        .agg(F.min(col(tiebreaker)).alias("_opener"))
    )
    dates_df = lag_columns(
        dates_df, {"_day_before": (date_col, 1)}, [date_col], partition_by
    )
    is_first = col(tiebreaker) == F.col("_opener")
    return (
        join_groups(df, dates_df, [*partition_by, date_col], "left")
        .withColumn(
            "previous_day",
            F.when(is_first, F.col("_day_before")).otherwise(col(date_col)),
        )
        .withColumn(output_col, F.datediff(col(date_col), "previous_day"))
        .drop("_opener", "_day_before")
    )


def group_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``n_values`` and the exact ``median`` for each group.

    For an even count, the median is the mean of the two middle values. Spark's ``median`` holds a
    group's values in one task's memory. This range-partitions the distinct values instead, and
    sorts only the partitions that contain a group's midpoint.
    """
    group_cols = [col(key) for key in keys]
    value_counts = materialize(
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, col(value_col).alias("_value"))
        .agg(F.count("*").alias("_copies"))
        .repartitionByRange(*group_cols, "_value")
        .withColumn("_range", F.spark_partition_id())
    )

    def contains_midpoint(offset: Column, count: Column) -> Column:
        return (2 * offset <= F.col("n_values")) & (
            F.col("n_values") <= 2 * (offset + count)
        )

    group_window = Window.partitionBy(*group_cols)
    range_size = F.col("_length")
    median_ranges = (
        value_counts.groupBy(*group_cols, "_range")
        .agg(F.sum("_copies").alias("_length"))
        .withColumn("n_values", F.sum(range_size).over(group_window))
        .withColumn(
            "_before",
            F.sum(range_size).over(group_window.orderBy("_range")) - range_size,
        )
        .filter(contains_midpoint(F.col("_before"), range_size))
    )
    range_window = Window.partitionBy(*group_cols, "_range").orderBy("_value")
    frequency = F.col("_copies")
    return (
        join_groups(value_counts, median_ranges, [*keys, "_range"], "inner")
        .withColumn(
            "_before",
            F.col("_before") + F.sum(frequency).over(range_window) - frequency,
        )
        .filter(contains_midpoint(F.col("_before"), frequency))
        .groupBy(*group_cols, "n_values")
        .agg((F.min("_value") / 2 + F.max("_value") / 2).alias("median"))
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with their 1-based rank in ``place``.

    Spark applies a small limit on each input partition before the shuffle, so even a skewed group
    shuffles at most ``k`` rows per task. A limit above Spark's threshold uses a salted first pass.
    """
    validate_new_column_names(df, ["place"])
    group_cols = [col(key) for key in keys]
    sort_cols = [col(term) for term in order_by]

    def select_top_k(input_df: DataFrame, *partition_cols: Column) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        )
        return input_df.withColumn("place", rank).filter(F.col("place") <= k)

    conf = df.sparkSession.conf
    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        n_salts = int(conf.get("spark.sql.shuffle.partitions"))
        salt = F.pmod(F.xxhash64(*map(col, df.columns)), F.lit(n_salts))
        df = select_top_k(df, *group_cols, salt)
    return select_top_k(df, *group_cols)
