"""Key-based deduplication and upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import col


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key by ``order_by``, with nulls sorting lowest.

    Uses an aggregate instead of a window, so a key with many versions is partially aggregated on
    each input partition before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    version = F.struct(*map(col, (*order_by, *other_cols)))
    latest_df = df.groupBy(*map(col, keys)).agg(F.max(version).alias("_latest"))
    return latest_df.select(*map(col, keys), "_latest.*").select(*map(col, df.columns))


def upsert_by_key(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``changes`` into ``target``, replacing all target rows with a matching key."""
    unchanged_df = target.join(changes.select(*map(col, keys)), list(keys), "left_anti")
    return unchanged_df.unionByName(changes).select(*map(col, target.columns))


def filter_newer_changes(
    changes: DataFrame, target: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the changes that insert a new key or are newer than the matching target row.

    Both inputs must have one row per key. The ``replaced`` struct holds the superseded row, or
    null for a new key. The target is first filtered to the changed keys, so that a small batch
    does not shuffle a large table.
    """
    matched_df = target.join(changes.select(*map(col, keys)), list(keys), "left_semi")
    existing_df = matched_df.select(*map(col, keys), F.struct("*").alias("replaced"))
    version = F.struct(*map(col, order_by))
    target_version = F.struct(
        *[F.col("replaced")[name].alias(name) for name in order_by]
    )
    return changes.join(existing_df, list(keys), "left").filter(
        F.col("replaced").isNull() | (version > target_version)
    )
