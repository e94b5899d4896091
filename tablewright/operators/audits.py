"""Auditing the cardinality of a left join without executing it.

Both sides are counted per join key in one aggregation and the counts are multiplied, so the cost of
an audit does not depend on the join's fan-out.

Of an audit's ``n_left`` rows, ``n_unmatched`` have no match, ``n_single`` one and ``n_multiplied``
several, up to ``max_matches``. Of the ``n_joined`` rows, ``n_with_value`` are non-null in the
``fetched`` column and ``n_null_value`` are null, because there is no match or the match is null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import col
from tablewright.functions.numeric import round_to
from tablewright.functions.statistics import total
from tablewright.operators.joins import COORDINATES, numeric_coordinates
from tablewright.sources.tables import small_table


def audit_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], fetched: str | None = None
) -> DataFrame:
    """Audit a single join and return one row of metrics."""
    return audit_key_sets(left, right, {"given": on}, fetched).drop("key_set")


def audit_key_sets(
    left: DataFrame,
    right: DataFrame,
    key_sets: Mapping[str, Sequence[str]],
    fetched: str | None = None,
) -> DataFrame:
    """Audit several sets of join keys in one scan, returning one row per ``key_set``."""
    variants = {
        label: {name: col(name) for name in on} for label, on in key_sets.items()
    }
    return _audit(left, right, "key_set", variants, fetched)


def audit_precisions(
    left: DataFrame,
    right: DataFrame,
    precisions: Sequence[int],
    coordinates: Sequence[str] = COORDINATES,
) -> DataFrame:
    """Audit a coordinate join with both sides rounded to each ``n_digits``, in one scan."""
    variants = {
        n: {name: round_to(name, n) for name in coordinates} for n in precisions
    }
    left, right = (
        numeric_coordinates(side, None, coordinates) for side in (left, right)
    )
    return _audit(left, right, "n_digits", variants, None)


def audit_rounding(
    left: DataFrame, right: DataFrame, digits: int, fetched: str | None = None
) -> DataFrame:
    """Audit a coordinate join and two naive alternatives in one scan, one row per ``variant``.

    The left side is either ``rounded`` to the right side's precision, ``unrounded``, or rounded
    but joined on ``longitude`` only.
    """
    exact_keys = {name: col(name) for name in COORDINATES}
    rounded_keys = {name: round_to(name, digits) for name in COORDINATES}

    def build_variants(keys: Mapping[str, Column]) -> dict:
        return {
            "rounded": keys,
            "unrounded": exact_keys,
            "longitude": {"longitude": keys["longitude"]},
        }

    return _audit(
        left,
        right,
        "variant",
        build_variants(rounded_keys),
        fetched,
        build_variants(exact_keys),
    )


def _audit(
    left: DataFrame,
    right: DataFrame,
    variant_col: str,
    variants: Mapping[str | int, Mapping[str, Column]],
    fetched: str | None,
    right_variants: Mapping[str | int, Mapping[str, Column]] | None = None,
) -> DataFrame:
    """Compute audit metrics for each variant, a named set of join key expressions."""
    key_names = sorted({name for keys in variants.values() for name in keys})

    def explode_keys(side_variants: Mapping[str | int, Mapping[str, Column]]) -> Column:
        keys = [
            [exprs.get(n, F.lit(None)).alias(n) for n in key_names]
            for exprs in side_variants.values()
        ]
        key_structs = [
            F.struct(F.lit(i).alias("_variant"), *key) for i, key in enumerate(keys)
        ]
        return F.inline(F.array(*key_structs))

    has_value = col(fetched).isNotNull() if fetched else F.lit(True)
    variants_df = small_table(
        left.sparkSession, zip(range(len(variants))), "_variant int"
    )
    right_keys_df = right.select(
        explode_keys(right_variants or variants), has_value.alias("_filled")
    )
    key_counts_df = (
        left.select(explode_keys(variants), F.lit(True).alias("_is_left"))
        .unionByName(right_keys_df, allowMissingColumns=True)
        .unionByName(variants_df, allowMissingColumns=True)
        .groupBy("_variant", *map(col, key_names))
        .agg(
            F.count("_is_left").alias("_rows"),
            F.count("_filled").alias("_matches"),
            F.count_if("_filled").alias("_values"),
        )
    )

    n_key_columns = F.get(F.lit([len(keys) for keys in variants.values()]), "_variant")
    can_match = (
        sum(col(name).isNotNull().cast("int") for name in key_names) == n_key_columns
    )
    n_left = F.col("_rows")
    n_matches = F.when(can_match & (n_left > 0), F.col("_matches")).otherwise(0)
    n_joined = total(n_left * F.greatest(n_matches, F.lit(1)))
    n_with_value = total(F.when(can_match, n_left * F.col("_values")))
    return key_counts_df.groupBy(
        F.get(F.lit(list(variants)), "_variant").alias(variant_col)
    ).agg(
        total(n_left).alias("n_left"),
        total(F.when(n_matches == 0, n_left)).alias("n_unmatched"),
        total(F.when(n_matches == 1, n_left)).alias("n_single"),
        total(F.when(n_matches > 1, n_left)).alias("n_multiplied"),
        F.max(n_matches).alias("max_matches"),
        n_joined.alias("n_joined"),
        n_with_value.alias("n_with_value"),
        (n_joined - n_with_value).alias("n_null_value"),
    )
