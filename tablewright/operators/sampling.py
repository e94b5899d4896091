"""Random sampling, dataset splits and fold assignment.

With keys, a row's assignment depends only on its key and the seed. Without keys, rows are sampled
independently, including duplicates, and results are reproducible for the same files and settings.

Use different seeds for samples, splits and folds over the same keys, or they will be correlated.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.hashing import digest_to_uniform, is_in_sample, key_digest
from tablewright.functions.names import validate_new_column_names
from tablewright.sources.scratch import materialize


def is_sampled(keys: Sequence[str], fraction: float, seed: int) -> Column:
    """Return a predicate that selects each key independently with probability ``fraction``."""
    return is_in_sample(key_digest(keys, seed), _validate_fraction(fraction))


def assign_fold(keys: Sequence[str], n_folds: int, seed: int) -> Column:
    """Hash each key to a zero-based fold index."""
    return F.floor(digest_to_uniform(key_digest(keys, seed)) * n_folds).cast("int")


def sample_rows(
    df: DataFrame,
    fraction: float = 0.5,
    seed: int = 42,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Sample without replacement. Rows with the same ``keys`` are kept or dropped together."""
    if not keys:
        return df.sample(fraction=_validate_fraction(fraction), seed=seed)
    return df.filter(is_sampled(keys, fraction, seed))


def split_rows(
    df: DataFrame,
    weights: Sequence[float] = (0.8, 0.2),
    seed: int = 42,
    keys: Sequence[str] | None = None,
) -> list[DataFrame]:
    """Assign each row to exactly one split. Rows with the same ``keys`` go to the same split."""
    if min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(
            "Weights must not be negative, and at least one must be positive"
        )
    if not keys:
        # Materialize first: splits are evaluated separately and must see identical partitions.
        return materialize(df).randomSplit(list(map(float, weights)), seed)
    digest = key_digest(keys, seed)
    bounds = list(accumulate(weights, initial=0.0))
    below_bound = [is_in_sample(digest, bound / bounds[-1]) for bound in bounds]
    return [
        df.filter(below_end & ~below_start)
        for below_start, below_end in pairwise(below_bound)
    ]


def add_random_flags(
    df: DataFrame, flags: Mapping[str, tuple[float, int]]
) -> DataFrame:
    """Add independent random boolean columns to a DataFrame that has no key.

    ``flags`` maps each column name to ``(fraction, seed)``. The result is materialized so that all
    downstream queries see the same values.
    """
    validate_new_column_names(df, flags)
    flag_cols = {
        name: F.rand(crc32(f"{name}:{seed}".encode()) << 24)
        < _validate_fraction(fraction)
        for name, (fraction, seed) in flags.items()
    }
    return materialize(df.withColumns(flag_cols))


def _validate_fraction(fraction: float) -> float:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction lies from 0 to 1, unlike {fraction}")
    return float(fraction)
