"""Numeric expressions that return null for invalid input instead of failing the job."""

import math
from collections.abc import Iterable, Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, col

# The subsequent cast rejects the remaining cases, such as multiple decimal points or no digits.
_PLAIN_DECIMAL = r"\A *[+-]?[0-9.]+ *\z"


def finite(value: ColumnOrName) -> Column:
    """Cast the value to double, replacing NaN and infinities with null."""
    # x % inf is x for finite x and NaN otherwise. Unlike a CASE expression, this references the
    # value only once, so nested calls do not evaluate it repeatedly.
    return F.nanvl(col(value).cast("double") % math.inf, F.lit(None))


def is_positive(value: ColumnOrName) -> Column:
    """Check whether the value is finite and positive. Null input returns null.

    Spark orders NaN above infinity, so two comparisons suffice and allow predicate pushdown.
    """
    return (col(value) > 0.0) & (col(value) < math.inf)


def is_missing(value: ColumnOrName) -> Column:
    """Check whether the value is null or NaN."""
    return col(value).isNull() | F.isnan(col(value))


def first_non_missing(*values: ColumnOrName) -> Column:
    """Return the first value that is neither null nor NaN."""
    return F.coalesce(*[F.when(~is_missing(value), col(value)) for value in values])


def natural_log(value: ColumnOrName) -> Column:
    """Return the natural logarithm of a positive finite number, or null otherwise."""
    return F.log(finite(value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two finite numbers, returning null on division by zero."""
    return finite(F.try_divide(col(numerator), finite(denominator)))


def rate_per(count: ColumnOrName, size: ColumnOrName, unit: float = 1000) -> Column:
    """Return ``count`` per ``unit`` of ``size``, such as baths per 1,000 square feet."""
    return safe_divide(count, col(size) / unit)


def linear_combination(
    terms: Iterable[tuple[float, ColumnOrName]], offset: float = 0
) -> Column:
    """Return the weighted sum of ``(weight, value)`` terms plus ``offset``.

    The result is null if any value is null. Integer weights keep integer columns exact and widen
    them to 64 bits to avoid overflow.
    """

    def to_wide_literal(number: float) -> Column:
        return F.lit(number).cast("long" if isinstance(number, int) else "double")

    return sum(
        (to_wide_literal(weight) * col(value) for weight, value in terms),
        to_wide_literal(offset),
    )


def to_double(text: ColumnOrName) -> Column:
    """Parse a plain, optionally signed decimal, ignoring surrounding spaces.

    Anything else returns null, including strings a cast would accept: ``1e3``, ``NaN``, ``2d``.
    """
    return finite(F.when(col(text).rlike(_PLAIN_DECIMAL), col(text)).try_cast("double"))


def round_to(value: ColumnOrName, digits: int = 0) -> Column:
    """Round a finite number half away from zero, based on its shortest decimal representation."""
    return F.round(finite(value), digits)


def binarize(value: ColumnOrName, threshold: float) -> Column:
    """Return 1 if the value is strictly above the threshold, else 0 (including null and NaN)."""
    return F.when(first_non_missing(value) > threshold, 1).otherwise(0)


def bucketize(
    value: ColumnOrName,
    splits: Sequence[float],
    invalid: Literal["error", "null"] = "error",
) -> Column:
    """Return the index of the value's ``[low, high)`` bucket between adjacent splits.

    The last bucket includes its upper bound, and duplicate splits create an empty bucket. Nulls
    are preserved. NaN and out-of-range values fail the job, or become null with ``invalid="null"``.
    """
    if len(splits) < 2 or list(splits) != sorted(splits):
        raise ValueError("Buckets need at least two splits, in ascending order")
    if invalid not in ("error", "null"):
        raise ValueError(f"invalid must be 'error' or 'null', not {invalid!r}")
    column = col(value)
    bucket_index = sum(
        ((column >= split).cast("int") for split in splits[1:-1]), F.lit(0)
    )
    bucket = F.when(column.between(splits[0], splits[-1]), bucket_index)
    if invalid == "null":
        return bucket
    error_message = F.concat(F.lit("No bucket holds "), column.cast("string"))
    return bucket.when(column.isNotNull(), F.raise_error(error_message))
