"""Min-max scaling and left-skew correction.

Fit and transform are separate steps, so ranges fitted on training data can be applied to test data
and new data. Fitting takes a single pass for any number of columns; transforming is a projection.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, validate_new_column_names
from tablewright.functions.numeric import finite
from tablewright.sources.tables import small_table


class ValueRange(NamedTuple):
    """The min and max of a column's finite values; both are ``None`` if there are none."""

    low: float | None
    high: float | None

    def scale(self, value: ColumnOrName, top: float = 1.0) -> Column:
        """Scale ``[low, high]`` to ``[0, top]`` without clipping; null if ``low == high``."""
        if self.low == self.high:
            return F.lit(None).cast("double")
        if math.isinf(self.high - self.low):
            return ValueRange(self.low / 2, self.high / 2).scale(finite(value) / 2, top)
        return (finite(value) - self.low) * top / (self.high - self.low)

    def percent(self, value: ColumnOrName, round_first: bool = False) -> Column:
        """Return the scaled value as an integer percentage, rounded half up.

        ``round_first`` rounds before multiplying by 100, so the lower half of the range maps to 0
        and the upper half to 100.
        """
        if round_first:
            return (F.floor(self.scale(value) + 0.5) * 100).cast("int")
        return F.floor(self.scale(value, top=100.0) + 0.5).cast("int")

    def reflect(self, value: ColumnOrName) -> Column:
        """Return ``high + 1 - value``, which turns left skew into right skew starting at 1."""
        return self._distance_to_top(value) + 1

    def reflect_inverse_log(self, value: ColumnOrName) -> Column:
        """Return ``1 / ln(reflect(value))``, or null when the value equals ``high``."""
        return F.try_divide(F.lit(1.0), F.log1p(self._distance_to_top(value)))

    def excludes(self, value: ColumnOrName) -> Column:
        """Return whether a value is out of range; null if non-finite or the range is undefined."""
        return ~finite(value).between(F.lit(self.low), F.lit(self.high))

    def _distance_to_top(self, value: ColumnOrName) -> Column:
        return F.lit(self.high).cast("double") - finite(value)


Ranges = Mapping[str, ValueRange]


def fit_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, ValueRange]:
    """Compute the min and max of each column's finite values."""
    agg_exprs = [F.array(F.min(value), F.max(value)) for value in map(finite, columns)]
    return {
        name: ValueRange(*bounds)
        for name, bounds in zip(columns, df.agg(*agg_exprs).first())
    }


def ranges_to_dataframe(spark: SparkSession, ranges: Ranges) -> DataFrame:
    """Convert fitted ranges to a DataFrame so they can be saved."""
    rows = [(name, *bounds) for name, bounds in ranges.items()]
    return small_table(
        spark, rows, "column_name string, min_value double, max_value double"
    )


def ranges_from_dataframe(df: DataFrame) -> dict[str, ValueRange]:
    """Load fitted ranges from a DataFrame created by ``ranges_to_dataframe``."""
    return {name: ValueRange(low, high) for name, low, high in df.collect()}


def scale_min_max(
    df: DataFrame,
    columns: Sequence[str],
    prefix: str = "scaled_",
    ranges: Ranges | None = None,
) -> DataFrame:
    """Add a copy of each column min-max scaled to [0, 1]; constant columns scale to null."""
    validate_new_column_names(df, [prefix + name for name in columns])
    if ranges is None:
        ranges = fit_ranges(df, columns) if columns else {}
    return df.withColumns({prefix + name: ranges[name].scale(name) for name in columns})
