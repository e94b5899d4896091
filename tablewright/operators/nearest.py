"""Geospatial nearest-neighbour join within a maximum distance."""

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import col
from tablewright.operators.joins import COORDINATES, build_group_lookup, left_join
from tablewright.sources.scratch import materialize

EARTH_RADIUS_M = 6_371_000
_N_SEARCHES, _WIDENING = 4, 5


def join_nearest(
    left: DataFrame,
    right: DataFrame,
    value_col: str,
    max_distance_m: int = 1_000,
    coordinates: Sequence[str] = COORDINATES,
) -> DataFrame:
    """Add ``value_col`` and ``distance_m`` for the nearest right row with a non-null value.

    Uses great-circle distance rounded to metres, breaking ties by highest value. Both columns are
    null if the coordinates are invalid or there is no match within ``max_distance_m``.

    Points are joined on 3D grid cells, which avoids discontinuities at the poles and the
    antimeridian. The search radius starts at a few metres and expands only for unmatched points,
    so dense areas such as city centres are not searched at the full radius.
    """
    latitude, longitude = map(col, coordinates)
    is_valid = latitude.between(-90, 90) & longitude.between(-180, 180)
    point = _to_cartesian(latitude, longitude)
    valid_df = right.filter(is_valid & col(value_col).isNotNull())
    max_value = F.max(col(value_col))
    candidates = build_group_lookup(valid_df, coordinates, max_value.alias("_value"))
    candidates = candidates.select(point.alias("_there"), "_value")
    unmatched_df = materialize(
        left.filter(is_valid).select(latitude, longitude).distinct()
    )

    left_xyz = F.col("_here")
    right_xyz = F.col("_there")
    chord = F.sqrt(sum((left_xyz[axis] - right_xyz[axis]) ** 2 for axis in range(3)))
    distance_m = (
        2 * EARTH_RADIUS_M * F.asin(F.least(chord / (2 * EARTH_RADIUS_M), F.lit(1.0)))
    )
    matches = []
    for level in reversed(range(_N_SEARCHES)):
        radius_m = max_distance_m // _WIDENING**level
        # At this cell size, the search sphere overlaps at most two cells along each axis.
        cell_size = 2 * (radius_m + 1)
        cells = [
            _cell(left_xyz, cell_size, corner)
            for corner in product((-0.5, 0.5), repeat=3)
        ]
        pairs = (
            unmatched_df.withColumn("_here", point)
            .withColumn("_cell", F.explode(F.array(*cells)))
            .join(
                candidates.withColumn("_cell", _cell(right_xyz, cell_size, (0, 0, 0))),
                "_cell",
            )
            .withColumn("_closeness", -F.round(distance_m).cast("int"))
            .filter(F.col("_closeness") >= -radius_m)
        )
        best_match = F.max(F.struct("_closeness", "_value")).alias("_best")
        matches.append(build_group_lookup(pairs, coordinates, best_match))
        unmatched_df = unmatched_df.join(matches[-1], list(coordinates), "left_anti")
    nearest_df = reduce(DataFrame.union, matches).select(
        latitude,
        longitude,
        F.col("_best._value").alias(value_col),
        (-F.col("_best._closeness")).alias("distance_m"),
    )
    return left_join(left, nearest_df, coordinates)


def _to_cartesian(latitude: Column, longitude: Column) -> Column:
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    unit_vector = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return F.array(*[EARTH_RADIUS_M * component for component in unit_vector])


def _cell(point: Column, cell_size: int, offsets: Sequence[float]) -> Column:
    return F.xxhash64(
        *[F.floor(point[i] / cell_size + offset) for i, offset in enumerate(offsets)]
    )
