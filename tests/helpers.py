"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Container, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Literal
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tablewright.recommender.model import FactorModel
from tablewright.sources.files import Location
from tablewright.sources.tables import SCHEMAS, small_table


class Stop(Exception):
    """Raised to simulate a job being killed."""


def table(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    return small_table(spark, rows, schema)


def values(spark: SparkSession, data_type: str, *items) -> DataFrame:
    """Create a DataFrame with the single column ``x``."""
    return small_table(spark, [(item,) for item in items], f"x {data_type}")


def run_sql(input_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            if path.exists():
                connection.from_arrow(pq.read_table(path)).create(name)
        return connection.sql(query).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples in a deterministic order that ignores small floating-point errors."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*[column.to_pylist() for column in table.columns])

    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(map(tuple, table), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two tables are equal within a floating-point tolerance, ignoring row order."""

    def approx_equal(a, b) -> bool:
        if isinstance(a, list) and isinstance(b, list):
            return len(a) == len(b) and all(map(approx_equal, a, b))
        if isinstance(a, float) and isinstance(b, float):
            both_nan = math.isnan(a) and math.isnan(b)
            return both_nan or math.isclose(
                a, b, rel_tol=tolerance, abs_tol=tolerance / 1000
            )
        return a == b

    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or approx_equal(
            list(actual_row), list(expected_row)
        ), f"{actual_row}, expected {expected_row}"


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def finished_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    context, stages = spark._jsc.sc(), []
    first_stage_id = context.dagScheduler().nextStageId()
    yield stages
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stages.append(context.statusStore().lastStageAttempt(stage_id))


@contextmanager
def stopping(moment: Literal["before", "after"], note: str = "") -> Iterator[None]:
    """Simulate a crash just before or after committing a snapshot whose metadata contains ``note``."""
    original_create = Location.create

    def create_with_failure(location: Location, text: str) -> None:
        if moment == "after" or note not in text:
            original_create(location, text)
        if note in text:
            raise Stop

    with patch.object(Location, "create", create_with_failure):
        yield


def collect_factors(model: FactorModel) -> tuple[dict, dict]:
    """Return the user and movie factor vectors, keyed by ID."""
    factor_tables = model.users, model.movies
    return tuple(
        {key: vector for key, _, vector in to_sorted_rows(factors)}
        for factors in factor_tables
    )


def compute_loss(
    ratings: Iterable[tuple],
    user_factors: dict,
    movie_factors: dict,
    reg_param: float = 0.1,
) -> float:
    """Compute the training loss: L2-regularised squared error summed over all ratings."""
    return sum(
        (rating - np.dot(user_factors[user], movie_factors[movie])) ** 2
        + reg_param
        * (np.square(user_factors[user]).sum() + np.square(movie_factors[movie]).sum())
        for user, movie, rating in ratings
    )


def brute_force_top_k(
    queries: dict, candidates: dict, k: int, excluded_pairs: Container = ()
) -> list[tuple]:
    """Return each query's top-k (query, rank, candidate, score) rows by scoring all eligible pairs."""
    rows = []
    for query_id, query_vector in queries.items():
        scores = {
            candidate_id: sum(a * b for a, b in zip(query_vector, candidate_vector))
            for candidate_id, candidate_vector in candidates.items()
            if (query_id, candidate_id) not in excluded_pairs
        }
        top_k = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:k]
        rows += [(query_id, rank, *entry) for rank, entry in enumerate(top_k, start=1)]
    return rows
