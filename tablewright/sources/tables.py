"""Input table schemas, schema validation, and batch and streaming readers."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.sources.files import Location

_LISTING = """
    listing_no bigint, city string, listdate string, salescloseprice double, listprice double,
    assessedvaluation double, taxes double, acres double, foundationsize int,
    sqftbelowground int, sqftaboveground int, bedrooms int, bathstotal int, daysonmarket int,
    yearbuilt int, assumablemortgage string, garagedescription string,
    schooldistrictnumber string, latitude double, longitude double, associationfee double,
    pooldescription string, remarks string
"""

# Required columns for each table. Extra columns are allowed: the rating matrix has one per movie.
SCHEMAS = {
    "listings": _LISTING,
    "listing_updates": f"update_id bigint, changed_at timestamp_ntz, withdrawn boolean, {_LISTING}",
    "walk_scores": "latitude string, longitude string, walkscore int",
    "median_prices": "city string, price_year int, medianhomevalue double",
    "mortgage_reports": "report_id bigint, lender_id bigint, report_date string, rate double",
    "ratings": "userid bigint, movieid bigint, rating double, rated_at timestamp_ntz",
    "rating_lines": "line_id bigint, raw_line string",
    "ratings_wide": "user_name string",
    "movies": "movieid bigint, title string, genres string",
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_schema(df: DataFrame, schema: str, table_name: str) -> DataFrame:
    """Validate a DataFrame against a schema, reporting all mismatches in one error.

    Columns are matched case-insensitively and renamed to their declared casing.
    """
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    expected_schema = StructType.fromDDL(schema)
    errors = []
    for field in expected_schema:
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name.lower())
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif actual != expected:
            errors.append(f"{field.name} is {actual}, expected {expected}")
    if errors:
        raise SchemaError(f"Table {table_name}: " + "; ".join(errors))
    canonical_names = {name.lower(): name for name in expected_schema.names}
    return df.toDF(*[canonical_names.get(name.lower(), name) for name in df.columns])


def load_table(
    spark: SparkSession, input_dir: str, name: str, check_schema: bool = True
) -> DataFrame:
    """Read ``<input_dir>/<name>.parquet`` (file or folder) and validate any declared schema."""
    df = spark.read.parquet(f"{input_dir}/{name}.parquet")
    return (
        require_schema(df, SCHEMAS[name], name)
        if check_schema and name in SCHEMAS
        else df
    )


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table declared in ``SCHEMAS`` as a stream that ingests new files as they arrive."""
    source = Location(spark, f"{input_dir}/{name}.parquet")
    is_folder = source.is_folder()
    if not is_folder or source.size():
        # Validate the schema first, because a stream silently reads missing columns as nulls.
        load_table(spark, input_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files more than a week older than the latest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    # The file source requires a directory or glob, so match a single file with a glob.
    return reader.parquet(
        source.path if is_folder else f"{input_dir}/{{{name}}}.parquet"
    )


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of known size from a few Python rows, such as fitted statistics."""
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )


def register_views(**tables: DataFrame) -> None:
    """Register DataFrames as temporary views, replacing existing views with the same names."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
