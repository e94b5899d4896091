"""Expressions over arrays and MLlib vectors."""

import json
from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.names import ColumnOrName, col, quote_identifier

_SPARSE_VECTOR_TAG = 0


def constant_array(values: Sequence[float | str | None], element_type: str) -> Column:
    """Build a constant array that is sent to Spark as a single literal, regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def dot(left: str, right: str, length: int) -> Column:
    """Return the double-precision dot product of two array columns, or null if either is null.

    The sum is unrolled because ``zip_with`` and ``aggregate`` do not support codegen.
    """
    terms = [
        f"double({quote_identifier(left)}[{i}]) * {quote_identifier(right)}[{i}]"
        for i in range(length)
    ]
    return F.expr(" + ".join(terms))


def one_hot_vector(index: ColumnOrName, size: int) -> Column:
    """One-hot encode ``index`` as a sparse MLlib vector.

    An index of ``size`` or more returns the zero vector, and a null index returns null.

    ``OneHotEncoder`` rejects nulls and single-category input, and stores every category name in
    the query plan. Deserializing the vector from its struct representation avoids these limits.
    """
    position = col(index).cast("int")
    indices = F.when(position < size, F.array(position)).when(
        position >= size, F.array()
    )
    return indicator_vector(indices, size)


def indicator_vector(indices: ColumnOrName, size: int) -> Column:
    """Build a sparse MLlib vector with 1 at each of the ascending ``indices``, preserving nulls."""
    vector_struct = F.struct(
        F.lit(_SPARSE_VECTOR_TAG).alias("type"),
        F.lit(size).alias("size"),
        col(indices).alias("indices"),
        F.array_repeat(F.lit(1.0), F.array_size(col(indices))).alias("values"),
    )
    vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
    vector = F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
    return F.when(col(indices).isNotNull(), vector)
