"""Helpers for column names that contain dots or spaces, or differ only by case."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """Quote an identifier so that Spark treats its dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def col(value: ColumnOrName) -> Column:
    """Return the column with this literal name, or the given expression unchanged."""
    return F.col(quote_identifier(value)) if isinstance(value, str) else value


def validate_new_column_names(df: DataFrame, names: Iterable[str]) -> None:
    """Raise if a name would silently overwrite a column. Ignores case, as Spark does."""
    used_names = {name.lower() for name in df.columns}
    for name in names:
        if name.lower() in used_names:
            raise ValueError(f"Column name {name!r} is already in use")
        used_names.add(name.lower())


def make_unique_column_names(
    labels: Iterable[str], prefix: str, taken: Iterable[str] = ()
) -> list[str]:
    """Sanitize free-text labels into column names that are unique, ignoring case."""
    used_names = {name.lower() for name in taken}
    names = []
    for label in labels:
        base_name = prefix + (
            re.sub(r"[^a-z0-9]+", "_", label.lower()).strip("_") or "blank"
        )
        name, suffix = base_name, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name.lower())
        names.append(name)
    return names
