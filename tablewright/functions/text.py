"""String expressions. Comparisons are sensitive to case, whitespace and Unicode normalization."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, col

_ELLIPSIS = "..."


def split_tokens(
    text: ColumnOrName, separator: str = ", ", regex: bool = False
) -> Column:
    """Split on a literal separator or a Java regular expression, keeping empty tokens."""
    return F.split(col(text), separator if regex else re.escape(separator))


def distinct_tokens(text: ColumnOrName, separator: str = ", ") -> Column:
    """Split a string into tokens and deduplicate them."""
    return F.array_distinct(split_tokens(text, separator))


def flag_by_pattern(
    text: ColumnOrName, rules: Mapping[str, int | str], default: int | str | None = None
) -> Column:
    """Return the value for the first matching SQL ``LIKE`` pattern, or ``default`` if none."""
    flag = F.lit(default)
    for pattern, value in reversed(list(rules.items())):
        flag = F.when(col(text).like(pattern), value).otherwise(flag)
    return flag


def truncate_text(text: ColumnOrName, width: int) -> Column:
    """Truncate text to ``width`` code points for display, ending in an ellipsis if shortened."""
    if width <= len(_ELLIPSIS):
        raise ValueError(f"A width of {width} leaves no room for text")
    prefix = F.substring(col(text), 1, width - len(_ELLIPSIS))
    too_long = F.length(col(text)) > width
    return F.when(too_long, F.concat(prefix, F.lit(_ELLIPSIS))).otherwise(col(text))
