"""Index, one-hot and multi-hot encoding of keys, categories and token lists."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import (
    ColumnOrName,
    col,
    make_unique_column_names,
    validate_new_column_names,
)
from tablewright.functions.text import distinct_tokens, split_tokens
from tablewright.functions.vectors import indicator_vector, one_hot_vector
from tablewright.operators.joins import join_lookups
from tablewright.operators.ordering import number_rows

MAX_INDEX = 2**31 - 1


@dataclass(frozen=True)
class Dictionary:
    """A lookup table that maps each of ``size`` values of ``key`` to a unique 32-bit ``index``.

    The table stays distributed and is applied with a join, so it need not fit in memory.
    """

    table: DataFrame
    key: str
    index: str
    size: int

    def encode(
        self, df: DataFrame, unknown: Literal["null", "keep", "error"] = "null"
    ) -> DataFrame:
        """Add the index column to ``df``.

        ``unknown`` controls how null and unseen keys are handled: ``"null"`` yields null,
        ``"keep"`` assigns the extra index ``size``, and ``"error"`` fails the job.
        """
        key_str = F.coalesce(col(self.key).cast("string"), F.lit("null"))
        fallbacks = {
            "null": F.lit(None),
            "keep": F.lit(self.size),
            "error": F.raise_error(F.concat(F.lit(f"Unknown {self.key}: "), key_str)),
        }
        if unknown not in fallbacks:
            raise ValueError(
                f"unknown must be one of {list(fallbacks)}, not {unknown!r}"
            )
        lookup_df = self.table.select(col(self.key), col(self.index))
        encoded_df = join_lookups(df, (lookup_df, self.key))
        return encoded_df.withColumn(
            self.index, F.coalesce(col(self.index), fallbacks[unknown])
        )

    def one_hot(
        self, df: DataFrame, output_col: str, drop_last: bool = True
    ) -> DataFrame:
        """Add the index and a sparse one-hot vector ``output_col``; both are null for unseen keys.

        ``drop_last`` encodes the last category as all zeros, which avoids collinearity with a
        linear model's intercept.
        """
        vector_size = max(self.size - 1, 0) if drop_last else self.size
        vector = one_hot_vector(self.index, vector_size)
        lookup_df = self.table.select(
            col(self.key),
            col(self.index),
            vector.alias(output_col, metadata={"ml_attr": {"num_attrs": vector_size}}),
        )
        return join_lookups(df, (lookup_df, self.key))


class MultiHot(NamedTuple):
    """A multi-hot encoded DataFrame and its token-to-column mapping, in vocabulary order."""

    table: DataFrame
    columns: dict[str, str]


def build_dictionary(
    df: DataFrame,
    key: str,
    index: str,
    order_by: Sequence[ColumnOrName],
    start: int = 0,
) -> Dictionary:
    """Index a DataFrame of distinct keys in the given order, raising on 32-bit overflow."""
    indexed_df, size = number_rows(df, order_by, index, start)
    if start + size - 1 > MAX_INDEX:
        raise OverflowError(
            f"{index} would reach {start + size - 1}, which exceeds 32 bits"
        )
    return Dictionary(
        indexed_df.withColumn(index, col(index).cast("int")), key, index, size
    )


def assign_dense_ids(df: DataFrame, key: str, index: str) -> Dictionary:
    """Assign consecutive IDs from 0 to the distinct non-null keys, in ascending order."""
    return build_dictionary(df.select(col(key)).dropna().distinct(), key, index, [key])


def index_strings(df: DataFrame, key: str, index: str) -> Dictionary:
    """Index non-null categories from 0 by descending ``n_rows``, breaking ties by code point."""
    counts = (
        df.select(col(key)).dropna().groupBy(col(key)).agg(F.count("*").alias("n_rows"))
    )
    return build_dictionary(counts, key, index, [F.desc("n_rows"), key])


def token_counts(df: DataFrame, text_col: str, separator: str = ", ") -> DataFrame:
    """Count each ``token``'s total occurrences and the number of rows that contain it."""
    # Concatenate the tokens with a deduplicated copy so that one explode yields both counts.
    is_occurrence = F.col("position") < F.col("length")
    exploded_tokens = F.posexplode(F.concat("tokens", F.array_distinct("tokens")))
    return (
        df.select(split_tokens(text_col, separator).alias("tokens"))
        .select(
            F.size("tokens").alias("length"), exploded_tokens.alias("position", "token")
        )
        .groupBy("token")
        .agg(
            F.count_if(is_occurrence).alias("n_mentions"),
            F.count_if(~is_occurrence).alias("n_rows"),
        )
    )


def fit_vocabulary(df: DataFrame, text_col: str, separator: str = ", ") -> list[str]:
    """Collect the distinct tokens, sorted by code point.

    Each token is meant to become a column, so the list is no larger than the resulting schema.
    For an unbounded vocabulary, use ``encode_token_sets``.
    """
    tokens = df.select(
        F.explode(distinct_tokens(text_col, separator)).alias("token")
    ).distinct()
    return sorted(row.token for row in tokens.collect())


def encode_token_sets(
    df: DataFrame, key: str, tokens_col: str, output_col: str
) -> tuple[DataFrame, Dictionary]:
    """Encode the array column ``tokens_col`` as a sparse binary vector in ``output_col``.

    ``key`` must be unique. Also returns the token dictionary, indexed by descending document
    frequency. The dictionary stays distributed, so the vocabulary need not fit in memory.
    """
    validate_new_column_names(df, [output_col])
    tokens = df.select(col(key), F.explode(F.array_distinct(col(tokens_col)))).toDF(
        "_key", "token"
    )
    dictionary = index_strings(tokens, "token", "position")
    indices = (
        dictionary.encode(tokens)
        .groupBy("_key")
        .agg(F.sort_array(F.collect_list("position")))
    )
    vector = indicator_vector(F.coalesce("_hot", F.array()), dictionary.size)
    vector = vector.alias(
        output_col, metadata={"ml_attr": {"num_attrs": dictionary.size}}
    )
    encoded_df = join_lookups(df, (indices.toDF(key, "_hot"), key))
    return encoded_df.select(*map(col, df.columns), vector), dictionary


def multi_hot(
    df: DataFrame,
    text_col: str,
    prefix: str,
    separator: str = ", ",
    vocabulary: Sequence[str] | None = None,
) -> MultiHot:
    """Add a 0/1 indicator column per token without shuffling rows. Null text yields all zeros."""
    if vocabulary is None:
        vocabulary = fit_vocabulary(df, text_col, separator)
    columns = dict(
        zip(vocabulary, make_unique_column_names(vocabulary, prefix, df.columns))
    )
    flags = {
        name: F.array_contains("_tokens", token).cast("int")
        for token, name in columns.items()
    }
    tokens = F.coalesce(split_tokens(text_col, separator), F.array())
    return MultiHot(
        df.withColumn("_tokens", tokens).withColumns(flags).drop("_tokens"), columns
    )
