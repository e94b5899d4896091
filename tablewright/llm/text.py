"""Utilities for processing texts with NumPy in size-bounded chunks and splitting them into words."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, col
from tablewright.llm.arrays import (
    get_bytes_and_offsets,
    concat_ranges,
    splitmix64,
    slices_by_size,
)

WORD = r"[^\x20\x09-\x0D]+"
# Intermediate arrays use tens of times as much memory as the chunk itself.
CHUNK_BYTES = 2 << 20
_ROW_BYTES = 64
# Spark's default batch limit is 64 MB, and every running task holds several times that off-heap.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "3800k"}

ChunkFunction = Callable[[pa.Array], pa.Array]


class Words(NamedTuple):
    """The dictionary-encoded words of a chunk of texts, in order, with a word count per text."""

    ids: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray


def configure_small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit, unless it is already set explicitly."""
    for name, value in SMALL_BATCH_CONF.items():
        spark.conf.set(name, spark.conf.get(name, value))


def sanitize_text(column: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(col(column).cast("string")), F.lit(""))


def word_count(column: ColumnOrName) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(sanitize_text(column), F.lit(WORD)).cast("long")


def extract_host(url: ColumnOrName) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    host = F.regexp_extract(
        col(url), r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def text_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slice an array without nulls into chunks of about ``chunk_bytes``, never splitting a text."""
    return slices_by_size(pc.binary_length(texts).to_numpy() + _ROW_BYTES, chunk_bytes)


def map_texts(
    text: ColumnOrName, make_chunk_fn: Callable[[], ChunkFunction], result_type: str
) -> Column:
    """Map a function over chunks of a text column; ``make_chunk_fn`` creates it once per task."""

    @F.arrow_udf(result_type)
    def map_text_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_fn = make_chunk_fn()
        for texts in batches:
            for row_slice in text_slices(texts):
                yield chunk_fn(texts[row_slice])

    return map_text_chunks(sanitize_text(text))


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    counts = pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    return Words(encoded.indices.to_numpy(), encoded.dictionary, counts)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text that is deterministic across processes."""
    data, offsets = get_bytes_and_offsets(texts)
    byte_positions = concat_ranges(np.zeros(len(texts), np.int64), np.diff(offsets))
    prefix_sums = np.cumulative_sum(
        splitmix64(byte_positions << 8 | data), include_initial=True
    )
    return splitmix64(np.diff(prefix_sums[offsets]))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` well-mixed hashes, indexed by start position."""
    n_windows = max(0, len(hashes) - width + 1)
    combined = hashes[:n_windows].copy()
    for shift in range(1, width):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += hashes[shift : shift + n_windows]
    return combined
