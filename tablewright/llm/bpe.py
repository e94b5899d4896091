"""Byte-level BPE encoding and decoding, using a lexicon to cache frequent words.

Frequent words are encoded once and compiled into a finite-state transducer (FST) file that every
executor memory-maps. Tasks look up each distinct word of a chunk and run BPE merges only on
misses, so the token ids never depend on the contents of the lexicon.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, col
from tablewright.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    slices_by_size,
)
from tablewright.llm.byte_pairs import (
    MAX_SHORT_WORD_BYTES,
    Vocabulary,
    WordSplitter,
    merge_words,
    parse_vocabulary,
)
from tablewright.llm.text import (
    CHUNK_BYTES,
    ChunkFunction,
    to_struct_array,
    map_texts,
    sanitize_text,
    text_slices,
)
from tablewright.llm.tokenizer_files import read_tokenizer_file
from tablewright.llm.transducer import Transducer, compile_transducer
from tablewright.sources.scratch import shared_folder

LEXICON_WORDS = 100_000
_MAX_WORD_COUNT_ROWS = 1_000_000


class Codec:
    """Column functions for BPE encoding and decoding that match the tokenizers library.

    Special tokens are recognised in the input but never added, and there is no truncation or
    padding. Nulls are treated as empty strings or lists, and long texts are processed in full.
    The results are column expressions, so they do not affect other columns or the row count.
    """

    def __init__(
        self, spark: SparkSession, vocabulary: Vocabulary, words: pa.BinaryArray
    ):
        ids, counts = merge_words(vocabulary, words)
        lexicon = dict(
            zip(
                words.to_pylist(),
                to_list_array(ids, lengths_to_offsets(counts)).to_pylist(),
            )
        )
        lexicon |= {token: [token_id] for token, token_id in vocabulary.added.items()}
        # Executors that start later also fetch the file, so keep it until the application exits.
        folder = shared_folder(spark).new_folder("lexicon")
        folder.remove_at_exit()
        self._vocabulary = vocabulary
        self._file_name = f"{folder.name}.fst"
        file = folder / self._file_name
        file.create(compile_transducer(lexicon))
        spark.sparkContext.addFile(file.uri())

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as an array of token ids."""
        return map_texts(
            text, partial(_Encoder, self._vocabulary, self._file_name), "array<int>"
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""
        tokens = self._vocabulary.tokens

        @F.arrow_udf("string")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
                for row_slice in slices_by_size(lengths, CHUNK_BYTES):
                    yield _decode(tokens, id_lists[row_slice])

        return decode_ids(col(ids))

    def encode_and_decode(self, text: ColumnOrName) -> Column:
        """Round-trip text in one pass, returning a struct of ``ids`` and ``decoded``."""
        make_chunk_fn = partial(_make_round_trip_fn, self._vocabulary, self._file_name)
        return map_texts(text, make_chunk_fn, "ids array<int>, decoded string")


def fit_codec(
    docs: DataFrame,
    tokenizer: str,
    text: ColumnOrName = "text",
    n_words: int = LEXICON_WORDS,
) -> Codec:
    """Build a codec from the ``n_words`` most frequent words that occur more than once.

    ``tokenizer`` is a ``.json`` file in the tokenizers library's format. Frequency ties are broken
    by byte order. Empty input gives an empty lexicon, so every word falls back to BPE merging.
    """
    vocabulary = parse_vocabulary(read_tokenizer_file(tokenizer))
    frequent_words = (
        docs.select(sanitize_text(text).alias("text"))
        .mapInArrow(
            partial(_count_words, list(vocabulary.added)), "word binary, n long"
        )
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") > 1)
        .orderBy(F.desc("n"), "word")
        .limit(n_words)
    )
    words = frequent_words.toArrow()["word"].cast(pa.binary()).combine_chunks()
    return Codec(docs.sparkSession, vocabulary, words)


class _Encoder:
    def __init__(self, vocabulary: Vocabulary, file_name: str):
        self._vocabulary = vocabulary
        self._split = WordSplitter(vocabulary.added)
        self._lexicon = Transducer(SparkFiles.get(file_name))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = self._split(texts)
        encoded = words.dictionary_encode()
        cached_ids, counts = self._lexicon.look_up(
            *get_bytes_and_offsets(encoded.dictionary)
        )
        starts = lengths_to_offsets(counts)[:-1]
        misses = np.flatnonzero(counts == 0)
        merged_ids, counts[misses] = merge_words(
            self._vocabulary, encoded.dictionary.take(misses)
        )
        starts[misses] = len(cached_ids) + lengths_to_offsets(counts[misses])[:-1]
        indices = encoded.indices.to_numpy()
        starts, counts = starts[indices], counts[indices]
        ids = np.concatenate([cached_ids, merged_ids], dtype=np.int32)[
            concat_ranges(starts, counts)
        ]
        return to_list_array(ids, lengths_to_offsets(counts)[word_offsets])


def _decode(tokens: pa.BinaryArray, id_lists: pa.ListArray) -> pa.StringArray:
    ids = id_lists.flatten()
    is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    data, offsets = get_bytes_and_offsets(
        tokens.take(pc.if_else(is_known, ids, None)).fill_null(b"")
    )
    list_offsets = lengths_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    texts = to_binary_array(data, offsets[list_offsets]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _make_round_trip_fn(vocabulary: Vocabulary, file_name: str) -> ChunkFunction:
    encode = _Encoder(vocabulary, file_name)

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = encode(texts)
        return to_struct_array(ids=ids, decoded=_decode(vocabulary.tokens, ids))

    return round_trip


def _count_words(
    added: list[bytes], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of short words, pre-aggregated across chunks in a bounded buffer."""
    split, partial_counts = WordSplitter(added), []

    def flush() -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(partial_counts).group_by("word", use_threads=False)
        partial_counts.clear()
        return (
            grouped.aggregate([("n", "sum")]).rename_columns(["word", "n"]).to_batches()
        )

    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            words, counts = split(batch["text"][row_slice])[0].value_counts().flatten()
            is_short = pc.less_equal(pc.binary_length(words), MAX_SHORT_WORD_BYTES)
            partial_counts.append(
                pa.table({"word": words, "n": counts}).filter(is_short)
            )
            if sum(map(len, partial_counts)) >= _MAX_WORD_COUNT_ROWS:
                yield from flush()
    if partial_counts:
        yield from flush()
