"""Exact token counts, without materializing the tokens of a whole text.

Texts are split at boundaries that no token crosses, so a text's count is the sum over its pieces.
Most pieces are recurring words, so each task caches their counts. Cache misses go to the tokenizer
in batches of roughly equal byte size, and only the token counts are kept.
"""

import json
import os
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablewright.functions.names import ColumnOrName
from tablewright.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    slices_by_size,
)
from tablewright.llm.text import ChunkFunction, map_texts, sanitize_text
from tablewright.llm.tokenizer_files import read_tokenizer_file

BATCH_BYTES = 64 << 10
_MAX_CACHE_BYTES = 64 << 20
_CACHE_ENTRY_BYTES = 100
# Non-ASCII whitespace, zero-width characters and the SentencePiece space marker.
_UNICODE_WHITESPACE = (
    *(
        0x85,
        0xA0,
        0x1680,
        0x180E,
        *range(0x2000, 0x2010),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
    ),
    *(0x2581, 0x3000, 0xFEFF),
)
_PROBE_TEXTS = [
    "It's one of the 2,024 tests; in the end  so we'll see: naïve 東京 (a) -- to be done. ",
    "one\nword\n2024\na\nline",
    "It ends.\nDoes it?\n晴れ。\n(a)\n's",
]

TokenCountFunction = Callable[[list[str]], list[int]]


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    text: ColumnOrName = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add each text's UTF-8 size as ``n_bytes`` and its ``n_tokens``, excluding BOS and EOS tokens.

    ``tokenizer`` is the path to a ``.json`` file of the tokenizers library or a SentencePiece
    ``.model``. It is rejected if its tokens can span a space between two words. If its tokens also
    end at line breaks, texts are split there too, which handles lists and scripts without spaces.

    Null or empty text counts as 0. Truncation and padding settings in the file are ignored. All
    rows are preserved, including duplicates; existing columns with these names are replaced.
    """
    load = _load_sentencepiece if tokenizer.endswith(".model") else _load_tokenizers
    content = read_tokenizer_file(tokenizer)
    count_text_tokens, count_piece_tokens, prefix = load(content)

    def split_preserves_counts(at_line_breaks: bool) -> bool:
        counter = _PieceCounter(count_piece_tokens, prefix, at_line_breaks, batch_bytes)
        return counter(pa.array(_PROBE_TEXTS)).to_pylist() == count_text_tokens(
            _PROBE_TEXTS
        )

    if not split_preserves_counts(at_line_breaks=False):
        raise ValueError(
            f"The tokens of {tokenizer} do not end at the spaces between words"
        )
    broadcast_content = docs.sparkSession.sparkContext.broadcast(content)
    # A tokenizer that prepends a space to every text needs every piece to start with one.
    at_line_breaks = not prefix and split_preserves_counts(at_line_breaks=True)
    counter_factory = partial(
        _make_counter, load, broadcast_content, at_line_breaks, batch_bytes
    )
    n_bytes = F.octet_length(sanitize_text(text)).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": map_texts(text, counter_factory, "long")}
    )


def find_safe_split_offsets(
    data: np.ndarray, offsets: np.ndarray, at_line_breaks: bool
) -> np.ndarray:
    """Return the offsets of text boundaries and of isolated spaces (and optionally line breaks)."""
    is_split = np.zeros(len(data) + 1, bool)
    is_split[offsets] = True
    is_separator = (data == ord(" ")) | ((data == ord("\n")) & at_line_breaks)
    is_whitespace = _whitespace_mask(data)
    is_split[1:-2] |= is_separator[1:-1] & ~(
        is_whitespace[:-2] | is_whitespace[2:] | is_split[2:-1]
    )
    return np.flatnonzero(is_split)


def _whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to a control or whitespace character."""
    is_whitespace = data <= ord(" ")
    lead_offsets = np.flatnonzero(data >= 0xC0)
    sequence_bytes = [data.take(lead_offsets + i, mode="clip") for i in range(3)]
    for encoded in (chr(code_point).encode() for code_point in _UNICODE_WHITESPACE):
        starts = lead_offsets[
            np.all(
                [actual == byte for actual, byte in zip(sequence_bytes, encoded)],
                axis=0,
            )
        ]
        is_whitespace[starts[:, None] + np.arange(len(encoded))] = True
    return is_whitespace


class _PieceCounter:
    """Counts tokens in chunks of texts, using a bounded cache of per-piece counts."""

    def __init__(
        self,
        count_fn: TokenCountFunction,
        prefix: str,
        at_line_breaks: bool,
        batch_bytes: int,
    ):
        self._lengths, self._opener = count_fn, prefix
        self._at_line_breaks = at_line_breaks
        self._batch_bytes = batch_bytes
        self._known: dict[bytes, int] = {}
        self._known_bytes = 0

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._opener:
            texts = pc.utf8_replace_slice(texts, 0, 0, self._opener)
        data, offsets = get_bytes_and_offsets(texts)
        split_offsets = find_safe_split_offsets(data, offsets, self._at_line_breaks)
        pieces = to_binary_array(data, split_offsets).dictionary_encode()
        counts = self._count(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        cumulative_counts = lengths_to_offsets(counts[pieces.indices.to_numpy()])
        return pa.array(
            np.diff(cumulative_counts[np.searchsorted(split_offsets, offsets)])
        )

    def _count(self, pieces: list[bytes]) -> np.ndarray:
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        uncached = [piece for piece in pieces if piece not in self._known]
        sizes = np.fromiter(map(len, uncached), np.int64, len(uncached))
        for batch in slices_by_size(sizes, self._batch_bytes):
            self._known.update(
                zip(
                    uncached[batch],
                    self._lengths(list(map(bytes.decode, uncached[batch]))),
                )
            )
        self._known_bytes += sizes.sum() + _CACHE_ENTRY_BYTES * len(uncached)
        return np.fromiter(map(self._known.get, pieces), np.int64, len(pieces))


def _make_counter(
    load: Callable, content: Broadcast, at_line_breaks: bool, batch_bytes: int
) -> ChunkFunction:
    # Spark gives a task one core, but the library defaults to one thread per core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    _, count_piece_tokens, prefix = load(content.value)
    return _PieceCounter(count_piece_tokens, prefix, at_line_breaks, batch_bytes)


def _load_tokenizers(
    content: bytes,
) -> tuple[TokenCountFunction, TokenCountFunction, str]:
    """Return token counters for whole texts and for pieces, and the prefix to add to each text."""
    if any(
        " " in token["content"] or token["rstrip"]
        for token in json.loads(content)["added_tokens"]
    ):
        raise ValueError(
            "Added tokens that hold or swallow a space cannot be counted in pieces"
        )
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def get_token_counts(texts: list[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    return get_token_counts, get_token_counts, ""


def _load_sentencepiece(
    content: bytes,
) -> tuple[TokenCountFunction, TokenCountFunction, str]:
    """Return the text counter, piece counter and text prefix for a SentencePiece model.

    SentencePiece prepends a space to its input, so each piece's leading space is stripped first.
    """
    processor = SentencePieceProcessor(model_proto=content)

    def get_token_counts(texts: list[str]) -> list[int]:
        return list(map(len, processor.encode(texts, num_threads=1)))

    return (
        get_token_counts,
        lambda pieces: get_token_counts([piece[1:] for piece in pieces]),
        " ",
    )
