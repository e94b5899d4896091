"""Byte-level BPE primitives: vocabulary parsing, pre-tokenization and merging."""

import heapq
import json
import re
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tablewright.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)

# Longer words are rare; they are excluded from the lexicon and merged individually.
MAX_SHORT_WORD_BYTES = 64
# Suffixes that form a single word with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_LETTER, _NUMBER, _OTHER, _SPACE = range(4)


class Vocabulary(NamedTuple):
    """Id-to-token and byte-to-id lookup tables, plus the merge rules in rank order."""

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    pairs: pd.Index
    merged_ids: np.ndarray
    added: dict[bytes, int]


def parse_vocabulary(content: bytes) -> Vocabulary:
    """Parse a tokenizer JSON file, raising ``ValueError`` unless it is plain byte-level BPE."""
    spec = json.loads(content)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported))
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]
        )
    ):
        raise ValueError(
            "Only byte-level BPE without normaliser, affixes or dropout is supported"
        )

    # The file stores visible bytes as themselves and remaps the rest to code points from U+0100.
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    alphabet = [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]
    char_to_byte = {ord(character): byte for byte, character in enumerate(alphabet)}
    ids = model["vocab"]
    added = {token["content"].encode(): token["id"] for token in spec["added_tokens"]}
    tokens = {
        i: token.translate(char_to_byte).encode("latin-1") for token, i in ids.items()
    }
    tokens |= {i: token for token, i in added.items()}
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    return Vocabulary(
        pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.binary()),
        np.array([ids[character] for character in alphabet]),
        pd.Index([ids[left] << 32 | ids[right] for left, right in merges], np.int64),
        np.array([ids[left + right] for left, right in merges], np.int64),
        added,
    )


class WordSplitter:
    """Pre-tokenizer that splits texts into words. BPE merges never cross word boundaries.

    A word is a run of letters, of numbers or of other symbols, with an optional leading space;
    a contraction; a run of whitespace; or an added token.
    """

    def __init__(self, added: Iterable[bytes]):
        longest_first = sorted(added, key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._splitter = ByteLevel(add_prefix_space=False)
        self._kinds: dict[bytes, int] = {}
        self._ascii_kinds = np.array(
            [self._kind_of(bytes([i % 128])) for i in range(256)], np.int8
        )

    def __call__(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return all words in order and each text's offset into them, ending with the total."""
        data, offsets = get_bytes_and_offsets(texts)
        added_starts, added_ends = self._find_added(data, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[np.concatenate([offsets, added_starts, added_ends])] = True
        kinds = self._kinds_of(data)
        is_start = is_boundary.copy()
        is_start[1:-1] |= kinds[1:] != kinds[:-1]

        # Split off the last character of a whitespace run; a plain space prefixes the next word.
        last_space = np.flatnonzero(
            (kinds[:-1] == _SPACE) & (kinds[1:] != _SPACE) & ~is_boundary[1:-1]
        )
        is_start[last_space[data[last_space] == ord(" ")] + 1] = False
        while (is_continuation := data[last_space] >> 6 == 0b10).any():
            last_space -= is_continuation
        is_start[last_space] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for step, byte in enumerate(suffix, start=1):
                matches = matches[~is_boundary[matches + step]]
                matches = matches[data[matches + step] == byte]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

        is_start[concat_ranges(added_starts + 1, added_ends - added_starts - 1)] = False
        starts = np.flatnonzero(is_start)
        return to_binary_array(data, starts), np.searchsorted(starts, offsets)

    def _find_added(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        spans = [
            match.span()
            for start, end in zip(offsets.tolist(), offsets[1:].tolist())
            for match in self._added.finditer(data.data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _kinds_of(self, data: np.ndarray) -> np.ndarray:
        """Return the character class for each byte of UTF-8 data."""
        kinds = self._ascii_kinds[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        offsets = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
        chars = to_binary_array(data[non_ascii], offsets).dictionary_encode()
        char_kinds = np.array(
            [self._kind_of(char) for char in chars.dictionary.to_pylist()], np.int8
        )
        kinds[non_ascii] = np.repeat(
            char_kinds[chars.indices.to_numpy()], np.diff(offsets)
        )
        return kinds

    def _kind_of(self, character: bytes) -> int:
        """Classify a character via tokenizers, whose Unicode tables may differ from Python's."""
        if character not in self._kinds:
            split = self._splitter.pre_tokenize_str
            is_same_kind = [
                len(split(sample + character.decode())) == 1 for sample in "a1!"
            ]
            self._kinds[character] = [*is_same_kind, True].index(True)
        return self._kinds[character]


def merge_words(
    vocabulary: Vocabulary, words: pa.BinaryArray
) -> tuple[np.ndarray, np.ndarray]:
    """BPE-encode non-empty words, returning all token ids in order and the count per word."""
    data, offsets = get_bytes_and_offsets(words)
    ids = vocabulary.byte_ids[data]
    lengths = np.diff(offsets)
    word_idx = lengths_to_parent_indices(lengths)
    is_short = lengths[word_idx] <= MAX_SHORT_WORD_BYTES
    results = _merge_vectorized(vocabulary, ids[is_short], word_idx[is_short])
    for i in np.flatnonzero(lengths > MAX_SHORT_WORD_BYTES):
        merged = _merge_by_heap(vocabulary, ids[offsets[i] : offsets[i + 1]].tolist())
        results.append((merged, np.full(len(merged), i)))
    ids, word_idx = map(np.concatenate, zip(*results))
    return ids[np.argsort(word_idx, kind="stable")], np.bincount(
        word_idx, minlength=len(words)
    )


def _merge_vectorized(
    vocabulary: Vocabulary, ids: np.ndarray, word_idx: np.ndarray
) -> list[tuple]:
    """Merge the leftmost lowest-rank pair of every word on each pass until no merges remain."""
    results = [(ids[:0], word_idx[:0])]
    no_merge = len(vocabulary.pairs)
    while ids.size:
        starts, lengths = find_runs(word_idx)
        ranks = vocabulary.pairs.get_indexer(ids << 32 | np.roll(ids, -1))
        ranks[ranks < 0] = ranks[starts + lengths - 1] = no_merge
        best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
        has_merge = best >> 32 < no_merge
        positions = best[has_merge] & 0xFFFFFFFF
        is_active = np.repeat(has_merge, lengths)
        results.append((ids[~is_active], word_idx[~is_active]))
        ids[positions] = vocabulary.merged_ids[ranks[positions]]
        is_active[positions + 1] = False
        ids = ids[is_active]
        word_idx = word_idx[is_active]
    return results


def _merge_by_heap(vocabulary: Vocabulary, ids: list[int | None]) -> list[int]:
    """Apply BPE merges to one long word in O(n log n) using a priority queue."""
    ids = [*ids, None]
    next_pos = list(range(1, len(ids) + 1))
    prev_pos = list(range(-1, len(ids)))
    heap = []

    def push_pair(left: int, right: int) -> None:
        if ids[left] is not None and ids[right] is not None:
            pair = ids[left] << 32 | ids[right]
            if pair in vocabulary.pairs:
                heapq.heappush(
                    heap, (vocabulary.pairs.get_loc(pair), left, ids[left], ids[right])
                )

    for pos in range(len(ids) - 1):
        push_pair(pos, pos + 1)
    while heap:
        rank, left, left_id, right_id = heapq.heappop(heap)
        right = next_pos[left]
        if ids[left] == left_id and ids[right] == right_id:
            ids[left], ids[right] = int(vocabulary.merged_ids[rank]), None
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            push_pair(prev_pos[left], left)
            push_pair(left, next_pos[left])
    return [token_id for token_id in ids if token_id is not None]
