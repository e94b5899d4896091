"""TF-IDF vectors of word shingles, using corpus-wide document frequencies.

Texts are read once, in *blocks*. Each block emits postings for its hashed shingles, packed into one
row (a *parcel*) per hash *bucket*. Each bucket computes document frequencies and returns postings
only for shingles shared by several texts. A shingle that is frequent within a block is
pre-aggregated (*pooled*) into one posting. This avoids skew: even a passage found in a third of all
texts contributes only a few postings per block to each of its buckets.

Shingles unique to one text cannot match anything. They are collapsed into one residual feature
with their total weight, which preserves every weighted Jaccard similarity exactly.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tablewright.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
    splitmix64,
)
from tablewright.llm.text import hash_texts, hash_windows, split_words, text_slices

VECTOR_SCHEMA = "node long, digest binary, keys array<long>, weights array<long>"
BLOCK_BYTES = 4 << 20
# Weights are quantized to multiples of this, so their sums do not depend on summation order.
WEIGHT_UNIT = 2**-10

# A shingle key is its bucket id plus 40 hash bits, to distinguish the ~1M shingles in a bucket.
_KEY_BITS = 40
_KEY_PARTS = np.dtype([("rest", "V5"), ("bucket", "V3")])
_MAX_BUCKETS = 2 ** (64 - _KEY_BITS)
_MAX_UNPOOLED_TEXTS = 4
_POOLED_TEXT_ID = np.uint16(0xFFFF)
_PACKED_POSTINGS_SCHEMA = """
    bucket long, block long, keys binary, texts binary, counts binary, holders binary,
    manifest binary
"""


class _Postings(NamedTuple):
    """Columnar postings: block id, shingle key, block-local text id, term and doc frequency."""

    blocks: np.ndarray
    keys: np.ndarray
    texts: np.ndarray
    counts: np.ndarray
    holders: np.ndarray

    def take(self, rows: np.ndarray) -> "_Postings":
        return _Postings(*(column[rows] for column in self))

    def followed_by(self, other: "_Postings") -> "_Postings":
        return _Postings(*map(np.append, self, other))


def build_shingle_vectors(
    texts: DataFrame,
    n_texts: int,
    n_bytes: int,
    shingle_words: int,
    idf_smoothing: float,
    min_shared: float,
    postprocess: Callable[[pa.Table], pa.Table] = lambda vectors: vectors,
    schema: str = VECTOR_SCHEMA,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Build vectors for texts with at least ``min_shared`` of their weight in shared shingles.

    ``texts`` must have one row per distinct ``text``, with its ``digest``. A shingle's weight is
    its term frequency times ``1 + ln((s + n_texts) / (s + document frequency))``, where ``s`` is
    ``1 + idf_smoothing * n_texts``. The last feature of each vector is the residual, and ``node``
    identifies the text within this run. ``postprocess`` may add columns to each block's vectors;
    ``schema`` must declare them.
    """
    assemble = partial(
        _assemble_vectors, n_texts, 1 + idf_smoothing * n_texts, min_shared
    )
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = min(_MAX_BUCKETS, max(n_partitions, math.ceil(n_bytes / block_bytes)))
    return (
        # Sort so that a retried task produces identical blocks.
        texts.sortWithinPartitions("digest")
        .mapInArrow(
            partial(_emit_postings, shingle_words, n_buckets, block_bytes),
            _PACKED_POSTINGS_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(_find_shared_postings, _PACKED_POSTINGS_SCHEMA)
        .groupBy("block")
        .applyInArrow(lambda parcels: postprocess(assemble(parcels)), schema)
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of lowercased word shingles and the shingle count per text.

    A text with at least one word but fewer than ``width`` yields a single shingle.
    """
    words = split_words(texts)
    starts = lengths_to_offsets(np.maximum(words.counts, width))
    padded = np.zeros(starts[-1], np.uint64)
    hashes = hash_texts(pc.utf8_lower(words.vocabulary))
    padded[concat_ranges(starts[:-1], words.counts)] = hashes[words.ids]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return (
        splitmix64(hash_windows(padded, width)[concat_ranges(starts[:-1], counts)]),
        counts,
    )


def _emit_postings(
    width: int, n_buckets: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_id = TaskContext.get().partitionId() << 24
    for batch in batches:
        for row_slice in text_slices(batch["text"], min(block_bytes, BLOCK_BYTES)):
            yield from _build_block_postings(
                width, n_buckets, block_id, batch[row_slice]
            ).to_batches()
            block_id += 1


def _build_block_postings(
    width: int, n_buckets: int, block_id: int, batch: pa.RecordBatch
) -> pa.Table:
    """Build one packed row per bucket, plus the manifest needed to assemble the block's vectors."""
    hashes, n_shingles = hash_shingles(batch["text"], width)
    buckets = splitmix64(hashes) % np.uint64(n_buckets)
    encoded = pa.array(
        buckets << _KEY_BITS | hashes >> 64 - _KEY_BITS
    ).dictionary_encode()
    keys = encoded.dictionary.to_numpy()
    key_ids = encoded.indices.to_numpy()
    pairs, counts = np.unique(
        lengths_to_parent_indices(n_shingles) << 32 | key_ids, return_counts=True
    )
    text_ids = (pairs >> 32).astype(np.uint16)
    key_ids = pairs & 0xFFFFFFFF
    doc_freqs = np.bincount(key_ids, minlength=len(keys))
    is_common = doc_freqs > _MAX_UNPOOLED_TEXTS
    postings = _Postings(
        *np.broadcast_arrays(block_id, keys[key_ids], text_ids, counts, 1)
    )
    aggregated = _Postings(
        *np.broadcast_arrays(
            block_id, keys[is_common], _POOLED_TEXT_ID, 0, doc_freqs[is_common]
        )
    )

    emitted = postings.take(~is_common[key_ids]).followed_by(aggregated)
    buckets = (emitted.keys >> _KEY_BITS).astype(np.min_scalar_type(n_buckets))
    packed = _pack_postings(emitted.take(np.argsort(buckets, kind="stable")))
    manifest = (
        batch["digest"].to_pylist(),
        n_shingles,
        tuple(postings.take(is_common[key_ids])),
    )
    manifest_bucket = int(splitmix64(np.array([block_id]))[0]) % n_buckets
    manifest_row = pa.table(
        {
            "bucket": [manifest_bucket],
            "block": [block_id],
            "manifest": [pickle.dumps(manifest)],
        }
    )
    return pa.concat_tables([packed, manifest_row], promote_options="default")


def _find_shared_postings(parcels):
    """Return shared shingles' postings with their document frequency; pass manifests through."""
    postings = _unpack_postings(parcels)
    key_ids = pa.array(postings.keys).dictionary_encode().indices.to_numpy()
    doc_freqs = np.bincount(key_ids, postings.holders)[key_ids]
    shared = _pack_postings(
        postings._replace(holders=doc_freqs).take(np.flatnonzero(doc_freqs > 1))
    )
    return pa.concat_tables([shared, parcels.filter(parcels["manifest"].is_valid())])


def _assemble_vectors(
    n_texts: int, smoothing: float, min_shared: float, parcels: pa.Table
) -> pa.Table:
    """Assemble a block's TF-IDF vectors from its shared postings and manifest."""
    digests, n_shingles, pooled = pickle.loads(
        parcels["manifest"].drop_null()[0].as_buffer()
    )
    postings = _unpack_postings(parcels)
    pooled = _Postings(*pooled)
    aggregated = postings.take(postings.texts == _POOLED_TEXT_ID)
    pooled = pooled._replace(
        holders=aggregated.holders[pd.Index(aggregated.keys).get_indexer(pooled.keys)]
    )
    shared = postings.take(postings.texts != _POOLED_TEXT_ID).followed_by(pooled)

    def idf(doc_freqs: np.ndarray | int) -> np.ndarray:
        inverse_freq = (smoothing + n_texts) / (np.float64(smoothing) + doc_freqs)
        return np.rint((1 + np.log(inverse_freq)) / WEIGHT_UNIT)

    weights = shared.counts * idf(shared.holders)
    shared_weights = np.bincount(shared.texts, weights, len(digests))
    residuals = (
        n_shingles - np.bincount(shared.texts, shared.counts, len(digests))
    ) * idf(1)
    is_candidate = (shared_weights > 0) & (
        shared_weights >= min_shared * (shared_weights + residuals)
    )
    digests = pa.array(digests, pa.binary())
    candidate_ids = np.flatnonzero(is_candidate)
    text_ids = np.append(shared.texts, np.arange(len(digests), dtype=np.uint16))
    features = np.flatnonzero(is_candidate[text_ids])
    features = features[np.argsort(text_ids[features], kind="stable")]
    offsets = lengths_to_offsets(np.bincount(text_ids)[candidate_ids])
    keys = np.append(shared.keys, hash_texts(digests)).view(np.int64)
    return pa.table(
        {
            "node": parcels["block"][0].as_py() << 16 | candidate_ids,
            "digest": digests.take(candidate_ids),
            "keys": to_list_array(keys[features], offsets),
            "weights": to_list_array(
                np.append(weights, residuals)[features].astype(np.int64), offsets
            ),
        }
    )


def _pack_postings(postings: _Postings) -> pa.Table:
    """Pack each run of postings with the same bucket and block into one row."""
    buckets = (postings.keys >> _KEY_BITS).astype(np.int64)
    starts, lengths = find_runs(buckets, postings.blocks)
    offsets = lengths_to_offsets(lengths)
    packed = {
        "keys": np.ascontiguousarray(postings.keys.view(_KEY_PARTS)["rest"]),
        "texts": postings.texts.astype(np.uint16),
        "counts": postings.counts.astype(np.uint32),
        "holders": postings.holders.astype(np.float32),
    }
    return pa.table(
        {
            "bucket": buckets[starts],
            "block": postings.blocks[starts],
            **{
                name: to_binary_array(values, offsets)
                for name, values in packed.items()
            },
            "manifest": pa.nulls(len(starts), pa.binary()),
        }
    )


def _unpack_postings(parcels: pa.Table) -> _Postings:
    parcels = parcels.filter(parcels["manifest"].is_null())

    def unpack_column(name: str, dtype: np.dtype) -> np.ndarray:
        return get_bytes_and_offsets(parcels[name].combine_chunks())[0].view(dtype)

    lengths = (
        pc.binary_length(parcels["keys"]).to_numpy() // _KEY_PARTS["rest"].itemsize
    )
    keys = np.repeat(
        parcels["bucket"].to_numpy().astype(np.uint64) << _KEY_BITS, lengths
    )
    keys.view(_KEY_PARTS)["rest"] = unpack_column("keys", _KEY_PARTS["rest"])
    return _Postings(
        np.repeat(parcels["block"].to_numpy(), lengths),
        keys,
        unpack_column("texts", np.uint16),
        unpack_column("counts", np.uint32),
        unpack_column("holders", np.float32),
    )
