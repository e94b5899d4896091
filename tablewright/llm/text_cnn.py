"""A small convolutional text classifier (Kim, 2014), trained in NumPy.

Word vectors are built from hashed features: the word and its prefixes, so that unseen forms of a
known stem still contribute. The leading components are the features' log odds in the training
sample (after Wang and Manning, 2012) and the rest are learned. Without the log odds, max pooling
would propagate gradients to a rare but predictive word only by chance.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from tablewright.llm.text import hash_texts, split_words, text_slices

STEM_LENGTHS = (3, 5, 7)
_N_FEATURES = len(STEM_LENGTHS) + 1
_HASH_BITS = 31
_UNICODE_PUNCTUATION = "¡¿«»‘’“”„…–—"
_WORDS_PER_CHUNK = 16_384
# The log odds of a feature are smoothed as if this many average documents also had it.
_PRIOR_DOCUMENTS = 8


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters."""

    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    n_learned: int = 8
    max_buckets: int = 250_000
    n_steps: int = 600
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.05
    weight_decay: float = 1e-3
    seed: int = 42


class Network(NamedTuple):
    """Parameters of the text CNN.

    Only hash buckets that recur in training have an embedding; all others share the last row.
    ``filters`` is indexed by window position, filter and vector component. Each filter is
    zero-padded beyond its width.
    """

    buckets: pd.Index
    log_odds: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray
    intercept: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, without truncation."""
        word_ids, features, word_counts = _hash_words(texts)
        bucket_indices = self.buckets.get_indexer(features.ravel()).reshape(
            features.shape
        )
        vectors = np.pad(
            self.word_vectors(bucket_indices, self.log_odds[bucket_indices]),
            ((0, 1), (0, 0)),
        )
        pad_width = len(self.filters) - 1
        offsets = lengths_to_offsets(word_counts + 2 * pad_width + 1)
        padded_ids = np.full(offsets[-1] + pad_width, -1)
        padded_ids[concat_ranges(offsets[:-1] + pad_width, word_counts)] = word_ids
        pooled = np.full((len(texts), len(self.biases)), -np.inf, np.float32)
        for start in range(0, offsets[-1], _WORDS_PER_CHUNK):
            stop = min(offsets[-1], start + _WORDS_PER_CHUNK)
            feature_maps = self.convolve(
                vectors.take(padded_ids[start : stop + pad_width], axis=0)
            )
            text_slice = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, stop),
            )
            chunk_max = np.maximum.reduceat(
                feature_maps, np.maximum(offsets[text_slice] - start, 0), axis=1
            )
            pooled[text_slice] = np.maximum(pooled[text_slice], chunk_max.T)
        return _sigmoid(
            np.maximum(pooled + self.biases, 0) @ self.output + self.intercept
        )

    def word_vectors(
        self, bucket_indices: np.ndarray, log_odds: np.ndarray
    ) -> np.ndarray:
        learned = sum(
            self.embeddings.take(column, axis=0) for column in bucket_indices.T
        )
        return np.hstack([log_odds, learned])

    def convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the feature maps, with one row per filter and one column per window.

        Texts are padded on both sides with zero vectors, so that no window spans two texts.
        """
        n_windows = len(vectors) - len(self.filters) + 1
        return sum(
            weights @ vectors[i : i + n_windows].T
            for i, weights in enumerate(self.filters)
        )


def train_network(
    texts: pa.Array, labels: np.ndarray, settings: NetworkSettings
) -> Network:
    """Minimise the log loss, using Adam for the dense parameters and SGD for the embeddings."""
    buckets, label_counts = _count_buckets(texts, labels, settings.max_buckets)
    positive_rate = (labels.sum() + 1) / (len(labels) + 2)
    # Leave-one-out log odds keep a training text's own label from leaking into its features.
    loo_log_odds = np.stack(
        [_log_odds(label_counts - one_hot, positive_rate) for one_hot in np.eye(2)]
    )
    rng = np.random.default_rng(settings.seed)
    network = _init_network(
        buckets, _log_odds(label_counts, positive_rate), positive_rate, settings, rng
    )
    if len(set(labels)) < 2:
        return network._replace(output=0 * network.output)

    documents, padding = [], ((max(settings.widths) - 1, max(settings.widths)), (0, 0))
    for _, word_ids, features, word_counts in _hashed_chunks(texts):
        bucket_indices = (
            buckets.get_indexer(features.ravel())
            .astype(np.int32)
            .reshape(features.shape)
        )
        chunk_docs = np.split(
            bucket_indices[word_ids], lengths_to_offsets(word_counts)[1:-1]
        )
        documents += [np.pad(doc, padding, constant_values=-1) for doc in chunk_docs]
    dense_params = network.filters, network.biases, network.output, network.intercept
    masks = [network.filters != 0, 1, 1, 1]
    decays = [settings.weight_decay, 0, settings.weight_decay, 0]
    moments = [np.zeros((2, *param.shape)) for param in dense_params]
    for step in range(1, settings.n_steps + 1):
        batch = rng.integers(len(labels), size=settings.batch_size)
        dense_grads, bucket_indices, embedding_grads = _gradients(
            network, [documents[i] for i in batch], labels[batch], loo_log_odds
        )
        lr_scale = 1 - (step - 1) / settings.n_steps
        np.subtract.at(
            network.embeddings,
            bucket_indices,
            lr_scale * settings.embedding_rate * embedding_grads,
        )
        network.embeddings[-1] = 0
        for param, grad, mask, decay, moment in zip(
            dense_params, dense_grads, masks, decays, moments
        ):
            grad = mask * (grad + decay * param)
            moment[0] += 0.1 * (grad - moment[0])
            moment[1] += 0.001 * (grad**2 - moment[1])
            denom = np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8
            param -= (
                lr_scale * settings.learning_rate * moment[0] / (1 - 0.9**step) / denom
            )
    return network


def _gradients(
    network: Network,
    documents: list[np.ndarray],
    labels: np.ndarray,
    log_odds: np.ndarray,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Backpropagate the mean loss; return dense gradients, embedding rows and their gradients."""
    lengths = np.array([len(doc) for doc in documents])
    bucket_indices = np.vstack(
        [*documents, np.full((len(network.filters) - 1, _N_FEATURES), -1)]
    )
    word_labels = np.pad(np.repeat(labels, lengths), (0, len(network.filters) - 1))
    vectors = network.word_vectors(
        bucket_indices, log_odds[word_labels[:, None], bucket_indices]
    )
    feature_maps = network.convolve(vectors)
    offsets = lengths_to_offsets(lengths)
    max_positions = np.array(
        [a + feature_maps[:, a:b].argmax(axis=1) for a, b in zip(offsets, offsets[1:])]
    )
    hidden = np.maximum(
        feature_maps[np.arange(len(feature_maps)), max_positions] + network.biases, 0
    )

    grad_logits = (
        _sigmoid(hidden @ network.output + network.intercept) - labels
    ) / len(labels)
    grad_hidden = grad_logits[:, None] * network.output * (hidden > 0)
    windows = max_positions + np.arange(len(network.filters))[:, None, None]
    grad_filters = np.einsum("bf,wbfd->wfd", grad_hidden, vectors[windows])
    grad_words = grad_hidden[:, :, None] * network.filters[:, None, :, _N_FEATURES:]
    dense_grads = [
        grad_filters,
        grad_hidden.sum(axis=0),
        grad_logits @ hidden,
        grad_logits.sum(keepdims=True),
    ]
    return (
        dense_grads,
        bucket_indices[windows],
        grad_words[..., None, :].astype(network.embeddings.dtype),
    )


def _init_network(
    buckets: pd.Index,
    log_odds: np.ndarray,
    positive_rate: float,
    settings: NetworkSettings,
    rng: np.random.Generator,
) -> Network:
    widths = np.repeat(settings.widths, settings.filters_per_width)
    filters = rng.normal(
        0, 0.1, (widths.max(), len(widths), _N_FEATURES + settings.n_learned)
    )
    filters[:, :, :_N_FEATURES] = np.abs(filters[:, :, :_N_FEATURES]) / widths[:, None]
    filters[np.arange(widths.max())[:, None] >= widths] = 0
    embeddings = rng.normal(0, 0.001, (len(buckets), settings.n_learned))
    embeddings = np.pad(embeddings, ((0, 1), (0, 0)))
    head = (
        np.zeros(len(widths)),
        np.full(len(widths), 0.1),
        np.log([positive_rate / (1 - positive_rate)]),
    )
    return Network(
        buckets, log_odds, *(x.astype(np.float32) for x in (embeddings, filters, *head))
    )


def _count_buckets(
    texts: pa.Array, labels: np.ndarray, max_buckets: int
) -> tuple[pd.Index, np.ndarray]:
    """Return the most frequent recurring buckets and their document frequencies per label."""
    packed_keys = [np.empty(0, np.uint32)]
    for text_slice, word_ids, features, counts in _hashed_chunks(texts):
        pairs = pd.unique(
            (
                lengths_to_parent_indices(counts)[:, None] << _HASH_BITS
                | features[word_ids]
            ).ravel()
        )
        packed_keys.append(
            (pairs << 1 | labels[text_slice][pairs >> _HASH_BITS]).astype(np.uint32)
        )
    packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    buckets, bucket_indices = np.unique(packed_keys >> 1, return_inverse=True)
    label_counts = np.zeros((len(buckets), 2))
    label_counts[bucket_indices, packed_keys & 1] = counts
    totals = label_counts.sum(axis=1)
    top_indices = np.argsort(-totals, kind="stable")[
        : min(max_buckets, (totals > 1).sum())
    ]
    return pd.Index(buckets[top_indices], np.int64), label_counts[top_indices]


def _log_odds(label_counts: np.ndarray, positive_rate: float) -> np.ndarray:
    """Return each bucket's smoothed log odds ratio for label 1, then a 0 for unknown buckets."""
    negative, positive = (
        1
        + np.maximum(label_counts, 0)
        / (_PRIOR_DOCUMENTS * np.array([1 - positive_rate, positive_rate]))
    ).T
    return np.append(
        np.log(positive / negative) * (label_counts.sum(axis=1) > 1), 0
    ).astype(np.float32)


def _hashed_chunks(texts: pa.Array) -> Iterator[tuple]:
    return (
        (text_slice, *_hash_words(texts[text_slice]))
        for text_slice in text_slices(texts)
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word ids, the hash buckets per distinct word, and the word count per text."""
    data, offsets = get_bytes_and_offsets(texts)
    translation_table = np.arange(256, dtype=np.uint8)
    translation_table[list(string.punctuation.encode())] = ord(" ")
    words = split_words(
        to_binary_array(translation_table.take(data), offsets).view(pa.string())
    )
    normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _UNICODE_PUNCTUATION)
    forms = [
        normalized,
        *(pc.utf8_slice_codeunits(normalized, 0, length) for length in STEM_LENGTHS),
    ]
    hashes = [hash_texts(form) * np.uint64(2 * i + 1) for i, form in enumerate(forms)]
    return (
        words.ids,
        (np.column_stack(hashes) >> 64 - _HASH_BITS).astype(np.int64),
        words.counts,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits.astype(np.float64)))
