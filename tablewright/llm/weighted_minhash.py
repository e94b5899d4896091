"""Improved consistent weighted sampling (Ioffe, 2010).

Two vectors produce the same sample with a probability equal to their weighted Jaccard similarity.
"""

import numpy as np

from tablewright.llm.arrays import splitmix64

_FEATURES_PER_CHUNK = 512
_N_UNIFORMS = 5


def weighted_samples(
    keys: np.ndarray, weights: np.ndarray, n_samples: int, seed: int
) -> np.ndarray:
    """Compute a vector's MinHash signature; each sample hashes a feature and its weight level."""
    keys = keys[weights > 0].astype(np.uint64)
    weights = weights[weights > 0]
    salts = splitmix64(np.arange(_N_UNIFORMS + n_samples) + (seed << 32))
    multipliers = salts[_N_UNIFORMS:, None].astype(np.uint32) | 1
    sample_indices = np.arange(n_samples)
    min_log_a = np.full(n_samples, np.inf, np.float32)
    samples = np.zeros(n_samples, np.uint64)
    for start in range(0, len(keys), _FEATURES_PER_CHUNK):
        chunk = slice(start, start + _FEATURES_PER_CHUNK)
        hashes = (
            splitmix64(keys[chunk] ^ salts[:_N_UNIFORMS, None]).astype(np.uint32) | 1
        )
        u1, u2, u3, u4, beta = (
            (multipliers * h).astype(np.float32) / 2**32 for h in hashes
        )
        r = -np.log(u1 * u2)
        levels = np.floor(np.log(weights[chunk], dtype=np.float32) / r + beta)
        log_a = np.log(-np.log(u3 * u4)) - r * (levels - beta + 1)
        argmin = sample_indices, log_a.argmin(axis=1)
        chunk_samples = splitmix64(keys[chunk][argmin[1]]) + levels[argmin].astype(
            np.int64
        ).view(np.uint64)
        samples = np.where(log_a[argmin] < min_log_a, chunk_samples, samples)
        min_log_a = np.minimum(min_log_a, log_a[argmin])
    return samples


def band_keys(samples: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per band. Two vectors share a key if all samples in that band match."""
    positional_hashes = splitmix64(samples ^ splitmix64(np.arange(len(samples))))
    return positional_hashes.reshape(n_bands, -1).sum(axis=1).view(np.int64)
