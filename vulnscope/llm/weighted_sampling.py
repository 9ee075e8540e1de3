"""Improved consistent weighted sampling (weighted MinHash) and LSH banding.

Two weighted sets produce the same sample with probability equal to their weighted Jaccard
similarity (Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching", 2010).
"""

from dataclasses import dataclass

import numpy as np

from vulnscope.llm.arrays import mix64

# Number of elements sampled per chunk, sized to keep the working set in the CPU cache.
_CHUNK_SIZE = 96


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters for weighted MinHash.

    Sets with similarity `s` share at least one band key with probability 1 - (1 - s^rows)^bands.
    With the defaults, the false negative rate at similarity 0.8 is 3 in a million.
    """

    bands: int = 32
    rows: int = 5
    seed: int = 0

    def keys(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one 64-bit key per band for a set of hashed elements with positive weights."""
        samples = weighted_minhash_samples(
            elements, weights, self.bands * self.rows, self.seed
        )
        return samples.reshape(self.bands, self.rows).sum(axis=1).view(np.int64)


def weighted_minhash_samples(
    elements: np.ndarray, weights: np.ndarray, num_samples: int, seed: int
) -> np.ndarray:
    """Draw independent samples, each a hash of its index, selected element and quantised weight."""
    salts = mix64(
        np.arange(1, num_samples + 1, dtype=np.uint64) + np.uint64(seed * num_samples)
    )
    sample_indices = np.arange(num_samples)
    min_scores = np.full(num_samples, np.inf, np.float32)
    samples = np.zeros(num_samples, np.uint64)
    log_weights = np.log(weights, dtype=np.float32)[:, None]
    for start in range(0, len(elements), _CHUNK_SIZE):
        chunk = slice(start, start + _CHUNK_SIZE)
        # The random values depend only on the element and the seeded sample index.
        states = mix64(elements[chunk, None] ^ salts)
        u1, u2, u3, u4 = _uniform_matrices(states)
        # Both are Gamma(2, 1). The ratio -log(u1) / rate is uniform and independent of `rate`.
        rate, scale = -np.log(u1 * u2), -np.log(u3 * u4)
        beta = -np.log(u1) / rate

        levels = np.floor(log_weights[chunk] / rate + beta)
        scores = np.log(scale) - rate * (levels - beta + 1)
        min_indices = scores.argmin(axis=0), sample_indices
        chunk_samples = states[min_indices] + levels[min_indices].astype(np.int64).view(
            np.uint64
        )
        samples = np.where(scores[min_indices] < min_scores, chunk_samples, samples)
        min_scores = np.minimum(scores[min_indices], min_scores)
    return mix64(samples)


def _uniform_matrices(states: np.ndarray) -> np.ndarray:
    """Split a matrix of random 64-bit values into four contiguous Uniform(0, 1) matrices."""
    uint16_parts = states.view(np.uint16).reshape(len(states), 4, -1).swapaxes(0, 1)
    uniform = uint16_parts.astype(np.float32, order="C")
    uniform += 0.5
    uniform *= 2**-16
    return uniform
