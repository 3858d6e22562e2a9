"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010).

Two weighted sets produce the same sample with probability equal to their weighted Jaccard similarity: the sum of the
element-wise minimum weights divided by the sum of the element-wise maximum weights.
"""

import numpy as np

from carelens.llm.arrays import GOLDEN_GAMMA, mix64

_UNIFORMS_PER_SAMPLE = 5
_FEATURES_PER_BATCH = 256


class WeightedSampler:
    def __init__(self, num_samples: int, seed: int = 0) -> None:
        random_bits = mix64(
            mix64(np.array([seed]))
            + np.arange(_UNIFORMS_PER_SAMPLE * num_samples, dtype=np.uint64)
        )
        self._multipliers = (random_bits.astype(np.uint32) | 1).reshape(
            _UNIFORMS_PER_SAMPLE, num_samples, 1
        )
        self._samples = np.arange(num_samples)

    def sample(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of the selected feature and its quantized weight for each sample."""
        min_log_a = np.full(len(self._samples), np.inf, np.float32)
        selected_features = np.zeros(len(min_log_a), np.uint64)
        quantized_weights = np.zeros(len(min_log_a), np.int64)
        for start in range(0, len(features), _FEATURES_PER_BATCH):
            batch = slice(start, start + _FEATURES_PER_BATCH)
            uniform = self._uniforms(features[batch])
            # Notation follows the paper: r and c are drawn from Gamma(2, 1), and beta is uniform.
            r = -np.log(uniform[0] * uniform[1])
            c = -np.log(uniform[2] * uniform[3])
            beta = uniform[4]
            t = np.floor(np.log(weights[batch]) / r + beta)
            log_a = np.log(c) - r * (t - beta + 1)

            min_idx = log_a.argmin(axis=1)
            improved = np.flatnonzero(log_a[self._samples, min_idx] < min_log_a)
            min_idx = min_idx[improved]
            min_log_a[improved], quantized_weights[improved] = (
                log_a[improved, min_idx],
                t[improved, min_idx],
            )
            selected_features[improved] = features[batch][min_idx]
        return mix64(
            selected_features * GOLDEN_GAMMA + quantized_weights.astype(np.uint64)
        )

    def _uniforms(self, features: np.ndarray) -> np.ndarray:
        """Return five uniform values in the open interval (0, 1) per sample and feature, deterministic across tasks."""
        seeds = mix64(
            features + np.arange(_UNIFORMS_PER_SAMPLE, dtype=np.uint64)[:, None]
        ).astype(np.uint32)
        bits = seeds[:, None, :] * self._multipliers
        bits >>= 8
        bits |= 1
        return bits.view(np.int32).astype(np.float32) * np.float32(2.0**-24)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per row and band. Rows share a key when all their samples in that band match."""
    banded = signatures.reshape(
        len(signatures), num_bands, signatures.shape[1] // num_bands
    )
    keys = np.broadcast_to(np.arange(num_bands, dtype=np.uint64), banded.shape[:2])
    for sample_idx in range(banded.shape[2]):
        keys = mix64(keys * GOLDEN_GAMMA + banded[:, :, sample_idx])
    return keys.view(np.int64)
