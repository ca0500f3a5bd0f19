"""Binary quantization of unit vectors, with unbiased inner-product estimates and error bounds.

See Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound for
Approximate Nearest Neighbor Search" (2024).
"""

import math
from functools import lru_cache
from typing import NamedTuple

import numpy as np

_WORD_BITS = 64
_PROBE_QUANTIZATION_LEVELS = 127


class QuantizedVectors(NamedTuple):
    """Vectors quantized after a shared random rotation, one per row.

    `signs` holds one bit per coordinate. `correction` is the inner product of a vector with its
    normalized sign vector. `probe` is the int8-quantized vector, with scale factor `step`, used as
    the query against the signs of other vectors.
    """

    signs: np.ndarray
    correction: np.ndarray
    probe: np.ndarray
    step: np.ndarray


def encode(unit_vectors: np.ndarray, seed: int) -> QuantizedVectors:
    """Quantize a matrix with one unit vector per row."""
    rotated = unit_vectors @ _build_rotation_matrix(unit_vectors.shape[1], seed)
    step = np.abs(rotated).max(axis=1) / _PROBE_QUANTIZATION_LEVELS
    return QuantizedVectors(
        signs=np.packbits(rotated > 0, axis=1),
        correction=np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1]),
        probe=np.rint(rotated / step[:, None]).astype(np.int8),
        step=step,
    )


def estimate_inner_products(
    codes: QuantizedVectors, queries: QuantizedVectors
) -> np.ndarray:
    """Estimate the pairwise inner products between encoded vectors and query vectors."""
    signs = np.unpackbits(codes.signs, axis=1).astype(np.float32) * 2 - 1
    signs /= (codes.correction * math.sqrt(signs.shape[1]))[:, None]
    return signs @ (queries.probe * queries.step[:, None]).astype(np.float32).T


def may_reach_threshold(
    codes: QuantizedVectors,
    queries: QuantizedVectors,
    threshold: float,
    deviations: float,
) -> np.ndarray:
    """Return a mask of pairs whose inner-product upper confidence bound is at least `threshold`.

    For a true inner product p and a correction c, the estimate has standard deviation
    sqrt((1 - p^2) (1 - c^2) / (dimensions - 1)) / c. Quantizing the probe adds step / sqrt(12) / c.
    """
    dimensions = queries.probe.shape[1]
    variance = (1 - threshold**2) * (1 - codes.correction**2) / (dimensions - 1)
    std_dev = np.sqrt(variance + queries.step.max() ** 2 / 12) / codes.correction
    return (
        estimate_inner_products(codes, queries)
        >= (threshold - deviations * std_dev)[:, None]
    )


@lru_cache(maxsize=4)
def _build_rotation_matrix(dimensions: int, seed: int) -> np.ndarray:
    """Return a random isometry whose output dimension is rounded up to a multiple of 64."""
    padded_dimensions = math.ceil(dimensions / _WORD_BITS) * _WORD_BITS
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((padded_dimensions, dimensions))
    )
    return (q * np.sign(np.diag(r))).T
