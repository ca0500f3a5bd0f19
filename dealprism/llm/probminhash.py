"""Weighted shingling, probability Jaccard similarity and ProbMinHash signatures.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard
Similarity" (2020), and Moulton and Jiang, "Maximally Consistent Sampling" (2018).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Shingles(NamedTuple):
    """A text's distinct shingles as sorted 64-bit hashes, with their occurrence counts."""

    hashes: np.ndarray
    weights: np.ndarray


def weighted_shingles(text: str, words_per_shingle: int) -> Shingles:
    """Hash and count lowercased word shingles. Short texts are padded to a single shingle."""
    words = text.lower().encode().split()
    words += [b""] * (words_per_shingle - len(words))
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = np.zeros(len(words) - words_per_shingle + 1, np.uint64)
    for position in range(words_per_shingle):
        hashes = hashes * _GAMMA + word_hashes[position : position + len(hashes)]
    return Shingles(*np.unique(hashes, return_counts=True))


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Return the sum over shared shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i).

    This equals standard Jaccard similarity when no shingle repeats. With shingles sorted by x / y,
    the maximum is the y term up to i and the x term after it, so two cumulative sums suffice.
    """
    right_indices = np.minimum(
        np.searchsorted(right.hashes, left.hashes), len(right.hashes) - 1
    )
    is_shared = right.hashes[right_indices] == left.hashes
    x = left.weights[is_shared]
    y = right.weights[right_indices[is_shared]]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_suffix_sum = left.weights.sum() - np.cumsum(x)
    y_prefix_sum = right.weights.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def compute_signatures(
    documents: Sequence[Shingles], num_components: int
) -> np.ndarray:
    """Compute signatures whose components match with probability equal to document similarity.

    Each shingle seeds a Poisson process with its weight as the rate, and each arrival is assigned
    to a random component. A component stores the hash of its earliest arrival. A shingle is pruned
    once its arrival time reaches the latest of its document's component minima, since it can no
    longer update any. All shingles advance together in batches of increasing size, so most
    shingles in a long text need only one random draw.
    """
    seeds = _splitmix64(np.concatenate([document.hashes for document in documents]))
    rates = np.concatenate([document.weights for document in documents])
    doc_indices = np.repeat(
        np.arange(len(documents)), [len(document.hashes) for document in documents]
    )
    last_times = np.zeros(len(seeds))
    min_times = np.full(len(documents) * num_components, np.inf)
    signatures = np.zeros(len(documents) * num_components, np.uint64)
    num_draws = 0
    while len(seeds):
        steps = np.arange(
            num_draws, num_draws + max(1, num_draws // 2), dtype=np.uint64
        )
        draws = _splitmix64(seeds + steps[:, None] * _GAMMA)
        low_bits = draws.view("<u4")[:, 0::2]
        high_bits = draws.view("<u4")[:, 1::2]
        arrival_times = (
            last_times - np.cumsum(np.log((high_bits + 0.5) / 2**32), axis=0) / rates
        )
        components = doc_indices * num_components + low_bits % num_components
        np.minimum.at(min_times, components.ravel(), arrival_times.ravel())
        is_earliest = arrival_times == min_times[components]
        signatures[components[is_earliest]] = draws[is_earliest]

        active = np.flatnonzero(
            arrival_times[-1]
            < min_times.reshape(-1, num_components).max(axis=1)[doc_indices]
        )
        seeds = seeds[active]
        rates = rates[active]
        doc_indices = doc_indices[active]
        last_times = arrival_times[-1, active]
        num_draws += len(steps)
    return _splitmix64(signatures).reshape(-1, num_components)


def _splitmix64(states: np.ndarray) -> np.ndarray:
    states = (states ^ (states >> 30)) * _MULTIPLIERS[0]
    states = (states ^ (states >> 27)) * _MULTIPLIERS[1]
    return states ^ (states >> 31)
