"""Mergeable set sketches for similarity estimation (Ertl, "SetSketch", 2021).

Each element generates exponentially spaced points and assigns them to pseudorandom registers. A
register keeps its minimum, quantized to a power of ``BASE`` to fit in 16 bits. The sketch of a
union is the element-wise maximum of the sketches, and the probability that two sketches agree in a
register approximates the Jaccard similarity of their sets.
"""

from __future__ import annotations

import numpy as np

from tablewright.llm.arrays import mix64

# The paper's parameters for 16-bit registers, which support sets of up to 10**18 elements.
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")


def sketch(
    hashes: np.ndarray, set_ids: np.ndarray, num_sets: int, num_registers: int
) -> np.ndarray:
    """Build one row of registers per set from the 64-bit hashes of its elements.

    An element stops generating points once its latest exceeds every register minimum in its set, so
    a large set costs little more than one point per element, regardless of the register count.
    """
    minima = np.full((num_sets, num_registers), np.inf)
    last_points, num_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        draw_ids = np.arange(num_draws, max(2 * num_draws, 1), dtype=np.uint64)
        random_bits = mix64(mix64(hashes + mix64(draw_ids, 0)[:, None], 1), 2)
        uniform = ((random_bits >> np.uint64(12)) + 0.5) / 2**52
        points = last_points - np.cumsum(np.log(uniform), axis=0)
        register_ids = set_ids * num_registers + (
            random_bits % np.uint64(num_registers)
        ).view(np.int64)
        np.minimum.at(minima.reshape(-1), register_ids.ravel(), points.ravel())
        is_active = points[-1] < minima.max(axis=1)[set_ids]
        hashes = hashes[is_active]
        set_ids = set_ids[is_active]
        last_points = points[-1][is_active]
        num_draws += len(draw_ids)
    levels = np.floor(1 - np.log(minima / (num_registers * RATE)) / np.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge sketches pairwise, returning the sketch of each union."""
    return np.maximum(left, right)


def estimate_jaccard(
    left: np.ndarray,
    right: np.ndarray,
    left_size: np.ndarray,
    right_size: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's maximum-likelihood Jaccard estimate and a log-likelihood ratio.

    Given both set sizes, the similarity determines the probability that a register is higher, lower
    or equal, and hence the likelihood of the observed counts. ``BASE`` is close enough to 1 for the
    maximum to have a closed form. The ratio compares that maximum with the best likelihood at or
    above ``threshold``, so larger values are stronger evidence that the similarity is below it.
    """
    higher = (left > right).sum(axis=1)
    lower = (left < right).sum(axis=1)
    equal = left.shape[1] - higher - lower
    u = left_size / (left_size + right_size)
    v = 1 - u
    a = u**2 * (equal + lower)
    b = v**2 * (equal + higher)
    root = np.sqrt((a - b) ** 2 + 4 * lower * higher * (u * v) ** 2)
    estimate = (a + b - root) / (2 * left.shape[1] * u * v)

    def log_likelihood(similarity: np.ndarray) -> np.ndarray:
        probabilities = np.maximum(
            [u - v * similarity, v - u * similarity, similarity], 1e-12
        )
        return (np.log(probabilities) * [higher, lower, equal]).sum(axis=0)

    return estimate, log_likelihood(estimate) - log_likelihood(
        np.maximum(estimate, threshold)
    )
