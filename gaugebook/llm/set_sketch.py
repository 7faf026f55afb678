"""SetSketch (Ertl, 2021): a sketch that is mergeable like HyperLogLog and locality-sensitive like MinHash.

Each element draws an exponentially distributed value for every register. A register stores the
minimum over the set, quantized on a log scale with base :data:`BASE`. The register-wise maximum of two
sketches is the sketch of the union, and two registers collide with a probability of at least the
Jaccard similarity of their sets.
"""

from functools import reduce

import numpy as np

from gaugebook.llm.words import GOLDEN_RATIO

NUM_REGISTERS = 256
REGISTER_TYPE = np.dtype("<u2")
# With these parameters, 16-bit registers support cardinalities up to 10 ** 18.
BASE = 1.001
RATE = 20

_POINT_BATCH_SIZE = 8 * NUM_REGISTERS
_ELEMENT_BATCH_SIZE = 2**16
_JACCARD_GRID = np.linspace(0, 1, 65)


def _splitmix64(state: np.ndarray) -> np.ndarray:
    """Apply the output function of the SplitMix64 generator."""
    state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
    return state ^ state >> 31


def _sketch_batch(elements: np.ndarray) -> np.ndarray:
    """Sketch a batch by assigning each element's ascending, exponentially spaced points to random registers.

    An element is dropped once its points exceed every register's minimum, which is immediate for large sets.
    """
    minima = np.full(NUM_REGISTERS, np.inf)
    last_points = 0.0
    num_drawn = 0
    while len(elements):
        steps = -(-_POINT_BATCH_SIZE // len(elements))
        counters = np.arange(num_drawn + 1, num_drawn + steps + 1, dtype=np.uint64)
        bits = _splitmix64(elements + (GOLDEN_RATIO * counters)[:, None]).view(np.int64)
        gaps = -np.log((bits >> 12) * 2.0**-52 + (0.5 + 2.0**-53))
        gaps[0] += last_points
        points = np.cumsum(gaps, axis=0)
        np.minimum.at(minima, (bits & (NUM_REGISTERS - 1)).ravel(), points.ravel())
        is_active = points[-1] < minima.max()
        elements = elements[is_active]
        last_points = points[-1][is_active]
        num_drawn = num_drawn + steps
    levels = np.floor(1 - np.log(minima / (NUM_REGISTERS * RATE)) / np.log(BASE))
    return levels.clip(0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def merge(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(one, other)


def compute_sketch(elements: np.ndarray) -> np.ndarray:
    """Compute the sketch of a set of 64-bit hashes. An empty set yields all-zero registers."""
    starts = range(0, len(elements), _ELEMENT_BATCH_SIZE)
    batch_sketches = (
        _sketch_batch(elements[start : start + _ELEMENT_BATCH_SIZE]) for start in starts
    )
    return reduce(merge, batch_sketches, np.zeros(NUM_REGISTERS, REGISTER_TYPE))


class JointLikelihood:
    """Likelihood model for the Jaccard similarity between one sketch and each of several others.

    Uses the counts of greater, lesser and equal registers, together with the set cardinalities.
    """

    def __init__(
        self,
        one: np.ndarray,
        size: int,
        other_sketches: np.ndarray,
        other_sizes: np.ndarray,
    ) -> None:
        self._greater = np.count_nonzero(one > other_sketches, axis=1)[:, None]
        self._lesser = np.count_nonzero(one < other_sketches, axis=1)[:, None]
        self._share = (size / (size + other_sizes))[:, None]
        self._highest = np.minimum(size, other_sizes) / np.maximum(size, other_sizes)

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        def exceedance_probability(relative_size: np.ndarray) -> np.ndarray:
            exclusive_fraction = relative_size - (1 - relative_size) * similarity
            return np.maximum(
                -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE),
                1e-300,
            )

        p_gt = exceedance_probability(self._share)
        p_lt = exceedance_probability(1 - self._share)
        num_equal = NUM_REGISTERS - self._greater - self._lesser
        return (
            self._greater * np.log(p_gt)
            + self._lesser * np.log(p_lt)
            + num_equal * np.log1p(-p_gt - p_lt)
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity estimates, found by grid search to within 1/64."""
        return (
            self._highest
            * _JACCARD_GRID[
                self._log_likelihood(self._highest[:, None] * _JACCARD_GRID).argmax(
                    axis=1
                )
            ]
        )

    def may_reach(self, threshold: float, false_negative_rate: float) -> np.ndarray:
        """Check whether each similarity could be at least ``threshold``, using a likelihood-ratio test.

        A pair that meets the threshold is rejected with probability at most about ``false_negative_rate``.
        """
        estimate = self.estimate()
        log_lik = self._log_likelihood(
            np.column_stack([estimate, np.minimum(self._highest, threshold)])
        )
        is_plausible = (estimate >= threshold) | (
            log_lik[:, 1] - log_lik[:, 0] > np.log(false_negative_rate)
        )
        return is_plausible & (self._highest >= threshold)
