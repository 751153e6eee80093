"""SetSketch (Ertl, 2021): a mergeable sketch whose register match rate approximates Jaccard similarity."""

import numpy as np

from strandwise.llm.arrays import GOLDEN_GAMMA, LOW_BYTE_MASKS, mix64, row_indices

# With this base and rate, 16-bit registers support cardinalities of up to about 10^26.
BASE = 1.001
RATE = 20.0
MAX_REGISTER_VALUE = (1 << 16) - 1


def sketch_sets(elements: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Compute a sketch of ``size`` registers for each set of hashed elements, one row per set.

    Each element generates arrival times with exponentially distributed gaps and assigns each to
    a random register. A register stores the truncated negative logarithm of its minimum time, so
    the element-wise maximum of two sketches is the sketch of their union. Sampling stops for an
    element once it can no longer update any register.
    """
    min_times = np.full((len(offsets) - 1, size), np.inf)
    rows = row_indices(offsets)
    last_times = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        steps = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 3, dtype=np.uint64
        )
        bits = mix64(steps[:, None] * GOLDEN_GAMMA + elements)
        times = np.log(((bits >> 32).view(np.int64) + 0.5) * 2.0**-32) * (
            -1 / (RATE * size)
        )
        times[0] += last_times
        if len(steps) > 1:
            np.cumsum(times, axis=0, out=times)
        register_indices = (
            (bits & LOW_BYTE_MASKS[4]).view(np.int64) * size >> 32
        ) + rows * size
        np.minimum.at(min_times.ravel(), register_indices.ravel(), times.ravel())
        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[rows])
        elements = elements[active]
        rows = rows[active]
        last_times = times[-1, active]
        num_draws += len(steps)
    return np.clip(
        np.floor(1 - np.log(min_times) / np.log(BASE)), 0, MAX_REGISTER_VALUE
    ).astype(np.uint16)


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each LSH band of ``band_size`` registers, using a different seed for each band."""
    bands = registers.reshape(len(registers), -1, band_size)
    keys = np.arange(1, bands.shape[1] + 1, dtype=np.uint64) * GOLDEN_GAMMA
    for register_idx in range(band_size):
        keys = mix64(keys + bands[:, :, register_idx])
    return keys.view(np.int64)


class JointEstimate:
    """Estimator of the Jaccard similarity J between a query sketch and several candidate sketches.

    Let u and v be the cardinalities of two sets divided by their sum. As the base approaches 1,
    the first set's register is higher with probability u - vJ, lower with v - uJ, and equal with J.
    """

    def __init__(
        self, query: np.ndarray, size: int, candidates: np.ndarray, sizes: np.ndarray
    ):
        self.higher = (query > candidates).sum(axis=1)
        self.lower = (query < candidates).sum(axis=1)
        self.count = len(query)
        self.u = size / (size + sizes)
        self.v = 1 - self.u

    def likeliest(self) -> np.ndarray:
        """Return the maximum likelihood estimate of the Jaccard similarity."""
        u, v = self.u, self.v
        u_term = u * u * (self.count - self.higher)
        v_term = v * v * (self.count - self.lower)
        root = np.sqrt(
            (u_term - v_term) ** 2 + 4 * self.higher * self.lower * (u * v) ** 2
        )
        return (u_term + v_term - root) / (2 * self.count * u * v)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``similarity`` given the registers, up to a constant."""
        outcomes = (
            (self.higher, self.u - self.v * similarity),
            (self.lower, self.v - self.u * similarity),
            (self.count - self.higher - self.lower, similarity),
        )
        return sum(count * np.log(np.maximum(prob, 1e-300)) for count, prob in outcomes)

    def may_reach(self, threshold: float, miss_rate: float) -> np.ndarray:
        """Return a mask of the candidates whose similarity could reach ``threshold``.

        A candidate is pruned if the set sizes make the threshold unreachable or if the likelihood
        ratio is below ``miss_rate``.
        """
        mle = self.likeliest()
        log_ratio = self.log_likelihood(
            np.maximum(mle, threshold)
        ) - self.log_likelihood(mle)
        passes_size_filter = (
            np.minimum(self.u / self.v, self.v / self.u) > threshold - 1e-9
        )
        return passes_size_filter & (log_ratio >= np.log(miss_rate))
