"""Random product codes: large sets of directions on the sphere, searchable without enumeration.

A vector is randomly rotated and split into a few blocks. Each block has a small codebook of random
unit codewords, and a direction picks one codeword per block, so ``codewords ** blocks`` directions
cost only ``codewords * blocks`` inner products. Each direction is a locality-sensitive filter that
accepts the vectors in a spherical cap around it (Becker, Ducas, Gama and Laarhoven, SODA 2016).
"""

from __future__ import annotations

import math

import numpy as np

# Shorter vectors are zero-padded so that a block's codewords are nearly orthogonal.
_MIN_DIMENSIONS = 64
_MAX_WORDS = 256
_ROTATION_STEPS = 3
# Average number of filters a vector passes per code.
FILTERS_PER_VECTOR = 3
_TRIAL_PAIRS = 2000


class ProductCode:
    """A code with at least ``directions`` filters for fixed-size vectors, determined by ``seed``."""

    def __init__(self, dimensions: int, directions: int, seed: tuple[int, ...]):
        rng = np.random.default_rng(seed)
        n_blocks = max(2, math.ceil(math.log(directions, _MAX_WORDS)))
        n_codewords = math.ceil(directions ** (1 / n_blocks))
        block_length = math.ceil(max(dimensions, _MIN_DIMENSIONS) / n_blocks)
        self.dimensions = n_blocks * block_length
        self.threshold = _cap_height(
            self.dimensions, FILTERS_PER_VECTOR / n_codewords**n_blocks
        )
        self._signs = rng.choice([-1.0, 1.0], (_ROTATION_STEPS, self.dimensions))
        self._words = l2_normalize(
            rng.normal(size=(n_blocks, n_codewords, block_length))
        ) / math.sqrt(n_blocks)

    def block_scores(self, units: np.ndarray) -> np.ndarray:
        """Return each codeword's score contribution, indexed [block, vector, codeword]."""
        rotated = np.pad(units, ((0, 0), (0, self.dimensions - units.shape[1])))
        for signs in self._signs:
            # Sign flips and the Hartley transform are both orthogonal and need no rotation matrix.
            spectrum = np.fft.fft(rotated * signs, norm="ortho")
            rotated = spectrum.real - spectrum.imag
        return np.stack(np.hsplit(rotated, len(self._words))) @ self._words.transpose(
            0, 2, 1
        )

    def decode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row index, direction) pairs whose score reaches the threshold.

        A vector outside every cap falls back to its best direction. Directions are built block by
        block, and a prefix is pruned once even its best completion would fall short.
        """
        scores = self.block_scores(units)
        best_scores = scores.max(axis=2)
        max_slack = np.maximum(best_scores.sum(axis=0) - self.threshold, 0)
        row = np.arange(len(units))
        direction = np.zeros(len(units), np.int64)
        slack = max_slack
        for score_gap in best_scores[:, :, None] - scores:
            match_row, codeword = np.nonzero(score_gap <= max_slack[:, None])
            start = np.searchsorted(match_row, row)
            end = np.searchsorted(match_row, row, side="right")
            parent = np.repeat(np.arange(len(row)), end - start)
            codeword = codeword[
                np.arange(len(parent)) + (end - np.cumsum(end - start))[parent]
            ]
            new_slack = slack[parent] - score_gap[row[parent], codeword]
            parent = parent[new_slack >= 0]
            codeword = codeword[new_slack >= 0]
            slack = new_slack[new_slack >= 0]
            row = row[parent]
            direction = direction[parent] * scores.shape[2] + codeword
        return row, direction

    def collision_rate(self, cosine: float) -> float:
        """Conservatively estimate the probability that two vectors at ``cosine`` share a filter."""
        rng = np.random.default_rng(0)
        first, noise = l2_normalize(rng.normal(size=(2, _TRIAL_PAIRS, self.dimensions)))
        orthogonal = l2_normalize(
            noise - first * (first * noise).sum(axis=1, keepdims=True)
        )
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        collisions = set(zip(*self.decode(first))) & set(zip(*self.decode(second)))
        hits = len({row for row, _ in collisions})
        return max(hits - 2 * math.sqrt(hits), 0) / _TRIAL_PAIRS


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length, avoiding overflow and underflow when squaring."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _cap_height(dimensions: int, fraction: float) -> float:
    """Return the inner product with a fixed direction that ``fraction`` of unit vectors exceed."""
    heights = np.linspace(1, -1, 20_001)
    area_above = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
    return float(heights[np.searchsorted(area_above, fraction * area_above[-1])])
