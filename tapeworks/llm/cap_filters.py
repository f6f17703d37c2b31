"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product is at least the cap
height. Similar vectors tend to pass the same filters. A product code splits the rotated space into
blocks, each with a small random codebook; choosing one codeword per block defines a direction.
Millions of filters therefore need only a few hundred inner products, and list decoding finds
exactly the filters that a vector passes.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from tapeworks.llm.arrays import lengths_to_offsets

_MAX_WORDS = 256
_MIN_BLOCK_WIDTH = 4

# Filters within a code share codewords, so their results are correlated. Many codes with few passes
# each give better recall than a few codes with many.
_PASSES_PER_CODE = 0.5
_MIN_PASSES_PER_CODE = 0.4

# Step size for widening caps, in standard deviations of a random inner product.
_WIDENING = 0.15

_TRIAL_CODES = 8
_TRIAL_PAIRS = 2000


@dataclass(frozen=True)
class CapFilters:
    """Filters from ``codes`` independent product codes with ``words ** blocks`` directions each."""

    dimension: int
    blocks: int
    words: int
    height: float
    codes: int
    seed: int = 0

    @classmethod
    def design(
        cls,
        dimension: int,
        pass_rate: float,
        cosine: float,
        miss_rate: float,
        seed: int = 0,
    ) -> "CapFilters":
        """Build enough filters to meet ``miss_rate``, each covering ``pass_rate`` of the sphere.

        The miss rate is the fraction of pairs at exactly ``cosine`` that share no filter. It is
        estimated on random pairs and holds for any data because each code uses a random rotation.
        """
        pass_rate = min(pass_rate, 0.1)
        n_directions = _PASSES_PER_CODE / pass_rate
        n_blocks = max(2, math.ceil(math.log(n_directions, _MAX_WORDS)))
        n_words = math.ceil(n_directions ** (1 / n_blocks))
        padded_dim = n_blocks * max(_MIN_BLOCK_WIDTH, math.ceil(dimension / n_blocks))
        trial = cls(
            padded_dim,
            n_blocks,
            n_words,
            _cap_height(padded_dim, pass_rate),
            _TRIAL_CODES,
            seed,
        )
        n_codes = math.log(miss_rate) / math.log1p(-trial._meeting_rate(cosine))
        return replace(trial, codes=math.ceil(n_codes))

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ascending IDs of the filters each unit vector passes, and per-vector offsets.

        A few regions of the sphere are covered by almost no caps, so a whole cluster of
        near-duplicates there would be missed. Caps are widened until those vectors pass enough.
        """
        rows, filter_ids = self._covering(unit_vectors)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(unit_vectors)))
        return filter_ids[np.argsort(rows, kind="stable")], offsets

    def decode(
        self, unit_vectors: np.ndarray, code: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """List-decode one code, returning the row index and filter ID of every match.

        Codewords are chosen block by block. A branch is pruned if even the best codewords of the
        remaining blocks cannot reach the cap height.
        """
        scores = self.word_scores(unit_vectors, code)
        max_scores = scores.max(axis=2)
        rows = np.flatnonzero(max_scores.sum(axis=0) >= self.height)
        partial_scores = np.zeros(len(rows))
        filter_ids = np.full(len(rows), code)
        for block in range(self.blocks):
            candidate_scores = partial_scores[:, None] + scores[block, rows]
            thresholds = self.height - max_scores[block + 1 :, rows].sum(axis=0)
            branches, word_ids = np.nonzero(candidate_scores >= thresholds[:, None])
            rows = rows[branches]
            partial_scores = candidate_scores[branches, word_ids]
            filter_ids = filter_ids[branches] * self.words + word_ids
        return rows, filter_ids

    def word_scores(self, unit_vectors: np.ndarray, code: int) -> np.ndarray:
        """Return each codeword's contribution to the inner product, by block, row and codeword."""
        rng = np.random.default_rng([self.seed, code])
        rotated = np.pad(
            unit_vectors, [(0, 0), (0, self.dimension - unit_vectors.shape[1])]
        )
        for signs in rng.choice([-1.0, 1.0], (2, self.dimension)):
            # Random sign flips and a Hartley transform avoid building a rotation matrix.
            spectrum = np.fft.fft(rotated * signs, norm="ortho")
            rotated = spectrum.real - spectrum.imag
        codewords = rng.standard_normal(
            (self.blocks, self.dimension // self.blocks, self.words)
        )
        codewords /= np.linalg.norm(codewords, axis=1, keepdims=True) * math.sqrt(
            self.blocks
        )
        return np.stack(np.split(rotated, self.blocks, axis=1)) @ codewords

    def _covering(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        matches = [self.decode(unit_vectors, code) for code in range(self.codes)]
        rows, filter_ids = map(np.concatenate, zip(*matches))
        needs_retry = (
            np.bincount(rows, minlength=len(unit_vectors))
            < _MIN_PASSES_PER_CODE * self.codes
        )
        if not needs_retry.any():
            return rows, filter_ids
        wider_caps = replace(
            self, height=self.height - _WIDENING / math.sqrt(self.dimension)
        )
        retry_rows, retry_filter_ids = wider_caps._covering(unit_vectors[needs_retry])
        is_covered = ~needs_retry[rows]
        rows = np.append(rows[is_covered], np.flatnonzero(needs_retry)[retry_rows])
        return rows, np.append(filter_ids[is_covered], retry_filter_ids)

    def _meeting_rate(self, cosine: float) -> float:
        """Estimate the per-code probability that a pair at ``cosine`` shares a filter."""
        left, noise = np.random.default_rng(1).standard_normal(
            (2, _TRIAL_PAIRS, self.dimension)
        )
        left = normalize_rows(left)
        orthogonal = normalize_rows(
            noise - left * (noise * left).sum(axis=1, keepdims=True)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        collisions = 0
        for code in range(self.codes):
            shared = set(zip(*self.decode(left, code))) & set(
                zip(*self.decode(right, code))
            )
            collisions += len({row for row, _ in shared})
        if not collisions:
            raise ValueError(f"filters cannot tell a cosine of {cosine} from chance")
        return collisions / (self.codes * _TRIAL_PAIRS + 1)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each non-zero row in double precision, avoiding overflow."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cap_height(dimension: int, area_fraction: float) -> float:
    """Return the height of the cap that covers ``area_fraction`` of the sphere."""
    angles = np.linspace(0, math.pi, 20_001)
    area = np.cumsum(np.sin(angles) ** (dimension - 2))
    return math.cos(np.interp(area_fraction * area[-1], area, angles))
