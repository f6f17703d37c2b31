"""Sign random projection sketches for cheaply pruning dissimilar vector pairs.

Each bit records which side of a random hyperplane a vector lies on. Two vectors differ in a given
bit with probability equal to their angle divided by pi (Charikar, 2002).
"""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tapeworks.llm.arrays import to_binary_array, flatten_bytes

BITS = 256


def compute_sketches(unit_vectors: np.ndarray) -> pa.BinaryArray:
    """Compute the sign sketch of each row of ``unit_vectors``."""
    hyperplanes = np.random.default_rng(BITS).standard_normal(
        (unit_vectors.shape[1], BITS)
    )
    return to_binary_array(
        np.packbits(unit_vectors @ hyperplanes > 0),
        np.arange(len(unit_vectors) + 1) * BITS // 8,
    )


def pairwise_hamming_distances(sketches: pa.BinaryArray) -> np.ndarray:
    """Return the matrix of Hamming distances between all pairs of ``sketches``."""
    distances = np.zeros((len(sketches), len(sketches)), np.uint16)
    for words in (
        flatten_bytes(sketches)[0].view(np.uint64).reshape(len(sketches), -1).T.copy()
    ):
        distances += np.bitwise_count(words[:, None] ^ words)
    return distances


def compute_hamming_threshold(cosine: float, miss_rate: float) -> int:
    """Return the distance exceeded by at most ``miss_rate`` of pairs with similarity ``cosine``."""
    mismatch_prob = math.acos(cosine) / math.pi
    pmf = (
        math.comb(BITS, n) * mismatch_prob**n * (1 - mismatch_prob) ** (BITS - n)
        for n in range(BITS)
    )
    return sum(cdf < 1 - miss_rate for cdf in accumulate(pmf))
