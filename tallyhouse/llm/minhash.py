"""MinHash signatures with LSH banding, so similar sets share a band with high probability."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.batches import mix64


@dataclass(frozen=True)
class Banding:
    """LSH scheme with ``bands`` bands of ``rows`` hashes. Two sets collide if any band matches."""

    rows: int
    bands: int

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_prob: float, hash_budget: int
    ) -> "Banding":
        """Choose a banding with a false negative rate of at most ``miss_prob`` at ``similarity``.

        Uses as many rows per band as ``hash_budget`` allows, to minimise false positives. If even
        one row per band needs more hashes, the budget is exceeded to preserve the guarantee.
        """
        if not (0 < similarity <= 1 and 0 < miss_prob < 1):
            raise ValueError(
                "The similarity must lie in (0, 1] and the chance to miss in (0, 1)"
            )

        def build_banding(rows: int) -> "Banding":
            band_mismatch_prob = max(1 - similarity**rows, miss_prob)
            return cls(
                rows, math.ceil(math.log(miss_prob) / math.log(band_mismatch_prob))
            )

        best = build_banding(1)
        while (
            best.rows < 7
            and (candidate := build_banding(best.rows + 1)).hashes <= hash_budget
        ):
            best = candidate
        return best

    @property
    def hashes(self) -> int:
        return self.rows * self.bands

    @property
    def bits(self) -> int:
        """Number of bits kept per MinHash value so that a band fits in a non-negative long."""
        return 63 // self.rows

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def most_differing(self, similarity: float, miss_prob: float) -> int:
        """Return the mismatch count exceeded with probability <= ``miss_prob`` at ``similarity``."""
        n, tail_prob = self.hashes, 0.0
        for count in range(n, 0, -1):
            tail_prob += (
                math.comb(n, count)
                * (1 - similarity) ** count
                * similarity ** (n - count)
            )
            if tail_prob > miss_prob:
                return count
        return 0

    def sign(
        self, shingles: np.ndarray, min_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Compute bit-packed MinHash signatures, with one row per band and one column per set.

        The hash functions are ``a * x + b`` modulo 2^32 for odd ``a``. ``min_fn`` receives the
        output of one hash function, shaped like ``shingles``, and returns the minimum per set.
        """
        keys = shingles.astype(np.uint32)
        seeds = mix64(np.arange(1, 2 * self.hashes + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        hashed, packed_bands = np.empty_like(keys), []
        for band_seeds in seeds.reshape(self.bands, self.rows, 2):
            band = np.uint64(0)
            for factor, addend in band_seeds:
                np.multiply(keys, factor | 1, out=hashed)
                hashed += addend
                band = band << np.uint64(self.bits) | min_fn(hashed) & np.uint64(
                    2**self.bits - 1
                )
            packed_bands.append(band)
        return np.stack(packed_bands).view(np.int64)

    def unpack(self, bands: np.ndarray) -> np.ndarray:
        """Unpack bands into truncated MinHash values (at most 16 bits) along a new last axis."""
        shifts = self.bits * np.arange(self.rows)
        return (bands[..., None] >> shifts & 2**self.bits - 1).astype(np.uint16)
