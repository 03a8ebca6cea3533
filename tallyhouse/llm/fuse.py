"""Binary fuse filters (Graf and Lemire, 2022): static set membership in about 18 bits per key.

A key's 16-bit fingerprint is the XOR of three slots in consecutive segments. There are no false
negatives, and the false positive rate is 1 in 65,536.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from tallyhouse.llm.batches import mix64


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment_length: int
    slots: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from 64-bit keys. Key order and duplicates do not affect the result."""
        keys = np.unique(keys)
        n = max(len(keys), 2)
        # Sizing from the paper, with which construction succeeds for nearly every seed.
        segment_length = 2 ** min(int(math.log(n, 3.33) + 2.25), 18)
        slots_per_key = max(1.125, 0.875 + 0.25 * math.log(1e6, n))
        num_segments = max(math.ceil(n * slots_per_key / segment_length), 3)
        for seed in count():
            candidate = cls(
                seed, segment_length, np.zeros(num_segments * segment_length, "<u2")
            )
            if candidate._fill(keys):
                return candidate

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        slot_indices, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.slots[slot_indices], axis=1) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the three slot indices and the fingerprint of each key."""
        length = self.segment_length
        hashed = mix64(keys.view(np.uint64) + np.uint64(self.seed))
        rehashed = mix64(hashed)
        first = hashed % (len(self.slots) - 2 * length)
        second = (first + length) ^ (rehashed % length)
        third = (first + 2 * length) ^ ((rehashed >> 18) % length)
        return np.column_stack([first, second, third]).astype(np.int64), (
            rehashed >> 48
        ).astype("<u2")

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots, assign those in reverse, and return True on success."""
        slot_indices, fingerprints = self._locate(keys)
        key_counts = np.bincount(slot_indices.ravel(), minlength=len(self.slots))
        key_index_sums = np.zeros(len(self.slots), np.int64)
        np.add.at(key_index_sums, slot_indices.ravel(), np.arange(len(keys)).repeat(3))

        layers = []
        singletons = np.flatnonzero(key_counts == 1)
        while len(singletons):
            peeled, first_indices = np.unique(
                key_index_sums[singletons], return_index=True
            )
            layers.append((peeled, singletons[first_indices]))
            affected_slots = slot_indices[peeled].ravel()
            np.subtract.at(key_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, peeled.repeat(3))
            singletons = affected_slots[key_counts[affected_slots] == 1]

        for peeled, assigned_slots in reversed(layers):
            other_slots_xor = np.bitwise_xor.reduce(
                self.slots[slot_indices[peeled]], axis=1
            )
            self.slots[assigned_slots] = fingerprints[peeled] ^ other_slots_xor
        return not key_counts.any()
