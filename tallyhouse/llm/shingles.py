"""Compute 64-bit hashes of the words and word shingles in a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import sizes_to_offsets, concat_ranges, mix64, utf8_bytes

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_normalisation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and replaces separators with spaces."""
    return bytes(32 if byte in separators else byte for byte in range(256)).lower()


@dataclass(frozen=True)
class Words:
    """Hashed words for a batch of texts. Text ``i`` occupies ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes) -> "Words":
        """Split texts into words using a table from ``build_normalisation_table``.

        ``starts`` holds byte offsets relative to the start of each text.
        """
        data, offsets = utf8_bytes(texts)
        normalised = np.insert(data, offsets, 32).tobytes().translate(table) + b" " * 8
        offsets = offsets + np.arange(len(offsets)) + 1
        in_word = np.frombuffer(normalised, np.uint8) != 32
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = edges[::2]
        sizes = edges[1::2] - edges[::2]
        bounds = np.searchsorted(starts, offsets)
        relative_starts = starts - np.repeat(offsets[:-1], np.diff(bounds))
        return cls(
            _hash_spans(normalised, starts, sizes), bounds, relative_starts, sizes
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in text order, and per-text offsets.

        A shorter text yields one shingle of all its words, and a text with no words yields none.
        """
        n_words = np.diff(self.bounds)
        n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
        padded = np.insert(self.hashes, np.repeat(self.bounds[1:], width), 0)
        n_windows = len(padded) - width + 1
        window_hashes = padded[:n_windows].copy()
        for shift in range(1, width):
            window_hashes *= _HASH_MULTIPLIER
            window_hashes += padded[shift : shift + n_windows]
        text_starts = self.bounds[:-1] + width * np.arange(len(n_shingles))
        return mix64(
            window_hashes[concat_ranges(text_starts, n_shingles)]
        ), sizes_to_offsets(n_shingles)


def _hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash spans in 8-byte blocks. ``data`` must have 8 bytes of padding after the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        blocks = uint64_view[offsets] & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(blocks + remaining_bytes.astype(np.uint64) * _HASH_MULTIPLIER)

    hashes = hash_blocks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    n_extra_blocks = (sizes[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_blocks)
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        span_idx,
        hash_blocks(starts[span_idx] + block_offsets, sizes[span_idx] - block_offsets),
    )
    return hashes
