"""Similarity settings and per-task matching logic for near-duplicate detection."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import sizes_to_offsets, mix64, split_batches
from tallyhouse.llm.corpus import WHITESPACE
from tallyhouse.llm.minhash import Banding
from tallyhouse.llm.shingles import Words, build_normalisation_table

SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, signature array<long>"
LINK_SCHEMA = "a long, b long"

_NORMALISATION_TABLE = build_normalisation_table(WHITESPACE.encode())
_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingle sets have Jaccard similarity >= ``threshold``.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words is never linked.
    Shingles are compared as 64-bit hashes, and signatures have about ``hashes`` MinHash values.
    LSH banding and the signature check each miss a pair exactly at the threshold with probability
    at most ``miss``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 192
    miss: float = 1e-6


class Matcher:
    """Computes MinHash sketches and finds near-duplicate links within a bounded set of texts."""

    def __init__(self, config: SimilarityConfig):
        self._width = config.shingle_words
        self._threshold = Fraction(config.threshold).limit_denominator(10**6)
        self._banding = Banding.for_similarity(
            config.threshold, config.miss, config.hashes
        )
        self._most_differing = self._banding.most_differing(
            config.threshold, config.miss
        )

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the size, 128-bit digest and MinHash bands of each non-empty shingle set."""
        for batch in split_batches(batches, _BATCH_BYTES):
            shingles, sizes = self._sets(batch["text"])
            if len(shingles):
                columns = self._sketch_sets(shingles, sizes[sizes > 0])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"].filter(sizes > 0), **columns}
                )

    def list_shingles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Explode each document into one row per distinct shingle."""
        for batch in split_batches(batches, _BATCH_BYTES):
            shingles, sizes = self._sets(batch["text"])
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)
            yield pa.record_batch(
                {"doc_id": doc_ids, "shingle": shingles.view(np.int64)}
            )

    def link(self, tile: pa.Table) -> pa.Table:
        """Return a spanning forest linking the ``component`` labels of a tile's near duplicates.

        Pairs already in the same component are skipped. Other pairs are filtered by signature,
        then verified by exact Jaccard similarity on their full shingle sets.
        """
        labels = tile["component"].to_numpy().copy()
        bands = tile["signature"].combine_chunks().flatten().to_numpy()
        minhashes = self._banding.unpack(bands).reshape(len(labels), -1)
        shingles, sizes = self._sets(tile["text"].combine_chunks())
        bitsets = _build_shared_shingle_bitsets(shingles, sizes)
        links = []
        for i in range(1, len(labels)):
            candidates = np.flatnonzero(labels[:i] != labels[i])
            n_mismatches = (minhashes[candidates] != minhashes[i]).sum(axis=1)
            candidates = candidates[n_mismatches <= self._most_differing]
            overlap = np.bitwise_count(bitsets[candidates] & bitsets[i]).sum(
                axis=1, dtype=np.int64
            )
            union = sizes[candidates] + sizes[i] - overlap
            is_similar = (
                overlap * self._threshold.denominator
                >= union * self._threshold.numerator
            )
            min_label, *labels_to_merge = sorted(
                {labels[i], *labels[candidates[is_similar]]}
            )
            for label in labels_to_merge:
                labels[labels == label] = min_label
                links.append((label, min_label))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles in one flat array, and the count per text."""
        shingles, offsets = Words.of(texts, _NORMALISATION_TABLE).shingles(self._width)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_new = np.ones(len(shingles) + 1, bool)
        is_new[1:-1] = shingles[1:] != shingles[:-1]
        is_new[offsets] = True
        return shingles[is_new[:-1]], np.diff(sizes_to_offsets(is_new)[offsets])

    def _sketch_sets(
        self, shingles: np.ndarray, sizes: np.ndarray
    ) -> dict[str, pa.Array]:
        starts = sizes_to_offsets(sizes)[:-1]
        sums = [
            np.add.reduceat(values, starts) for values in (shingles, mix64(shingles))
        ]
        bands = self._banding.sign(
            shingles, lambda hashed: np.minimum.reduceat(hashed, starts)
        )
        return {
            "n_shingles": pa.array(sizes),
            "digest": pa.array([pair.tobytes() for pair in np.column_stack(sums)]),
            "signature": pa.array(list(np.ascontiguousarray(bands.T))),
        }


def _build_shared_shingle_bitsets(
    shingles: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Build one bitset per shingle set, covering only shingles that occur in multiple sets."""
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    shared_mask = is_shared[shingle_ids]
    bit_idx = sizes_to_offsets(is_shared)[shingle_ids[shared_mask]].astype(np.uint64)
    set_idx = np.repeat(np.arange(len(sizes)), sizes)[shared_mask]
    bitsets = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(bitsets, (set_idx, bit_idx // 64), 1 << bit_idx % 64)
    return bitsets
