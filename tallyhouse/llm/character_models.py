"""Batched character n-gram extraction and interpolated Kneser-Ney language models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import sizes_to_offsets, mix64

_SPACE = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Approximate alphabet size for the uniform distribution that all models finally back off to.
_ALPHABET_SIZE = 2**16


@dataclass(frozen=True)
class Grams:
    """N-grams of a batch of texts, normalised to lowercase letters with one space between words.

    ``distinct`` has one row of code points per unique n-gram. ``occurrences`` indexes those rows in
    text order, and ``counts`` holds the number of n-grams per text (zero if it has no letters).
    """

    distinct: np.ndarray
    occurrences: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "Grams":
        code_points, offsets = _encode_characters(texts, lead=order - 1)
        windows = np.lib.stride_tricks.sliding_window_view(code_points, order)
        hashes = windows[:, 0].astype(np.uint64)
        for i in range(1, order):
            hashes *= _HASH_MULTIPLIER
            hashes += windows[:, i]
        is_valid_start = np.ones(len(code_points), bool)
        is_valid_start[(offsets[1:, None] - np.arange(1, order)).ravel()] = False
        positions = np.flatnonzero(is_valid_start[: offsets[-1]])
        encoded = pa.array(hashes[positions]).dictionary_encode()
        occurrences = encoded.indices.to_numpy()
        distinct_positions = np.empty(len(encoded.dictionary), np.int64)
        distinct_positions[occurrences] = positions
        return cls(
            windows[distinct_positions], occurrences, np.diff(offsets) - (order - 1)
        )


def _encode_characters(texts: pa.Array, lead: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the normalised texts and their boundary offsets.

    Each text is left-padded with ``lead`` spaces.
    """
    raw = texts.cast(pa.large_binary()).to_pylist()
    padded = [f"{' ' * lead}{text.decode(errors='replace')} " for text in raw]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    char_counts = np.bincount(code_points)
    translation_table = np.full(len(char_counts), _SPACE, "<u4")
    for code_point in np.flatnonzero(char_counts):
        if chr(code_point).isalpha():
            translation_table[code_point] = ord(chr(code_point).lower()[0])
    code_points = translation_table[code_points]

    offsets = sizes_to_offsets([len(text) for text in padded])
    is_extra_space = code_points == _SPACE
    is_extra_space[1:] &= code_points[:-1] == _SPACE
    is_extra_space[(offsets[:-1, None] + np.arange(lead)).ravel()] = False
    # Append a space so that even a batch with no letters is long enough for one window.
    normalised = np.append(code_points[~is_extra_space], np.uint32(_SPACE))
    return normalised, offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


@dataclass(frozen=True)
class _HashTable:
    """An n-gram lookup table, stored as a sorted array of hashes and a parallel array of values."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.hashes[:-1], hashes)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class KneserNey:
    """An interpolated Kneser-Ney character language model.

    ``levels`` holds the discounted probabilities and context backoff weights for each order from 1.
    ``counts`` holds the highest-order counts, and ``total`` is the number of n-grams in the corpus.
    """

    levels: list[tuple[_HashTable, _HashTable]]
    counts: _HashTable
    total: int

    @classmethod
    def fit(cls, ngrams: np.ndarray, counts: np.ndarray) -> "KneserNey":
        """Fit to distinct highest-order n-grams, deriving all continuation counts from them."""
        levels, total = [], int(counts.sum())
        while ngrams.shape[1]:
            singletons, doubletons = (np.count_nonzero(counts == n) for n in (1, 2))
            discount = estimate_discount(singletons, doubletons)
            contexts, context_ids = np.unique(
                _hash_rows(ngrams[:, :-1]), return_inverse=True
            )
            context_totals = np.bincount(context_ids, counts)
            backoff_weights = discount * np.bincount(context_ids) / context_totals
            hashes, sort_idx = np.unique(_hash_rows(ngrams), return_index=True)
            probs = ((counts - discount) / context_totals[context_ids])[sort_idx]
            if not levels:
                highest_order_counts = _HashTable(hashes, counts[sort_idx])
            levels.insert(
                0, (_HashTable(hashes, probs), _HashTable(contexts, backoff_weights))
            )

            suffixes = ngrams[:, 1:]
            _, idx, counts = np.unique(
                _hash_rows(suffixes), return_index=True, return_counts=True
            )
            ngrams = suffixes[idx]
        return cls(levels, highest_order_counts, total)

    @classmethod
    def of_shares(
        cls,
        retained: list[tuple[np.ndarray, np.ndarray]],
        counts: np.ndarray,
        total: int,
    ) -> "KneserNey":
        """Build a pruned model from each order's ``retained`` n-grams and discounted probabilities.

        The probabilities come from the full model. Each context's remaining probability mass
        becomes its backoff weight, so probabilities still sum to one.
        """
        levels = []
        for ngrams, probs in retained:
            contexts, context_ids = np.unique(
                _hash_rows(ngrams[:, :-1]), return_inverse=True
            )
            hashes, idx = np.unique(_hash_rows(ngrams), return_index=True)
            backoff_weights = 1 - np.bincount(context_ids, probs)
            levels.append(
                (_HashTable(hashes, probs[idx]), _HashTable(contexts, backoff_weights))
            )
        return cls(levels, _HashTable(hashes, counts[idx]), total)

    def rarities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each whole n-gram's surprisal in bits. Unseen n-grams get a pseudocount of 0.5."""
        return np.log2(self.total / self.counts.get(_hash_rows(ngrams), 0.5))


def estimate_discount(singletons, doubletons):
    """Estimate the discount from how many n-grams occur once and twice (numbers or Columns)."""
    return (singletons + 1) / (singletons + 2 * doubletons + 2)


def compute_surprisals(models: list[KneserNey], ngrams: np.ndarray) -> np.ndarray:
    """Return each model's surprisal in bits for each n-gram's last character given its context."""
    probs = np.full((len(models), len(ngrams)), 1 / _ALPHABET_SIZE)
    for level in range(ngrams.shape[1]):
        suffixes = ngrams[:, -level - 1 :]
        hashes, idx, inv = np.unique(
            _hash_rows(suffixes), return_index=True, return_inverse=True
        )
        contexts = _hash_rows(suffixes[idx, :-1])
        for model, model_probs in zip(models, probs, strict=True):
            discounted_probs, backoff_weights = model.levels[level]
            model_probs *= backoff_weights.get(contexts, 1.0)[inv]
            model_probs += discounted_probs.get(hashes, 0.0)[inv]
    return -np.log2(probs)


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes = mix64(hashes + column.astype(np.uint64))
    return hashes
