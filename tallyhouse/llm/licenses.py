"""Detect license notices anywhere in a text, including slightly reworded ones.

Each text is split into overlapping windows. MinHash LSH retrieves candidate templates for each
window, and candidates are verified by containment: the fraction of template shingles in the window.
"""

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.batches import concat_ranges, split_batches
from tallyhouse.llm.corpus import ensure_parallelism, select_texts
from tallyhouse.llm.license_texts import COMMON_LICENSES
from tallyhouse.llm.minhash import Banding
from tallyhouse.llm.shingles import Words, build_normalisation_table

MAX_TEMPLATE_CHARS = 20_000_000

_SHINGLE_WORDS = 3
_NUM_HASHES = 64
_BATCH_BYTES = 1 << 20
_NORMALISATION_TABLE = build_normalisation_table(
    bytes(range(33)) + string.punctuation.encode()
)
_MATCH = pa.struct(
    {
        "license": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCHEMA = """
    doc_id long, matches array<struct<license: string, containment: double, start: long, end: long>>
"""


class _Template(NamedTuple):
    license: str
    shingles: np.ndarray
    length: int


class _Match(NamedTuple):
    """A verified match. ``first`` and ``last`` index into the batch's flattened shingle array."""

    license: str
    containment: float
    first: int
    last: int


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = COMMON_LICENSES,
    containment: float = 0.8,
    miss_prob: float = 1e-4,
) -> DataFrame:
    """Return ``doc_id``, ``licenses`` sorted by name, and each license's best match in ``matches``.

    ``templates`` maps each license to texts of at least three words. Case and punctuation are
    ignored. A template-length passage containing a ``containment`` fraction of the template's
    three-word shingles is missed with probability at most ``miss_prob``. Matches below that
    threshold are never reported. ``start`` and ``end`` are zero-based code point offsets, with
    ``end`` exclusive. Ties go to the earliest match.

    Rows are scanned independently without a shuffle, so duplicate rows and null ids are preserved.
    Null or empty texts have no licenses. Other columns are ignored. Templates are sent to every
    task, so a ``ValueError`` is raised if they total more than ``MAX_TEMPLATE_CHARS`` characters.
    """
    indexes = [
        _WindowIndex(group, containment, miss_prob)
        for group in _group_by_length(templates)
    ]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            matches = pa.array(
                _find_best_matches(batch["text"], indexes), pa.list_(_MATCH)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "matches": matches})

    scanned = ensure_parallelism(select_texts(docs)).mapInArrow(scan, _SCHEMA)
    return scanned.select("doc_id", col("matches.license").alias("licenses"), "matches")


def _group_by_length(templates: Mapping[str, Sequence[str]]) -> list[list[_Template]]:
    """Group templates by similar length so windows are not much longer than their templates."""
    license_texts = [
        (name, text) for name, texts in templates.items() for text in texts
    ]
    if sum(len(text) for _, text in license_texts) > MAX_TEMPLATE_CHARS:
        raise ValueError(f"The templates exceed {MAX_TEMPLATE_CHARS} characters")
    groups = defaultdict(list)
    for name, text in license_texts:
        words = Words.of(pa.array([text]), _NORMALISATION_TABLE)
        if len(words.hashes) < _SHINGLE_WORDS:
            raise ValueError(
                f"The template {text!r} has fewer than {_SHINGLE_WORDS} words"
            )
        shingles, _ = words.shingles(_SHINGLE_WORDS)
        template = _Template(name, np.unique(shingles), len(shingles))
        groups[max(template.length - 1, 3).bit_length()].append(template)
    return list(groups.values())


class _WindowIndex:
    """LSH index for matching a group of templates against sliding windows of text.

    The stride is the longest template's length and each window spans two strides, so every
    template-length passage fits entirely in some window. This gives a lower bound on the Jaccard
    similarity between a matching window and its template, which determines the banding parameters.
    """

    def __init__(
        self, templates: list[_Template], containment: float, miss_prob: float
    ):
        self._templates = templates
        self._containment = containment
        self._stride = max(template.length for template in templates)
        min_size = min(len(template.shingles) for template in templates)
        min_similarity = (
            containment * min_size / (2 * self._stride + (1 - containment) * min_size)
        )
        self._banding = Banding.for_similarity(min_similarity, miss_prob, _NUM_HASHES)
        self._bands = np.stack(
            [self._banding.sign(t.shingles, np.min) for t in templates], axis=1
        )

    def matches(self, shingles: np.ndarray, offsets: np.ndarray) -> Iterator[_Match]:
        """Yield all verified matches. ``offsets`` marks the text boundaries in ``shingles``."""
        n_strides = -(-np.diff(offsets) // self._stride)
        starts = np.repeat(offsets[:-1], n_strides) + self._stride * concat_ranges(
            0, n_strides
        )
        last_positions = np.repeat(offsets[1:], n_strides) - 1
        positions = np.minimum(
            starts + np.arange(2 * self._stride)[:, None], last_positions
        )
        has_next_stride = (starts + self._stride <= last_positions)[:-1]

        def compute_window_minima(hashed: np.ndarray) -> np.ndarray:
            minima = hashed.min(axis=0)
            np.minimum(
                minima[:-1], minima[1:].copy(), out=minima[:-1], where=has_next_stride
            )
            return minima

        signatures = self._banding.sign(
            shingles[positions[: self._stride]], compute_window_minima
        )
        for idx, windows in self._retrieve(signatures).items():
            yield from self._verify(
                self._templates[idx], shingles, positions[:, sorted(windows)].T
            )

    def _retrieve(self, signatures: np.ndarray) -> dict[int, set[int]]:
        """Map each template index to the candidate windows that share a band with it."""
        candidates = defaultdict(set)
        for window_keys, template_keys in zip(signatures, self._bands, strict=True):
            prefilter = np.zeros(1 << 16, bool)
            prefilter[template_keys & 0xFFFF] = True
            hits = np.flatnonzero(prefilter[window_keys & 0xFFFF])
            hit_keys = window_keys[hits]
            for idx in (
                np.flatnonzero(np.isin(template_keys, hit_keys)) if len(hits) else ()
            ):
                candidates[idx].update(hits[hit_keys == template_keys[idx]].tolist())
        return candidates

    def _verify(
        self, template: _Template, shingles: np.ndarray, windows: np.ndarray
    ) -> Iterator[_Match]:
        """Yield a match for each window (a row of shingle positions) with enough containment."""
        windows = np.take_along_axis(
            windows, shingles[windows].argsort(kind="stable"), axis=1
        )
        sorted_shingles = shingles[windows]
        is_match = np.isin(sorted_shingles, template.shingles)
        is_match[:, 1:] &= sorted_shingles[:, 1:] != sorted_shingles[:, :-1]
        containments = is_match.sum(axis=1) / len(template.shingles)
        for window in np.flatnonzero(containments >= self._containment):
            positions = windows[window, is_match[window]]
            yield _Match(
                template.license, containments[window], positions.min(), positions.max()
            )


def _find_best_matches(
    texts: pa.Array, indexes: list[_WindowIndex]
) -> list[list[tuple]]:
    """Return each text's best match per license as ``(license, containment, start, end)``."""
    words = Words.of(texts, _NORMALISATION_TABLE)
    shingles, offsets = words.shingles(_SHINGLE_WORDS)
    matches = [match for index in indexes for match in index.matches(shingles, offsets)]
    best_matches: list[dict] = [{} for _ in range(len(texts))]
    for name, containment, first, last in sorted(
        matches, key=lambda m: (-m.containment, m.first)
    ):
        row = np.searchsorted(offsets, first, side="right") - 1
        if name not in best_matches[row]:
            shift = words.bounds[row] - offsets[row]
            end_word = last + shift + _SHINGLE_WORDS - 1
            byte_span = (
                words.starts[first + shift],
                words.starts[end_word] + words.sizes[end_word],
            )
            text_bytes = texts[row].as_buffer().to_pybytes()
            char_span = (
                len(text_bytes[:offset].decode(errors="replace"))
                for offset in byte_span
            )
            best_matches[row][name] = (name, containment, *char_span)
    return [sorted(by_license.values()) for by_license in best_matches]
