"""Turning texts into token ids with a vocabulary file of the ``tokenizers`` library."""

import json
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.batches import sizes_to_offsets, utf8_bytes

# The tokenizer is quickest on passages of about this size.
_BYTES_PER_CALL = 1024
_MEMORY_BYTES = 32 << 20


def default_vocabulary() -> str:
    """The byte-level BPE file in the folder that the environment variable TOKENIZER_DIR names."""
    return str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


class TextEncoder:
    """A tokenizer that remembers the ids of the words it has met, where that gives the same ids.

    A byte-level tokenizer always starts afresh at a space beside a visible character, so texts can
    be cut there. Any other tokenizer is given whole texts. No special tokens are added.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _bytes_per_token(self._tokenizer)
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets at which they begin and end."""
        data, bounds = utf8_bytes(texts)
        if self._token_bytes is None:
            return self._encode_passages(data, bounds)
        is_cut = _find_split_points(data)
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(cuts) - 1, buffers
        ).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(cuts, bounds)],
        )

    def _ids_of(self, words: pa.Array) -> pa.LargeListArray:
        """The ids of distinct words. New ones are remembered until the memory is full."""
        known = pc.index_in(self._words, words)
        places = np.full(len(words), -1)
        places[known.drop_null().to_numpy()] = np.flatnonzero(known.is_valid())
        new = words.filter(places < 0)
        places[places < 0] = len(self._words) + np.arange(len(new))
        ids = pa.concat_arrays([self._ids, self._encode_words(new)])
        if ids.nbytes < _MEMORY_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new]), ids
        return ids.take(places)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """String words together where no token can span two, and part their ids by size."""
        data, bounds = utf8_bytes(words)
        starts = bounds[:-1]
        same_call = np.diff(starts // _BYTES_PER_CALL, prepend=-1) == 0
        follows_on = (
            same_call & _find_split_points(data)[starts] & (np.diff(bounds) > 1)
        )
        ids, _ = self._encode_passages(data, np.append(starts[~follows_on], bounds[-1]))
        offsets = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), bounds)
        return pa.LargeListArray.from_arrays(offsets, ids)

    def _encode_passages(
        self, data: np.ndarray, cuts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # A task has one core, so the tokenizer's own threads would only take those of other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        raw, parts = data.tobytes(), []
        for start, end in pairwise(cuts.tolist()):
            passage = raw[start:end].decode()
            (found,) = self._tokenizer.encode_batch_fast(
                [passage], add_special_tokens=False
            )
            parts.append(np.array(found.ids, np.uint32))
        return np.concatenate([np.empty(0, np.uint32), *parts]), sizes_to_offsets(
            list(map(len, parts))
        )


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """For each offset up to the end, whether it holds a space beside a visible ASCII character."""
    visible = (data > 32) & (data < 127)
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-2] = (data[1:-1] == 32) & (visible[:-2] | visible[2:])
    return starts


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray | None:
    """How much text each id stands for; None unless the tokenizer is plainly byte-level."""
    definition = json.loads(tokenizer.to_str())
    vocabulary = tokenizer.get_vocab()
    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added = definition["added_tokens"]
    is_plain = (
        definition["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and vocabulary.keys() >= set(ByteLevel.alphabet())
        and not any(
            " " in each["content"] or each["lstrip"] or each["rstrip"] for each in added
        )
    )
    if not is_plain:
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    for each in added:
        sizes[each["id"]] = len(each["content"].encode())
    return sizes
