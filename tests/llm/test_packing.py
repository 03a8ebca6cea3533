import random
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.bin_slack import find_best_fill, plan_bins
from tallyhouse.llm.packing import assemble_sequences, tokenise_and_chunk, pack_chunks
from tallyhouse.llm.queries import sequence_packing
from tallyhouse.llm.tokens import TextEncoder, default_vocabulary
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(0, 5), max_size=5)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_vocabulary())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@settings(deadline=None, database=None)
@given(HISTOGRAMS, st.integers(0, 100))
def test_best_fill_minimises_unused_capacity(counts, capacity):
    candidates = product(
        *(range(0, length * n + 1, length) for length, n in counts.items())
    )
    pattern = find_best_fill(counts, capacity)
    assert sum(pattern.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )
    assert pattern <= Counter(counts)


@settings(deadline=None, database=None)
@given(HISTOGRAMS, st.sampled_from([1, 10**12]))
def test_bin_plan_uses_every_item_once_and_has_bounded_size(counts, scale):
    counts = Counter({length: n * scale for length, n in counts.items()})
    plan = list(plan_bins(counts, 40))
    packed_counts = Counter()
    for pattern, num_bins in plan:
        assert sum(pattern.elements()) <= 40
        packed_counts.update({length: n * num_bins for length, n in pattern.items()})
    assert packed_counts == counts
    assert len(plan) <= 20


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    path = str(Path(default_vocabulary()).with_name(name))
    fragments = [
        *"   \n\t\u00a0\u2003\x1c\x00.é漢😀7",
        "the",
        "'s",
        "'",
        "ll",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(4000)]
    encoder = TextEncoder(path)
    for warmup_batch in ([""], texts[:500], texts[:500]):
        encoder.encode(pa.array(warmup_batch))
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_sample_corpus_is_fully_packed_with_little_padding(spark, data_root, ids_of):
    data_dir = data_root / "sf0.01"
    docs = pq.read_table(data_dir / "documents.parquet").to_pydict()
    tokens_by_doc = dict(zip(docs["doc_id"], map(ids_of, docs["text"]), strict=True))
    chunks = sequence_packing(spark, str(data_dir)).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for chunk in sorted(chunks):
        token_ids = tokens_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            doc_lengths[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(token_ids[chunk.start :][: chunk.length], "<u4")
        )
        doc_lengths[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) == 1024
    assert sequence_lengths.total() > 0.98 * 1024 * len(sequence_lengths)


def test_edge_case_documents_round_trip_through_packing(spark, as_if_huge, ids_of):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(0, 3000)),
        *[(21, "said twice")] * 2,
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(table(spark, rows), "ids length start")
    chunks_df = with_conflicting_columns(
        tokenise_and_chunk(docs_df, 24), "rank size offset piece"
    )
    chunks_by_doc = defaultdict(list)
    for sequence in assemble_sequences(
        pack_chunks(chunks_df, 24), 24, pad_id=7
    ).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(token_ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 24
        )
        assert set(token_ids[sequence.n_tokens :]) <= {7}
        for chunk in sequence.pieces:
            chunks_by_doc[chunk.doc_id].append(
                (chunk.start, token_ids[chunk.offset :][: chunk.length])
            )
    for doc_id, chunks in chunks_by_doc.items():
        expected = [
            token for row in rows if row[0] == doc_id for token in ids_of(row[1])
        ]
        assert [
            token for _, chunk_tokens in sorted(chunks) for token in chunk_tokens
        ] == expected
    assert chunks_by_doc.keys() == dict(rows).keys()


def test_empty_input_returns_no_sequences(spark):
    assert pack_chunks(tokenise_and_chunk(documents(spark, []), 8), 8).collect() == []
