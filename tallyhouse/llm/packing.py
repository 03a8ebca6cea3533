"""Pack tokenised documents into training sequences with little padding.

    sequences = assemble_sequences(pack_chunks(tokenise_and_chunk(docs, 1024), 1024), 1024)

A document is split only when it exceeds the sequence length, to preserve as much context as
possible. Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    repeat,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from tallyhouse.llm.batches import sizes_to_offsets, concat_ranges, split_batches
from tallyhouse.llm.bin_slack import plan_bins
from tallyhouse.llm.corpus import ensure_parallelism, select_texts
from tallyhouse.llm.tokens import TextEncoder, default_vocabulary
from tallyhouse.operators.timeline import Timeline, count

_BATCH_BYTES = 4 << 20
# A chunk can hold kilobytes of token ids, so even a small block justifies its own task.
_MIN_BLOCK_CHUNKS = 128
_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_RUN_COLUMNS = (
    "of_length",
    "first_rank",
    "size",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenise_and_chunk(
    docs: DataFrame, capacity: int, vocabulary: str | None = None, eos_id: int = 0
) -> DataFrame:
    """Tokenise each full text, append ``eos_id``, and split into chunks of up to ``capacity`` ids.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``. A null or empty text
    yields only the EOS token. Every row is treated as a document, including duplicates and rows
    with a null id, and other columns are ignored. The ``vocabulary`` file is loaded on the driver
    and shipped to the tasks.
    """
    encoder = TextEncoder(vocabulary or default_vocabulary())

    def tokenise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            yield _build_chunk_batch(
                batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity
            )
            pa.default_memory_pool().release_unused()

    texts = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    return ensure_parallelism(texts).mapInArrow(tokenise_partition, _CHUNK_SCHEMA)


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` (contiguous from 0) and ``offset``, keeping its columns.

    Only the chunk length histogram, at most ``capacity`` rows, is collected to the driver. It is
    used to build one bin-packing plan for the whole corpus, whose size also depends only on the
    capacity. Chunks of each length then fill the planned slots in ``doc_id``, ``start`` order.
    """
    keyed_chunks = chunks.drop("sequence_id", "offset").selectExpr(
        "length",
        "doc_id",
        "start",
        "monotonically_increasing_id() AS tie",
        "struct(*) AS piece",
    )
    by_length = Timeline(
        keyed_chunks, ["length"], ["doc_id", "start", "tie"], _MIN_BLOCK_CHUNKS
    )
    histogram = dict(by_length.source.groupBy("length").count().collect())
    runs = chunks.sparkSession.createDataFrame(
        _build_placement_runs(plan_bins(histogram, capacity))
    )

    index_in_run = "(coalesce(rank, 0) - first_rank)"
    join_condition = expr(
        f"length = of_length AND {index_in_run} BETWEEN 0 AND size - 1"
    )
    return (
        by_length.before(rank=count())
        .rows()
        .join(broadcast(runs), join_condition)
        .selectExpr(
            "piece.*",
            f"first_sequence + {index_in_run} DIV per_sequence AS sequence_id",
            f"first_offset + {index_in_run} % per_sequence * length AS offset",
        )
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens``, ordered ``pieces`` and padded ``ids`` per sequence."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    pad_count = padded_length(col("n_tokens"), capacity) - col("n_tokens")
    padding = unhex(
        repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_count.cast("int"))
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        concat(ids, padding).alias("ids"),
    )


def padded_length(n_tokens: Column, capacity: int) -> Column:
    """Return the length after padding: ``n_tokens`` if it is a power of two, else ``capacity``."""
    return when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_chunks = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), n_chunks)
    start = capacity * concat_ranges(0, n_chunks)
    length = np.minimum(doc_lengths[doc_idx] - start, capacity)
    buffers = [
        None,
        pa.py_buffer(ids.itemsize * sizes_to_offsets(length)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_lengths[doc_idx],
            "ids": pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
                pa.binary()
            ),
        }
    )


def _build_placement_runs(plan: Iterable[tuple[Counter, int]]) -> pa.Table:
    """Map ranges of chunk ranks to sequences and offsets, one row per bin pattern and length."""
    runs = []
    assigned_counts = Counter()
    next_sequence_id = 0
    for pattern, repeats in plan:
        offset = 0
        for length, n_chunks in sorted(pattern.items(), reverse=True):
            runs.append(
                (
                    length,
                    assigned_counts[length],
                    n_chunks * repeats,
                    n_chunks,
                    next_sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += n_chunks * repeats
            offset += n_chunks * length
        next_sequence_id += repeats
    columns = np.array(runs, np.int64).reshape(-1, len(_RUN_COLUMNS)).T
    return pa.table(dict(zip(_RUN_COLUMNS, columns, strict=True)))
