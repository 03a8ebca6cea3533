"""Data skew handling: detect hot keys that have too many rows for a single task.

Transaction data always has some: the pooled account, the UNKNOWN merchant, a default device id.
They are detected from a bounded sample, and their rows are then split into several *blocks*.
The sample only affects partitioning, never the results.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    collect_list,
    desc,
    expr,
    flatten,
    from_json,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

MIN_BLOCK_ROWS_SETTING = "spark.tallyhouse.minBlockRows"
MIN_BLOCK_ROWS = 20_000
ROWS_PER_TASK = 200_000

_SAMPLES_PER_BLOCK = 16
_MAX_BLOCKS = 100_000
_BLOCKS_PER_PARTITION = 8


def key_hash_sql(keys: Sequence[str]) -> str:
    """Return SQL that hashes the key columns. A collision only marks an extra key as hot."""
    return f"xxhash64({', '.join(['0', *(f'`{key}`' for key in keys)])})"


def required_task_count(row_count: int) -> int:
    """Return the number of tasks needed to average at most ``ROWS_PER_TASK`` rows each."""
    return row_count // ROWS_PER_TASK + 1


def spread(df: DataFrame, row_count: int, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the approximate ``row_count``.

    By default, Spark caps partitions at the session's setting and coalesces them by compressed
    size. That is a poor guide for windows, which hold an uncompressed copy of the rows for each
    sort order.
    """
    if required_task_count(row_count) == 1:
        return df.repartition(*keys)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(required_task_count(row_count), parallelism), *keys)


def _is_in(sql_expr: str, values: Iterable[int]) -> Column:
    """Like ``Column.isin``, but avoids a JVM call for each of thousands of values."""
    return expr(f"{sql_expr} IN ({', '.join(f'{value}L' for value in values)})")


def _sample_blocks(
    df: DataFrame, row_count: int, min_block_rows: int = MIN_BLOCK_ROWS
) -> DataFrame | None:
    """Sample ``df`` at a rate of ``_SAMPLES_PER_BLOCK`` rows per block.

    Return None if ``row_count`` rows fit in two blocks, since no key can then be hot. The sample
    has at most about ``_SAMPLES_PER_BLOCK * _MAX_BLOCKS`` rows, regardless of input size.
    """
    conf = df.sparkSession.conf
    num_partitions = max(
        int(conf.get("spark.sql.shuffle.partitions")), required_task_count(row_count)
    )
    min_block_rows = int(conf.get(MIN_BLOCK_ROWS_SETTING, str(min_block_rows)))
    num_blocks = min(num_partitions * _BLOCKS_PER_PARTITION, _MAX_BLOCKS)
    block_rows = max(row_count / num_blocks, min_block_rows, _SAMPLES_PER_BLOCK)
    if row_count <= 2 * block_rows:
        return None
    return df.sample(_SAMPLES_PER_BLOCK / block_rows, seed=0)


@dataclass(frozen=True)
class Cuts:
    """Range boundaries that split the sorted rows of hot keys into blocks.

    Each boundary is a struct of the key hash followed by the sort columns. ``positions`` is a
    constant, sorted array of ``count`` boundaries, and ``hashes`` lists the hot keys' hashes.
    """

    columns: Sequence[str]
    hashes: Sequence[int]
    positions: Column
    count: int

    @classmethod
    def find(
        cls, df: DataFrame, row_count: int, columns: Sequence[str], min_block_rows: int
    ) -> "Cuts | None":
        """Estimate block boundaries over ``columns``, or return None if no key needs splitting."""
        sort_keys_df = df.select(*columns)
        sample_df = _sample_blocks(sort_keys_df, row_count, min_block_rows)
        if sample_df is None:
            return None
        sorted_samples = sort_array(collect_list(struct(*columns)))
        boundaries = F.filter(
            sorted_samples, lambda _, index: (index + 1) % _SAMPLES_PER_BLOCK == 0
        )
        # Serialize to JSON to embed boundaries of any type in the query plan as a single literal.
        boundaries_json = to_json(
            "cuts", {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
        )
        boundaries_df = (
            sample_df.groupBy(columns[0])
            .agg(boundaries.alias("cuts"))
            .where("size(cuts) > 0")
        )
        hot_keys = sorted(
            boundaries_df.select(columns[0], boundaries_json, size("cuts")).collect()
        )
        if not hot_keys:
            return None
        hashes, json_arrays, counts = zip(*hot_keys, strict=True)
        boundary_arrays = from_json(
            lit(f"[{','.join(json_arrays)}]"), ArrayType(ArrayType(sort_keys_df.schema))
        )
        return cls(columns, hashes, flatten(boundary_arrays), sum(counts))

    def is_cut(self) -> Column:
        return _is_in(self.columns[0], self.hashes)

    def block_number(self) -> Column:
        """Count the boundaries at or before the row by binary search; 0 for an unsplit key."""
        steps = lit([2**bit for bit in reversed(range(self.count.bit_length()))])

        def advance(index: Column, step: Column) -> Column:
            boundary_reached = try_element_at(self.positions, index + step) <= struct(
                *self.columns
            )
            return when(boundary_reached, index + step).otherwise(index)

        return when(self.is_cut(), aggregate(steps, lit(0), advance)).otherwise(0)


def salt_count_per_key(
    df: DataFrame, keys: Sequence[str], counts_df: DataFrame | None = None
) -> Column | None:
    """Return the number of salt values for each row's key, or None if no key needs salting.

    ``df`` is not scanned if ``counts_df`` provides each key's row count in ``n``.
    """
    hash_sql = key_hash_sql(keys)
    hot_keys = (
        _estimate_blocks_from_sample(df, hash_sql)
        if counts_df is None
        else _compute_blocks_from_counts(counts_df, hash_sql)
    )
    # Round up to powers of two, so finding a row's salt count takes only a few set lookups.
    hashes_by_salt_count = defaultdict(list)
    for key_hash, num_blocks in hot_keys:
        hashes_by_salt_count[2 ** num_blocks.bit_length()].append(key_hash)
    cases = [
        when(_is_in(hash_sql, hashes), n) for n, hashes in hashes_by_salt_count.items()
    ]
    return coalesce(*cases, lit(1)) if cases else None


def _estimate_blocks_from_sample(df: DataFrame, hash_sql: str) -> list[tuple[int, int]]:
    """Estimate (key hash, block count) from a sample for each key that fills at least one block."""
    sample_df = _sample_blocks(df.selectExpr(f"{hash_sql} AS hash"), df.count())
    if sample_df is None:
        return []
    hot_keys_df = (
        sample_df.groupBy("hash").count().where(f"count >= {_SAMPLES_PER_BLOCK}")
    )
    return [
        (key_hash, n // _SAMPLES_PER_BLOCK) for key_hash, n in hot_keys_df.collect()
    ]


def _compute_blocks_from_counts(
    counts_df: DataFrame, hash_sql: str
) -> list[tuple[int, int]]:
    """Compute (key hash, half-block count) for each hot key from exact row counts.

    Using half blocks keeps the split at least as fine as that from a sample that overestimates.
    """
    min_block_rows = int(
        counts_df.sparkSession.conf.get(MIN_BLOCK_ROWS_SETTING, str(MIN_BLOCK_ROWS))
    )
    large_keys_df = counts_df.where(f"n >= {min_block_rows}").selectExpr(
        f"{hash_sql} AS hash", "n"
    )
    largest_keys = large_keys_df.orderBy(desc("n")).take(_MAX_BLOCKS)
    # Block size grows with the row count, so any key that wasn't collected fits in a single block.
    block_rows = max(min_block_rows, sum(n for _, n in largest_keys) // _MAX_BLOCKS + 1)
    return [
        (key_hash, 2 * n // block_rows)
        for key_hash, n in largest_keys
        if n >= block_rows
    ]
