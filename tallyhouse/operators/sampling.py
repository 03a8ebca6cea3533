"""Deterministic random sampling.

Rows are selected by a seeded hash of their unique numeric key. Unlike ``DataFrame.sample``, the
result doesn't depend on file layout, partitioning or task retries. The hash maps distinct 64-bit
integers to distinct values, so there are no ties.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftright, shiftrightunsigned, xxhash64

# Fraction of the extract to sample, and the seed for all random operations.
SAMPLE_FRACTION = 0.10
SEED = 42

_BITS_PER_PASS = 10
_FEW_ENOUGH_TO_SORT = 10_000


def bernoulli_sample(
    rows: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
    key: str = "source_row",
) -> DataFrame:
    """Sample each row with probability ``fraction``."""
    _validate_fraction(fraction)
    return rows.where(
        shiftrightunsigned(_sampling_hash(key, seed), 11) < int(fraction * 2**53)
    )


def fixed_size_sample(
    rows: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
    key: str = "source_row",
) -> DataFrame:
    """Uniformly sample exactly ``fraction`` of the rows, rounding the sample size half to even.

    Selects the rows with the lowest hashes. The threshold is found from histograms of the hash,
    each about a thousand times finer than the last, so the input is neither sorted nor shuffled.
    """
    _validate_fraction(fraction)
    row_hash = _sampling_hash(key, seed)
    candidates_df = rows.select(row_hash.alias("luck"))
    shift = 64 - _BITS_PER_PASS
    histogram = _collect_histogram(candidates_df, shift)
    target_rank = round(Fraction(str(fraction)) * sum(count for _, count in histogram))
    if target_rank == 0:
        return rows.limit(0)
    while True:
        bucket, count, target_rank = _find_bucket_for_rank(histogram, target_rank)
        candidates_df = candidates_df.where(shiftright("luck", shift) == bucket)
        if count <= _FEW_ENOUGH_TO_SORT or shift < _BITS_PER_PASS:
            return rows.where(
                row_hash <= candidates_df.orderBy("luck").take(target_rank)[-1].luck
            )
        shift -= _BITS_PER_PASS
        histogram = _collect_histogram(candidates_df, shift)


def _sampling_hash(key: str, seed: int) -> Column:
    return xxhash64(lit(seed), key)


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The sample fraction must lie between 0 and 1, not {fraction}"
        )


def _collect_histogram(candidates_df: DataFrame, shift: int) -> list[tuple[int, int]]:
    return sorted(candidates_df.groupBy(shiftright("luck", shift)).count().collect())


def _find_bucket_for_rank(
    histogram: list[tuple[int, int]], place: int
) -> tuple[int, int, int]:
    """Return the bucket containing rank ``place``, its row count, and the rank within it."""
    for bucket, count in histogram:
        if place <= count:
            return bucket, count, place
        place -= count
    raise RuntimeError("The input changed while it was being sampled")
