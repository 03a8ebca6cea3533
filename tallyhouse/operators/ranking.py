"""Deduplication, top-k, ranking and medians that avoid shuffling a large group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from tallyhouse.operators.histories import Histories
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.timeline import Timeline, count, highest, nearest, total
from tallyhouse.scratch import materialize


def top_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    k: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per key, with a 1-based row number in ``output_col``.

    Spark also applies a small row-number limit before the shuffle, so each input partition
    shuffles at most ``k`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).where(f"{output_col} <= {k}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    return top_per_key(df, keys, order, 1, "_place").drop("_place")


def number_rows(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Assign consecutive row numbers from 1, sorted by ``order``, which must be unique."""
    counted_df = Timeline(df, [], order).before(**{output_col: count()}).rows()
    return counted_df.withColumn(output_col, expr(f"coalesce({output_col}, 0) + 1"))


def rank_descending(
    df: DataFrame, value_col: str, unique_key: Sequence[str], output_col: str
) -> DataFrame:
    """Rank all rows from 1 by ``value_col`` descending; ties share a rank.

    ``unique_key`` must uniquely identify a row.
    """
    rank_if_first_tie = expr(
        f"IF({value_col} <=> _next, NULL, coalesce(_ahead, 0) + 1)"
    )
    return (
        Timeline(df, [], [value_col, *unique_key])
        .after(_ahead=count(), _next=nearest(value_col))
        .then()
        .after(_shared=nearest(rank_if_first_tie))
        .rows()
        .select(*df.columns, coalesce(rank_if_first_tie, "_shared").alias(output_col))
    )


def with_median(
    source: DataFrame | Histories,
    keys: Sequence[str],
    value_col: str,
    id_col: str,
    output_col: str,
) -> DataFrame:
    """Add each key's exact median as ``output_col`` and its row count as ``n``.

    The median is the value at position ceil(n/2) in ascending order. ``id_col`` must uniquely
    identify a row.
    """
    value_if_median = expr(
        f"IF(coalesce(_below, 0) = (n - 1) DIV 2, {value_col}, NULL)"
    )
    return (
        Timeline(source, keys, [value_col, id_col])
        .before(_below=count())
        .overall(n=count())
        .then()
        .overall(**{output_col: highest(value_if_median)})
        .rows()
        .drop("_below")
    )


def medians_of_large_groups(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per key with its exact median, as defined in ``with_median``.

    Intended for a few keys with many positive values each. ``counts_df`` holds each value's
    frequency in ``n`` and is scanned twice. A histogram locates the narrow bucket containing each
    median, so only about 1% of the values are shuffled and sorted.
    """
    # Buckets are 3% wide, so a window has under 50,000 of them even across the full double range.
    bucketed_df = counts_df.withColumn(
        "_band", expr(f"floor(least(ln({value_col}), 710) * 32)")
    )
    key_window = Window.partitionBy(*keys)
    median_buckets_df = materialize(
        bucketed_df.groupBy(*keys, "_band")
        .agg(F.sum("n").alias("n"))
        .withColumn("_all", F.sum("n").over(key_window))
        .withColumn("_below", F.sum("n").over(key_window.orderBy("_band")) - col("n"))
        .withColumn("_place", expr("(_all + 1) DIV 2 - _below"))
        .where("_place BETWEEN 1 AND n")
        .select(*keys, "_band", "_place")
    )
    candidates_df = (
        lookup(bucketed_df, median_buckets_df, [*keys, "_band"], spread_by=value_col)
        .where("_place IS NOT NULL")
        .groupBy(*keys, "_place", value_col)
        .agg(F.sum("n").alias("n"))
    )
    cumulative_df = (
        Timeline(candidates_df, keys, [value_col]).before(_below=total("n")).rows()
    )
    return cumulative_df.where("_place - coalesce(_below, 0) BETWEEN 1 AND n").select(
        *keys, value_col
    )
