"""Null-safe equi-joins and skew-resistant lookups.

No broadcast hints are used: Spark broadcasts a side when it is within the session's threshold.
"""

from collections.abc import Sequence
from functools import cached_property
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, sequence

from tallyhouse.operators.skew import salt_count_per_key
from tallyhouse.scratch import materialize


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    return null_safe_join(rows, other.select(*keys), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    return null_safe_join(rows, other.select(*keys), keys, "left_anti")


def select_keys_with_size_estimate(
    stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Select the key columns of stored data so that a join broadcasts them only if they are small.

    Spark estimates a column's share of the file size from its type, and unique ids take several
    times that. When this estimate alone would trigger a broadcast, the keys are materialized
    separately so that their actual size is used.
    """
    keys_df = stored_df.select(*keys)
    return (
        materialize(keys_df)
        if _fits_broadcast(keys_df) and not _fits_broadcast(stored_df)
        else keys_df
    )


def anti_join_history(
    rows: DataFrame, history_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``anti_join``, for a ``history_df`` that may be much larger than ``rows``."""
    return anti_join(rows, _prefilter_lookup_table(history_df, rows, keys), keys)


def upsert(rows: DataFrame, changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``changes_df`` into ``rows``, replacing matching keys and inserting new ones."""
    return anti_join(rows, changes_df, keys).unionByName(changes_df)


class Lookup:
    """Left joins of the same ``rows`` to lookup tables that have at most one row per key.

    A table within the broadcast threshold is joined without a shuffle. For larger tables, the rows
    of each hot key are salted by ``spread_by``, a high-cardinality column, and the matching lookup
    row is replicated for every salt. Hot keys are detected once, in two column-pruned passes over
    ``rows``, which should therefore be a plain scan. To skip both passes, supply ``counts``: the
    keys with their row counts in ``n``.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        spread_by: str,
        counts: DataFrame | None = None,
    ):
        self._rows = rows
        self._keys = list(keys)
        self._spread_by = spread_by
        self._counts = counts

    def join(self, lookup_df: DataFrame, onto: DataFrame | None = None) -> DataFrame:
        """Left join ``lookup_df`` to the rows, or to ``onto``: the same rows with extra columns."""
        rows = self._rows if onto is None else onto
        if _fits_broadcast(lookup_df) or self._salts is None:
            return null_safe_join(rows, lookup_df, self._keys, "left")
        salted_df = rows.withColumn("_salt", pmod(F.hash(self._spread_by), self._salts))
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), self._salts - 1))
        )
        return null_safe_join(
            salted_df, replicated_df, [*self._keys, "_salt"], "left"
        ).drop("_salt")

    @cached_property
    def _salts(self) -> Column | None:
        return salt_count_per_key(self._rows, self._keys, self._counts)


def lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left join ``lookup_df`` to ``rows``, salting hot keys if needed. See ``Lookup``."""
    return Lookup(rows, keys, spread_by).join(lookup_df)


def lookup_each(
    rows: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    spread_by: str,
    counts: Sequence[DataFrame] = (),
) -> DataFrame:
    """Apply several (table, join keys) lookups. All join keys must be columns of ``rows``.

    ``counts`` optionally gives the per-key row counts for each ``Lookup``, in the same order.
    """
    joined_df = rows
    for (lookup_df, keys), counts_df in zip_longest(lookups, counts):
        filtered_df = _prefilter_lookup_table(lookup_df, rows, keys)
        joined_df = Lookup(rows, keys, spread_by, counts_df).join(
            filtered_df, onto=joined_df
        )
    return joined_df


def _prefilter_lookup_table(
    lookup_df: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large lookup table to the keys of a small input, such as a streaming micro-batch.

    Left and anti joins can broadcast only the lookup side. This semi join can broadcast ``rows``,
    so the lookup table is scanned without a shuffle.
    """
    if _fits_broadcast(lookup_df.select(*keys)) or not _fits_broadcast(
        rows.select(*keys)
    ):
        return lookup_df
    return semi_join(lookup_df, rows, keys)


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= conf.autoBroadcastJoinThreshold()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
