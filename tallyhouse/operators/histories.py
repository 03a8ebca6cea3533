"""Rows materialized once for reuse by multiple computations over the same keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, when

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.skew import MIN_BLOCK_ROWS, Cuts, key_hash_sql
from tallyhouse.scratch import materialize_measured


@dataclass(frozen=True)
class Histories:
    """Materialized ``rows``, split into ``ordinary`` keys and high-volume (``busy``) keys.

    A ``Timeline`` accepts this in place of a DataFrame. It then skips its own materialization and
    scans the full data only once, because only high-volume keys can need splitting and their rows
    are also materialized separately. The split points (``cuts``) are based on the key hash in the
    ``_history`` column.

    Sizes are row counts before any filter. Like the split, they only affect work distribution.
    """

    keys: Sequence[str]
    order: Sequence[str]
    rows: DataFrame
    size: int
    ordinary: DataFrame
    busy: DataFrame
    busy_size: int = 0
    cuts: Cuts | None = None

    @classmethod
    def save(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], busy_from: int
    ) -> "Histories":
        """Materialize ``df``, treating keys with at least ``busy_from`` rows as high-volume.

        The last column of ``order`` is the tiebreaker, so it should have high cardinality.
        """
        materialized_df, num_rows = materialize_measured(df)
        # Keys with colliding hashes are split together, so they must be classified together too.
        hashed_df = materialized_df.withColumn("_history", expr(key_hash_sql(keys)))
        counts_df, num_busy_keys = materialize_measured(
            hashed_df.groupBy("_history")
            .agg(count("*").alias("_n"))
            .where(f"_n >= {busy_from}")
        )
        if not num_busy_keys:
            return cls(
                keys,
                order,
                hashed_df,
                num_rows,
                ordinary=hashed_df,
                busy=hashed_df.where("false"),
            )
        joined_df = lookup(hashed_df, counts_df, ["_history"], spread_by=order[-1])
        ordinary_df = joined_df.where("_n IS NULL").drop("_n")
        busy_df, num_busy_rows = materialize_measured(
            joined_df.where("_n IS NOT NULL").drop("_n")
        )
        split_points = Cuts.find(
            busy_df, num_rows, ["_history", *order], MIN_BLOCK_ROWS
        )
        return cls(
            keys,
            order,
            hashed_df,
            num_rows,
            ordinary_df,
            busy_df,
            num_busy_rows,
            split_points,
        )

    def where(self, condition: Column | str) -> "Histories":
        return self._each(lambda df: df.where(condition))

    def select(self, *columns: str) -> "Histories":
        return self._each(lambda df: df.select(*columns, "_history"))

    def with_column(self, name: str, value: Column) -> "Histories":
        """Set a column from a row-level expression. It must not be a key or ordering column."""
        return self._each(lambda df: df.withColumn(name, value))

    def only_busy(self) -> "Histories":
        return replace(
            self, rows=self.busy, size=self.busy_size, ordinary=self.busy.where("false")
        )

    def cut_for(
        self, keys: Sequence[str], order: Sequence[str], min_block_rows: int
    ) -> "Histories":
        """Adapt the split points to a timeline, which may have extra keys or a different order."""
        if not set(self.keys) <= set(keys):
            raise ValueError(f"Histories by {self.keys} can't be grouped by {keys}")
        if not self.cuts or (set(keys), list(order)) == (
            set(self.keys),
            list(self.order),
        ):
            return self
        # Leave the hash null for keys not already split, so no collision can split an ordinary key.
        rehashed = self.with_column(
            "_history", when(self.cuts.is_cut(), expr(key_hash_sql(keys)))
        )
        hot_df = rehashed.busy.where("_history IS NOT NULL")
        split_points = Cuts.find(
            hot_df, self.size, ["_history", *order], min_block_rows
        )
        return replace(rehashed, keys=keys, order=order, cuts=split_points)

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> "Histories":
        return replace(
            self,
            rows=transform(self.rows),
            ordinary=transform(self.ordinary),
            busy=transform(self.busy),
        )
