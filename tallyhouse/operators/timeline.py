"""Skew-tolerant window aggregations that split hot keys across tasks.

``Window.partitionBy("account_id")`` sends the whole pooled account to a single task. A ``Timeline``
splits each hot key into blocks of consecutive rows, evaluates the window within each block, and
adds *carry* rows to each block with aggregates computed across blocks. The result is the same as
that of a regular window.

    Timeline(facts, ["account_id"], ["timestamp", "source_row"])
    .before(previous_id=nearest("transaction_id"), spent=total("amount_ngn"))
    .overall(rows_on_device=count().per("device_id"))
    .rows()
"""

from collections.abc import Callable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass, replace
from enum import Enum
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    first,
    greatest,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tallyhouse.operators.histories import Histories
from tallyhouse.operators.skew import MIN_BLOCK_ROWS, Cuts, key_hash_sql, spread
from tallyhouse.scratch import materialize, materialize_measured

# Chronological order of transactions, with input order as the tiebreaker.
TIME_ORDER = ("timestamp", "source_row")


class _WindowScope(Enum):
    BEFORE = "before"
    AFTER = "after"
    OVERALL = "overall"

    def window(
        self, keys: Sequence[str], order: Sequence[str], *order_prefix: Column
    ) -> WindowSpec:
        key_window = Window.partitionBy(*keys)
        if self is _WindowScope.OVERALL:
            return key_window
        # Reverse the sort for following rows: an unbounded following frame takes quadratic time.
        ordered_window = key_window.orderBy(
            *order_prefix, *(order if self is _WindowScope.BEFORE else map(desc, order))
        )
        return ordered_window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Measure:
    """An aggregate that can be computed from partial results.

    ``fold`` aggregates values or partial results, and ``merge`` combines the partial result of a
    row's own block with that of the other blocks. Every measure is null over an empty frame.
    """

    value: Column | str
    fold: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    positional: bool = False
    subkeys: tuple[str, ...] = ()
    span: _WindowScope = _WindowScope.OVERALL

    def per(self, *subkeys: str) -> "Measure":
        """Return a copy whose window is also partitioned by the given source columns."""
        return replace(self, subkeys=subkeys)

    def value_if(self, condition: Column) -> Column:
        return when(
            condition, col(self.value) if isinstance(self.value, str) else self.value
        )

    def of_block(self, sort_key: Column) -> Column:
        """Return a block's partial aggregate, to be carried into the other blocks."""
        if not self.positional:
            return self.fold(self.value)
        agg_func = max_by if self.span is _WindowScope.BEFORE else min_by
        return agg_func(self.value, when(isnotnull(self.value), sort_key))

    def with_carry(self, local: Column, carry: Column) -> Column:
        carry_includes_block = self.span is _WindowScope.OVERALL
        return (
            coalesce(carry, local) if carry_includes_block else self.merge(local, carry)
        )


def total(value: Column | str) -> Measure:
    return Measure(
        value, F.sum, lambda local, carry: coalesce(local + carry, local, carry)
    )


def count() -> Measure:
    return total(lit(1))


def lowest(value: Column | str) -> Measure:
    return Measure(value, F.min, least)


def highest(value: Column | str) -> Measure:
    return Measure(value, F.max, greatest)


def nearest(value: Column | str) -> Measure:
    """Return a measure for the nearest preceding or following non-null value."""
    return Measure(value, partial(last, ignorenulls=True), coalesce, positional=True)


class Timeline:
    """Window builder partitioned by ``keys`` and sorted by ``order``, which must be unique per key.

    The input is materialized as ``source``, so pass only the required columns, or pass
    ``Histories``, which is already materialized. All measures share one shuffle. The minimum block
    size is ``min_block_rows``, unless the session config overrides it.

    Each sort order and each set of subkeys requires another sort and copy of a task's rows. The
    task count therefore scales with the row count, regardless of the session's shuffle partitions.
    """

    def __init__(
        self,
        rows: DataFrame | Histories,
        keys: Sequence[str],
        order: Sequence[str] = TIME_ORDER,
        min_block_rows: int = MIN_BLOCK_ROWS,
    ):
        # Sorting by the hash first also avoids most comparisons of ids with a common prefix.
        self._keys = ["_group", *keys]
        self._order = list(order)
        self._stages: list[dict[str, Measure]] = [{}]
        key_hash = expr(key_hash_sql(keys))
        if isinstance(rows, Histories):
            histories = rows.cut_for(keys, order, min_block_rows).with_column(
                "_group", key_hash
            )
            self._rows = histories.rows
            self._size = histories.size
            self._cuts = histories.cuts
            self._maybe_cut = histories.busy
        else:
            self._rows, self._size = materialize_measured(
                rows.withColumn("_group", key_hash)
            )
            self._cuts = Cuts.find(
                self._rows, self._size, ["_group", *order], min_block_rows
            )
            self._maybe_cut = self._rows
        self.source = self._rows.drop("_group", "_history")

    def before(self, **measures: Measure) -> "Timeline":
        """Add a column for each measure, computed over the preceding rows of the same key."""
        return self._adding(measures, _WindowScope.BEFORE)

    def after(self, **measures: Measure) -> "Timeline":
        """Add a column for each measure, computed over the following rows of the same key."""
        return self._adding(measures, _WindowScope.AFTER)

    def overall(self, **measures: Measure) -> "Timeline":
        """Add a column for each measure, computed over all rows of the same key."""
        return self._adding(measures, _WindowScope.OVERALL)

    def then(self) -> "Timeline":
        """Start a new stage whose measures can reference the columns added so far."""
        timeline = copy(self)
        timeline._stages = [*self._stages, {}]
        return timeline

    def rows(self) -> DataFrame:
        if self._cuts:
            return self._in_blocks(self._cuts).drop("_group", "_history", "_block")
        rows = spread(self._rows, self._size, self._keys)
        for measures in self._stages:
            window_exprs = {
                name: m.fold(m.value).over(
                    m.span.window([*self._keys, *m.subkeys], self._order)
                )
                for name, m in measures.items()
            }
            rows = rows.withColumns(window_exprs)
        return rows.drop("_group", "_history")

    def _adding(
        self, measures: Mapping[str, Measure], scope: _WindowScope
    ) -> "Timeline":
        timeline = copy(self)
        scoped_measures = {
            name: replace(measure, span=scope) for name, measure in measures.items()
        }
        timeline._stages = [*self._stages[:-1], self._stages[-1] | scoped_measures]
        return timeline

    def _in_blocks(self, boundaries: Cuts) -> DataFrame:
        """Build carry rows from the hot keys only, then compute the measures for all rows."""
        rows = self._rows.withColumn("_block", boundaries.block_number())
        hot_key_df = self._maybe_cut.withColumn(
            "_block", boundaries.block_number()
        ).where(boundaries.is_cut())
        carry_dfs: list[DataFrame] = []
        for measures in self._stages:
            stage_input_df = self._seeded(hot_key_df, carry_dfs)
            subkey_sets = sorted({measure.subkeys for measure in measures.values()})
            stage_carry_dfs = (
                self._seeds(stage_input_df, measures, subkeys)
                for subkeys in subkey_sets
            )
            carry_dfs.append(materialize(_union_all(*stage_carry_dfs)))
        return self._seeded(rows, carry_dfs)

    def _seeded(self, rows: DataFrame, carry_dfs: Sequence[DataFrame]) -> DataFrame:
        """Apply the stages that have carry rows, which are shuffled with the data and sort first."""
        if not carry_dfs:
            return rows
        block_keys = [*self._keys, "_block"]
        is_data_row = col("_is_row")
        columns = list(rows.columns)
        rows = spread(
            _union_all(rows.withColumn("_is_row", lit(True)), *carry_dfs),
            self._size,
            block_keys,
        )
        for measures in self._stages[: len(carry_dfs)]:
            window_exprs = {}
            for name, m in measures.items():
                window = m.span.window(
                    [*block_keys, *m.subkeys],
                    self._order,
                    is_data_row.asc_nulls_first(),
                )
                carry = first(f"_carried_{name}", ignorenulls=True).over(window)
                window_exprs[name] = m.with_carry(
                    m.fold(m.value_if(is_data_row)).over(window), carry
                )
            rows = rows.withColumns(window_exprs)
            columns = [*columns, *window_exprs]
        return rows.where(is_data_row).select(*dict.fromkeys(columns))

    def _seeds(
        self, rows: DataFrame, measures: Mapping[str, Measure], subkeys: tuple[str, ...]
    ) -> DataFrame:
        """Build each block's carry rows by aggregating the measures with ``subkeys`` across blocks."""
        measures = {name: m for name, m in measures.items() if m.subkeys == subkeys}
        keys = [*self._keys, *subkeys]
        sort_key = struct(*self._order)
        carry_exprs = (
            m.fold(name).over(m.span.window(keys, ["_block"])).alias(f"_carried_{name}")
            for name, m in measures.items()
        )
        return (
            rows.groupBy(*keys, "_block")
            .agg(*(m.of_block(sort_key).alias(name) for name, m in measures.items()))
            .select(*keys, "_block", *carry_exprs)
        )


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
