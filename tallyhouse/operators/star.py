"""Star schema dimensions and facts, built from clean rows that meet the warehouse constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by

from tallyhouse.functions import measures
from tallyhouse.functions.money import as_money
from tallyhouse.operators.joins import lookup_each, anti_join_history
from tallyhouse.operators.ranking import number_rows
from tallyhouse.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    DIMENSIONS,
    FACTS,
    LOCATIONS,
    MERCHANTS,
    MONEY_COLUMNS,
    TableSpec,
)
from tallyhouse.scratch import materialize


def sightings(
    rows: DataFrame,
    dimensions: Sequence[TableSpec] = DIMENSIONS,
    order: str = "source_row",
) -> dict[TableSpec, DataFrame]:
    """Return the distinct values in ``rows`` for each dimension.

    Each value has its first occurrence in ``first_row`` and its row count in ``n``. The input is
    scanned once, regardless of the number of dimensions.
    """
    grouping_sets = [
        list(dimension.pair or dimension.columns) for dimension in dimensions
    ]
    agg_exprs = F.min(order).alias("first_row"), measures.row_count()
    if len(grouping_sets) == 1:
        return {dimensions[0]: rows.groupBy(grouping_sets[0]).agg(*agg_exprs)}

    columns = list(
        dict.fromkeys(column for group_cols in grouping_sets for column in group_cols)
    )
    grouped_cols_sql = ", ".join(
        f"IF(grouping({c}) = 0, '{c}', NULL)" for c in sorted(columns)
    )
    values_df = materialize(
        rows.groupingSets(grouping_sets, *columns).agg(
            *agg_exprs, expr(f"concat_ws(',', {grouped_cols_sql}) AS kind")
        )
    )
    return {
        dimension: values_df.where(f"kind = '{','.join(sorted(group_cols))}'").select(
            *group_cols, "first_row", "n"
        )
        for dimension, group_cols in zip(dimensions, grouping_sets, strict=True)
    }


def build_dimension_rows(
    values_df: DataFrame, dimension: TableSpec, known: DataFrame | None = None
) -> DataFrame:
    """Build dimension rows from the output of ``sightings``, excluding members in ``known``.

    Each account is assigned to the first customer it appears with. Merchants and locations get
    consecutive surrogate keys in order of first appearance, starting at 1 or after the highest
    existing key.
    """
    if dimension is ACCOUNTS:
        owner = min_by(CUSTOMERS.key, "first_row").alias(CUSTOMERS.key)
        values_df = values_df.groupBy(ACCOUNTS.key).agg(owner)
    if known is not None:
        values_df = anti_join_history(
            values_df, known, dimension.pair or [dimension.key]
        )
    if dimension.pair:
        values_df = number_rows(values_df.drop("n"), ["first_row"], dimension.key)
        if known is not None:
            values_df = values_df.withColumn(
                dimension.key, col(dimension.key) + max_surrogate_key(known, dimension)
            )
    return values_df.select(dimension.columns)


def max_surrogate_key(dimension_df: DataFrame, dimension: TableSpec) -> Column:
    return dimension_df.selectExpr(f"coalesce(max({dimension.key}), 0)").scalar()


def deduplicate_dimension(dimension_df: DataFrame, dimension: TableSpec) -> DataFrame:
    """Keep the lowest surrogate key for each natural key.

    A dimension read from a database may have duplicates where the natural key contains a null.
    """
    return dimension_df.groupBy(*dimension.pair).agg(
        F.min(dimension.key).alias(dimension.key)
    )


def with_surrogate_keys(
    rows: DataFrame,
    merchants_df: DataFrame,
    locations_df: DataFrame,
    value_counts: Mapping[TableSpec, DataFrame] | None = None,
) -> DataFrame:
    """Look up ``merchant_id`` and ``location_id`` in dimensions with unique natural keys.

    The joins are null-safe, and unmatched rows get a null surrogate key. Pass the output of
    ``sightings`` as ``value_counts`` to detect hot keys without scanning ``rows``.
    """
    dimensions = [(locations_df, LOCATIONS.pair), (merchants_df, MERCHANTS.pair)]
    counts = [value_counts[LOCATIONS], value_counts[MERCHANTS]] if value_counts else []
    return lookup_each(rows, dimensions, spread_by="transaction_id", counts=counts)


def with_warehouse_types(rows: DataFrame) -> DataFrame:
    """Cast money columns to two-place decimals and 0/1 flags to booleans."""
    flags = {
        name: expr(f"{name} = 1") for name in ("is_weekend", "balance_integrity_ok")
    }
    return rows.withColumns(
        {**{name: as_money(name) for name in MONEY_COLUMNS}, **flags}
    )


def build_fact_rows(
    rows: DataFrame,
    merchants_df: DataFrame,
    locations_df: DataFrame,
    value_counts: Mapping[TableSpec, DataFrame] | None = None,
) -> DataFrame:
    """Build fact rows, sorted by date within partitions so date filters skip most of each file."""
    keyed_df = with_surrogate_keys(rows, merchants_df, locations_df, value_counts)
    typed_df = with_warehouse_types(keyed_df).select(FACTS.columns)
    return typed_df.sortWithinPartitions("transaction_date")
