"""Warehouse constraint validation: row-level checks and table-level key constraints.

Parquet enforces neither, and a database would enforce them by failing partway through a load, so
both are validated before loading.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.money import MONEY_OVERFLOW_THRESHOLD
from tallyhouse.schemas import MONEY_COLUMNS, TEXT_LIMITS, TableSpec

# Maps each rule to the SQL predicate that is true when a clean row violates it. Byte length is
# available in constant time, so it is checked before counting code points.
ROW_RULES = {
    **{f"null:{name}": f"{name} IS NULL" for name in ("account_id", "customer_id")},
    **{
        f"length:{name}": f"octet_length({name}) > {limit} AND length({name}) > {limit}"
        for name, limit in TEXT_LIMITS.items()
    },
    **{
        f"range:{name}": f"abs({name}) >= {MONEY_OVERFLOW_THRESHOLD}D AND NOT isnan({name})"
        for name in MONEY_COLUMNS
    },
}
_VIOLATES_ANY_RULE = f"coalesce({' OR '.join(ROW_RULES.values())}, false)"


class IntegrityError(RuntimeError):
    """Raised when a load would violate the warehouse constraints."""


def broken_rules() -> Column:
    """Return the sorted, comma-separated names of the rules that a row violates."""
    name_exprs = (
        f"IF({ROW_RULES[rule]}, '{rule}', NULL)" for rule in sorted(ROW_RULES)
    )
    return expr(f"concat_ws(',', {', '.join(name_exprs)})")


def satisfies_row_constraints() -> Column:
    return expr(f"NOT {_VIOLATES_ANY_RULE}")


def filter_loadable(clean_df: DataFrame) -> DataFrame:
    return clean_df.where(satisfies_row_constraints())


def filter_unloadable(clean_df: DataFrame) -> DataFrame:
    """Return the rows that violate a row-level constraint, with their ``broken_rules``."""
    return clean_df.where(_VIOLATES_ANY_RULE).withColumn("broken_rules", broken_rules())


def count_violations_per_rule(clean_df: DataFrame) -> DataFrame:
    """Count the rows that violate each row-level rule."""
    counts_df = clean_df.selectExpr(
        *(f"count_if({sql}) AS `{rule}`" for rule, sql in ROW_RULES.items())
    )
    return counts_df.unpivot([], None, "rule", "violations")


def require_loadable(clean_df: DataFrame) -> None:
    violations = count_violations_per_rule(clean_df).where("violations > 0").collect()
    if violations:
        raise IntegrityError(
            "; ".join(f"{n} rows break {rule}" for rule, n in violations)
        )


def count_table_violations(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Count violating rows per table (``tbl``) and ``rule``, including rules with no violations.

    Every rule reduces to counting occurrences of a value. Each table is scanned once and unpivoted
    into its own values (``held``) and its foreign key references (not ``held``), and one
    aggregation counts both. This avoids joins, and partial aggregation reduces a hot key to one row
    before the shuffle.
    """
    unpivoted_df = reduce(
        DataFrame.union, (_unpivot_constraint_values(t, df) for t, df in tables.items())
    )
    value_counts_df = unpivoted_df.groupBy("subject", "value").agg(
        expr("count_if(held) AS holders"), expr("count_if(NOT held) AS needers")
    )
    checks = [check for table in tables for check in _build_checks(table)]
    stack_args = ", ".join(
        f"'{table}', '{rule}', coalesce(sum(IF(subject = '{subject}', {violation_count}, 0)), 0)"
        for table, rule, subject, violation_count in checks
    )
    return value_counts_df.selectExpr(
        f"stack({len(checks)}, {stack_args}) AS (tbl, rule, violations)"
    )


def require_integrity(tables: Mapping[TableSpec, DataFrame]) -> None:
    violations = count_table_violations(tables).where("violations > 0").collect()
    if violations:
        raise IntegrityError(
            "; ".join(f"{t} breaks {rule} in {n} rows" for t, rule, n in violations)
        )


def _unpivot_constraint_values(table: TableSpec, df: DataFrame) -> DataFrame:
    is_too_long = " OR ".join(
        ROW_RULES[f"length:{c}"] for c in table.columns if c in TEXT_LIMITS
    )
    entries = [
        f"'{table.key}', CAST({table.key} AS STRING), true",
        f"'{table.name} length', CAST({is_too_long} AS STRING), true",
        *(
            f"'{parent.key}', CAST({parent.key} AS STRING), false"
            for parent in table.parents
        ),
    ]
    if table.pair:
        entries.append(
            f"'{table.name} pair', to_json(array({', '.join(table.pair)})), true"
        )
    return df.selectExpr(
        f"stack({len(entries)}, {', '.join(entries)}) AS (subject, value, held)"
    )


def _build_checks(table: TableSpec) -> list[tuple[str, str, str, str]]:
    """Return (table, rule, subject, SQL for the per-value violation count) for each check."""
    checks = [
        ("primary_key", table.key, "IF(holders > 1 OR value IS NULL, holders, 0)"),
        ("length", f"{table.name} length", "IF(value = 'true', holders, 0)"),
    ]
    if table.pair:
        checks.append(
            ("unique_pair", f"{table.name} pair", "IF(holders > 1, holders, 0)")
        )
    orphan_count = "IF(holders = 0 AND value IS NOT NULL, needers, 0)"
    checks += [
        (f"reference:{parent.key}", parent.key, orphan_count)
        for parent in table.parents
    ]
    return [(table.name, *check) for check in checks]
