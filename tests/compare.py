"""Helpers for comparing results against reference SQL and hand-computed rows."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

from tallyhouse.statements import load_statement


def run_duckdb_query(query: str, data_dir: str) -> list[Row]:
    """Run a query in DuckDB over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(query)
        make_row = Row(*result.columns)
        return [make_row(*values) for values in result.fetchall()]


def run_named_statement(name: str, data_dir: str) -> list[Row]:
    """Run the library's named SQL statement in DuckDB and return its rows."""
    return run_duckdb_query(load_statement(name), data_dir)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-11,
) -> None:
    """Assert that the rows are equal as multisets, with a relative ``tolerance`` for floats."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        matches = (
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def column(df: DataFrame, name: str, order_by: str = "source_row") -> list:
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def roc_area(scores_and_labels: Iterable[tuple[float, bool | None]]) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative; ties count as half."""
    pairs = [(score, label) for score, label in scores_and_labels if label is not None]
    negative_scores = sorted(score for score, label in pairs if not label)
    doubled_ranks = [
        bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
        for score, label in pairs
        if label
    ]
    return sum(doubled_ranks) / (2 * len(doubled_ranks) * len(negative_scores))


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return [
            repr(None if isinstance(value, float) else value) for value in row
        ], repr(floats)

    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, collected), key=sort_key)


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-13)
    return a == b and type(a) is type(b)
