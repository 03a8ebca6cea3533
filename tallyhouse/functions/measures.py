"""Aggregate expressions shared across reports, with standard column aliases."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallyhouse.functions.money import stable_sum


def row_count() -> Column:
    return expr("count(*) AS n")


def total_amount() -> Column:
    return stable_sum("amount_ngn").alias("total_ngn")


def failed() -> Column:
    return expr("count_if(status = 'FAILED') AS failed")


def frauds() -> Column:
    return expr("count_if(fraud_flag) AS frauds")


def labelled() -> Column:
    return expr("count(fraud_flag) AS labelled")


def fraud_rate() -> Column:
    """Return the fraction of labelled rows flagged as fraud, or null if none are labelled."""
    return expr("try_divide(count_if(fraud_flag), count(fraud_flag)) AS fraud_rate")


def sums(*columns: str) -> list[Column]:
    """Sum partial aggregates, preserving their column names."""
    return [expr(f"sum({column}) AS {column}") for column in columns]
