"""Transaction cleaning: validate, deduplicate, normalise and enrich.

The order matters. Validation runs before deduplication so that an invalid record never displaces a
later valid one. Text is normalised before the balance check so that " credit " counts as a credit.
Unrecognised columns pass through unchanged, and cleaning is idempotent.
"""

from dataclasses import dataclass
from enum import Enum
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hour,
    isnotnull,
    isnull,
    lit,
    month,
    quarter,
    struct,
    to_date,
    weekday,
    when,
    year,
)

from tallyhouse.functions import money, text
from tallyhouse.functions.times import ISO, TimestampFormat
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.schemas import CATEGORY_COLUMNS, TIMESTAMP
from tallyhouse.scratch import materialize


class MissingAmountPolicy(Enum):
    """How to handle a transaction whose amount is null or NaN."""

    DROP = "drop"
    # Keep the row only if no input row has a zero or negative amount. Batch input only.
    CONDITIONAL = "conditional"


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning configuration. ``order`` names the column that defines the input order."""

    order: str = "source_row"
    formats: tuple[TimestampFormat, ...] = (ISO,)
    missing_amounts: MissingAmountPolicy = MissingAmountPolicy.DROP


EXTRACT_RULES = CleaningRules()
FEED_RULES = CleaningRules(order="feed_row")
LENIENT_RULES = CleaningRules(missing_amounts=MissingAmountPolicy.CONDITIONAL)


def clean(raw_df: DataFrame, rules: CleaningRules = EXTRACT_RULES) -> DataFrame:
    """Return the first valid record per transaction, normalised and enriched, in one shuffle."""
    return enrich(
        first_per_key(filter_valid_rows(raw_df, rules), ["transaction_id"], rules.order)
    )


def clean_where(
    raw_df: DataFrame, condition: Column, rules: CleaningRules = EXTRACT_RULES
) -> DataFrame:
    """Equivalent to ``clean(raw_df).where(condition)`` for a condition on the source columns.

    The condition is evaluated before deduplication, so the columns it reads need not be shuffled.
    """
    normalised_df = filter_valid_rows(raw_df, rules).withColumns(_normalised_columns())
    flagged_df = normalised_df.withColumn("_keep", condition)
    deduplicated_df = first_per_key(flagged_df, ["transaction_id"], rules.order)
    return deduplicated_df.where("_keep").drop("_keep").withColumns(_derived_columns())


def filter_valid_rows(
    raw_df: DataFrame, rules: CleaningRules = EXTRACT_RULES
) -> DataFrame:
    """Parse timestamps and keep rows with an id, a valid timestamp and a positive amount."""
    if _keeps_missing_amounts(raw_df, rules):
        valid_amount = "(amount_ngn IS NULL OR isnan(amount_ngn) OR amount_ngn > 0)"
    else:
        valid_amount = "amount_ngn > 0 AND NOT isnan(amount_ngn)"
    parsed_df = raw_df.withColumn("timestamp", parse_timestamp(raw_df, rules))
    return parsed_df.where(
        f"transaction_id IS NOT NULL AND {valid_amount} AND timestamp IS NOT NULL"
    )


def enrich(valid_df: DataFrame) -> DataFrame:
    """Normalise the text columns, then add calendar fields and the balance check."""
    return valid_df.withColumns(_normalised_columns()).withColumns(_derived_columns())


def parse_timestamp(raw_df: DataFrame, rules: CleaningRules = EXTRACT_RULES) -> Column:
    """Return the parsed timestamp column, with null for unparseable values."""
    if raw_df.schema["timestamp"].dataType == TIMESTAMP:
        return col("timestamp")
    return _parse_any(rules.formats)


def fault(raw_df: DataFrame, rules: CleaningRules = EXTRACT_RULES) -> Column:
    """Return the first reason ``filter_valid_rows`` rejects a row, or null if the row is valid."""
    missing_amount_reason = (
        None if _keeps_missing_amounts(raw_df, rules) else "missing_amount"
    )
    return (
        when(isnull("transaction_id"), "null_id")
        .when(isnull(parse_timestamp(raw_df, rules)), "bad_timestamp")
        .when(money.is_missing("amount_ngn"), missing_amount_reason)
        .when(expr("amount_ngn <= 0"), "non_positive_amount")
    )


def audit(
    raw_df: DataFrame, clean_df: DataFrame, rules: CleaningRules = EXTRACT_RULES
) -> DataFrame:
    """Return a single row that reconciles the row counts of ``raw_df`` and ``clean_df``.

    Counts come from the data rather than accumulators, which double-count when a stage is retried.
    """
    outcomes_df = raw_df.select(
        coalesce(fault(raw_df, rules), lit("valid")).alias("outcome")
    )
    return outcomes_df.union(clean_df.selectExpr("'kept'")).selectExpr(
        "count_if(outcome != 'kept') AS rows_in",
        "count_if(outcome IN ('null_id', 'bad_timestamp')) AS missing_key",
        "count_if(outcome IN ('missing_amount', 'non_positive_amount')) AS bad_amount",
        "count_if(outcome = 'valid') - count_if(outcome = 'kept') AS duplicates",
        "count_if(outcome = 'kept') AS rows_kept",
    )


def find_duplicate_ids(
    raw_df: DataFrame, rules: CleaningRules = EXTRACT_RULES
) -> DataFrame:
    """Return ids with multiple valid records, with the first one's position in ``kept_row``."""
    return materialize(
        filter_valid_rows(raw_df, rules)
        .groupBy("transaction_id")
        .agg(F.min(rules.order).alias("kept_row"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )


def get_rejected_rows(
    raw_df: DataFrame, rules: CleaningRules = EXTRACT_RULES
) -> DataFrame:
    """Return the raw rows cleaning drops, with a ``reason`` and, for duplicates, ``kept_row``."""
    flagged_df = raw_df.withColumn("reason", fault(raw_df, rules))
    return (
        lookup(
            flagged_df,
            find_duplicate_ids(raw_df, rules),
            ["transaction_id"],
            spread_by=rules.order,
        )
        .where(f"reason IS NOT NULL OR {rules.order} > kept_row")
        .withColumns(
            {
                "kept_row": expr("IF(reason IS NULL, kept_row, NULL)"),
                "reason": expr("coalesce(reason, 'duplicate')"),
            }
        )
    )


def find_recoverable_rows(
    raw_df: DataFrame, extra_format: TimestampFormat
) -> DataFrame:
    """Return the records in ``extra_format`` that cleaning would keep if it accepted that format.

    ``replaces_row`` identifies the record kept for the same transaction without that format.
    """
    flagged_df = raw_df.withColumn("is_standard", isnotnull(parse_timestamp(raw_df)))
    first_record = F.min(struct("source_row", "timestamp", "amount_ngn")).alias("first")
    return (
        filter_valid_rows(flagged_df, CleaningRules(formats=(ISO, extra_format)))
        .groupBy("transaction_id")
        .agg(
            first_record, expr("min(IF(is_standard, source_row, NULL)) AS replaces_row")
        )
        .where("NOT first.source_row <=> replaces_row")
        .select("transaction_id", "first.*", "replaces_row")
    )


def _keeps_missing_amounts(raw_df: DataFrame, rules: CleaningRules) -> bool:
    if rules.missing_amounts == MissingAmountPolicy.DROP:
        return False
    valid_keys_df = raw_df.where(
        isnotnull("transaction_id") & isnotnull(parse_timestamp(raw_df, rules))
    )
    return valid_keys_df.where("amount_ngn <= 0").isEmpty()


@cache
def _parse_any(formats: tuple[TimestampFormat, ...]) -> Column:
    return coalesce(*(fmt.parse("timestamp") for fmt in formats))


@cache
def _normalised_columns() -> dict[str, Column]:
    return {
        **{name: text.normalise_category(name) for name in CATEGORY_COLUMNS},
        "merchant_category_code": text.normalise_category_code(
            "merchant_category_code"
        ),
        "merchant_name": text.unknown_if_blank("merchant_name"),
        "device_id": text.unknown_if_blank("device_id"),
    }


@cache
def _derived_columns() -> dict[str, Column]:
    expected_balance = col("balance_before_ngn") + money.signed_amount()
    return {
        "transaction_date": to_date("timestamp"),
        "tx_year": year("timestamp"),
        "tx_quarter": quarter("timestamp"),
        "tx_month": month("timestamp"),
        "tx_hour": hour("timestamp"),
        "day_of_week": weekday("timestamp"),
        "is_weekend": (weekday("timestamp") >= 5).cast("int"),
        "balance_integrity_ok": money.is_close(
            col("balance_after_ngn"), expected_balance
        ).cast("int"),
    }
