"""Payment patterns across transactions with the same account, merchant and amount."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, row_number, struct, when

from tallyhouse.functions import measures
from tallyhouse.functions.text import is_known
from tallyhouse.functions.times import month_index, month_start, seconds_between
from tallyhouse.jobs import job
from tallyhouse.operators.timeline import TIME_ORDER, Timeline, nearest, total
from tallyhouse.plans.datasets import read_clean_rows

_PAYMENT_MATCH_KEYS = ("account_id", "merchant_name", "amount_ngn")
_IS_PAYMENT = "transaction_type != 'CREDIT'"


def find_double_charges(
    clean_df: DataFrame, max_gap: timedelta = timedelta(minutes=2)
) -> DataFrame:
    """Find successful payments that follow a matching payment within ``max_gap``."""
    payments_df = (
        _filter_merchant_transactions(clean_df)
        .where(_IS_PAYMENT)
        .drop("transaction_type")
    )
    return (
        Timeline(payments_df, _PAYMENT_MATCH_KEYS)
        .before(previous_id=nearest("transaction_id"), previous_at=nearest("timestamp"))
        .rows()
        .withColumn("gap_seconds", seconds_between("previous_at", "timestamp"))
        .where(col("gap_seconds") <= max_gap.total_seconds())
        .select("transaction_id", *_PAYMENT_MATCH_KEYS, "previous_id", "gap_seconds")
    )


def find_retries(
    clean_df: DataFrame, max_gap: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return each failed transaction with its first successful retry within ``max_gap``, if any."""
    retry_keys = [*_PAYMENT_MATCH_KEYS, "transaction_type"]
    candidates_df = clean_df.where(
        "status = 'FAILED' OR (status = 'SUCCESS' AND account_id IS NOT NULL)"
    )
    attempts_df = candidates_df.select(
        "transaction_id", "channel", "status", *retry_keys, *TIME_ORDER
    )
    successful_attempt = expr(
        "IF(status = 'SUCCESS', struct(transaction_id, channel, timestamp), NULL)"
    )
    wait_seconds = seconds_between("timestamp", "retry.timestamp")
    return (
        Timeline(attempts_df, retry_keys)
        .after(retry=nearest(successful_attempt))
        .rows()
        .where("status = 'FAILED'")
        .withColumn(
            "retry", when(wait_seconds <= max_gap.total_seconds(), col("retry"))
        )
        .select(
            "transaction_id",
            "channel",
            expr("retry.transaction_id AS retry_id"),
            expr("retry.channel AS retry_channel"),
            wait_seconds.alias("wait_seconds"),
        )
    )


def match_refunds(
    clean_df: DataFrame, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Match each refund to the latest preceding unmatched payment within ``lookback``.

    Matching is LIFO: payments push onto a stack and refunds pop from it, so a refund matches the
    previous row at the same stack depth. The lookback can be applied after matching: a payment too
    old for one refund is too old for all later ones, as is every payment below it on the stack.
    """
    depth_delta = expr(f"IF({_IS_PAYMENT}, 1, -1)")
    with_depth_df = (
        Timeline(_filter_merchant_transactions(clean_df), _PAYMENT_MATCH_KEYS)
        .before(depth=total(depth_delta))
        .rows()
        .withColumn("depth", expr(f"coalesce(depth, 0) + IF({_IS_PAYMENT}, 1, 0)"))
    )
    is_recent = (
        seconds_between("payment.timestamp", "timestamp") <= lookback.total_seconds()
    )
    return (
        Timeline(with_depth_df, [*_PAYMENT_MATCH_KEYS, "depth"])
        .before(payment=nearest(struct("transaction_id", "timestamp")))
        .rows()
        .where(f"NOT {_IS_PAYMENT}")
        .withColumn("payment", when(is_recent, col("payment")))
        .selectExpr(
            "transaction_id",
            "account_id",
            "amount_ngn",
            "payment.transaction_id AS payment_id",
            "payment.timestamp AS paid_at",
        )
    )


def find_standing_orders(clean_df: DataFrame, min_months: int = 3) -> DataFrame:
    """Find payments that recur for at least ``min_months`` consecutive months."""
    # The window runs on one row per payment key and month, so its partitions stay small.
    row_num = row_number().over(
        Window.partitionBy(*_PAYMENT_MATCH_KEYS).orderBy("month")
    )
    return (
        _filter_merchant_transactions(clean_df)
        .where(_IS_PAYMENT)
        .groupBy(*_PAYMENT_MATCH_KEYS, month_start("timestamp").alias("month"))
        .agg(measures.row_count())
        .withColumn("streak", month_index("month") - row_num)
        .groupBy(*_PAYMENT_MATCH_KEYS, "streak")
        .agg(
            expr("min(month) AS first_month"),
            expr("max(month) AS last_month"),
            expr("CAST(count(*) AS INT) AS months"),
            expr("sum(n) AS n"),
        )
        .where(col("months") >= min_months)
        .drop("streak")
    )


def _filter_merchant_transactions(clean_df: DataFrame) -> DataFrame:
    """Return successful transactions with a known account and merchant."""
    successful_df = clean_df.where("status = 'SUCCESS' AND account_id IS NOT NULL")
    return successful_df.where(is_known("merchant_name")).select(
        "transaction_id", "transaction_type", *_PAYMENT_MATCH_KEYS, *TIME_ORDER
    )


@job
def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments repeated within two minutes under a new id, which deduplication misses."""
    return find_double_charges(read_clean_rows(spark, data_dir))


@job
def failed_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each failure with the channel and delay of any successful retry within an hour."""
    return find_retries(read_clean_rows(spark, data_dir))


@job
def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match merchant refunds one-to-one with payments from the preceding 30 days."""
    return match_refunds(read_clean_rows(spark, data_dir))


@job
def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect standing orders: the same amount to the same merchant three months running or more."""
    return find_standing_orders(read_clean_rows(spark, data_dir))
