"""Balance reconciliation per transaction, between consecutive transactions and by month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from tallyhouse.functions import measures, money
from tallyhouse.functions.times import month_index, month_start
from tallyhouse.jobs import job
from tallyhouse.operators.timeline import TIME_ORDER, Timeline, nearest
from tallyhouse.plans.datasets import read_clean_rows, read_ledger_rows
from tallyhouse.schemas import MONEY_COLUMNS, MONEY_TOTAL
from tallyhouse.scratch import materialize


def explain_mismatches(clean_df: DataFrame) -> DataFrame:
    """Aggregate failed balance checks by status, channel and first matching cause."""
    before = col("balance_before_ngn")
    after = col("balance_after_ngn")
    signed_amount = money.signed_amount()
    amount_ok, before_ok, after_ok = map(money.is_finite, MONEY_COLUMNS)
    cause = (
        when(~coalesce(amount_ok & before_ok & after_ok, lit(False)), "missing_balance")
        .when(money.is_close(after, before), "not_posted")
        .when(money.is_close(after, before - signed_amount), "wrong_sign")
        .when(money.is_close(after, before + 2 * signed_amount), "posted_twice")
        .otherwise("other")
    )
    return (
        clean_df.where("balance_integrity_ok = 0")
        .groupBy(cause.alias("cause"), "status", "channel")
        .agg(measures.row_count(), measures.total_amount())
    )


def find_continuity_breaks(ledger_df: DataFrame) -> DataFrame:
    """Find transactions whose opening balance is over 1 NGN from the previous closing balance."""
    balances_df = ledger_df.select(
        "transaction_id",
        "account_id",
        *TIME_ORDER,
        "balance_before_ngn",
        "balance_after_ngn"
    )
    previous = nearest(struct("transaction_id", "balance_after_ngn"))
    gap = expr("balance_before_ngn - previous.balance_after_ngn").cast(MONEY_TOTAL)
    return (
        Timeline(balances_df, ["account_id"])
        .before(previous=previous)
        .rows()
        .select(
            "transaction_id",
            "account_id",
            "timestamp",
            expr("previous.transaction_id AS previous_id"),
            gap.alias("gap_ngn"),
        )
        .where("abs(gap_ngn) > 1")
    )


def monthly_statements(ledger_df: DataFrame) -> DataFrame:
    """Compute opening and closing balances per account and month, with any difference that
    credits and debits do not explain. Failed transactions count as neither credits nor debits.
    """
    sort_key = struct(*TIME_ORDER)
    credit = expr(
        "IF(status != 'FAILED' AND transaction_type = 'CREDIT', amount_ngn, NULL)"
    )
    debit = expr(
        "IF(status != 'FAILED' AND transaction_type != 'CREDIT', amount_ngn, NULL)"
    )
    unexplained = expr("closing_ngn - opening_ngn - credit_ngn + debit_ngn").cast(
        MONEY_TOTAL
    )
    return (
        ledger_df.groupBy("account_id", month_start().alias("month"))
        .agg(
            measures.row_count(),
            min_by("balance_before_ngn", sort_key).alias("opening_ngn"),
            max_by("balance_after_ngn", sort_key).alias("closing_ngn"),
            money.money_total(credit).alias("credit_ngn"),
            money.money_total(debit).alias("debit_ngn"),
        )
        .withColumn("unexplained_ngn", unexplained)
    )


def daily_balance_averages(ledger_df: DataFrame) -> DataFrame:
    """Compute monthly end-of-day balance statistics per account, up to the ledger's last day.

    A balance carries forward until the account's next active day. Each interval is split at month
    boundaries and weighted by its length, which avoids generating a row for every inactive day.
    """
    daily_balances_df = materialize(
        ledger_df.where("balance_after_ngn IS NOT NULL")
        .groupBy("account_id", expr("transaction_date AS since"))
        .agg(max_by("balance_after_ngn", struct(*TIME_ORDER)).alias("balance"))
    )
    # There is at most one row per account and day here, so window partitions stay small.
    next_active_date = lead("since").over(
        Window.partitionBy("account_id").orderBy("since")
    )
    month_offsets = sequence(lit(0), month_index("until") - month_index("since"))
    return (
        daily_balances_df.withColumn(
            "final_day", daily_balances_df.select(F.max("since")).scalar()
        )
        .withColumn("until", coalesce(date_sub(next_active_date, 1), "final_day"))
        .withColumn("offset", explode(month_offsets))
        .withColumn("month", add_months(month_start("since"), "offset"))
        .withColumn(
            "held",
            expr("datediff(least(until, last_day(month)), greatest(since, month)) + 1"),
        )
        .groupBy("account_id", "month")
        .agg(
            expr("CAST(sum(held) AS INT) AS days"),
            expr("CAST(sum(balance * held) AS DOUBLE) / sum(held) AS mean_balance_ngn"),
            expr("min(balance) AS min_balance_ngn"),
            expr("CAST(sum(IF(balance < 0, held, 0)) AS INT) AS overdrawn_days"),
        )
    )


@job
def balance_mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify failed balance checks: missing values, not posted, wrong sign or posted twice."""
    return explain_mismatches(read_clean_rows(spark, data_dir))


@job
def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between a closing and the next opening balance, which suggest missing rows."""
    return find_continuity_breaks(read_ledger_rows(spark, data_dir))


@job
def account_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly statement for each account, including any unexplained balance change."""
    return monthly_statements(read_ledger_rows(spark, data_dir))


@job
def average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's average end-of-day balance per month, used for interest and fees."""
    return daily_balance_averages(read_ledger_rows(spark, data_dir))
