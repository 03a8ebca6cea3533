"""Rule-based signals and rankings for fraud review."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr, sqrt, when

from tallyhouse.functions import measures
from tallyhouse.functions.text import is_known
from tallyhouse.functions.times import seconds_between
from tallyhouse.jobs import job
from tallyhouse.operators.histories import Histories
from tallyhouse.operators.ranking import rank_descending, with_median
from tallyhouse.operators.timeline import TIME_ORDER, Timeline, lowest, nearest
from tallyhouse.plans.datasets import read_clean_rows, read_ledger_rows
from tallyhouse.schemas import MONEY

NEW_DEVICE_WINDOW = timedelta(hours=24)


def find_rapid_state_changes(
    transactions: DataFrame | Histories, max_gap: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find transactions in a different state from the account's previous one within ``max_gap``."""
    with_location = transactions.where(
        "account_id IS NOT NULL AND location_state != ''"
    )
    with_known_state = with_location.where(is_known("location_state")).select(
        "transaction_id", "account_id", "location_state", "fraud_flag", *TIME_ORDER
    )
    return (
        Timeline(with_known_state, ["account_id"])
        .before(
            previous_id=nearest("transaction_id"),
            previous_state=nearest("location_state"),
            previous_at=nearest("timestamp"),
        )
        .rows()
        .withColumn("gap_seconds", seconds_between("previous_at", "timestamp"))
        .where(
            f"location_state != previous_state AND gap_seconds <= {max_gap.total_seconds()}"
        )
        .drop("previous_at", *TIME_ORDER)
    )


def with_device_age(
    transactions: DataFrame | Histories,
    new_device_window: timedelta = NEW_DEVICE_WINDOW,
) -> DataFrame:
    """Add a per-account ``device_age`` (new, known or none), dropping rows without an account."""
    device_usage = transactions.where("account_id IS NOT NULL").select(
        "transaction_id",
        "account_id",
        "device_id",
        "channel",
        "fraud_flag",
        *TIME_ORDER,
    )
    is_established = (
        seconds_between("first_used", "timestamp") >= new_device_window.total_seconds()
    )
    device_age = when(
        is_known("device_id"), when(is_established, "known").otherwise("new")
    )
    timeline = Timeline(device_usage, ["account_id", "device_id"]).before(
        first_used=lowest("timestamp")
    )
    return timeline.rows().withColumn("device_age", device_age.otherwise("none"))


def fraud_by_device_age(
    clean_df: DataFrame, new_device_window: timedelta = NEW_DEVICE_WINDOW
) -> DataFrame:
    """Compute fraud counts and rates by channel and device age (new, known or none)."""
    grouped = with_device_age(clean_df, new_device_window).groupBy(
        "channel", "device_age"
    )
    return grouped.agg(measures.row_count(), measures.frauds(), measures.fraud_rate())


def find_amount_outliers(
    ledger: DataFrame | Histories, mad_threshold: int = 10, min_payments: int = 10
) -> DataFrame:
    """Find payments over ``mad_threshold`` median absolute deviations above the account median."""
    payments = ledger.where("transaction_type != 'CREDIT'").select(
        "transaction_id", "account_id", "amount_ngn", "source_row"
    )
    deviations = (
        with_median(payments, ["account_id"], "amount_ngn", "source_row", "median_ngn")
        .where(col("n") >= min_payments)
        .withColumn("distance", expr("abs(amount_ngn - median_ngn)").cast(MONEY))
        .drop("n")
    )
    return (
        with_median(
            deviations, ["account_id"], "distance", "source_row", "deviation_ngn"
        )
        .where(f"amount_ngn > median_ngn + {mad_threshold} * deviation_ngn")
        .drop("source_row", "distance", "n")
    )


def rank_areas(clean_df: DataFrame, z: float = 1.96) -> DataFrame:
    """Rank areas by the lower bound of the Wilson score interval for their fraud rate."""
    n, rate = col("n"), col("fraud_rate")
    margin = z * sqrt(rate * (1 - rate) / n + z**2 / (4.0 * n * n))
    lower_bound = (rate + z**2 / (2.0 * n) - margin) / (1 + z**2 / n)
    area_cols = ["location_state", "location_lga"]
    area_stats_df = (
        clean_df.where("fraud_flag IS NOT NULL")
        .groupBy(area_cols)
        .agg(measures.row_count(), measures.frauds(), measures.fraud_rate())
        .withColumn("lower_bound", when(rate > 0, lower_bound).otherwise(0.0))
    )
    return rank_descending(area_stats_df, "lower_bound", area_cols, "position")


def find_points_of_compromise(
    clean_df: DataFrame, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Count the accounts that used each merchant within ``lookback`` before their first fraud."""
    transactions_df = (
        clean_df.where("account_id IS NOT NULL")
        .where(is_known("merchant_name") | col("fraud_flag"))
        .select("account_id", "merchant_name", "fraud_flag", *TIME_ORDER)
    )
    lead_seconds = seconds_between("timestamp", "first_fraud")
    return (
        Timeline(transactions_df, ["account_id"])
        .overall(first_fraud=lowest(expr("IF(fraud_flag, timestamp, NULL)")))
        .rows()
        .where(is_known("merchant_name"))
        .groupBy("merchant_name", "account_id")
        .agg(
            bool_or(
                (lead_seconds > 0) & (lead_seconds <= lookback.total_seconds())
            ).alias("was_exposed")
        )
        .groupBy("merchant_name")
        .agg(expr("count_if(was_exposed) AS exposed"), expr("count(*) AS accounts"))
        .where("exposed > 0")
        .withColumn("exposed_share", expr("exposed / accounts"))
    )


@job
def rapid_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts that transact in two states within an hour."""
    return find_rapid_state_changes(read_clean_rows(spark, data_dir))


@job
def new_device_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fraud rate in a device's first day on an account with that of known devices."""
    return fraud_by_device_age(read_clean_rows(spark, data_dir))


@job
def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments that are unusually large for their account."""
    return find_amount_outliers(read_ledger_rows(spark, data_dir))


@job
def area_fraud_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank areas by fraud rate, adjusted so that small samples do not rank highly by chance."""
    return rank_areas(read_clean_rows(spark, data_dir))


@job
def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants that accounts transacted with in the 30 days before their first fraud."""
    return find_points_of_compromise(read_clean_rows(spark, data_dir))
