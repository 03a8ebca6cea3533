"""Jobs for the eight standard reports on the clean transactions, as a suite and individually."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import job
from tallyhouse.operators import reports
from tallyhouse.plans.datasets import read_clean_rows


@job
def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all eight reports as one DataFrame in a single pass over the clean transactions."""
    return reports.build_all_reports(read_clean_rows(spark, data_dir))


@job
def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean transaction count and the earliest and latest timestamps."""
    return reports.build_summary(read_clean_rows(spark, data_dir))


@job
def report_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, total amount and mean amount per transaction type."""
    return reports.build_grouped_report(
        read_clean_rows(spark, data_dir), reports.TYPE_MIX
    )


@job
def report_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per status, most frequent first."""
    return reports.build_grouped_report(
        read_clean_rows(spark, data_dir), reports.STATUS_MIX
    )


@job
def report_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per channel, most frequent first."""
    return reports.build_grouped_report(
        read_clean_rows(spark, data_dir), reports.CHANNEL_MIX
    )


@job
def report_fraud_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate per channel, ranked before rounding to four decimal places."""
    return reports.build_grouped_report(
        read_clean_rows(spark, data_dir), reports.FRAUD_BY_CHANNEL
    )


@job
def report_top_fraud_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states by fraud rate, ranked after rounding to four decimal places."""
    return reports.build_grouped_report(
        read_clean_rows(spark, data_dir), reports.TOP_FRAUD_STATES
    )


@job
def report_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchant names by transaction count, treating UNKNOWN as one merchant."""
    return reports.build_grouped_report(
        read_clean_rows(spark, data_dir), reports.TOP_MERCHANTS
    )


@job
def report_balance_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions that pass (1) and fail (0) the balance check."""
    return reports.build_grouped_report(
        read_clean_rows(spark, data_dir), reports.BALANCE_INTEGRITY
    )
