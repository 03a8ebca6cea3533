"""Streaming aggregations over the feed: standard reports, hourly fraud and velocity alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.functions import measures
from tallyhouse.functions.times import time_bucket_start
from tallyhouse.jobs import job
from tallyhouse.operators import reports
from tallyhouse.operators.joins import semi_join
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.streaming.base import IS_ON_TIME, CleanFeedJob
from tallyhouse.streaming.replay import replay_feed


class RunningReports(CleanFeedJob):
    """Updates the standard reports incrementally.

    Aggregates are stored for every group, so one that re-enters a top ten has complete totals.
    """

    columns = reports.INPUT_COLUMNS

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        aggregates = self.outputs.table("running_tallies", reports.AGGREGATE_KEY)
        aggregates.accumulate(
            reports.aggregate_report_metrics(batch_df), reports.add_up, batch_id
        )
        self.outputs.table("running_reports").replace(
            reports.format_reports(aggregates.read())
        )

    def result(self) -> DataFrame:
        return self.outputs.table("running_reports").read()


class HourlyFraud(CleanFeedJob):
    """Aggregates metrics per channel and event-time hour.

    Rows received more than a day before or after their event time go to ``untimely_rows``.
    """

    _KEY = ("hour_start", "channel")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        hourly_df = (
            batch_df.where(IS_ON_TIME)
            .groupBy(time_bucket_start("timestamp", 60).alias("hour_start"), "channel")
            .agg(
                measures.row_count(),
                measures.total_amount(),
                measures.failed(),
                measures.frauds(),
                measures.labelled(),
            )
        )
        metrics_table = self.outputs.table("hourly_fraud", self._KEY)
        untimely_df = batch_df.where(f"NOT {IS_ON_TIME}")
        run_concurrently(
            self.spark,
            [
                lambda: metrics_table.accumulate(hourly_df, self._add_up, batch_id),
                lambda: self.outputs.table("untimely_rows").append(
                    untimely_df, batch_id
                ),
            ],
        )

    def result(self) -> DataFrame:
        return (
            self.outputs.table("hourly_fraud", self._KEY)
            .read()
            .drop("frauds", "labelled")
        )

    def _add_up(self, hourly_df: DataFrame) -> DataFrame:
        return hourly_df.groupBy(*self._KEY).agg(
            *measures.sums("n", "total_ngn", "failed", "frauds", "labelled"),
            expr("try_divide(sum(frauds), sum(labelled)) AS fraud_rate"),
        )


class VelocityAlerts(CleanFeedJob):
    """Flags accounts with at least ``min_payments`` payments in a one-hour sliding window.

    Windows slide every 15 minutes. Counts are stored per 15-minute bucket rather than per window,
    which needs a quarter of the rows. Only the windows affected by a batch are recomputed.
    """

    columns = (
        "received_at",
        "timestamp",
        "account_id",
        "transaction_type",
        "amount_ngn",
    )
    min_payments = 5
    _KEY = ("account_id", "window_start")
    _WINDOWS = "explode(transform(sequence(0, 3), i -> quarter - i * INTERVAL 15 MINUTES)) AS window_start"

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        updates_df = materialize(
            batch_df.where(
                f"{IS_ON_TIME} AND account_id IS NOT NULL AND transaction_type != 'CREDIT'"
            )
            .groupBy("account_id", time_bucket_start("timestamp", 15).alias("quarter"))
            .agg(measures.row_count(), measures.total_amount())
        )
        totals = self.outputs.table(
            "payments_per_quarter_hour", ["account_id", "quarter"]
        )
        sum_exprs = measures.sums("n", "total_ngn")
        totals.accumulate(
            updates_df, lambda df: df.groupBy(totals.key).agg(*sum_exprs), batch_id
        )

        cutoff = updates_df.selectExpr("min(quarter) - INTERVAL 45 MINUTES").scalar()
        recent_df = (
            totals.read().where(col("quarter") >= cutoff).selectExpr("*", self._WINDOWS)
        )
        alerts_df = (
            semi_join(recent_df, updates_df.selectExpr("*", self._WINDOWS), self._KEY)
            .groupBy(*self._KEY)
            .agg(*sum_exprs)
            .where(col("n") >= self.min_payments)
        )
        self.outputs.table("velocity_alerts", self._KEY).upsert(alerts_df, batch_id)

    def result(self) -> DataFrame:
        return self.outputs.table("velocity_alerts", self._KEY).read()


@job
def stream_running_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the eight standard reports up to date as transactions arrive."""
    return replay_feed(RunningReports, spark, data_dir, output_dir)


@job
def stream_hourly_fraud(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor volume, failures and fraud per channel and event-time hour."""
    return replay_feed(HourlyFraud, spark, data_dir, output_dir)


@job
def stream_velocity_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert when an account makes five or more payments within a one-hour sliding window."""
    return replay_feed(VelocityAlerts, spark, data_dir, output_dir)
