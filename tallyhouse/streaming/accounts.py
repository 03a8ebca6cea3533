"""Streaming jobs that maintain account balances and sessions from out-of-order transactions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull

from tallyhouse.functions import measures
from tallyhouse.functions.money import is_missing
from tallyhouse.functions.times import time_bucket_start
from tallyhouse.jobs import job
from tallyhouse.operators.joins import semi_join
from tallyhouse.operators.timeline import Timeline, highest
from tallyhouse.sources.outputs import Outputs
from tallyhouse.streaming.base import IS_ON_TIME, CleanFeedJob
from tallyhouse.streaming.replay import replay_feed


class AccountBalances(CleanFeedJob):
    """Tracks each account's latest balance. Out-of-order rows are counted but do not change it."""

    columns = ("account_id", "timestamp", "balance_after_ngn")

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        self._balances = outputs.table("account_balances", ["account_id"])

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        valid_df = batch_df.where(
            isnotnull("account_id") & ~is_missing("balance_after_ngn")
        )
        updates_df = valid_df.selectExpr(
            "account_id",
            "balance_after_ngn AS balance_ngn",
            "timestamp AS as_of",
            "transaction_id",
            "1L AS n",
            "0L AS out_of_order",
            "feed_row",
        )
        self._balances.accumulate(updates_df, self._latest, batch)

    def result(self) -> DataFrame:
        return self._balances.read().drop("feed_row")

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        """Return each account's latest balance with its total and out-of-order row counts.

        An account's stored row has the lowest ``feed_row`` and summarizes all earlier rows.
        """
        return (
            Timeline(df, ["account_id"], ["feed_row"])
            .before(latest_so_far=highest("as_of"))
            .rows()
            .groupBy("account_id")
            .agg(
                expr(
                    "max(struct(as_of, feed_row, balance_ngn, transaction_id)) AS latest"
                ),
                expr("sum(n) AS n"),
                expr(
                    "sum(out_of_order) + count_if(as_of < latest_so_far) AS out_of_order"
                ),
            )
            .select("account_id", "latest.*", "n", "out_of_order")
            .select(df.columns)
        )


class AccountSessions(CleanFeedJob):
    """Sessionizes activity on gaps longer than ``gap_minutes``. Late rows may merge sessions."""

    columns = ("received_at", "account_id", "timestamp", "amount_ngn", "fraud_flag")
    gap_minutes = 30

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        self._sessions = outputs.table("account_sessions", ["account_id", "started_at"])

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        # Rows in the same gap-sized time bucket always share a session. Pre-aggregating them leaves
        # only a few rows per hour for the window functions below, even for the busiest account.
        valid_df = batch_df.where(f"{IS_ON_TIME} AND account_id IS NOT NULL")
        partial_df = (
            valid_df.groupBy(
                "account_id",
                time_bucket_start("timestamp", self.gap_minutes).alias("slot"),
            )
            .agg(
                expr("min(timestamp) AS started_at"),
                expr("max(timestamp) AS ended_at"),
                measures.row_count(),
                measures.total_amount(),
                measures.frauds(),
            )
            .drop("slot")
        )
        if self._sessions.exists():
            cutoff_df = valid_df.selectExpr(
                f"min(timestamp) - INTERVAL {self.gap_minutes} MINUTES"
            )
            recent_df = self._sessions.read().where(
                col("ended_at") >= cutoff_df.scalar()
            )
            partial_df = partial_df.unionByName(
                semi_join(recent_df, partial_df, ["account_id"])
            )
        self._sessions.upsert(
            self._join_up(partial_df), batch, delete_when=expr("n = 0")
        )

    def result(self) -> DataFrame:
        return self._sessions.read()

    def _join_up(self, partial_df: DataFrame) -> DataFrame:
        """Merge partial sessions into each session's first row; mark the rest with ``n = 0``."""
        window = Window.partitionBy("account_id").orderBy("started_at")
        max_previous_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = expr(
            f"started_at - reach > INTERVAL {self.gap_minutes} MINUTES"
        )
        return (
            partial_df.withColumn("reach", max_previous_end)
            .withColumn("pauses", count_if(is_new_session).over(window))
            .groupBy("account_id", "pauses")
            .agg(
                expr("collect_set(started_at) AS starts"),
                expr("max(ended_at) AS ended_at"),
                *measures.sums("n", "total_ngn", "frauds"),
            )
            .selectExpr("*", "posexplode(sort_array(starts)) AS (piece, started_at)")
            .withColumn("n", expr("IF(piece = 0, n, 0)"))
            .select(partial_df.columns)
        )


@job
def stream_account_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each account's latest known balance and count out-of-order transactions."""
    return replay_feed(AccountBalances, spark, data_dir, output_dir)


@job
def stream_account_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each account's incoming transactions into sessions with a 30-minute inactivity gap."""
    return replay_feed(AccountSessions, spark, data_dir, output_dir)
