"""Match pending transactions to their settlement messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr

from tallyhouse.functions.times import seconds_between
from tallyhouse.jobs import job
from tallyhouse.operators import changes
from tallyhouse.operators.joins import lookup, semi_join
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.scratch import materialize
from tallyhouse.sources.outputs import Outputs
from tallyhouse.streaming.base import FeedJob
from tallyhouse.streaming.replay import replay_feed

_ID = ["transaction_id"]


class Settlements(FeedJob):
    """Marks a transaction UNSETTLED from its first pending message until a terminal one arrives.

    Both messages are selected by lowest ``feed_row``, so redelivery is idempotent and the stream
    needs no state beyond the output table.
    """

    wait_hours = 24

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        self._outcomes = outputs.table("settlement_outcomes", _ID)

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        return (
            changes.accepted(feed_df)
            .where("status IN ('PENDING', 'SUCCESS', 'FAILED', 'REVERSED')")
            .select("transaction_id", "feed_row", "received_at", "status")
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        unsettled_df = materialize(self._waiting(batch_df))
        wait_seconds = seconds_between("pending_at", "received_at")
        candidates_df = (
            lookup(
                batch_df.where("status != 'PENDING'"),
                unsettled_df,
                _ID,
                spread_by="feed_row",
            )
            .where(
                expr("feed_row > pending_row")
                & wait_seconds.between(0, self.wait_hours * 3600)
            )
            .unionByName(unsettled_df, allowMissingColumns=True)
        )
        outcomes_df = first_per_key(
            candidates_df, _ID, asc_nulls_last("feed_row")
        ).select(
            *unsettled_df.columns,
            expr("coalesce(status, 'UNSETTLED') AS outcome"),
            expr("feed_row AS settled_row"),
            wait_seconds.alias("wait_seconds"),
        )
        self._outcomes.upsert(outcomes_df, batch_id)

    def result(self) -> DataFrame:
        return self._outcomes.read().drop("pending_at")

    def _waiting(self, batch_df: DataFrame) -> DataFrame:
        """Return the first pending message for each unsettled transaction the batch references."""
        pending_df = batch_df.where("status = 'PENDING'").selectExpr(
            "transaction_id",
            "feed_row AS pending_row",
            "received_at AS pending_at",
            "NULL AS settled_row",
        )
        if self._outcomes.exists():
            existing_df = semi_join(
                self._outcomes.read(), batch_df.select(_ID).distinct(), _ID
            )
            pending_df = pending_df.union(existing_df.select(pending_df.columns))
        earliest_df = first_per_key(
            pending_df, _ID, "pending_row", asc_nulls_last("settled_row")
        )
        return earliest_df.where("settled_row IS NULL").drop("settled_row")


@job
def stream_settlement_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match pending transactions to their settlements and flag those not settled within a day."""
    return replay_feed(Settlements, spark, data_dir, output_dir)
