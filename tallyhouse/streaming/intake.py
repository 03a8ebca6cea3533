"""Streaming cleaning and deduplication of the transaction feed."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import job
from tallyhouse.operators import cleaning
from tallyhouse.session import run_concurrently
from tallyhouse.streaming.base import DeduplicatedFeedJob
from tallyhouse.streaming.replay import replay_feed


class CleanStream(DeduplicatedFeedJob):
    """Appends each transaction's first valid version to one table, invalid messages to another."""

    # Each invalid message gets its own deduplication key, so it is stored once and does not
    # suppress a later version of the transaction.
    identity = "struct(transaction_id, nvl2(reason, feed_row, NULL) AS invalid_row)"

    def candidates(self, feed_df: DataFrame) -> DataFrame:
        return feed_df.withColumn("reason", cleaning.fault(feed_df))

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        clean_df = cleaning.enrich(cleaning.filter_valid_rows(batch_df.drop("reason")))
        invalid_df = batch_df.where("reason IS NOT NULL")
        run_concurrently(
            self.spark,
            [
                lambda: self.outputs.table("clean_feed").append(clean_df, batch),
                lambda: self.outputs.table("invalid_messages").append(
                    invalid_df, batch
                ),
            ],
        )

    def result(self) -> DataFrame:
        return self.outputs.table("clean_feed").read()


@job
def stream_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate incoming transactions, regardless of how late duplicates arrive."""
    return replay_feed(CleanStream, spark, data_dir, output_dir)
