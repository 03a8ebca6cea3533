"""Replay an archived feed through a streaming job for backfills or testing."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.files import Folder
from tallyhouse.schemas import FEED
from tallyhouse.sources.inputs import read_feed
from tallyhouse.sources.outputs import Outputs
from tallyhouse.streaming.base import FeedJob

DELIVERIES_SETTING = "spark.tallyhouse.replayDeliveries"


def replay(
    job: FeedJob, archive_df: DataFrame, deliveries: int | None = None
) -> DataFrame:
    """Replay the archive in consecutive ``feed_row`` ranges and return the job's result.

    The file source orders files only by modification time, so the job processes all available data
    after each delivery, resuming from its checkpoint every time. To resume an interrupted replay,
    rerun it: the job treats already processed messages as duplicates.
    """
    deliveries = deliveries or int(job.spark.conf.get(DELIVERIES_SETTING, "2"))
    inbox_dir = f"{job.folder}/inbox"
    for batch_df in _split_into_batches(
        archive_df.select(FEED.fieldNames()), deliveries
    ):
        deliver_messages(batch_df, inbox_dir)
        job.start(inbox_dir).awaitTermination()
    return job.result()


def deliver_messages(messages_df: DataFrame, inbox_dir: str) -> None:
    """Publish messages to the inbox atomically, so a stream sees all their files at once."""
    dir_name = f"delivery-{uuid4().hex}"
    messages_df.write.parquet(f"{inbox_dir}/_{dir_name}")
    Folder(messages_df.sparkSession, inbox_dir).move(f"_{dir_name}", dir_name)


def replay_feed(
    job_class: type[FeedJob], spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    return replay(job_class(Outputs(spark, output_dir)), read_feed(spark, data_dir))


def _split_into_batches(
    messages_df: DataFrame, num_batches: int
) -> Iterator[DataFrame]:
    """Split messages into up to ``num_batches`` similarly sized ``feed_row`` ranges.

    The boundaries are approximate quantiles, but the ranges have no gaps or overlaps.
    """
    probabilities = [i / num_batches for i in range(1, num_batches)]
    quantiles = (
        messages_df.approxQuantile("feed_row", probabilities, 0.01)
        if probabilities
        else []
    )
    for boundary in sorted(
        {int(boundary) for boundary in quantiles if boundary < 2**63}
    ):
        yield messages_df.where(col("feed_row") <= boundary)
        messages_df = messages_df.where(col("feed_row") > boundary)
    yield messages_df
