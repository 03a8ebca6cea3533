"""Base classes for streaming jobs: feed ingestion, deduplication and checkpoint recovery.

The feed arrives as Parquet files in an input directory, in ``feed_row`` order, although a message
may be redelivered at any later time. No job sets a watermark, because late messages must not be
dropped. Aggregates that can still change are stored in tables instead, and each micro-batch
rewrites only the affected files.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators import cleaning
from tallyhouse.schemas import FEED
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.session import temporary_settings
from tallyhouse.sources.outputs import Outputs

IS_ON_TIME = "abs(received_at - timestamp) <= INTERVAL 24 HOURS"

# Deduplication state never expires, so keep it on disk rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class FeedJob(ABC):
    """A streaming job that maintains its tables and checkpoint in ``outputs``."""

    output_mode = "append"

    def __init__(self, outputs: Outputs):
        self.outputs = outputs
        self.spark = outputs.spark
        self.folder = f"{outputs.folder}/_streams/{type(self).__name__}"

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return feed_df

    def narrow(self, batch_df: DataFrame) -> DataFrame:
        """Transform each micro-batch before it is passed to ``apply``."""
        return batch_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: str) -> None:
        """Write one prepared micro-batch. The last ``batch`` may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, path: str, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if there is one.

        ``every`` is a trigger interval such as "1 minute". Without it, the query processes all
        available data and stops.
        """
        df = (
            self.spark.readStream.schema(FEED)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )
        writer = (
            self.prepare(df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._on_batch)
        )
        with temporary_settings(self.spark, self._state_settings()):
            return writer.start()

    def _state_settings(self) -> dict[str, str]:
        """Return state store defaults for settings not already configured in the session."""
        defaults = dict(_ROCKSDB_STATE_SETTINGS)
        sc = self.spark.sparkContext
        if sc.master.startswith("local"):
            # State partitions are never coalesced, and the default 200 would overload one machine.
            defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        return {
            k: v for k, v in defaults.items() if self.spark.conf.get(k, None) is None
        }

    def _on_batch(self, df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, so include the query ID to keep them unique.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope():
            self.apply(
                materialize(self.narrow(df), reader=self.spark),
                f"{query_id}/{batch_id}",
            )


class DeduplicatedFeedJob(FeedJob):
    """A job that deduplicates on the ``identity`` key, keeping the lowest ``feed_row``.

    ``dropDuplicates`` would shuffle every duplicate in a batch and keep an arbitrary one. Here the
    state store holds only a running count per key, and the rows bypass the stateful aggregation. A
    key is new if its running count equals its row count in the current micro-batch.
    """

    output_mode = "update"
    identity = "transaction_id"

    @abstractmethod
    def candidates(self, feed_df: DataFrame) -> DataFrame:
        """Return the streaming rows to deduplicate."""

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        keyed_df = self.candidates(feed_df).selectExpr(
            f"{self.identity} AS id", "struct(*) AS row"
        )
        return keyed_df.unionByName(
            keyed_df.groupBy("id").count(), allowMissingColumns=True
        )

    def narrow(self, batch_df: DataFrame) -> DataFrame:
        first = "min_by(row, row.feed_row) AS first"
        is_new = "count(row) = max(count) AS is_new"
        deduplicated_df = batch_df.groupBy("id").agg(expr(first), expr(is_new))
        return deduplicated_df.where("is_new").select("first.*")


class CleanFeedJob(DeduplicatedFeedJob):
    """A job that processes the cleaned first valid version of each transaction.

    Set ``columns`` to select a subset of columns. By default, all are kept.
    """

    columns: Sequence[str] | None = None

    def candidates(self, feed_df: DataFrame) -> DataFrame:
        clean_df = cleaning.enrich(cleaning.filter_valid_rows(feed_df))
        if self.columns is None:
            return clean_df
        return clean_df.select(
            *dict.fromkeys(["transaction_id", "feed_row", *self.columns])
        )
