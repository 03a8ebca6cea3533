"""Streaming upserts from the feed into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.jobs import job
from tallyhouse.plans.merging import merge_feed
from tallyhouse.schemas import DIMENSIONS, FACTS
from tallyhouse.sources.inputs import read_feed
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.tables import SavedTable
from tallyhouse.streaming.base import FeedJob
from tallyhouse.streaming.replay import replay


class WarehouseUpsert(FeedJob):
    """Merges each micro-batch into the output directory's warehouse, which must already exist.

    New messages arrive in ``feed_row`` order, so any at or below the high-water mark is a duplicate
    and must not overwrite a newer version. The high-water mark is the only state. It is committed
    last, so an interrupted batch is reprocessed in full, which is safe as the merge is idempotent.
    """

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        offset_table = SavedTable(self.spark, f"{self.folder}/position")
        offsets_df = batch_df.select("feed_row")
        if offset_table.exists():
            high_water_mark = offset_table.read().first().feed_row
            offsets_df = offsets_df.union(offset_table.read())
            batch_df = (
                batch_df
                if high_water_mark is None
                else batch_df.where(col("feed_row") > high_water_mark)
            )
        merge_feed(batch_df, self.outputs.warehouse())
        offset_table.replace(offsets_df.selectExpr("max(feed_row) AS feed_row"))
        for dimension in DIMENSIONS:
            self.outputs.warehouse()[dimension].tidy()

    def result(self) -> DataFrame:
        return self.outputs.warehouse()[FACTS].read()


@job
def stream_warehouse_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the warehouse in batches, with stable keys; return the fact table."""
    outputs = Outputs(spark, output_dir)
    outputs.warehouse().start_from_export(data_dir)
    return replay(WarehouseUpsert(outputs), read_feed(spark, data_dir))
