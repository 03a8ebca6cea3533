"""Streaming fraud scoring for incoming transactions."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import job
from tallyhouse.models.fraud_score import (
    INPUT_COLUMNS,
    AccountProfiles,
    FraudModel,
    features_over_time,
)
from tallyhouse.operators.skew import required_task_count
from tallyhouse.plans.datasets import read_clean_rows
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.session import run_concurrently
from tallyhouse.sources.buckets import read_bucketed, write_bucketed
from tallyhouse.sources.inputs import read_feed
from tallyhouse.sources.outputs import Outputs
from tallyhouse.streaming.base import CleanFeedJob
from tallyhouse.streaming.replay import replay

_ID = "transaction_id"


class FraudScoring(CleanFeedJob):
    """Scores each transaction that is not in the model's training history.

    As in training, features use all of the account's prior activity: the history plus messages
    with a lower ``feed_row``. This makes them independent of micro-batch boundaries.
    """

    columns = INPUT_COLUMNS

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        self.model = FraudModel(outputs)
        self._profiles = AccountProfiles(outputs)
        self._history = outputs.table("scored_history")
        self._scores = outputs.table("feed_fraud_scores")

    def train(self, clean_df: DataFrame) -> None:
        """Build the account profiles and train the model.

        The model is saved last, so its existence indicates that setup is complete.
        """
        with scratch_scope():
            history_df = materialize(clean_df.select(*INPUT_COLUMNS, "source_row"))
            features_df, *_ = run_concurrently(
                self.spark,
                [
                    lambda: materialize(features_over_time(history_df)),
                    lambda: self._profiles.save(history_df),
                    lambda: self._save_ids(history_df),
                ],
            )
            self.model.train(features_df)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Score the batch's new transactions and update the account profiles.

        Scores are written first because a batch can't be rescored once the profiles include it.
        """
        path, num_buckets = self._history.read().first()
        history_ids_df = read_bucketed(
            self.spark, path, f"{_ID} STRING", _ID, num_buckets
        )
        new_df = materialize(batch_df.join(history_ids_df, _ID, "left_anti"))
        scored_df = self.model.score(self._profiles.features(new_df))
        self._scores.append(
            scored_df.select(_ID, "feed_row", "fraud_flag", "score"), batch_id
        )
        self._profiles.add(new_df, batch_id)

    def result(self) -> DataFrame:
        return self._scores.read()

    def _save_ids(self, history_df: DataFrame) -> None:
        """Write the historical transaction IDs bucketed, to avoid shuffling them in every batch.

        A bucket is written by one task and read by one task per batch, so it is sized for one task.
        """
        path = f"{self.folder}/history-{uuid4().hex}"
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        num_buckets = min(required_task_count(history_df.count()), max_buckets)
        write_bucketed(history_df.select(_ID), path, _ID, num_buckets)
        self._history.replace(
            self.spark.sql("SELECT ? AS path, ? AS buckets", [path, num_buckets])
        )


@job
def stream_fraud_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a fraud model on the clean history and score the feed's new transactions with it."""
    scoring_job = FraudScoring(Outputs(spark, output_dir))
    if not scoring_job.model.exists():
        scoring_job.train(read_clean_rows(spark, data_dir))
    return replay(scoring_job, read_feed(spark, data_dir))
