"""Check that streaming results are unaffected by batch boundaries, duplicates and restarts."""

from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.operators.cleaning import FEED_RULES, clean
from tallyhouse.plans.datasets import read_clean_rows
from tallyhouse.sources.inputs import read_feed
from tallyhouse.sources.outputs import Outputs
from tallyhouse.streaming.accounts import AccountBalances, AccountSessions
from tallyhouse.streaming.intake import CleanStream
from tallyhouse.streaming.monitors import HourlyFraud, RunningReports, VelocityAlerts
from tallyhouse.streaming.replay import deliver_messages, replay
from tallyhouse.streaming.scoring import FraudScoring, stream_fraud_scoring
from tallyhouse.streaming.settlements import Settlements
from tallyhouse.streaming.upserts import WarehouseUpsert
from tests.compare import assert_same_rows, run_named_statement
from tests.faults import Stop
from tests.rows import make_feed_df, message
from tests.side_by_side import start_cases

STREAMS = {
    "stream_clean": CleanStream,
    "stream_running_reports": RunningReports,
    "stream_hourly_fraud": HourlyFraud,
    "stream_velocity_alerts": VelocityAlerts,
    "stream_account_balances": AccountBalances,
    "stream_account_sessions": AccountSessions,
    "stream_settlement_match": Settlements,
    "stream_warehouse_upsert": WarehouseUpsert,
}


def run_with_crash_and_redelivery(job, messages_df):
    """Crash between writing and checkpointing a batch, then redeliver old messages and restart."""
    input_dir = f"{job.outputs.folder}/inbox"
    original_apply = job.apply

    def apply_and_crash(df, batch):
        original_apply(df, batch)
        raise Stop

    earlier_df = messages_df.where("feed_row < 400000")
    later_df = messages_df.where("feed_row >= 400000")
    deliver_messages(earlier_df, input_dir)
    job.start(input_dir).awaitTermination()
    deliver_messages(later_df.repartition(3), input_dir)
    with patch.object(job, "apply", apply_and_crash), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        job.start(input_dir).awaitTermination()
    deliver_messages(earlier_df, input_dir)
    job.start(input_dir).awaitTermination()
    return job.result()


@pytest.fixture(scope="module")
def rough_results(request, spark, awkward_dir):
    def run_stream(name):
        outputs = Outputs(spark.newSession())
        if STREAMS[name] is WarehouseUpsert:
            outputs.warehouse().start_from_export(awkward_dir)
        return run_with_crash_and_redelivery(
            STREAMS[name](outputs), read_feed(outputs.spark, awkward_dir)
        )

    yield from start_cases(request, run_stream)


@pytest.mark.parametrize("name", STREAMS)
def test_batch_replay_and_redelivery_are_idempotent(
    request, rough_results, awkward_dir, name
):
    assert_same_rows(
        rough_results[request.node.name].result(),
        run_named_statement(name, awkward_dir),
    )


def test_scores_are_independent_of_batching_and_restarts(spark, awkward_dir, outputs):
    job = FraudScoring(outputs)
    job.train(read_clean_rows(spark, awkward_dir))
    scores_df = run_with_crash_and_redelivery(job, read_feed(spark, awkward_dir))
    assert all(0 <= row.score <= 1 for row in scores_df.collect())
    assert_same_rows(
        scores_df, stream_fraud_scoring(spark, awkward_dir), tolerance=1e-6
    )


def test_large_id_history_is_distributed_across_buckets(spark, outputs):
    row_count = 450_000
    FraudScoring(outputs)._save_ids(
        spark.range(row_count).selectExpr("string(id) AS transaction_id")
    )
    path, num_buckets = outputs.table("scored_history").read().first()
    rows_per_file = dict(
        spark.read.parquet(path).groupBy("_metadata.file_name").count().collect()
    )
    assert (len(rows_per_file), sum(rows_per_file.values())) == (num_buckets, row_count)
    assert max(rows_per_file.values()) < 200_000


def test_invalid_message_is_quarantined_once_without_blocking_valid_retry(
    spark, outputs
):
    invalid_message = message(1, transaction_id="T", amount_ngn=0.0)
    messages_df = make_feed_df(
        spark,
        invalid_message,
        invalid_message,
        message(2, transaction_id="T"),
        message(3, transaction_id="T"),
    )
    assert_same_rows(
        replay(CleanStream(outputs), messages_df).select("feed_row"), [(2,)]
    )
    quarantine_df = outputs.table("invalid_messages").read()
    assert_same_rows(
        quarantine_df.select("feed_row", "reason"), [(1, "non_positive_amount")]
    )


def test_events_over_one_day_late_or_early_are_quarantined(spark, outputs):
    timestamps = [
        "2024-01-07 11:59:59.999999",
        "2024-01-07 12:00:00",
        "2024-01-09 12:00:01",
    ]
    messages_df = make_feed_df(
        spark,
        *(message(feed_row, timestamp=ts) for feed_row, ts in enumerate(timestamps)),
    )
    hourly_df = replay(HourlyFraud(outputs), messages_df, deliveries=1)
    assert_same_rows(hourly_df, [(datetime(2024, 1, 7, 12), "POS", 1, 100.0, 0, 0.0)])
    expected_quarantine_df = clean(messages_df, FEED_RULES).where("feed_row != 1")
    assert_same_rows(outputs.table("untimely_rows").read(), expected_quarantine_df)


def test_state_store_holds_only_count_per_transaction_id(spark, outputs):
    job = AccountBalances(outputs)
    replay(
        job,
        make_feed_df(spark, message(1), message(2), message(3, transaction_id="F1")),
    )
    state_df = spark.read.format("statestore").load(f"{job.folder}/checkpoint")
    assert_same_rows(state_df.select("key.*", "value.*"), [("F1", 2), ("F2", 1)])


def test_late_event_merges_two_sessions_in_running_stream(spark, outputs):
    def send_message(feed_row, time):
        deliver_messages(
            make_feed_df(spark, message(feed_row, timestamp=f"2024-01-08 {time}:00")),
            input_dir,
        )

    job = AccountSessions(outputs)
    input_dir = f"{outputs.folder}/inbox"
    send_message(1, "09:00")
    send_message(2, "10:00")
    query = job.start(input_dir, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert job.result().count() == 2
        send_message(3, "09:30")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.result(),
        [("A1", datetime(2024, 1, 8, 9), datetime(2024, 1, 8, 10), 3, 300.0, 0)],
    )


def test_replay_preserves_offsets_beyond_double_precision(spark, outputs):
    offsets = [2**62 + step for step in range(3)]
    replayed_df = replay(
        CleanStream(outputs), make_feed_df(spark, *map(message, offsets))
    )
    assert_same_rows(replayed_df.select("feed_row"), [(offset,) for offset in offsets])
