from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.plans.archiving import warehouse_archive
from tallyhouse.plans.cleaning import clean_snapshot_append
from tallyhouse.plans.merging import daily_summary_refresh, fact_upsert
from tallyhouse.schemas import ACCOUNTS, FACTS, MERCHANTS
from tests.compare import assert_same_rows, run_duckdb_query, run_named_statement
from tests.faults import Stop, stopping_before
from tests.rows import message, write_tables


def test_upsert_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, outputs
):
    with pytest.raises(Stop), stopping_before("feed_quarantine"):
        fact_upsert(spark, awkward_dir, outputs.folder)
    fact_upsert(spark, awkward_dir, outputs.folder)
    assert_same_rows(
        fact_upsert(spark, awkward_dir, outputs.folder),
        run_named_statement("fact_upsert", awkward_dir),
    )

    warehouse = outputs.warehouse()
    members = run_named_statement("surrogate_key_merge", awkward_dir)
    assert_same_rows(
        warehouse[MERCHANTS].read(),
        [m[1:4] for m in members if m.dimension == "merchant"],
    )
    accounts = run_named_statement("account_dimension_merge", awkward_dir)
    assert_same_rows(warehouse[ACCOUNTS].read(), [account[:2] for account in accounts])

    accepted_ids = {
        row.feed_row for row in run_named_statement("accepted_messages", awkward_dir)
    }
    messages = run_duckdb_query(
        "SELECT DISTINCT ON (feed_row) * FROM transaction_feed", awkward_dir
    )
    rejected_messages = [row for row in messages if row.feed_row not in accepted_ids]
    assert_same_rows(warehouse.feed_quarantine.read().drop("reason"), rejected_messages)


def test_appending_same_feed_is_idempotent(spark, awkward_dir, outputs):
    first_df = clean_snapshot_append(spark, awkward_dir, outputs.folder)
    second_df = clean_snapshot_append(spark, awkward_dir, outputs.folder)
    assert_same_rows(second_df, first_df)
    assert set(first_df.inputFiles()) <= set(second_df.inputFiles())


def test_summary_moves_corrected_transaction_to_new_date(spark, outputs, tmp_path):
    stored = [
        {
            "transaction_id": "T",
            "transaction_date": date(2024, 1, 1),
            "amount_ngn": Decimal(5),
        },
        {"transaction_id": "untouched", "channel": "WEB"},
    ]
    for run, day in enumerate((2, 3, 3)):
        update = message(day, transaction_id="T", timestamp=f"2024-01-0{day} 10:00:00")
        data_dir = write_tables(
            tmp_path / str(run), stored_facts=stored, transaction_feed=[update]
        )
        assert_same_rows(
            daily_summary_refresh(spark, data_dir, outputs.folder),
            [
                (date(2024, 1, day), "POS", 1, Decimal(100), 0),
                (None, "WEB", 1, Decimal(0), 0),
            ],
        )


def test_interrupted_refresh_applies_exactly_once_after_feed_grows(
    spark, outputs, tmp_path
):
    def refresh(*messages):
        stored = [{"transaction_id": "F1", "channel": "WEB"}]
        folder = tmp_path / str(len(messages))
        data_dir = write_tables(folder, stored_facts=stored, transaction_feed=messages)
        return daily_summary_refresh(spark, data_dir, outputs.folder)

    refresh()
    with pytest.raises(Stop), stopping_before("daily_summary"):
        refresh(message(1))
    summary_df = refresh(message(1), message(2))
    assert_same_rows(summary_df, [(date(2024, 1, 8), "POS", 2, Decimal(200), 0)])


def test_interrupted_incremental_archive_does_not_lose_or_duplicate_rows(
    spark, data_root, outputs
):
    data_dir = str(data_root / "sf0.001")
    with pytest.raises(Stop), stopping_before(f"warehouse/{FACTS.name}"):
        warehouse_archive(spark, data_dir, outputs.folder, before=date(2023, 5, 1))
    result_df = warehouse_archive(spark, data_dir, outputs.folder)
    assert_same_rows(result_df, run_named_statement("warehouse_archive", data_dir))
    live_df, archived_df = (
        outputs.warehouse(name)[FACTS].read() for name in ("warehouse", "archive")
    )
    assert not archived_df.isEmpty()
    assert_same_rows(
        live_df.union(archived_df), run_duckdb_query("FROM stored_facts", data_dir)
    )
