"""Test that the backtest rules share table scans without changing their results."""

import random
from datetime import datetime, timedelta

import pytest

from tallyhouse.analytics.backtest import fraud_rule_backtest
from tallyhouse.analytics.velocity import HOT_ACCOUNT_THRESHOLD
from tests.compare import assert_same_rows, run_named_statement
from tests.reads import noting_reads
from tests.rows import raw_rows, write_tables


def make_payments(account_ids):
    """Generate one synthetic payment per entry, including ties, nulls and rows with no lookup match."""
    rng = random.Random(3)
    return raw_rows(
        *(
            {
                "account_id": account_id,
                "customer_id": rng.choice(["C1"] * 9 + [None]),
                "timestamp": str(
                    datetime(2024, 1, 25) + timedelta(hours=rng.randrange(800) / 2)
                ),
                "amount_ngn": rng.choice([10.0, 11.0, 12.0, 13.005] * 5 + [5000.0]),
                "transaction_type": rng.choice(["debit", "debit", "credit", None]),
                "channel": rng.choice(["pos", "web", None]),
                "location_state": rng.choice(["Upland", "Upland", "Lowland", "", None]),
                "device_id": rng.choice(
                    ["D1", "D1", f"D{rng.randrange(200)}", "", None]
                ),
                "fraud_flag": rng.choice([True, False, False, None]),
            }
            for account_id in account_ids
        )
    )


@pytest.mark.usefixtures("as_if_huge")
def test_rules_share_hot_account_detection(spark, tmp_path):
    rows = make_payments(
        f"A{n % 300}" if n % 10 else "pooled" for n in range(12 * HOT_ACCOUNT_THRESHOLD)
    )
    data_dir = write_tables(tmp_path, raw_transactions=rows)
    with noting_reads() as reads:
        metrics_df = fraud_rule_backtest(spark, data_dir)
    assert_same_rows(metrics_df, run_named_statement("fraud_rule_backtest", data_dir))
    # Full scans: cleaning, the first median and the alerts, plus detecting, salting (twice)
    # and materialising the hot-account rows.
    assert sum(row_count > 0.9 * len(rows) for _, row_count in reads) == 7


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("busy", [[], [None], [None, "pooled", ""]])
def test_metrics_match_reference_with_duplicates_and_edge_case_accounts(
    spark, tmp_path, busy
):
    rows = make_payments(["A1", "A2", None] * 40 + busy * HOT_ACCOUNT_THRESHOLD)
    unique_dir = write_tables(tmp_path / "once", raw_transactions=rows)
    duplicated_dir = write_tables(
        tmp_path / "repeated", raw_transactions=rows + rows[::3]
    )
    assert_same_rows(
        fraud_rule_backtest(spark, duplicated_dir),
        run_named_statement("fraud_rule_backtest", unique_dir),
    )


def test_empty_input_returns_no_metrics(spark, tmp_path):
    assert fraud_rule_backtest(spark, write_tables(tmp_path)).isEmpty()
