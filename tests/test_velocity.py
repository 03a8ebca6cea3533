"""Check that rolling activity is computed with a bounded number of rows per task."""

import pytest

from tallyhouse.analytics.velocity import compute_rolling_activity
from tallyhouse.session import temporary_settings
from tests.compare import assert_same_rows
from tests.tasks import count_rows_per_task


@pytest.mark.parametrize(("size", "accounts"), [(120_000, 1), (450_000, 900)])
def test_large_ledger_scales_beyond_configured_shuffle_partitions(
    spark, tmp_path, size, accounts
):
    # Synthetic data: every account pays one naira each hour.
    ledger_df = spark.range(size).selectExpr(
        "string(id) AS transaction_id",
        f"string(id % {accounts}) AS account_id",
        "'POS' AS channel",
        "CAST(1 AS DECIMAL(14, 2)) AS amount_ngn",
        f"TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 HOUR * (id DIV {accounts}) AS timestamp",
        "id AS source_row",
    )
    output_dir = str(tmp_path / "activity")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        rows_per_task = count_rows_per_task(
            compute_rolling_activity(ledger_df), output_dir
        )
    assert sum(rows_per_task) == size
    assert max(rows_per_task) < size * 0.6

    expected_24h_sql = f"least(bigint(transaction_id) DIV {accounts} + 1, 24)"
    checks_df = spark.read.parquet(output_dir).selectExpr(
        "n_1h",
        f"n_24h = {expected_24h_sql}",
        f"total_24h_ngn = {expected_24h_sql}",
        "max_24h_ngn = 1",
        "channels_24h",
    )
    assert_same_rows(checks_df.distinct(), [(1, True, True, True, 1)])
