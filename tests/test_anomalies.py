"""Test that anomaly scoring keeps the number of rows per task bounded."""

from tallyhouse.models.anomalies import anomaly_scores
from tallyhouse.session import temporary_settings
from tests.tasks import count_rows_per_task


def test_large_input_uses_more_tasks_than_configured_shuffle_partitions(
    spark, tmp_path
):
    num_rows = 450_000
    # Synthetic skewed data: a pooled account has a third of the rows, including one outlier amount.
    clean_df = spark.range(num_rows).selectExpr(
        "string(id) AS transaction_id",
        "IF(id % 3 = 0, 'pooled', string(id % 1000)) AS account_id",
        "id AS source_row",
        "IF(id = 300, 1e6D, 100D) AS amount_ngn",
        "9 AS tx_hour",
        "'UPLAND' AS location_state",
        "'D1' AS device_id",
        "'Shop' AS merchant_name",
    )
    output_dir = str(tmp_path / "scores")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        rows_per_task = count_rows_per_task(anomaly_scores(clean_df), output_dir)
    assert sum(rows_per_task) == num_rows
    assert max(rows_per_task) < num_rows * 0.6

    anomalies_df = spark.read.parquet(output_dir).where("anomaly_score > 1")
    assert anomalies_df.select("transaction_id", "main_reason").collect() == [
        ("300", "amount")
    ]
