"""Evaluate models on holdout data against simple baselines."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tallyhouse.models import (
    anomalies,
    categories,
    forecast,
    fraud_score,
    identities,
    segments,
)
from tallyhouse.models.evaluation import evaluate_scores
from tallyhouse.operators.cleaning import clean
from tallyhouse.plans.datasets import read_clean_rows
from tallyhouse.sources.outputs import Outputs
from tallyhouse.statements import load_statement
from tallyhouse.streaming.scoring import stream_fraud_scoring
from tests.compare import (
    assert_same_rows,
    roc_area,
    run_duckdb_query,
    run_named_statement,
)
from tests.rows import raw


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def query_clean_transactions(query, data_dir):
    return run_duckdb_query(
        f"WITH clean AS ({load_statement('clean_transactions')}) {query}", data_dir
    )


def channel_baseline_auc(rows, data_dir, train_filter):
    fraud_rates = dict(
        query_clean_transactions(
            f"SELECT channel, avg(fraud_flag::INT) FROM clean WHERE {train_filter} GROUP BY 1",
            data_dir,
        )
    )
    return roc_area((fraud_rates.get(row.channel) or 0, row.fraud_flag) for row in rows)


def test_fraud_model_outperforms_channel_baseline(spark, large_dir, outputs):
    scores = fraud_score.fraud_score_model(spark, large_dir, outputs.folder).collect()
    holdout_rows = query_clean_transactions(
        "SELECT transaction_id, fraud_flag, channel FROM clean WHERE timestamp >= '2024-07-01'",
        large_dir,
    )
    assert_same_rows([row[:2] for row in scores], [row[:2] for row in holdout_rows])

    auc = roc_area((row.score, row.fraud_flag) for row in scores)
    assert (
        auc
        > channel_baseline_auc(holdout_rows, large_dir, "timestamp < '2024-07-01'")
        + 0.1
    )
    metrics = outputs.table("fraud_score_quality").read().first()
    assert metrics.roc_area == pytest.approx(auc, abs=1e-12)
    assert 0.5 < metrics.mean_score / metrics.fraud_rate < 2


def test_streaming_fraud_scores_outperform_channel_baseline(spark, large_dir):
    scores = stream_fraud_scoring(spark, large_dir).collect()
    known_ids = {
        row.transaction_id
        for row in query_clean_transactions(
            "SELECT transaction_id FROM clean", large_dir
        )
    }
    new_rows = [
        row
        for row in run_named_statement("stream_clean", large_dir)
        if row.transaction_id not in known_ids
    ]
    assert_same_rows(
        [row[:3] for row in scores],
        [(r.transaction_id, r.feed_row, r.fraud_flag) for r in new_rows],
    )
    auc = roc_area((row.score, row.fraud_flag) for row in scores)
    assert auc > channel_baseline_auc(new_rows, large_dir, "true") + 0.1


def test_fraud_scores_have_no_label_or_future_data_leakage(spark, awkward_dir, outputs):
    df = read_clean_rows(spark, awkward_dir)
    flipped_label = expr(
        "IF(transaction_date < '2024-07-01', fraud_flag, NOT fraud_flag)"
    )
    altered_df = df.where("transaction_date < '2024-08-01'").withColumn(
        "fraud_flag", flipped_label
    )
    scores_df = fraud_score.train_and_score(df, Outputs(spark)).drop("fraud_flag")
    early_scores_df = fraud_score.train_and_score(altered_df, outputs).drop(
        "fraud_flag"
    )
    assert all(0 <= row.score <= 1 for row in scores_df.collect())
    assert 0 < early_scores_df.count() < scores_df.count()
    assert_same_rows(
        early_scores_df,
        scores_df.join(early_scores_df, "transaction_id", "semi"),
        tolerance=1e-6,
    )


def test_streaming_features_match_training_features(spark, outputs):
    def make_payment(index):
        timestamp = f"2024-01-{1 + index // 2:02} 09:{index:02}:00"
        return {
            "timestamp": timestamp,
            "amount_ngn": 3.0**index,
            "device_id": f"D{index // 6}",
        }

    df = clean(raw(spark, *map(make_payment, range(12)))).withColumn(
        "feed_row", col("source_row")
    )
    expected_df, actual_rows = fraud_score.features_over_time(df), []
    profiles = fraud_score.AccountProfiles(outputs)
    profiles.save(df.where("feed_row < 4"))
    for batch_filter in ("feed_row BETWEEN 4 AND 6", "feed_row > 6"):
        actual_rows += (
            profiles.features(df.where(batch_filter))
            .select(expected_df.columns)
            .collect()
        )
        profiles.add(df.where(batch_filter), batch_filter)
    assert_same_rows(actual_rows, expected_df.where("timestamp >= '2024-01-03'"))
    assert sum(row.in_a_burst for row in actual_rows) == 4


def test_auc_gives_half_credit_to_tied_scores(spark):
    scores = [(0.1, False), (0.5, False), (0.5, True), (0.9, True), (0.0, None)]
    metrics_df = evaluate_scores(
        spark.createDataFrame(scores, "score DOUBLE, fraud_flag BOOLEAN")
    )
    assert_same_rows(metrics_df, [(4, 0.5, 0.5, 0.875)])


def test_segments_converge_with_lower_inertia_than_amount_quintiles(spark, large_dir):
    rows = segments.customer_segments(spark, large_dir).collect()
    channel_shares_sql = ", ".join(
        f"avg((channel = '{channel}')::INT)"
        for channel in ("MOBILE", "WEB", "USSD", "POS")
    )
    query = f"""SELECT customer_id, {channel_shares_sql}, avg((transaction_type = 'CREDIT')::INT),
        avg(ln(1 + amount_ngn)) FROM clean WHERE customer_id IS NOT NULL GROUP BY 1"""
    assert_same_rows(
        [row[:-1] for row in rows], query_clean_transactions(query, large_dir)
    )

    points, labels = np.array([row[1:-1] for row in rows]), np.array(
        [row.segment for row in rows]
    )
    points /= points.std(axis=0)
    quintiles = points[:, -1].argsort().argsort() * 5 // len(points)
    centroids, quintile_centroids = (
        np.array([points[assignments == k].mean(axis=0) for k in range(5)])
        for assignments in (labels, quintiles)
    )
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.9 * (
        (points - quintile_centroids[quintiles]) ** 2
    ).sum()


def test_predicts_categories_for_seen_and_unseen_merchant_names(spark, large_dir):
    merchant_rows = query_clean_transactions(
        """SELECT transaction_id, merchant_name AS name, merchant_category_code AS code,
        code SIMILAR TO '[0-9]{4}' AS is_valid, is_valid AND timestamp < '2024-07-01' AS trains
        FROM clean WHERE name != 'UNKNOWN' ORDER BY code""",
        large_dir,
    )
    code_counts = defaultdict(Counter)
    for row in (row for row in merchant_rows if row.trains):
        code_counts[row.name][row.code] += 1
    predictions = {
        row.transaction_id: row
        for row in categories.merchant_category_model(spark, large_dir).collect()
    }
    holdout_pairs = [
        (row, predictions.pop(row.transaction_id))
        for row in merchant_rows
        if not row.trains
    ]
    assert not predictions
    for row, prediction in holdout_pairs:
        assert prediction.name_seen == (row.name in code_counts)
        if prediction.name_seen:
            assert (
                prediction.predicted_code == code_counts[row.name].most_common(1)[0][0]
            )
    unseen_pairs = [
        (row.code, p.predicted_code)
        for row, p in holdout_pairs
        if row.is_valid and not p.name_seen
    ]
    majority_count = max(Counter(code for code, _ in unseen_pairs).values())
    assert sum(
        code == predicted for code, predicted in unseen_pairs
    ) >= majority_count + 0.4 * len(unseen_pairs)


def test_forecast_outperforms_trailing_mean_baseline(spark, large_dir, outputs):
    rows = forecast.daily_volume_forecast(spark, large_dir, outputs.folder).collect()
    counts = Counter(
        map(
            tuple,
            query_clean_transactions(
                "SELECT channel, transaction_date FROM clean", large_dir
            ),
        )
    )
    trailing_dates = [date(2024, 8, 31) - timedelta(days) for days in range(28)]
    baseline = {
        row.channel: sum(counts[row.channel, day] for day in trailing_dates) / 28
        for row in rows
    }
    assert len(rows) == 30 * len({channel for channel, _ in counts})
    assert all(row.actual == counts[row[:2]] and row.forecast >= 0 for row in rows)

    forecast_error = sum(abs(row.forecast - row.actual) for row in rows)
    baseline_error = sum(abs(baseline[row.channel] - row.actual) for row in rows)
    assert forecast_error <= 0.8 * baseline_error
    assert_same_rows(
        outputs.table("forecast_error").read(), [(forecast_error, baseline_error)]
    )


def test_forecast_has_no_future_data_leakage(spark, awkward_dir):
    df = read_clean_rows(spark, awkward_dir)
    past_only_df = forecast.forecast_volume(df.where("transaction_date < '2024-09-01'"))
    assert_same_rows(
        forecast.forecast_volume(df).drop("actual"), past_only_df.drop("actual")
    )


def test_forecast_trains_on_full_three_year_history(spark):
    days = [date(2024, 8, 31) - timedelta(offset) for offset in range(3 * 364)]
    old_mondays = [day for day in days[400:] if day.weekday() == 0]
    rows = [
        *(("POS", day) for day in days + old_mondays * 9),
        ("TELEX", date(1900, 1, 1)),
    ]
    history_df = spark.createDataFrame(
        rows + [("ATM", days[-1])], ["channel", "transaction_date"]
    )
    forecasts = {
        row[:2]: row.forecast for row in forecast.forecast_volume(history_df).collect()
    }
    monday = date(2024, 9, 2)
    tuesday = date(2024, 9, 3)
    assert 4 > forecasts["POS", monday] > 2 * forecasts["POS", tuesday] > 1
    assert forecasts["ATM", monday] > 0


def test_flags_outlier_among_large_amounts(spark):
    df = raw(spark, *[{"amount_ngn": 5e8}] * 30, {"amount_ngn": 9e11})
    flagged_df = anomalies.anomaly_scores(clean(df)).where("anomaly_score > 1")
    assert_same_rows(
        flagged_df.select("transaction_id", "main_reason"), [("T30", "amount")]
    )


def test_anomaly_reason_identifies_deviating_feature(spark):
    outliers = {
        "amount": {"amount_ngn": 90_000.0},
        "time": {"timestamp": "2024-01-09 03:00:00"},
        "place": {"location_state": "Coast"},
        "device": {"device_id": "D2"},
        "merchant": {"merchant_name": "Casino"},
    }
    varied_merchant_rows = [
        {"account_id": "A2", "merchant_name": f"Stall {n}"} for n in range(30)
    ]
    df = raw(
        spark,
        *[{}] * 30,
        *varied_merchant_rows,
        *(
            {"transaction_id": name, **overrides}
            for name, overrides in outliers.items()
        ),
    )
    flagged_df = anomalies.anomaly_scores(clean(df)).where("anomaly_score > 1")
    assert_same_rows(
        flagged_df.select("transaction_id", "main_reason"),
        [(name, name) for name in outliers],
    )


def test_unsupervised_anomaly_scores_detect_fraud(spark, large_dir):
    labels = dict(
        query_clean_transactions(
            "SELECT transaction_id, fraud_flag FROM clean", large_dir
        )
    )
    scores_df = anomalies.transaction_anomaly_scores(spark, large_dir).select(
        "transaction_id", "anomaly_score"
    )
    assert (
        roc_area(
            (score, labels.pop(transaction_id))
            for transaction_id, score in scores_df.collect()
        )
        > 0.7
    )
    assert not labels


def test_merchant_name_variants_merge_only_with_supporting_evidence(spark):
    def make_transactions(name, count, customer_id, code="5411"):
        transaction = {
            "merchant_name": name,
            "merchant_category_code": code,
            "customer_id": customer_id,
        }
        return [transaction] * count

    df = raw(
        spark,
        *make_transactions("Bola Café", 20, "C1"),
        *make_transactions(" BOLA  CAFE.", 1, "C2"),
        *make_transactions("Bola Caffé", 1, "C3", code=""),
        *make_transactions("Boola Café", 8, "C1"),
        *make_transactions("Tola Café", 8, "C4"),
        *make_transactions("Bola Cake", 1, "C1", code="5462"),
        *make_transactions("Bola Café", 2, "C5", code="7011"),
        *make_transactions("Stall 12", 20, "C6"),
        *make_transactions("Stall 13", 1, "C6"),
        *make_transactions("Ada Foods", 1, "C7"),
        *make_transactions("Ade Foods", 1, "C8"),
    )
    resolved_df = identities.resolve_merchants(clean(df))
    assert_same_rows(
        resolved_df.drop("merchant_category_code", "n"),
        [
            ("Bola Café", 1, "Bola Café", "5411", "exact"),
            (" BOLA  CAFE.", 1, "Bola Café", "5411", "formatting"),
            ("Bola Caffé", 1, "Bola Café", "5411", "typo"),
            ("Boola Café", 1, "Bola Café", "5411", "typo"),
            ("Tola Café", 2, "Tola Café", "5411", "exact"),
            ("Bola Cake", 3, "Bola Cake", "5462", "exact"),
            ("Bola Café", 4, "Bola Café", "7011", "exact"),
            ("Stall 12", 5, "Stall 12", "5411", "exact"),
            ("Stall 13", 6, "Stall 13", "5411", "exact"),
            ("Ada Foods", 7, "Ada Foods", "5411", "exact"),
            ("Ade Foods", 8, "Ade Foods", "5411", "exact"),
        ],
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("job", "output", "subjects"),
    [
        (
            segments.customer_segments,
            "segment",
            "DISTINCT customer_id FROM clean WHERE customer_id NOTNULL",
        ),
        (
            anomalies.transaction_anomaly_scores,
            "anomaly_score",
            "transaction_id FROM clean",
        ),
        (
            identities.merchant_identity_resolution,
            "canonical_id",
            """DISTINCT merchant_name, merchant_category_code FROM clean
            WHERE merchant_name != 'UNKNOWN'""",
        ),
        (
            categories.merchant_category_model,
            "predicted_code",
            """transaction_id FROM clean WHERE merchant_name != 'UNKNOWN'
            AND (timestamp >= '2024-07-01' OR merchant_category_code NOT IN ('5411', '0742'))""",
        ),
    ],
)
def test_models_return_finite_output_for_all_edge_case_rows(
    spark, awkward_dir, job, output, subjects
):
    rows = job(spark, awkward_dir).collect()
    expected = query_clean_transactions(f"SELECT {subjects}", awkward_dir)
    assert_same_rows([row[: len(expected[0])] for row in rows], expected)
    assert all(math.isfinite(float(row[output])) for row in rows)
