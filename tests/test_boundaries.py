"""Hand-computed boundary tests for the analytics jobs, at each threshold and one microsecond past it."""

from datetime import date, datetime, timedelta

from tallyhouse.analytics import estimates, fraud, lifecycle, payments, quality, trends
from tests.compare import assert_same_rows
from tests.rows import message, raw_rows, write_tables

START = datetime(2024, 1, 1)
MICROSECOND = 1e-6
SECONDS_PER_DAY = 86_400


def at(seconds, **overrides):
    return {"timestamp": str(START + timedelta(seconds=seconds)), **overrides}


def write_raw_data_dir(tmp_path, *rows):
    return write_tables(tmp_path, raw_transactions=raw_rows(*rows))


def test_detects_double_charge_within_120_seconds_of_previous_charge(spark, tmp_path):
    non_matching = [
        at(1, status="failed"),
        at(2, amount_ngn=101.0),
        at(3, transaction_type="credit"),
    ]
    data_dir = write_raw_data_dir(
        tmp_path, at(0), at(120), at(120), at(240 + MICROSECOND), *non_matching
    )
    assert_same_rows(
        payments.double_charges(spark, data_dir),
        [
            ("T1", "A1", "Shop", 100.0, "T0", 120.0),
            ("T2", "A1", "Shop", 100.0, "T1", 0.0),
        ],
    )


def test_matches_retry_within_one_hour_after_failure(spark, tmp_path):
    failures = [at(seconds, status="failed") for seconds in (-MICROSECOND, 0, 3599.5)]
    data_dir = write_raw_data_dir(
        tmp_path, *failures, at(3600, channel="web"), at(3600, status="failed")
    )
    assert_same_rows(
        payments.failed_retry_outcomes(spark, data_dir),
        [
            ("T0", "POS", None, None, None),
            ("T1", "POS", "T3", "WEB", 3600.0),
            ("T2", "POS", "T3", "WEB", 0.5),
            ("T4", "POS", None, None, None),
        ],
    )


def test_detects_state_change_within_one_hour_and_skips_unknown_states(spark, tmp_path):
    rows = [
        at(0),
        at(5, location_state=None),
        at(3600, location_state=" coast"),
        at(7200 + MICROSECOND),
    ]
    assert_same_rows(
        fraud.rapid_state_changes(spark, write_raw_data_dir(tmp_path, *rows)),
        [("T2", "A1", "COAST", False, "T0", "UPLAND", 3600.0)],
    )


def test_account_is_dormant_at_90_days_of_inactivity(spark, tmp_path):
    other_accounts = [
        at(89 * SECONDS_PER_DAY, account_id="A2"),
        at(90 * SECONDS_PER_DAY, account_id="A3"),
    ]
    data_dir = write_raw_data_dir(
        tmp_path,
        at(SECONDS_PER_DAY - 1),
        at(90 * SECONDS_PER_DAY),
        at(179 * SECONDS_PER_DAY),
        *other_accounts,
    )
    assert_same_rows(
        lifecycle.dormant_accounts(spark, data_dir),
        [
            ("A1", date(2024, 1, 1), date(2024, 3, 31), 90),
            ("A2", date(2024, 3, 30), None, 90),
        ],
    )


def test_merchant_exposure_window_is_720_hours_strictly_before_first_fraud(
    spark, tmp_path
):
    visit_offsets = {
        "Too early": -30 * SECONDS_PER_DAY - MICROSECOND,
        "First": -30 * SECONDS_PER_DAY,
        "Last": -MICROSECOND,
        "Same time": 0,
    }
    rows = [at(seconds, merchant_name=name) for name, seconds in visit_offsets.items()]
    rows += [at(0, fraud_flag=True), at(SECONDS_PER_DAY, fraud_flag=True)]
    data_dir = write_raw_data_dir(
        tmp_path, *rows, at(-SECONDS_PER_DAY, account_id="A2", merchant_name="First")
    )
    assert_same_rows(
        fraud.compromised_merchants(spark, data_dir),
        [("First", 1, 2, 0.5), ("Last", 1, 1, 1.0)],
    )


def test_duplicate_conflicts_only_if_valid_and_different_after_normalisation(
    spark, tmp_path
):
    duplicates = [
        {"amount_ngn": 0.0},
        {},
        {"channel": " POS"},
        {"status": "failed", "device_id": None},
    ]
    data_dir = write_raw_data_dir(
        tmp_path, *({"transaction_id": "T", **overrides} for overrides in duplicates)
    )
    conflicts_df = quality.duplicate_conflicts(spark, data_dir)
    assert_same_rows(conflicts_df, [("T", 3, 1, "device_id,status")])


def test_identifier_variant_maps_to_most_frequent_spelling_or_lowest_on_tie(
    spark, tmp_path
):
    ids = [("a1", "d1"), ("a1", "D1"), ("A1\t", "D2")]
    data_dir = write_raw_data_dir(
        tmp_path, *({"account_id": a, "device_id": d} for a, d in ids)
    )
    assert_same_rows(
        quality.identifier_variants(spark, data_dir),
        [("account_id", "A1\t", 1, "a1"), ("device_id", "d1", 1, "D1")],
    )


def test_delay_buckets_have_inclusive_upper_bounds(spark, tmp_path):
    delays = [
        -MICROSECOND,
        0,
        60,
        60 + MICROSECOND,
        3600,
        3600 + MICROSECOND,
        SECONDS_PER_DAY,
        SECONDS_PER_DAY + 0.5,
    ]
    messages = [
        message(index, received_at=START, **at(-delay))
        for index, delay in enumerate(delays)
    ]
    data_dir = write_tables(tmp_path, transaction_feed=[*messages, messages[0]])
    assert_same_rows(
        quality.feed_delays(spark, data_dir),
        [(START.date(), 8, 1, 2, 2, 2, 1, SECONDS_PER_DAY + 0.5)],
    )


def test_empty_input_still_returns_grand_total_rows(spark, tmp_path):
    data_dir = write_raw_data_dir(tmp_path)
    grand_total = ("all", None, None, None, None, 0, 0.0, 0, 0)
    assert_same_rows(trends.calendar_rollup(spark, data_dir), [grand_total])
    assert_same_rows(
        estimates.approx_active_customers(spark, data_dir), [(None, None, 0, 0)]
    )
