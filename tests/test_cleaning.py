from datetime import date, datetime

import pytest
from pyspark.sql.functions import desc, lit

from tallyhouse.functions.times import DAY_FIRST, ISO
from tallyhouse.operators.cleaning import (
    MissingAmountPolicy,
    CleaningRules,
    audit,
    clean,
    get_rejected_rows,
)
from tallyhouse.sources.inputs import read_raw
from tests.compare import assert_same_rows, column
from tests.rows import INF, NAN, raw

CONDITIONAL = CleaningRules(missing_amounts=MissingAmountPolicy.CONDITIONAL)


def cleaned_values(spark, column_name, values, **rules):
    return column(
        clean(
            raw(spark, *({column_name: value} for value in values)),
            CleaningRules(**rules),
        ),
        column_name,
    )


def test_parses_only_valid_iso_timestamps(spark):
    valid = [
        "2024-02-29 23:59:59",
        "2024-03-10T02:30:00.5",
        "1900-01-01 00:00:00.000001",
    ]
    invalid = [
        None,
        "",
        "2024",
        "2024-01-08",
        "2023-02-29 10:00:00",
        "2024-01-08 24:00:00",
    ]
    invalid += [
        "2024-01-08 10:00:00+01:00",
        "2024-01-08 10:00:00 ",
        "08/01/2024 10:00:00",
    ]
    assert cleaned_values(spark, "timestamp", invalid + valid) == [
        datetime(2024, 2, 29, 23, 59, 59),
        datetime(2024, 3, 10, 2, 30, 0, 500_000),
        datetime(1900, 1, 1, 0, 0, 0, 1),
    ]


def test_parses_day_first_fallback_format(spark):
    timestamps = ["01/02/2024 10:00:00", "02/13/2024 10:00:00", "2024-01-02 10:00:00"]
    parsed = cleaned_values(spark, "timestamp", timestamps, formats=(ISO, DAY_FIRST))
    assert parsed == [datetime(2024, 2, 1, 10), datetime(2024, 1, 2, 10)]


def test_drops_null_ids_and_keeps_empty_ids(spark):
    assert cleaned_values(spark, "transaction_id", [None, "", " ", ""]) == ["", " "]


def test_keeps_only_positive_amounts(spark):
    assert cleaned_values(spark, "amount_ngn", [0.0, -5.0, None, NAN, 0.004, INF]) == [
        0.004,
        INF,
    ]


@pytest.mark.parametrize(
    ("other_row", "kept"),
    [
        ({}, [0, 1, 2]),
        ({"amount_ngn": -5.0}, []),
        ({"amount_ngn": 0.0, "timestamp": ""}, [0, 1]),
    ],
)
def test_conditional_missing_amount_policy_depends_on_other_rows(
    spark, other_row, kept
):
    raw_df = raw(spark, {"amount_ngn": None}, {"amount_ngn": NAN}, other_row)
    assert column(clean(raw_df, CONDITIONAL), "source_row") == kept
    assert get_rejected_rows(raw_df, CONDITIONAL).count() == 3 - len(kept)


def test_deduplication_keeps_first_valid_row(spark):
    duplicates = (
        {"transaction_id": "T", "amount_ngn": amount} for amount in (-5.0, 1.0, 2.0)
    )
    raw_df = raw(spark, *duplicates).orderBy(desc("source_row"))
    assert column(clean(raw_df), "amount_ngn") == [1.0]
    assert_same_rows(
        get_rejected_rows(raw_df).select("source_row", "reason", "kept_row"),
        [(0, "non_positive_amount", None), (2, "duplicate", 1)],
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("channel", ["UNKNOWN", "", "STRASSE"]),
        ("location_state", ["UNKNOWN", "", "STRASSE"]),
        ("merchant_category_code", ["UNKNOWN", "UNKNOWN", "STRASSE"]),
        ("merchant_name", [None, "UNKNOWN", "\tStraße "]),
        ("device_id", [None, "UNKNOWN", "\tStraße "]),
        ("location_lga", [None, "\xa0\x1c ", "\tStraße "]),
    ],
)
def test_applies_null_and_blank_policy_per_string_column(spark, name, expected):
    assert cleaned_values(spark, name, [None, "\xa0\x1c ", "\tStraße "]) == expected


def test_week_starts_on_monday(spark):
    clean_df = clean(
        raw(
            spark,
            {"timestamp": "2023-12-31 23:00:00"},
            {"timestamp": "2024-04-01 00:59:59"},
        )
    )
    assert_same_rows(
        clean_df.select(clean_df.columns[-8:-1]),
        [
            (date(2023, 12, 31), 2023, 4, 12, 23, 6, 1),
            (date(2024, 4, 1), 2024, 2, 4, 0, 0, 0),
        ],
    )


def test_computes_balance_integrity_flag(spark):
    cases = [
        ({"transaction_type": " credit ", "balance_after_ngn": 1100.0}, 1),
        ({"transaction_type": None}, 1),
        ({"balance_after_ngn": 901.0}, 1),
        ({"balance_after_ngn": 901.01}, 0),
        ({"balance_before_ngn": 1e12, "balance_after_ngn": 1e12 + 900}, 1),
        ({"status": "failed", "balance_after_ngn": 1000.0}, 0),
        ({"balance_after_ngn": None}, 0),
        ({"balance_before_ngn": NAN, "balance_after_ngn": NAN}, 0),
        ({"balance_before_ngn": INF}, 0),
        ({"balance_before_ngn": INF, "balance_after_ngn": INF}, 1),
    ]
    clean_df = clean(raw(spark, *(overrides for overrides, _ in cases)))
    assert column(clean_df, "balance_integrity_ok") == [
        expected for _, expected in cases
    ]


def test_extra_columns_pass_through(spark):
    assert column(clean(raw(spark, {}).withColumn("note", lit(" as is "))), "note") == [
        " as is "
    ]


def test_audit_counts_row_with_multiple_violations_once(spark):
    raw_df = raw(
        spark, {"transaction_id": None, "timestamp": None, "amount_ngn": 0.0}, {}
    )
    assert_same_rows(audit(raw_df, clean(raw_df)), [(2, 1, 0, 0, 1)])


def test_cleaning_is_idempotent_and_independent_of_partitioning(spark, awkward_dir):
    raw_df = read_raw(spark, awkward_dir)
    assert_same_rows(clean(clean(raw_df.repartition(5))), clean(raw_df))
