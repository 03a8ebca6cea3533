from tallyhouse.operators import reports
from tallyhouse.operators.cleaning import MissingAmountPolicy, CleaningRules, clean
from tallyhouse.plans.datasets import read_clean_rows
from tests.compare import assert_same_rows, column
from tests.rows import NAN, raw


def make_fraud_rows(group_col, group_value, fraud_count, row_count):
    return [
        {group_col: group_value, "fraud_flag": index < fraud_count}
        for index in range(row_count)
    ]


def test_rates_round_half_to_even_and_ignore_unlabelled_rows(spark):
    unlabelled_rows = [
        {"channel": channel, "fraud_flag": None} for channel in ("pos", "atm")
    ]
    df = clean(raw(spark, *make_fraud_rows("channel", "pos", 1, 32), *unlabelled_rows))
    report_df = reports.build_grouped_report(df, reports.FRAUD_BY_CHANNEL)
    assert_same_rows(report_df, [("POS", 0.0312, 1), ("ATM", None, 2)])


def test_channels_are_ranked_before_rounding_and_states_after(spark):
    def get_ranking(report):
        rows = make_fraud_rows(report.column, "a", 1, 201) + make_fraud_rows(
            report.column, "b", 1, 200
        )
        return column(
            reports.build_grouped_report(clean(raw(spark, *rows)), report),
            report.column,
            "position",
        )

    assert get_ranking(reports.FRAUD_BY_CHANNEL) == ["B", "A"]
    assert get_ranking(reports.TOP_FRAUD_STATES) == ["A", "B"]


def test_top_merchants_breaks_ties_by_name_and_excludes_nulls(spark):
    df = clean(
        raw(spark, *({"merchant_name": name} for name in [None, None, *"kjihgfedcba"]))
    )
    report_df = reports.build_grouped_report(df, reports.TOP_MERCHANTS)
    assert column(report_df, "merchant_name", "position") == list("abcdefghij")


def test_total_preserves_cent_precision_with_large_amounts(spark):
    df = clean(raw(spark, {"amount_ngn": 1e13}, *[{"amount_ngn": 0.01}] * 1000))
    assert (
        reports.build_grouped_report(df, reports.TYPE_MIX).first().total_ngn
        == 1e13 + 10
    )


def test_suite_and_single_report_round_half_cents_consistently(spark, data_root):
    # The debits in this dataset sum to 10,332,906.115.
    df = read_clean_rows(spark, str(data_root / "sf0.001"))
    report_df = reports.build_grouped_report(df, reports.TYPE_MIX).where(
        "transaction_type = 'DEBIT'"
    )
    suite_df = reports.build_all_reports(df).where("label = 'DEBIT'")
    assert report_df.first().total_ngn == suite_df.first().total_ngn == 10_332_906.12


def test_type_mix_excludes_missing_amounts(spark):
    raw_df = raw(
        spark,
        {},
        {"amount_ngn": NAN},
        {"amount_ngn": None, "transaction_type": "credit"},
    )
    clean_df = clean(
        raw_df, CleaningRules(missing_amounts=MissingAmountPolicy.CONDITIONAL)
    )
    report_df = reports.build_grouped_report(clean_df, reports.TYPE_MIX)
    assert_same_rows(
        report_df, [("CREDIT", 0, 0.0, None, 1), ("DEBIT", 1, 100.0, 100.0, 2)]
    )


def test_empty_input_returns_only_summary_row(spark):
    suite_df = reports.build_all_reports(clean(raw(spark)))
    assert_same_rows(
        suite_df, [("report_summary", 1, None, 0, None, None, None, None, None)]
    )
