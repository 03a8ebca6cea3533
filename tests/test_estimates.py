"""Test that sketch and sample estimates stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from itertools import product

import pytest

from tallyhouse.analytics import estimates
from tests.compare import run_named_statement


@pytest.fixture(scope="module", params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


@pytest.fixture(scope="module")
def rows(data_dir):
    return [row.asDict() for row in run_named_statement("clean_transactions", data_dir)]


def month(row):
    return row["transaction_date"].replace(day=1)


def test_active_customers(spark, data_dir, rows):
    customers_by_group = defaultdict(list)
    for row in (row for row in rows if row["customer_id"] is not None):
        for group in product((month(row), None), (row["channel"], None)):
            customers_by_group[group].append(row["customer_id"])
    result = estimates.approx_active_customers(spark, data_dir).collect()
    assert len(result) == len(customers_by_group)
    for row in result:
        customers = customers_by_group[row.month, row.channel]
        assert row.n == len(customers)
        assert row.customers == pytest.approx(len(set(customers)), rel=0.05, abs=2)


def test_amount_percentiles(spark, data_dir, rows):
    amounts_by_group = defaultdict(list)
    for row in rows:
        amounts_by_group[row["channel"], row["transaction_type"]].append(
            row["amount_ngn"]
        )
    result = estimates.approx_amount_percentiles(spark, data_dir).collect()
    assert len(result) == 5 * len(amounts_by_group)
    for row in result:
        amounts = sorted(amounts_by_group[row.channel, row.transaction_type])
        ranks = [
            rank for rank, amount in enumerate(amounts, 1) if amount == row.amount_ngn
        ]
        assert row.n == len(amounts)
        assert (
            min(abs(rank - row.n * row.percent / 100) for rank in ranks)
            <= row.n / 1000 + 1
        )


def test_frequent_merchants(spark, data_dir, rows):
    merchant_rows = [row for row in rows if row["merchant_name"] is not None]
    counts = Counter((month(row), row["merchant_name"]) for row in merchant_rows)
    monthly_totals = Counter(map(month, merchant_rows))
    required_keys = {
        key for key, n in counts.items() if n >= 0.005 * monthly_totals[key[0]]
    }
    result = estimates.approx_frequent_merchants(spark, data_dir).collect()
    assert required_keys <= {row[:2] for row in result}
    for row in result:
        assert row.month_rows == monthly_totals[row.month]
        assert counts[row[:2]] >= 0.004 * row.month_rows
        assert abs(row.n - counts[row[:2]]) <= 0.001 * row.month_rows


def test_sample_estimates(spark, data_dir, rows):
    result = {
        row.channel: row
        for row in estimates.sample_report_estimates(spark, data_dir).collect()
    }
    for channel, row_count in Counter(row["channel"] for row in rows).most_common(4):
        flag_counts = Counter(
            row["fraud_flag"] for row in rows if row["channel"] == channel
        )
        rate = flag_counts[True] / (row_count - flag_counts[None])
        *_, labelled, est_rows, est_rate, std_error = result[channel]
        assert abs(est_rows - row_count) <= 15 * math.sqrt(row_count)
        assert (
            abs(est_rate - rate)
            <= 5 * math.sqrt(rate * (1 - rate) / labelled) + 3 / labelled
        )
        assert std_error == pytest.approx(
            math.sqrt(est_rate * (1 - est_rate) / labelled)
        )
