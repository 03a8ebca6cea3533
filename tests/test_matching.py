"""Test refund and name variant matching against brute-force reference implementations."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, product

from tallyhouse.analytics.merchants import merchant_name_variants, find_name_variants
from tallyhouse.analytics.payments import refund_matching
from tallyhouse.operators import spelling
from tallyhouse.operators.cleaning import clean
from tests.compare import assert_same_rows, run_named_statement
from tests.rows import raw


def is_one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    deletions = (longer[:index] + longer[index + 1 :] for index in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def all_variant_pairs(names):
    name_counts = Counter(
        name.strip().lower() for name in names if name not in (None, "UNKNOWN")
    )
    return [
        (a, b, name_counts[a], name_counts[b])
        for a, b in combinations(sorted(name_counts), 2)
        if is_one_edit_apart(a, b)
    ]


def test_refund_matches_latest_unmatched_payment(spark, data_dir):
    unmatched_payments = defaultdict(list)
    expected = []
    for row in sorted(
        run_named_statement("merchant_rows", data_dir),
        key=lambda r: (r.timestamp, r.source_row),
    ):
        payments = unmatched_payments[row.account_id, row.merchant_name, row.amount_ngn]
        refund = (row.transaction_id, row.account_id, row.amount_ngn)
        if row.transaction_type != "CREDIT":
            payments.append((row.transaction_id, row.timestamp))
        elif payments and row.timestamp - payments[-1][1] <= timedelta(days=30):
            expected.append((*refund, *payments.pop()))
        else:
            expected.append((*refund, None, None))
    assert_same_rows(refund_matching(spark, data_dir), expected)


def test_finds_all_name_pairs_at_edit_distance_one(spark, data_dir):
    names = [
        row.merchant_name for row in run_named_statement("clean_transactions", data_dir)
    ]
    assert_same_rows(merchant_name_variants(spark, data_dir), all_variant_pairs(names))


def test_finds_typos_in_very_short_and_very_long_names(spark):
    names = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("aÉ\U0001f4b3", repeat=size)
    ]
    base = "shop " * 600
    names += [
        f"{base}a",
        f"{base}b",
        f"{base}ab",
        f"x{base}a",
        f"{base}{base}a",
        f"{base}x{base}a",
    ]
    df = clean(raw(spark, *({"merchant_name": name} for name in names)))
    assert_same_rows(find_name_variants(df), all_variant_pairs(names))


def test_finds_typos_at_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_CHUNK", 2)
    names = [
        "".join(letters)
        for size in range(1, 8)
        for letters in product("ab", repeat=size)
    ]
    df = clean(raw(spark, *({"merchant_name": name} for name in names)))
    assert_same_rows(find_name_variants(df), all_variant_pairs(names))
