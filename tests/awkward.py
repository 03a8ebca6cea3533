"""A small synthetic dataset covering the edge cases the schemas allow.

Any column may be null. The data is heavily skewed towards one account, one timestamp, one merchant
and one device. Timestamps and amounts are drawn from short lists, so ties and boundary values are
common, and the timestamps span a daylight saving time (DST) transition. The corrupt values are
invented for the tests.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tallyhouse.operators.skew import MIN_BLOCK_ROWS_SETTING
from tallyhouse.streaming.replay import DELIVERIES_SETTING
from tests.rows import INF, NAN, write_tables

# Force large-scale code paths on small tables: split timelines, salted joins, multiple batches.
LARGE_SCALE_SETTINGS = {
    MIN_BLOCK_ROWS_SETTING: "16",
    DELIVERIES_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)
_DAY_OFFSETS = [
    -200,
    -100,
    -90,
    -61,
    -31,
    -30,
    -1,
    0,
    0,
    0,
    1,
    1,
    2,
    29,
    30,
    60,
    90,
    120,
    150,
    180,
    238,
]
_SECOND_OFFSETS = [
    0,
    0,
    0.000001,
    120,
    120.5,
    900,
    1800,
    1800.000001,
    3600,
    5400,
    86399.999999,
    -3600,
]

_EDGE_CASE_VALUES = {
    "transaction_id": ["", "T1", "T1 ", "t" * 50, "t" * 51],
    "account_id": ["", "A1 ", "a1", "a" * 30, "a" * 31],
    "customer_id": ["", " C1", "c" * 31],
    "timestamp": [
        "",
        "2024",
        "2024-03-10",
        "2024-02-30 10:00:00",
        "2024-03-10 24:00:00",
        "0000-01-01 00:00:00",
        "2024-03-10 02:30:00Z",
        "2024-03-10 02:30:00\n",
        " 2024-03-10 02:30:00",
        "2024-03-10 02:30:00.1234567",
        "2024-03-10T02:30:00.5",
        "10/03/2024 02:30:00",
        "29/02/2024 23:59:59",
        "31/04/2024 09:00:00",
        "1/3/2024 09:00:00",
    ],
    "amount_ngn": [
        0.0,
        -0.0,
        -5.0,
        NAN,
        -INF,
        0.004,
        1.005,
        999999999999.994,
        999999999999.995,
    ],
    "balance_before_ngn": [NAN, INF, -INF, -1e12, -250.555],
    "balance_after_ngn": [NAN, INF, -INF, 1e12, -0.004],
    "transaction_type": [" Credit ", "", "\t", "standing order"],
    "channel": ["POS\xa0", "\x1fweb", "", " ", "mobile_banking", "\U0001f4b3", "Ｐ"],
    "status": ["Success ", "", "awaiting approval"],
    "merchant_name": [
        " Shop",
        "SHOP",
        "Shóp",
        "Shoop",
        "hop",
        "S",
        "UNKNOWN",
        " ",
        "m" * 101,
    ],
    "merchant_category_code": [" 5411", "n/a", "", "5411.0", "not a known code"],
    "location_lga": ["", " ", "north", "l" * 51],
    "location_state": ["", " upland", "Ébène", "s" * 51],
    "device_id": ["\t", "d0", "D0 ", "d" * 51],
    "fraud_flag": [True],
}


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    positions = rng.sample(range(-(2**40), 2**40), 1500)
    raw_rows = [
        {"source_row": row, **_random_transaction(rng, 4000, _DAY_OFFSETS)}
        for row in positions
    ]
    raw_rows[0].update(
        transaction_id="endless", amount_ngn=INF, transaction_type="transfer"
    )
    # In the vetted extract, only rows with a null ID have a zero or negative amount.
    vetted_rows = [dict(row) for row in raw_rows]
    for row in vetted_rows:
        if row["amount_ngn"] is not None and row["amount_ngn"] <= 0:
            row["transaction_id"] = None
    extracts = {"raw_transactions": raw_rows, "vetted_transactions": vetted_rows}
    return write_tables(
        data_dir,
        **extracts,
        transaction_feed=_random_feed(rng),
        **_random_stored_tables(rng),
    )


def _random_timestamp(rng: random.Random, day_offsets: list[int]) -> datetime:
    return _DST_GAP_TIMESTAMP + timedelta(
        days=rng.choice(day_offsets), seconds=rng.choice(_SECOND_OFFSETS)
    )


def _random_transaction(
    rng: random.Random, num_ids: int, day_offsets: list[int]
) -> dict:
    timestamp = (
        _random_timestamp(rng, day_offsets)
        if rng.random() > 0.2
        else _DST_GAP_TIMESTAMP
    )
    account = 0 if rng.random() < 0.4 else rng.randrange(1, 90)
    amount = rng.choice([50.0, 50.0, 50.0, 75.25, round(rng.lognormvariate(5, 2), 2)])
    opening_balance = rng.choice([1000.0, 950.0, 949.0, 948.99, 20.0])
    balance_change = rng.choice([-1, -1, 1, 0, -2]) * amount + rng.choice(
        [0, 0, 1, 1.01]
    )
    row = {
        "transaction_id": "T0" if rng.random() < 0.1 else f"T{rng.randrange(num_ids)}",
        "account_id": f"A{account}",
        "customer_id": f"C{account // 2 + (rng.random() < 0.1)}",
        "timestamp": str(timestamp),
        "amount_ngn": amount,
        "balance_before_ngn": opening_balance,
        "balance_after_ngn": opening_balance + balance_change,
        "transaction_type": rng.choice(["debit", "debit", "credit"]),
        "channel": rng.choice(["pos", "pos", "mobile", "web", "ussd"]),
        "status": rng.choice(
            ["success"] * 4 + ["failed", "pending", "pending", "reversed"]
        ),
        "merchant_name": rng.choice(
            ["Shop", "Shop", "Shop", "", f"Stall {rng.randrange(60)}"]
        ),
        "merchant_category_code": rng.choice(["5411", "5411", "0742"]),
        "location_lga": rng.choice(["North", "North", f"Ward {rng.randrange(12)}"]),
        "location_state": rng.choice(
            ["Upland", "Upland", f"State {rng.randrange(14)}"]
        ),
        # Adjacent accounts share devices, forming chains in the account-device graph.
        "device_id": rng.choice(["", f"D{account}", f"D{account + (account % 9 > 0)}"]),
        "fraud_flag": account % 7 == 0 and rng.random() < 0.1,
    }
    for name, edge_cases in _EDGE_CASE_VALUES.items():
        if rng.random() < (0.1 if name == "timestamp" else 0.02):
            row[name] = rng.choice(edge_cases)
    return _with_nulls(rng, row, keep=0)


def _random_feed(rng: random.Random) -> list[dict]:
    """Generate a feed with many versions of a few IDs and out-of-order ``received_at`` values."""
    messages = [
        {
            "feed_row": feed_row,
            "received_at": _random_timestamp(rng, [-1, 0, 0, 1, 1, 3]),
            **_random_transaction(rng, rng.choice([60, 4000]), [-1, 0, 0, 0, 1, 30]),
            "narration": rng.choice([None, "", "rent"]),
        }
        for feed_row in rng.sample(range(-1000, 10**6), 600)
    ]
    return messages + rng.choices(messages, k=60) + messages[:1] * 100


def _random_stored_tables(rng: random.Random) -> dict[str, list[dict]]:
    merchant_names = [
        "Shop",
        "UNKNOWN",
        None,
        None,
        "m" * 101,
        *(f"Stall {n}" for n in range(20)),
    ]
    areas = ["North", "", None, None, *(f"Ward {n}" for n in range(6))]
    accounts = ({"account_id": f"A{n}", "customer_id": f"C{n // 2}"} for n in range(60))
    return {
        "stored_customers": [{"customer_id": f"C{n}"} for n in [*range(25), 99]],
        "stored_accounts": [*accounts, {"account_id": "A60", "customer_id": None}],
        "stored_merchants": [
            {
                "merchant_id": 100 - 3 * n,
                "merchant_name": name,
                "merchant_category_code": "5411",
            }
            for n, name in enumerate(merchant_names)
        ],
        "stored_locations": [
            {"location_id": 2 * n, "location_lga": area, "location_state": "UPLAND"}
            for n, area in enumerate(areas)
        ],
        "stored_facts": [
            _with_nulls(rng, _random_fact(rng, n), keep=1) for n in range(0, 1200, 3)
        ],
    }


def _random_fact(rng: random.Random, transaction_number: int) -> dict:
    timestamp = _DST_GAP_TIMESTAMP + timedelta(
        days=rng.choice([0, 0, -rng.randrange(200)])
    )
    return {
        "transaction_id": f"T{transaction_number}",
        "account_id": f"A{rng.choice([0, rng.randrange(65)])}",
        "merchant_id": rng.choice([97, rng.randrange(25, 101, 3)]),
        "location_id": rng.randrange(0, 22, 2),
        "timestamp": timestamp,
        "transaction_date": timestamp.date(),
        "amount_ngn": Decimal(rng.choice(["50.00", "75.25"])),
        "balance_before_ngn": Decimal("1000.00"),
        "balance_after_ngn": Decimal("950.00"),
        "transaction_type": rng.choice(["DEBIT", "CREDIT", "credit"]),
        "channel": rng.choice(["POS", "WEB", "", "MOBILE_BANKING"]),
        "status": "SUCCESS",
        "device_id": "UNKNOWN",
        "fraud_flag": rng.random() < 0.1,
        "tx_year": timestamp.year,
        "tx_quarter": (timestamp.month + 2) // 3,
        "tx_month": timestamp.month,
        "tx_hour": timestamp.hour,
        "day_of_week": timestamp.weekday(),
        "is_weekend": timestamp.weekday() >= 5,
        "balance_integrity_ok": True,
    }


def _with_nulls(rng: random.Random, row: dict, keep: int) -> dict:
    """Randomly set a few values to null, leaving the first ``keep`` columns unchanged."""
    return row | {name: None for name in list(row)[keep:] if rng.random() < 0.02}
