"""Rolling 1-hour and 24-hour account activity for each transaction.

Each window includes the transaction's own timestamp and excludes the timestamp exactly 1 hour or
24 hours earlier.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.jobs import job
from tallyhouse.operators.histories import Histories
from tallyhouse.operators.skew import spread
from tallyhouse.operators.timeline import TIME_ORDER, Timeline, highest, nearest, total
from tallyhouse.plans.datasets import read_ledger_rows

HOT_ACCOUNT_THRESHOLD = 1000

# Expand each transaction into timestamped deltas to its account's running totals. The step names
# sort so that all entries and exits at a timestamp are applied before the totals are read.
_EVENTS = """
    stack(4,
        timestamp,                     'enter',     1,  1, opens,   amount_ngn, NULL,
        timestamp + INTERVAL 1 HOUR,   'exit 1h',  -1,  0, 0,       NULL,       NULL,
        timestamp + INTERVAL 24 HOURS, 'exit 24h',  0, -1, -closes, amount_ngn, NULL,
        timestamp,                     'read',      0,  0, 0,       NULL,       transaction_id
    ) AS (instant, step, in_hour, in_day, channels, amount, transaction_id)
"""


def compute_rolling_activity(
    ledger: DataFrame | Histories, hot_threshold: int = HOT_ACCOUNT_THRESHOLD
) -> DataFrame:
    """Compute rolling counts, total and maximum amount, and distinct channels per transaction.

    Spark recomputes a sliding frame for every row. That is cheapest for typical accounts but
    quadratic, so hot accounts with at least ``hot_threshold`` rows use a linear-time sweep instead.
    A ``Histories`` input keyed by account already has its hot accounts split out.
    """
    rows = ledger.select(
        "transaction_id", "account_id", "channel", "amount_ngn", *TIME_ORDER
    )
    if not isinstance(rows, Histories):
        rows = Histories.save(rows, ["account_id"], TIME_ORDER, hot_threshold)
    non_hot_metrics = _aggregate_with_sliding_windows(rows.ordinary, rows.size)
    if not rows.busy_size:
        return non_hot_metrics
    return non_hot_metrics.unionByName(_aggregate_with_running_sums(rows.only_busy()))


def _aggregate_with_sliding_windows(df: DataFrame, size: int) -> DataFrame:
    def window_spec(hours: int) -> str:
        lookback = f"INTERVAL '{hours - 1}:59:59.999999' HOUR TO SECOND"
        return (
            f"(PARTITION BY account_id ORDER BY timestamp RANGE {lookback} PRECEDING)"
        )

    return spread(df, size, ["account_id"]).selectExpr(
        "transaction_id",
        "account_id",
        f"count(*) OVER {window_spec(1)} AS n_1h",
        f"count(*) OVER {window_spec(24)} AS n_24h",
        f"sum(amount_ngn) OVER {window_spec(24)} AS total_24h_ngn",
        f"max(amount_ngn) OVER {window_spec(24)} AS max_24h_ngn",
        f"bigint(size(collect_set(channel) OVER {window_spec(24)})) AS channels_24h",
    )


def _aggregate_with_running_sums(histories: Histories) -> DataFrame:
    """Compute rolling metrics as running sums over each account's window entry and exit events.

    A channel is counted from the entry of the first row in a session until the exit of the last.
    A maximum can't be updated by subtraction, so it is taken over the rows that entered earlier
    the same day or will exit later that day. Together, these are exactly the last 24 hours.
    """
    events = (
        Timeline(histories, ["account_id"])
        .before(earlier=nearest("timestamp").per("channel"))
        .after(later=nearest("timestamp").per("channel"))
        .rows()
        .selectExpr(
            "*",
            "IF(timestamp - earlier < INTERVAL 24 HOURS, 0, 1) AS opens",
            "IF(later - timestamp < INTERVAL 24 HOURS, 0, 1) AS closes",
        )
        .selectExpr("account_id", "source_row", _EVENTS)
    )
    day_sql = "unix_date(to_date(instant))"
    max_sql = (
        f"greatest(entered.amount, IF(exiting.day = -{day_sql}, exiting.amount, NULL))"
    )
    return (
        Timeline(events, ["account_id"], ["instant", "step", "source_row"])
        .before(
            n_1h=total("in_hour"),
            n_24h=total("in_day"),
            spent=total(expr("IF(in_day = 1, amount, -amount)")),
            channels_24h=total("channels"),
            entered=highest(
                expr(f"IF(in_day = 1, struct({day_sql} AS day, amount), NULL)")
            ),
        )
        .after(
            exiting=highest(
                expr(f"IF(in_day = -1, struct(-{day_sql} AS day, amount), NULL)")
            )
        )
        .rows()
        .where("step = 'read'")
        .selectExpr(
            "transaction_id",
            "account_id",
            "n_1h",
            "n_24h",
            "CAST(spent AS DECIMAL(24, 2)) AS total_24h_ngn",
            f"{max_sql} AS max_24h_ngn",
            "channels_24h",
        )
    )


@job
def account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 1-hour and 24-hour account activity for every transaction."""
    return compute_rolling_activity(read_ledger_rows(spark, data_dir))
