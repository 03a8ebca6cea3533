"""Transaction volume, mix and fraud trends by calendar period and category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    explode,
    expr,
    struct,
    try_divide,
    unix_date,
)

from tallyhouse.functions import measures
from tallyhouse.functions.times import month_start
from tallyhouse.jobs import job
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ranking import medians_of_large_groups
from tallyhouse.plans.datasets import read_clean_rows
from tallyhouse.schemas import CATEGORY_COLUMNS
from tallyhouse.scratch import materialize

_CALENDAR_COLUMNS = ("tx_year", "tx_quarter", "tx_month", "transaction_date")
_MIX_DIMENSIONS = ("transaction_type", "channel", "status")


def roll_up_calendar(clean_df: DataFrame) -> DataFrame:
    """Roll up totals and exact active account counts by day, month, quarter, year and overall."""
    level = "array('day', 'month', 'quarter', 'year', 'all')[bit_count(grouping_id())] AS level"
    # A placeholder row of zeros guarantees a grand total row even when the input is empty.
    zero_row = clean_df.sparkSession.sql(
        "SELECT 0L AS n, 0D AS total_ngn, 0L AS frauds"
    )
    return (
        clean_df.groupBy(*_CALENDAR_COLUMNS, "account_id")
        .agg(measures.row_count(), measures.total_amount(), measures.frauds())
        .unionByName(zero_row, allowMissingColumns=True)
        .rollup(*_CALENDAR_COLUMNS)
        .agg(
            expr(level),
            *measures.sums("n", "total_ngn", "frauds"),
            expr("count(DISTINCT account_id) AS accounts"),
        )
        .where("n > 0 OR level = 'all'")
        .select("level", *_CALENDAR_COLUMNS, "n", "total_ngn", "frauds", "accounts")
    )


def build_mix_cube(clean_df: DataFrame) -> DataFrame:
    """Build a cube of metrics over type, channel and status. A null dimension marks a subtotal."""
    counts_by_amount = materialize(
        clean_df.groupBy(*_MIX_DIMENSIONS, "amount_ngn").agg(
            measures.row_count(),
            measures.frauds(),
            measures.labelled(),
            expr("sum(balance_integrity_ok) AS balanced"),
        )
    )
    totals = counts_by_amount.cube(*_MIX_DIMENSIONS).agg(
        expr("sum(n) AS n"),
        expr("sum(n * amount_ngn) AS total_ngn"),
        expr("try_divide(sum(frauds), sum(labelled)) AS fraud_rate"),
        expr("sum(balanced) / sum(n) AS integrity_rate"),
    )
    exploded_counts = counts_by_amount
    for column in _MIX_DIMENSIONS:
        exploded_counts = exploded_counts.withColumn(
            column, expr(f"explode(array({column}, NULL))")
        )
    medians = medians_of_large_groups(exploded_counts, _MIX_DIMENSIONS, "amount_ngn")
    return null_safe_join(medians, totals, _MIX_DIMENSIONS, "inner").selectExpr(
        *_MIX_DIMENSIONS,
        "n",
        "total_ngn",
        "amount_ngn AS median_ngn",
        "fraud_rate",
        "integrity_rate",
    )


def weekly_profile(clean_df: DataFrame) -> DataFrame:
    """Return volume and fraud rate for all 168 hours of the week, including empty hours."""
    metrics = struct(
        measures.row_count(), measures.total_amount(), measures.fraud_rate()
    )
    return (
        clean_df.groupBy(expr("day_of_week * 24 + tx_hour AS hour"))
        .agg(metrics.alias("figures"))
        .selectExpr(
            "map_from_entries(collect_list(struct(hour, figures))) AS week",
            "sum(figures.n) AS all_rows",
        )
        .selectExpr("*", "explode(sequence(0, 7 * 24 - 1)) AS hour")
        .selectExpr(
            "CAST(hour DIV 24 AS INT) AS day_of_week",
            "hour % 24 AS tx_hour",
            "IF(hour DIV 24 >= 5, 1, 0) AS is_weekend",
            "coalesce(week[hour].n, 0) AS n",
            "coalesce(week[hour].total_ngn, 0) AS total_ngn",
            "coalesce(week[hour].n, 0) / all_rows AS share",
            "week[hour].fraud_rate AS fraud_rate",
        )
    )


def channel_trend(clean_df: DataFrame) -> DataFrame:
    """Return daily counts and rolling 7-day metrics per channel for every date in the period."""
    daily = materialize(
        clean_df.groupBy("channel", unix_date("transaction_date").alias("day")).agg(
            measures.row_count(),
            measures.failed(),
            measures.frauds(),
            measures.labelled(),
        )
    )
    date_range = daily.selectExpr("sequence(min(day), max(day))").scalar()
    date_spine = daily.select("channel").distinct().withColumn("day", date_range)
    # Each channel has exactly one row per day here, so the window partitions stay small.
    window_7d = Window.partitionBy("channel").orderBy("day").rowsBetween(-6, 0)
    n_7d, failed_7d, frauds_7d, labelled_7d = (
        F.sum(c).over(window_7d) for c in ("n", "failed", "frauds", "labelled")
    )
    return (
        date_spine.withColumn("day", explode("day"))
        .join(daily, ["channel", "day"], "left")
        .fillna(0)
        .select(
            "channel",
            date_from_unix_date("day").alias("transaction_date"),
            "n",
            "failed",
            n_7d.alias("n_7d"),
            try_divide(failed_7d, n_7d).alias("failure_rate_7d"),
            try_divide(frauds_7d, labelled_7d).alias("fraud_rate_7d"),
        )
    )


def mix_drift(
    clean_df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Compute the month-over-month population stability index (PSI) of each column.

    For smoothed counts a and b with proportions p and q, the sum of (p - q) ln(p / q) equals the
    sum of (p - q) ln(a / b), because p and q each sum to one. This avoids joining the totals back.
    """
    stack_args = ", ".join(f"'{column}', {column}" for column in columns)
    psi_sql = "sum(a * ln(a / b)) / sum(a) - sum(b * ln(a / b)) / sum(b)"
    return (
        clean_df.groupBy(month_start().alias("seen_in"), *columns)
        .agg(measures.row_count())
        .selectExpr(
            "seen_in",
            "n",
            f"stack({len(columns)}, {stack_args}) AS (column_name, value)",
        )
        .selectExpr(
            "column_name",
            "value",
            "stack(2, seen_in, n, 0L, add_months(seen_in, 1), 0L, n) AS (month, now, before)",
        )
        .groupBy("column_name", "month", "value")
        .agg(*measures.sums("now", "before"))
        .selectExpr("*", "now + 0.5D AS a", "before + 0.5D AS b")
        .groupBy("column_name", "month")
        .agg(
            expr(f"IF(count(*) = 1, 0, greatest({psi_sql}, 0)) AS drift"),
            expr("count_if(before = 0) AS new_values"),
            expr("sum(now) > 0 AND sum(before) > 0 AS comparable"),
        )
        .where("comparable")
        .drop("comparable")
    )


@job
def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up transaction totals and active account counts at every calendar level."""
    return roll_up_calendar(read_clean_rows(spark, data_dir))


@job
def mix_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a type, channel and status cube with exact medians, fraud and balance integrity."""
    return build_mix_cube(read_clean_rows(spark, data_dir))


@job
def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume and fraud by hour of the week, for staffing and maintenance windows."""
    return weekly_profile(read_clean_rows(spark, data_dir))


@job
def daily_channel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's daily volume and failures alongside rolling 7-day metrics."""
    return channel_trend(read_clean_rows(spark, data_dir))


@job
def monthly_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the distributions of type, channel, status and state."""
    return mix_drift(read_clean_rows(spark, data_dir))
