"""Account and customer lifecycle analysis: ownership history, dormancy and retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    sequence,
    when,
)

from tallyhouse.functions.times import month_index, month_start
from tallyhouse.jobs import job
from tallyhouse.operators.timeline import TIME_ORDER, Timeline, count, nearest
from tallyhouse.plans.datasets import read_clean_rows
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.sources.outputs import Outputs


def build_ownership_history(clean_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of account ownership.

    Each version covers consecutive transactions by one customer on an account. The current version
    has a null ``valid_to``.
    """
    usage_df = clean_df.select("account_id", "customer_id", *TIME_ORDER).dropna()
    owner_changes_df = (
        Timeline(usage_df, ["account_id"])
        .before(previous_customer=nearest("customer_id"), earlier_rows=count())
        .overall(all_rows=count())
        .rows()
        .where("NOT customer_id <=> previous_customer")
        .selectExpr(
            *usage_df.columns, "all_rows - coalesce(earlier_rows, 0) AS rows_left"
        )
    )
    return (
        Timeline(owner_changes_df, ["account_id"])
        .before(earlier_runs=count())
        .after(valid_to=nearest("timestamp"), rows_left_then=nearest("rows_left"))
        .rows()
        .selectExpr(
            "account_id",
            "coalesce(earlier_runs, 0) + 1 AS version",
            "customer_id",
            "timestamp AS valid_from",
            "valid_to",
            "rows_left - coalesce(rows_left_then, 0) AS n",
        )
    )


def find_inactive_periods(clean_df: DataFrame, min_days: int = 90) -> DataFrame:
    """Find account activity gaps of at least ``min_days``, including those ongoing at end of data."""
    active_days_df = materialize(
        clean_df.selectExpr("account_id", "transaction_date AS last_active").distinct()
    )
    # There is at most one row per account and day here, so window partitions stay small.
    next_active_date = lead("last_active").over(
        Window.partitionBy("account_id").orderBy("last_active")
    )
    max_date = active_days_df.select(F.max("last_active")).scalar()
    return (
        active_days_df.where("account_id IS NOT NULL")
        .withColumn("woke_on", next_active_date)
        .withColumn(
            "silent_days", datediff(coalesce("woke_on", max_date), "last_active")
        )
        .where(col("silent_days") >= min_days)
    )


def cohort_retention(clean_df: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first active month."""
    # There is at most one row per customer and month. Null customer ids only extend the calendar.
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    months_since = month_index("month") - month_index("cohort_month")
    activity_df = materialize(
        clean_df.select("customer_id", month_start().alias("month"))
        .distinct()
        .withColumn("cohort_month", when(isnotnull("customer_id"), first_month))
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active"))
    )
    calendar_df = (
        activity_df.where("month = cohort_month")
        .withColumn("month", activity_df.select(F.max("month")).scalar())
        .select(
            "cohort_month",
            explode(sequence(lit(0), months_since)).alias("months_since"),
            col("active").alias("cohort_size"),
        )
    )
    active_counts_df = activity_df.select(
        "cohort_month", months_since.alias("months_since"), "active"
    )
    return (
        calendar_df.join(active_counts_df, ["cohort_month", "months_since"], "left")
        .fillna(0, "active")
        .withColumn("retention", expr("active / cohort_size"))
    )


@job
@scratch_scope()
def account_owner_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each account's ownership history, since the account dimension stores only one owner."""
    history_df = build_ownership_history(read_clean_rows(spark, data_dir))
    return Outputs(spark, output_dir).table("account_owner_history").replace(history_df)


@job
def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account's inactive periods of 90 days or more, whether ended or ongoing."""
    return find_inactive_periods(read_clean_rows(spark, data_dir))


@job
def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention over time for each monthly cohort of new customers."""
    return cohort_retention(read_clean_rows(spark, data_dir))
