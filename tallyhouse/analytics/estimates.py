"""Approximate aggregations that use sketches and samples to trade accuracy for memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from tallyhouse.functions import measures
from tallyhouse.functions.times import month_start
from tallyhouse.jobs import job
from tallyhouse.operators.sampling import SAMPLE_FRACTION, SEED, bernoulli_sample
from tallyhouse.plans.datasets import read_clean_rows
from tallyhouse.sources.outputs import Outputs

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14
# A percentile's rank error is at most the group's row count divided by this value.
_PERCENTILE_ACCURACY = 10_000
# With this many counters, a merchant's count is off by less than 0.03% of the month's rows.
_TRACKED_MERCHANTS = 10_000


def build_daily_customer_sketches(clean_df: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of customer ids for each day and channel."""
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), _SKETCH_BITS).alias("sketch")
    return (
        clean_df.where("customer_id IS NOT NULL")
        .groupBy("transaction_date", "channel")
        .agg(measures.row_count(), sketch)
    )


def estimate_active_customers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct customers by month and channel, with all subtotals, from daily sketches."""
    customer_count = hll_sketch_estimate(hll_union_agg("sketch")).alias("customers")
    with_month_df = sketches_df.withColumn("month", month_start())
    agg_exprs = (expr("coalesce(sum(n), 0) AS n"), customer_count)
    group_cols = ["month", "channel"]
    subtotals = with_month_df.groupingSets(
        [group_cols, ["month"], ["channel"]], *group_cols
    )
    # Unlike a cube, a global aggregate returns the grand total row even for empty input.
    return subtotals.agg(*agg_exprs).unionByName(
        with_month_df.agg(*agg_exprs), allowMissingColumns=True
    )


def estimate_amount_percentiles(
    clean_df: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate amount percentiles per channel and transaction type, without interpolation."""
    amounts = percentile_approx(
        "amount_ngn", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    amount_by_percentile = map_from_arrays(lit(list(percentiles)), "amounts")
    return (
        clean_df.groupBy("channel", "transaction_type")
        .agg(measures.row_count(), amounts.alias("amounts"))
        .select("*", explode(amount_by_percentile).alias("percent", "amount_ngn"))
        .select("channel", "transaction_type", "percent", "n", "amount_ngn")
    )


def find_frequent_merchants(clean_df: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all merchants with at least ``min_share`` of a month's transactions.

    Counts are approximate, so merchants slightly below that share may also be returned.
    """
    threshold = 0.9 * min_share
    top_k_expr = f"approx_top_k(merchant_name, {int(2 / threshold)}, {_TRACKED_MERCHANTS}) AS leaders"
    return (
        clean_df.where("merchant_name IS NOT NULL")
        .groupBy(month_start().alias("month"))
        .agg(expr(top_k_expr), expr("count(*) AS month_rows"))
        .selectExpr("month", "inline(leaders) AS (merchant_name, n)", "month_rows")
        .where(f"n >= {threshold}D * month_rows")
    )


def estimate_channel_metrics(
    clean_df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Estimate each channel's row count and fraud rate (with its standard error) from a sample.

    Sampling is keyed on ``transaction_id``, so duplicates are kept or dropped together and Spark
    can apply the sample filter before deduplication.
    """
    return (
        bernoulli_sample(clean_df, fraction, seed, key="transaction_id")
        .groupBy("channel")
        .agg(measures.row_count(), measures.labelled(), measures.fraud_rate())
        .selectExpr(
            "channel",
            "n AS sampled",
            "labelled",
            f"CAST(round(n / {fraction}D) AS BIGINT) AS est_rows",
            "fraud_rate AS est_fraud_rate",
            "sqrt(try_divide(fraud_rate * (1 - fraud_rate), labelled)) AS standard_error",
        )
    )


@job
def approx_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save small daily sketches and estimate active customers by month and channel from them."""
    sketches_df = build_daily_customer_sketches(read_clean_rows(spark, data_dir))
    return estimate_active_customers(
        Outputs(spark, output_dir).table("customer_sketches").replace(sketches_df)
    )


@job
def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per channel and type, for limits and alert thresholds."""
    return estimate_amount_percentiles(read_clean_rows(spark, data_dir))


@job
def approx_frequent_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's most frequent merchants without counting the long tail."""
    return find_frequent_merchants(read_clean_rows(spark, data_dir))


@job
def sample_report_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the channel mix and fraud rates from a 10% sample, with standard errors."""
    return estimate_channel_metrics(read_clean_rows(spark, data_dir))
