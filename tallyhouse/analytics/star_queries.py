"""Star schema queries on the warehouse tables. Foreign keys may be null or orphaned."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr, lit

from tallyhouse.functions import measures
from tallyhouse.functions.money import money_total
from tallyhouse.jobs import job
from tallyhouse.operators.joins import lookup, lookup_each
from tallyhouse.schemas import ACCOUNTS, CUSTOMERS, FACTS
from tallyhouse.sources.inputs import read_stored


def monthly_volume(
    facts: DataFrame, accounts: DataFrame, merchants: DataFrame, locations: DataFrame
) -> DataFrame:
    """Aggregate all fact rows by month, state and merchant category."""
    dimensions = [
        (locations.select("location_id", "location_state"), ["location_id"]),
        (merchants.select("merchant_id", "merchant_category_code"), ["merchant_id"]),
        (accounts, ["account_id"]),
    ]
    return (
        lookup_each(facts, dimensions, spread_by="transaction_id")
        .groupBy("tx_year", "tx_month", "location_state", "merchant_category_code")
        .agg(
            measures.row_count(),
            money_total("amount_ngn").alias("total_ngn"),
            count_distinct("customer_id").alias("customers"),
            measures.frauds(),
        )
    )


def profile_customers(
    customers: DataFrame, accounts: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return one row per customer, active or not, aggregated across all their accounts."""
    account_activity = (
        facts.groupBy("account_id", "channel")
        .agg(
            measures.row_count(),
            expr("sum(IF(transaction_type = 'CREDIT', amount_ngn, NULL)) AS credit"),
            expr("sum(IF(transaction_type = 'CREDIT', NULL, amount_ngn)) AS debit"),
            expr("min(timestamp) AS first_at"),
            expr("max(timestamp) AS last_at"),
        )
        .join(accounts, "account_id")
    )
    time_bounds = expr("min(first_at) AS first_at"), expr("max(last_at) AS last_at")
    customer_activity = account_activity.groupBy("customer_id", "channel").agg(
        *measures.sums("n", "credit", "debit"), *time_bounds
    )
    customer_facts = lookup(facts, accounts, ["account_id"], spread_by="transaction_id")
    customer_merchants = customer_facts.select("customer_id", "merchant_id").distinct()

    # Union the four inputs, each populating its own columns, so one aggregation covers them all.
    combined = customers.withColumn("is_listed", lit(True))
    for df in (accounts, customer_merchants, customer_activity):
        combined = combined.unionByName(df, allowMissingColumns=True)
    return (
        combined.groupBy("customer_id")
        .agg(
            expr("any(is_listed) AS is_listed"),
            expr("count(account_id) AS accounts"),
            expr("coalesce(sum(n), 0) AS n"),
            money_total("credit").alias("credit_ngn"),
            money_total("debit").alias("debit_ngn"),
            expr("count(merchant_id) AS merchants"),
            *time_bounds,
            expr(
                "min_by(channel, nvl2(channel, struct(-n, channel), NULL)) AS main_channel"
            ),
        )
        .where("is_listed")
        .drop("is_listed")
    )


@job
def star_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, customers and fraud from the warehouse by month, state and category."""
    return monthly_volume(
        *(read_stored(spark, data_dir, t) for t in (FACTS, *FACTS.parents))
    )


@job
def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer in the warehouse across all their accounts."""
    tables = (
        read_stored(spark, data_dir, table) for table in (CUSTOMERS, ACCOUNTS, FACTS)
    )
    return profile_customers(*tables)
