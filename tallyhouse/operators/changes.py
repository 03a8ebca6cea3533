"""Change feed processing: validate messages, select the latest versions and compute deltas.

Unlike in the extract, a repeated transaction id in the feed is a newer version, not a duplicate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count_distinct, desc, expr, lit, struct

from tallyhouse.functions import measures
from tallyhouse.functions.money import money_total
from tallyhouse.operators import cleaning, constraints, star
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.schemas import MONEY_TOTAL

SUMMARY_KEY = ("transaction_date", "channel")

_COMPARED_COLUMNS = (
    "account_id",
    "amount_ngn",
    "balance_after_ngn",
    "balance_before_ngn",
    "channel",
    "device_id",
    "fraud_flag",
    "status",
    "timestamp",
    "transaction_type",
)


def accepted(feed_df: DataFrame) -> DataFrame:
    """Return cleaned, valid messages that meet the warehouse constraints, without deduplicating."""
    return constraints.filter_loadable(
        cleaning.enrich(cleaning.filter_valid_rows(feed_df))
    )


def get_rejected_messages(feed_df: DataFrame) -> DataFrame:
    """Return the distinct rejected messages as received, with the rejection ``reason``."""
    received_df = feed_df.withColumns(
        {"received": struct(*feed_df.columns), "fault": cleaning.fault(feed_df)}
    )
    clean_df = cleaning.enrich(
        received_df.withColumn("timestamp", cleaning.parse_timestamp(feed_df))
    )
    reason = coalesce("fault", constraints.broken_rules()).alias("reason")
    return clean_df.select("received.*", reason).where("reason != ''").distinct()


def get_latest_versions(messages_df: DataFrame) -> DataFrame:
    """Return the latest message for each transaction by feed order, regardless of timestamp."""
    return first_per_key(messages_df, ["transaction_id"], desc("feed_row"))


def get_latest_versions_with_counts(messages_df: DataFrame) -> DataFrame:
    """Like ``get_latest_versions``, with the distinct message count in ``versions``."""
    counts_df = messages_df.groupBy("transaction_id").agg(
        count_distinct("feed_row").alias("versions")
    )
    latest_df = get_latest_versions(messages_df).join(counts_df, "transaction_id")
    return latest_df.select(*messages_df.columns, "versions")


def differing_columns(columns: Sequence[str], struct_col: str) -> Column:
    """Return the comma-separated names of columns that differ from the fields of ``struct_col``."""
    name_exprs = ", ".join(
        f"IF({name} <=> {struct_col}.{name}, NULL, '{name}')" for name in columns
    )
    return expr(f"concat_ws(',', {name_exprs})")


def build_change_log(versions_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Classify each latest version as a fact insert, update or no-op, and report what changed."""
    stored_df = facts_df.select(
        "transaction_id", struct(*_COMPARED_COLUMNS).alias("stored")
    )
    action = "IF(stored IS NULL, 'insert', IF(differing = '', 'none', 'update'))"
    return (
        star.with_warehouse_types(versions_df)
        .join(stored_df, "transaction_id", "left")
        .withColumn("differing", differing_columns(_COMPARED_COLUMNS, "stored"))
        .select(
            "transaction_id",
            "feed_row",
            expr(action).alias("action"),
            expr("IF(stored IS NULL, '', differing) AS changed_columns"),
            expr("amount_ngn - coalesce(stored.amount_ngn, 0)")
            .cast(MONEY_TOTAL)
            .alias("amount_change_ngn"),
        )
    )


def build_account_log(
    before_df: DataFrame,
    after_df: DataFrame,
    feed_pairs_df: DataFrame,
    new_customers_df: DataFrame,
) -> DataFrame:
    """Flag new accounts and owners after a merge, and count each account's non-owner customers.

    ``feed_pairs_df`` holds the distinct (account, customer) pairs in the feed.
    """
    owners_df = after_df.withColumnRenamed("customer_id", "owner")
    non_owner_counts_df = (
        lookup(feed_pairs_df, owners_df, ["account_id"], spread_by="customer_id")
        .groupBy("account_id")
        .agg(expr("count_if(NOT customer_id <=> owner) AS others"))
    )
    flagged_df = new_customers_df.withColumn("customer_is_new", lit(True))
    return (
        lookup(after_df, flagged_df, ["customer_id"], spread_by="account_id")
        .join(
            before_df.selectExpr("account_id", "true AS was_stored"),
            "account_id",
            "left",
        )
        .join(non_owner_counts_df, "account_id", "left")
        .selectExpr(
            "account_id",
            "customer_id",
            "was_stored IS NULL AS is_new",
            "customer_is_new IS NOT NULL AS customer_is_new",
            "coalesce(others, 0) AS other_customers",
        )
    )


def daily_summary(facts_df: DataFrame) -> DataFrame:
    return facts_df.groupBy(*SUMMARY_KEY).agg(
        measures.row_count(),
        money_total("amount_ngn").alias("total_ngn"),
        measures.frauds(),
    )


def compute_summary_deltas(versions_df: DataFrame) -> DataFrame:
    """Compute the net change per summary group: new versions minus the ``replaced`` facts."""
    replaced_df = daily_summary(
        versions_df.where("replaced IS NOT NULL").select("replaced.*")
    )
    retractions_df = replaced_df.selectExpr(*SUMMARY_KEY, "-n", "-total_ngn", "-frauds")
    deltas_df = add_up_summary(daily_summary(versions_df).union(retractions_df))
    return deltas_df.where("n != 0 OR total_ngn != 0 OR frauds != 0")


def add_up_summary(parts: DataFrame) -> DataFrame:
    row_count, fraud_count = measures.sums("n", "frauds")
    return parts.groupBy(*SUMMARY_KEY).agg(
        row_count, money_total("total_ngn").alias("total_ngn"), fraud_count
    )
