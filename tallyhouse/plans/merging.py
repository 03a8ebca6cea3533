"""Incremental updates of an existing warehouse from the change feed.

Every step either inserts missing rows or upserts by key, and dimensions are written before facts.
A merge is therefore idempotent and can be rerun after an interruption at any point.
"""

from collections.abc import Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from tallyhouse.jobs import job
from tallyhouse.operators import changes, star
from tallyhouse.operators.joins import upsert, semi_join
from tallyhouse.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    FACTS,
    LOCATIONS,
    MERCHANTS,
    TableSpec,
)
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import read_feed, read_stored
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.tables import SavedTable
from tallyhouse.sources.warehouse import Warehouse


def add_members(
    seen: Mapping[TableSpec, DataFrame], warehouse: Warehouse, dimension: TableSpec
) -> DataFrame:
    """Append the new members in ``seen`` to the dimension, and return the full dimension."""
    table = warehouse[dimension]
    table.append(
        star.build_dimension_rows(seen[dimension], dimension, known=table.read())
    )
    return table.read()


@scratch_scope()
def merge_feed(feed: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the feed: insert new facts and rewrite only the files that contain corrected ones."""
    accepted_df = changes.accepted(feed)
    merge_dimension = partial(
        add_members, star.sightings(accepted_df, order="feed_row"), warehouse
    )
    merchants_df, locations_df, *_ = run_concurrently(
        warehouse.spark,
        [
            lambda: star.deduplicate_dimension(merge_dimension(MERCHANTS), MERCHANTS),
            lambda: star.deduplicate_dimension(merge_dimension(LOCATIONS), LOCATIONS),
            lambda: (merge_dimension(CUSTOMERS), merge_dimension(ACCOUNTS)),
            lambda: warehouse.feed_quarantine.upsert(
                changes.get_rejected_messages(feed)
            ),
        ],
    )
    warehouse[FACTS].upsert(
        star.build_fact_rows(
            changes.get_latest_versions(accepted_df), merchants_df, locations_df
        )
    )


def refresh_daily_summary(
    summary: SavedTable,
    change_log: SavedTable,
    facts_df: DataFrame,
    updates_df: DataFrame,
) -> None:
    """Incrementally update the summary of ``facts_df`` with the deltas from ``updates_df``.

    The facts are read-only and scanned once. Each update is first written to ``change_log`` with
    the row it replaces, so the next refresh completes an interrupted one exactly once.
    """

    def apply_pending_deltas() -> None:
        if (batch_id := change_log.last_batch()) != summary.last_batch():
            deltas_df = changes.compute_summary_deltas(
                change_log.read().where(col("batch") == batch_id)
            )
            summary.accumulate(
                deltas_df, changes.add_up_summary, batch_id, expr("n = 0")
            )

    apply_pending_deltas()
    current_df = semi_join(facts_df, updates_df, [FACTS.key])
    if change_log.exists():
        prior_updates_df = semi_join(
            change_log.read().select(facts_df.columns), updates_df, [FACTS.key]
        )
        current_df = upsert(current_df, prior_updates_df, [FACTS.key])
    preimage_df = current_df.select(
        FACTS.key, struct(*facts_df.columns).alias("replaced")
    )
    batch_id = uuid4().hex
    log_entries_df = updates_df.join(preimage_df, FACTS.key, "left").withColumn(
        "batch", lit(batch_id)
    )
    change_log.upsert(log_entries_df, batch_id)
    apply_pending_deltas()


def _get_or_init_dimension(
    warehouse: Warehouse, data_dir: str, dimension: TableSpec
) -> DataFrame:
    """Return the pre-merge dimension, initializing it from the stored one on the first run."""
    table = warehouse[dimension]
    if table.exists():
        return table.read()
    return table.replace(read_stored(warehouse.spark, data_dir, dimension))


@job
def feed_latest_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each transaction's latest loadable version and quarantine rejected feed messages."""
    feed = read_feed(spark, data_dir)
    Outputs(spark, output_dir).warehouse().feed_quarantine.upsert(
        changes.get_rejected_messages(feed)
    )
    return changes.get_latest_versions_with_counts(
        changes.accepted(feed).drop("narration")
    )


@job
@scratch_scope()
def surrogate_key_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the feed's new merchants and locations, preserving existing surrogate keys."""
    warehouse = Outputs(spark, output_dir).warehouse()
    accepted_df = changes.accepted(read_feed(spark, data_dir))
    occurrences = star.sightings(accepted_df, [MERCHANTS, LOCATIONS], "feed_row")

    def merge_dimension(label: str, dimension: TableSpec) -> DataFrame:
        existing_df = _get_or_init_dimension(warehouse, data_dir, dimension)
        merged_df = add_members(occurrences, warehouse, dimension).toDF(
            "member_id", "name", "detail"
        )
        is_new = col("member_id") > star.max_surrogate_key(existing_df, dimension)
        return merged_df.select(
            lit(label).alias("dimension"), "*", is_new.alias("is_new")
        )

    merges = [
        partial(merge_dimension, "merchant", MERCHANTS),
        partial(merge_dimension, "location", LOCATIONS),
    ]
    merchants_df, locations_df = run_concurrently(spark, merges)
    return merchants_df.union(locations_df)


@job
def account_dimension_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the feed's new customers and accounts, and count non-owner customers per account."""
    warehouse = Outputs(spark, output_dir).warehouse()
    accepted_df = changes.accepted(read_feed(spark, data_dir))
    occurrences, existing_customers_df, existing_accounts_df = run_concurrently(
        spark,
        [
            partial(star.sightings, accepted_df, [CUSTOMERS, ACCOUNTS], "feed_row"),
            partial(_get_or_init_dimension, warehouse, data_dir, CUSTOMERS),
            partial(_get_or_init_dimension, warehouse, data_dir, ACCOUNTS),
        ],
    )
    add_members(occurrences, warehouse, CUSTOMERS)
    accounts_df = add_members(occurrences, warehouse, ACCOUNTS)
    new_customers_df = star.build_dimension_rows(
        occurrences[CUSTOMERS], CUSTOMERS, known=existing_customers_df
    )
    return changes.build_account_log(
        existing_accounts_df, accounts_df, occurrences[ACCOUNTS], new_customers_df
    )


@job
def fact_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the stored warehouse instead of rebuilding it; return all facts."""
    warehouse = Outputs(spark, output_dir).warehouse().start_from_export(data_dir)
    merge_feed(read_feed(spark, data_dir), warehouse)
    return warehouse[FACTS].read()


@job
def fact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge: which facts the feed would insert or update, and in which columns."""
    latest_df = changes.get_latest_versions(
        changes.accepted(read_feed(spark, data_dir))
    )
    return changes.build_change_log(latest_df, read_stored(spark, data_dir, FACTS))


@job
@scratch_scope()
def daily_summary_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the summary by day and channel with late-arriving and corrected transactions."""
    outputs = Outputs(spark, output_dir)
    summary = outputs.table("daily_summary", changes.SUMMARY_KEY)
    change_log = outputs.table("daily_summary_versions", [FACTS.key])
    columns = [FACTS.key, *changes.SUMMARY_KEY, "amount_ngn", "fraud_flag"]

    facts_df = read_stored(spark, data_dir, FACTS).select(columns)
    if not summary.exists():
        summary.replace(changes.daily_summary(facts_df))

    latest_df = changes.get_latest_versions(
        changes.accepted(read_feed(spark, data_dir))
    )
    updates_df = materialize(star.with_warehouse_types(latest_df).select(columns))
    refresh_daily_summary(summary, change_log, facts_df, updates_df)
    return summary.read()
