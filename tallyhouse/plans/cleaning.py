"""Jobs that build the clean snapshot and audit the rows dropped during cleaning."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import DAY_FIRST
from tallyhouse.jobs import job
from tallyhouse.operators import cleaning
from tallyhouse.operators.cleaning import (
    EXTRACT_RULES,
    FEED_RULES,
    LENIENT_RULES,
    CleaningRules,
)
from tallyhouse.operators.joins import anti_join_history
from tallyhouse.scratch import scratch_scope
from tallyhouse.session import map_concurrently
from tallyhouse.sources.inputs import read_extracts, read_feed, read_raw
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.tables import SavedTable

CLEAN_SNAPSHOT = "transactions_clean.parquet"
CLEANING_AUDIT = "cleaning_audit"


def save_clean_snapshot(
    raw_df: DataFrame, outputs: Outputs, rules: CleaningRules = EXTRACT_RULES
) -> DataFrame:
    """Overwrite the clean snapshot and write an audit of the dropped rows.

    The audit is written first, so a published snapshot always has its audit.
    """
    snapshot = outputs.table(CLEAN_SNAPSHOT)
    staged = snapshot.draft(cleaning.clean(raw_df, rules))
    outputs.table(CLEANING_AUDIT).replace(cleaning.audit(raw_df, staged.rows, rules))
    snapshot.publish(staged)
    return snapshot.read()


def append_new_transactions(feed_df: DataFrame, snapshot: SavedTable) -> None:
    """Append the first valid feed record for each transaction not already in the snapshot."""
    clean_df = cleaning.clean(feed_df, FEED_RULES)
    snapshot.append(anti_join_history(clean_df, snapshot.read(), ["transaction_id"]))


@job
def clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, deduplicate, normalise and enrich the extract, and save the clean snapshot."""
    return save_clean_snapshot(read_raw(spark, data_dir), Outputs(spark, output_dir))


@job
def clean_keeping_missing_amounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean both extracts, keeping missing amounts if the extract has no zero or negative amounts.

    Each extract is evaluated independently and gets its own directory for its snapshot and audit.
    """
    extracts = read_extracts(spark, data_dir)
    base_dir = Outputs(spark, output_dir).folder

    def clean_and_save(name: str) -> DataFrame:
        clean_df = save_clean_snapshot(
            extracts[name], Outputs(spark, f"{base_dir}/{name}"), LENIENT_RULES
        )
        return clean_df.selectExpr(f"'{name}' AS source_table", "*")

    snapshot_dfs = map_concurrently(spark, clean_and_save, extracts).values()
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), snapshot_dfs)


@job
def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each cleaning rule; dropped and kept rows sum to the input count."""
    raw_df = read_raw(spark, data_dir)
    return cleaning.audit(
        raw_df, cleaning.filter_valid_rows(raw_df).select("transaction_id").distinct()
    )


@job
@scratch_scope()
def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save every rejected row with its rejection reason, so it can be repaired and replayed."""
    rejected_df = cleaning.get_rejected_rows(read_raw(spark, data_dir))
    return Outputs(spark, output_dir).table("rejected_rows").replace(rejected_df)


@job
def second_format_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows that day-first timestamp parsing would recover, and those they'd supersede."""
    return cleaning.find_recoverable_rows(read_raw(spark, data_dir), DAY_FIRST)


@job
def clean_snapshot_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the feed's new transactions and columns to the clean snapshot without rewriting it."""
    snapshot = Outputs(spark, output_dir).table(CLEAN_SNAPSHOT)
    if not snapshot.exists():
        snapshot.replace(cleaning.clean(read_raw(spark, data_dir)))
    append_new_transactions(read_feed(spark, data_dir), snapshot)
    return snapshot.read()
