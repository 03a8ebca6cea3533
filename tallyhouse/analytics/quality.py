"""Data quality issues masked by cleaning: conflicting duplicates, id variants and late data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct, to_date, upper

from tallyhouse.functions import measures
from tallyhouse.functions.text import strip_whitespace
from tallyhouse.functions.times import seconds_between
from tallyhouse.jobs import job
from tallyhouse.operators import cleaning
from tallyhouse.operators.changes import differing_columns
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.timeline import Timeline, lowest
from tallyhouse.plans.datasets import read_clean_rows
from tallyhouse.schemas import SOURCE
from tallyhouse.scratch import materialize
from tallyhouse.sources.inputs import read_feed, read_raw

# Inclusive upper bound of each delay bucket, in seconds.
_DELAY_BUCKETS = {"within_a_minute": 60, "within_an_hour": 3600, "within_a_day": 86_400}


def find_conflicting_duplicates(raw_df: DataFrame) -> DataFrame:
    """Find dropped duplicates that still differ from the retained row after normalisation.

    Each result row lists the columns that differ.
    """
    compare_cols = sorted(set(SOURCE.fieldNames()) - {"transaction_id"})
    enriched_df = cleaning.enrich(cleaning.filter_valid_rows(raw_df))
    retained_keys_df = cleaning.find_duplicate_ids(raw_df).selectExpr(
        "kept_row AS source_row"
    )
    retained_df = materialize(
        enriched_df.join(retained_keys_df, "source_row").select(
            "transaction_id",
            expr("source_row AS kept_row"),
            struct(*compare_cols).alias("kept"),
        )
    )
    return (
        lookup(enriched_df, retained_df, ["transaction_id"], spread_by="source_row")
        .where("source_row > kept_row")
        .withColumn("differing_columns", differing_columns(compare_cols, "kept"))
        .where("differing_columns != ''")
        .select("transaction_id", "source_row", "kept_row", "differing_columns")
    )


def find_id_variants(
    clean_df: DataFrame,
    id_cols: Sequence[str] = ("account_id", "customer_id", "device_id"),
) -> DataFrame:
    """Map id variants that differ only in case or padding to their most frequent spelling."""
    stack_args = ", ".join(f"'{column}', {column}" for column in id_cols)
    spellings_df = (
        clean_df.selectExpr(
            f"stack({len(id_cols)}, {stack_args}) AS (column_name, spelling)"
        )
        .dropna()
        .groupBy("column_name", "spelling")
        .agg(measures.row_count())
        .withColumn("plain", upper(strip_whitespace("spelling")))
    )
    return (
        Timeline(spellings_df, ["column_name", "plain"], ["spelling"])
        .overall(usual=lowest(expr("struct(-n AS rank, spelling)")))
        .rows()
        .where("spelling != usual.spelling")
        .selectExpr("column_name", "spelling", "n", "usual.spelling AS usual_spelling")
    )


def daily_ingestion_delays(feed_df: DataFrame) -> DataFrame:
    """Count valid messages per arrival date, bucketed by the delay from event time to arrival."""
    bucket_counts = [expr("count_if(delay < 0) AS ahead")]
    lower_bound_expr = "delay >= 0"
    for bucket, upper_bound in _DELAY_BUCKETS.items():
        bucket_counts.append(
            expr(f"count_if({lower_bound_expr} AND delay <= {upper_bound}) AS {bucket}")
        )
        lower_bound_expr = f"delay > {upper_bound}"
    return (
        cleaning.filter_valid_rows(feed_df)
        .select("feed_row", "received_at", "timestamp")
        .distinct()
        .withColumn("delay", seconds_between("timestamp", "received_at"))
        .groupBy(to_date("received_at").alias("received_on"))
        .agg(
            measures.row_count(),
            *bucket_counts,
            expr(f"count_if({lower_bound_expr}) AS later"),
            expr("max(delay) AS longest_seconds"),
        )
    )


@job
def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List corrections that are lost because deduplication keeps a transaction's first row."""
    return find_conflicting_duplicates(read_raw(spark, data_dir))


@job
def identifier_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account, customer and device ids with inconsistent case or padding."""
    return find_id_variants(read_clean_rows(spark, data_dir))


@job
def feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily feed ingestion delays, to help evaluate the streaming late-data threshold."""
    return daily_ingestion_delays(read_feed(spark, data_dir))
