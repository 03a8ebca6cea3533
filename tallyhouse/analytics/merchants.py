"""Merchant rankings and spelling variants."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lower

from tallyhouse.functions import measures
from tallyhouse.functions.text import is_known, strip_whitespace
from tallyhouse.functions.times import month_start
from tallyhouse.jobs import job
from tallyhouse.operators.ranking import top_per_key
from tallyhouse.operators.reports import TOP_N
from tallyhouse.operators.spelling import find_one_edit_pairs
from tallyhouse.plans.datasets import read_clean_rows
from tallyhouse.scratch import materialize


def get_top_merchants(clean_df: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the top merchants by transaction count per state and month, with their share."""
    group_cols = ["location_state", "month"]
    counts_df = (
        clean_df.where("merchant_name IS NOT NULL")
        .withColumn("month", month_start())
        .groupingSets(
            [[*group_cols, "merchant_name"], group_cols], *group_cols, "merchant_name"
        )
        .agg(measures.row_count())
    )
    # Each group's subtotal row ranks first (highest count, null name), so take one extra row.
    ranked_df = top_per_key(
        counts_df, group_cols, [desc("n"), "merchant_name"], top_n + 1, "place"
    )
    return (
        ranked_df.withColumn(
            "market_rows", F.max("n").over(Window.partitionBy(*group_cols))
        )
        .where("place > 1")
        .selectExpr(
            *group_cols,
            "place - 1 AS position",
            "merchant_name",
            "n",
            "n / market_rows AS share"
        )
    )


def find_name_variants(clean_df: DataFrame) -> DataFrame:
    """Find pairs of merchant names at edit distance 1 after trimming and lowercasing."""
    name_counts_df = materialize(
        clean_df.where(is_known("merchant_name"))
        .groupBy(lower(strip_whitespace("merchant_name")).alias("form"))
        .agg(measures.row_count())
    )
    return find_one_edit_pairs(name_counts_df).selectExpr(
        "a.form AS form_a", "b.form AS form_b", "a.n AS rows_a", "b.n AS rows_b"
    )


@job
def top_merchants_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten merchants by transaction count in each state and month."""
    return get_top_merchants(read_clean_rows(spark, data_dir))


@job
def merchant_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchant names one edit apart, which can split a merchant across dimension rows."""
    return find_name_variants(read_clean_rows(spark, data_dir))
