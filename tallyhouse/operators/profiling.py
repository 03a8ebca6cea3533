"""Row and column counts, column profiles and control totals."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, length, lit, when
from pyspark.sql.types import StructField

from tallyhouse.functions.money import stable_sum, money_total
from tallyhouse.functions.text import is_blank
from tallyhouse.functions.times import month_start
from tallyhouse.operators.cleaning import parse_timestamp
from tallyhouse.schemas import DOUBLE, TEXT


def count_rows_and_columns(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each named DataFrame."""
    count_dfs = (
        df.selectExpr(
            f"'{name}' AS output",
            "count(*) AS n_rows",
            f"{len(df.columns)} AS n_columns",
        )
        for name, df in outputs.items()
    )
    return reduce(DataFrame.union, count_dfs)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact missing and distinct value counts for each column in a single scan.

    String columns also get a blank count and a maximum length. NaN counts as missing.
    """
    stack_args = ", ".join(
        f"'{field.name}', {_cast_to_string(field)}" for field in df.schema
    )
    unpivoted_df = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, value)"
    )
    zero_counts_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("count")
    )
    is_text = col("column_name").isin([c.name for c in df.schema if c.dataType == TEXT])
    blank_count = F.sum(when(is_blank("value"), col("count")).otherwise(0))
    return (
        unpivoted_df.groupBy("column_name", "value")
        .count()
        .unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            expr("sum(count) AS n_rows"),
            expr("sum(IF(value IS NULL, count, 0)) AS n_missing"),
            expr("count(value) AS n_distinct"),
            when(is_text, blank_count).alias("n_blank"),
            when(is_text, F.max(length("value"))).alias("max_length"),
        )
    )


def _cast_to_string(field: StructField) -> str:
    # Adding zero normalises -0.0 to 0.0, so both cast to the same string.
    value_sql = (
        f"nanvl({field.name} + 0, NULL)" if field.dataType == DOUBLE else field.name
    )
    return f"CAST({value_sql} AS STRING)"


def monthly_control_totals(
    raw_df: DataFrame,
    clean_df: DataFrame,
    quarantined_df: DataFrame,
    loaded_df: DataFrame,
) -> DataFrame:
    """Compute monthly row counts and amount totals per load stage, each from its own table.

    Raw rows with an unparseable timestamp are grouped under a null month.
    """
    stages = {"clean": clean_df, "quarantined": quarantined_df, "loaded": loaded_df}
    combined_df = raw_df.select(
        month_start(parse_timestamp(raw_df)).alias("month"), lit("raw").alias("stage")
    )
    for stage, df in stages.items():
        amount = col("amount_ngn").alias(stage)
        stage_df = df.select(
            month_start().alias("month"), lit(stage).alias("stage"), amount
        )
        combined_df = combined_df.unionByName(stage_df, allowMissingColumns=True)
    return combined_df.groupBy("month").agg(
        expr("count_if(stage = 'raw') AS raw_rows"),
        expr("count_if(stage = 'raw') - count_if(stage = 'clean') AS dropped_rows"),
        expr("count_if(stage = 'quarantined') AS quarantined_rows"),
        expr("count_if(stage = 'loaded') AS loaded_rows"),
        stable_sum("clean").alias("clean_ngn"),
        stable_sum("quarantined").alias("quarantined_ngn"),
        money_total("loaded").alias("loaded_ngn"),
    )
