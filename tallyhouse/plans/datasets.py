"""Input datasets for the analyses, computed on the fly from the raw files.

Nothing is persisted, so Spark reads and shuffles only the columns that an analysis uses. If a clean
snapshot already exists, pass it to the analysis's DataFrame function instead.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import cleaning, constraints, star
from tallyhouse.sources.inputs import read_raw


def read_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean(read_raw(spark, data_dir))


def read_loadable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_where(
        read_raw(spark, data_dir), constraints.satisfies_row_constraints()
    )


def read_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows with warehouse types and ``source_row``, but no surrogate keys."""
    return star.with_warehouse_types(read_loadable_rows(spark, data_dir))
