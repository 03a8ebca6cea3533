"""Bucketed Parquet directories, which can be joined on their bucket key without a shuffle.

Spark stores bucketing metadata only in its catalog, so each directory is temporarily registered as
an external table. Dropping that table does not delete the files.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.files import Folder


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write a new directory with one sorted file per bucket."""
    with _temp_table_name(df.sparkSession) as name:
        writer = (
            df.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(
            name, format="parquet", path=Folder(df.sparkSession, path).full_path()
        )


def read_bucketed(
    spark: SparkSession, path: str, schema_ddl: str, key: str, num_buckets: int
) -> DataFrame:
    location = Folder(spark, path).full_path().replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as name:
        spark.sql(
            f"""CREATE TABLE {name} ({schema_ddl}) USING parquet
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"""
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"tallyhouse_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
