"""How a result's rows are divided among the tasks that compute it."""

from pyspark.sql import DataFrame


def count_rows_per_task(rows: DataFrame, folder: str) -> list[int]:
    """Write all columns, so that no step is optimised away, and count each task's file."""
    rows.write.parquet(folder)
    files = (
        rows.sparkSession.read.parquet(folder).groupBy("_metadata.file_name").count()
    )
    return [size for _, size in files.collect()]
