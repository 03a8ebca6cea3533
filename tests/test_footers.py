from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tallyhouse.sources import footers
from tallyhouse.sources.inputs import SchemaMismatchError, read_validated_parquet

DECLARED_SCHEMA = StructType().add("id", "long").add("amount", "double")
DEFAULT_COLUMNS = {"id": [1], "amount": [2.5]}


def write_files(folder, count, overrides):
    """Write ``count`` one-row Parquet files; ``overrides`` maps a file index to custom columns."""
    paths = [folder / f"day {index:03}.parquet" for index in range(count)]
    for index, path in enumerate(paths):
        pq.write_table(pa.table(overrides.get(index, DEFAULT_COLUMNS)), path)
    return [path.as_uri() for path in paths]


def test_tasks_return_only_first_file_per_schema(spark, tmp_path):
    extended = DEFAULT_COLUMNS | {"branch": ["North"]}
    files = write_files(
        tmp_path, 30, {7: extended, 8: {"id": ["1"], "amount": [2.5]}, 20: extended}
    )
    expected = [files[0], files[7], files[8]]
    assert footers.select_one_file_per_schema(spark, files) == expected
    with patch.object(
        footers, "_sift_in_session", wraps=footers._sift_in_session
    ) as session_spy:
        assert (
            footers.select_one_file_per_schema(spark, files, files_per_task=10)
            == expected
        )
    session_spy.assert_called_once_with(spark, expected)


def test_files_unreadable_by_tasks_fall_back_to_spark_session(spark):
    files = [f"viewfs://bank/extract/{index}.parquet" for index in range(4)]
    with patch.object(footers, "_sift_in_session") as session_mock:
        footers.select_one_file_per_schema(spark, files, files_per_task=2)
    session_mock.assert_called_once_with(spark, files)


def test_schema_error_identifies_invalid_file_among_hundreds(spark, tmp_path):
    write_files(tmp_path, footers.FILES_PER_TASK + 10, {200: {"id": [1]}})
    with pytest.raises(
        SchemaMismatchError, match="day%20200.parquet: amount is missing"
    ):
        read_validated_parquet(spark, str(tmp_path), DECLARED_SCHEMA)
