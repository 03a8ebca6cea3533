"""Readers for the input tables, with validation against the declared schemas."""

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from tallyhouse import schemas
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import number_rows
from tallyhouse.schemas import TableSpec
from tallyhouse.scratch import materialize
from tallyhouse.sources.footers import select_one_file_per_schema

_ROW_POSITION_BITS = 36


class SchemaMismatchError(ValueError):
    """Raised when a file is missing a required column or has a column of the wrong type."""


def read_validated_parquet(
    spark: SparkSession, path: str, expected: StructType
) -> DataFrame:
    """Read Parquet files, validating each against the expected schema. Extra columns come last.

    By default, Spark infers the schema from one file and fills columns missing from others with
    nulls. Extra columns may be absent from some files, but must have the same type where present.
    """
    df = spark.read.parquet(path)
    sample_files = select_one_file_per_schema(spark, df.inputFiles())
    if len(sample_files) <= 1:
        _validate_schema(expected, df.schema, sample_files[0] if sample_files else path)
    else:
        merged_fields: dict[str, StructField] = {}
        for file in sample_files:
            file_schema = spark.read.parquet(unquote(file)).schema
            _validate_schema(expected, file_schema, file)
            for column in file_schema:
                if (
                    merged_fields.setdefault(column.name, column).dataType
                    != column.dataType
                ):
                    raise SchemaMismatchError(
                        f"{file}: {column.name} has another type than before"
                    )
        df = spark.read.schema(StructType(list(merged_fields.values()))).parquet(path)
    columns = list(dict.fromkeys([*expected.fieldNames(), *df.columns]))
    return df if columns == df.columns else df.select(columns)


def _validate_schema(expected: StructType, actual: StructType, file: str) -> None:
    actual_types = {column.name: column.dataType for column in actual}
    errors = []
    for column in expected:
        actual_type = actual_types.get(column.name)
        already_parsed = column.name == "timestamp" and actual_type == schemas.TIMESTAMP
        if actual_type is None:
            errors.append(f"{column.name} is missing")
        elif actual_type != column.dataType and not already_parsed:
            expected_type = column.dataType.simpleString()
            errors.append(
                f"{column.name} is {actual_type.simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaMismatchError(f"{file}: {'; '.join(errors)}")


def read_source(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read raw transactions. ``source_row`` is the input order used to pick a "first" record.

    If ``numbered`` is false, the column is generated by ordering on file name, then row position.
    """
    if numbered:
        return read_validated_parquet(spark, path, schemas.RAW)
    source_df = read_validated_parquet(spark, path, schemas.SOURCE).drop("source_row")
    return _number_rows_in_file_order(source_df, "_metadata.row_index", "source_row")


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as lines, adding a ``line_id`` that preserves input order."""
    lines_df = spark.read.text(path).selectExpr("_metadata.file_name", "value AS line")
    position_in_partition = "monotonically_increasing_id() % shiftleft(1L, 33)"
    return _number_rows_in_file_order(lines_df, position_in_partition, "line_id")


def _number_rows_in_file_order(
    df: DataFrame, position_expr: str, output_col: str
) -> DataFrame:
    """Add increasing, non-consecutive row IDs to a file scan, sorting only the list of splits."""
    keys = ["_file", "_offset"]
    scan_df = df.selectExpr(
        "*",
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _offset",
        f"{position_expr} AS _place",
    )
    splits_df = materialize(
        number_rows(scan_df.select(keys).distinct(), keys, "_split")
    )
    id_expr = f"shiftleft(_split - 1, {_ROW_POSITION_BITS}) + _place AS {output_col}"
    return lookup(scan_df, splits_df, keys, spread_by="_place").select(
        expr(id_expr), *df.columns
    )


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, f"{data_dir}/raw_transactions.parquet")


def read_extracts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw extract and the extract of a second source that validates rows before export."""
    names = ("raw_transactions", "vetted_transactions")
    return {name: read_source(spark, f"{data_dir}/{name}.parquet") for name in names}


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read messages received after the extract: new transactions, corrections and duplicates."""
    return read_validated_parquet(
        spark, f"{data_dir}/transaction_feed.parquet", schemas.FEED
    )


def read_export_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_validated_parquet(
        spark, f"{data_dir}/{name}.parquet", schemas.EXPORT_LINES
    )


def read_stored(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Read one table from the export of an existing warehouse."""
    path = f"{data_dir}/{table.stored_as}.parquet"
    return read_validated_parquet(spark, path, table.schema).select(table.columns)


def read_stored_warehouse(
    spark: SparkSession, data_dir: str
) -> Mapping[TableSpec, DataFrame]:
    return {
        table: read_stored(spark, data_dir, table) for table in schemas.WAREHOUSE_TABLES
    }
