"""Builders for test input rows. All names and IDs are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import schemas

NAN, INF = float("nan"), float("inf")

VALID_ROW = {
    "account_id": "A1",
    "customer_id": "C1",
    "timestamp": "2024-01-08 09:30:00",
    "amount_ngn": 100.0,
    "balance_before_ngn": 1000.0,
    "balance_after_ngn": 900.0,
    "transaction_type": "debit",
    "channel": "pos",
    "status": "success",
    "merchant_name": "Shop",
    "merchant_category_code": "5411",
    "location_lga": "North",
    "location_state": "Upland",
    "device_id": "D1",
    "fraud_flag": False,
}

_INPUT_SCHEMAS = {
    "raw_transactions": schemas.RAW,
    "vetted_transactions": schemas.RAW,
    "transaction_feed": schemas.FEED,
    "csv_lines": schemas.EXPORT_LINES,
    "json_lines": schemas.EXPORT_LINES,
    **{table.stored_as: table.schema for table in schemas.WAREHOUSE_TABLES},
}


def raw_rows(*changes: Mapping) -> list[dict]:
    """Build one valid debit per argument, with a unique ID and row number, then apply its overrides."""
    return [
        {"source_row": index, "transaction_id": f"T{index}", **VALID_ROW, **overrides}
        for index, overrides in enumerate(changes)
    ]


def message(feed_row: int, **changes) -> dict:
    """Build a valid, on-time feed message with optional field overrides."""
    received_at = datetime(2024, 1, 8, 12)
    metadata = {
        "feed_row": feed_row,
        "received_at": received_at,
        "transaction_id": f"F{feed_row}",
    }
    return {**metadata, **VALID_ROW, **changes}


def frame(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def raw(spark: SparkSession, *changes: Mapping) -> DataFrame:
    return frame(spark, schemas.RAW, raw_rows(*changes))


def make_feed_df(spark: SparkSession, *messages: Mapping) -> DataFrame:
    return frame(spark, schemas.FEED, messages)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in _INPUT_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _to_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
