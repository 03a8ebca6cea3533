"""Parsers for line-delimited CSV and JSON transaction exports.

Each parser takes a DataFrame of ``line_id``, ``file_name`` and ``line`` and adds the source fields
and a ``malformed`` flag. All source fields are null for malformed lines. No cleaning is applied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_csv, from_json, when

from tallyhouse.schemas import BOOLEAN, DOUBLE, SOURCE, TEXT

CSV_HEADER = ",".join(SOURCE.fieldNames())

_NUMBER = r"-?(?:\d+\.?\d*|\.\d+)"
_FLAG = "(?i:true|false)"
_CSV_FIELDS = {
    TEXT: r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+',
    DOUBLE: f'(?>"(?:{_NUMBER})?"|{_NUMBER}|)',
    BOOLEAN: f'(?>"{_FLAG}?"|{_FLAG}|)',
}
# Spark's CSV reader accepts unclosed quotes and parses "NaN" or "1d" as amounts, so validate each
# line against a regex first.
_CSV_LINE = r"\A" + ",".join(_CSV_FIELDS[column.dataType] for column in SOURCE) + r"\z"
_CSV_OPTIONS = {"escape": '"', "unescapedQuoteHandling": "STOP_AT_DELIMITER"}

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unreadable",
}


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV records, skipping headers and empty lines. Empty fields become null.

    A line is malformed if it has an unclosed quote, the wrong number of fields, an amount that is
    not a plain decimal number, or a boolean other than true or false.
    """
    records_df = lines.where(~col("line").isin("", CSV_HEADER))
    parsed = from_csv("line", SOURCE.toDDL(), _CSV_OPTIONS)
    return _with_parsed_fields(records_df, when(col("line").rlike(_CSV_LINE), parsed))


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON records, skipping empty lines. Missing keys are null and unknown keys are ignored.

    A line is malformed if it is not exactly one JSON object, or if an amount or boolean field has
    the wrong type.
    """
    parsed = from_json("line", f"{SOURCE.toDDL()}, _unreadable STRING", _STRICT_JSON)
    # Spark ignores content after the first value. Parse the line as an array element to detect it.
    is_single_value = (
        r"line RLIKE '\\}\\s*\\z' AND json_array_length('[' || line || ',0]') = 2"
    )
    records_df = lines.where("line != ''").withColumn("parsed", parsed)
    record = expr(f"IF(parsed._unreadable IS NULL AND {is_single_value}, parsed, NULL)")
    return _with_parsed_fields(records_df, record)


def _with_parsed_fields(lines: DataFrame, record: Column) -> DataFrame:
    fields = (f"record.{name} AS {name}" for name in SOURCE.fieldNames())
    return lines.withColumn("record", record).selectExpr(
        "line_id", "file_name", "line", *fields, "record IS NULL AS malformed"
    )
