"""Test CSV and JSON export parsing. The malformed lines in these tests are synthetic."""

import csv
import json
import re

import pytest

from tallyhouse.plans.ingest import FULL_SNAPSHOT, csv_ingest, json_ingest
from tallyhouse.schemas import EXPORT_LINES, MONEY_COLUMNS, RAW, SOURCE
from tallyhouse.sources.exports import CSV_HEADER, parse_csv_lines, parse_json_lines
from tests.compare import assert_same_rows, run_duckdb_query
from tests.rows import VALID_ROW, frame

FIELDS = SOURCE.fieldNames()


def read_csv_line(line):
    record = dict(zip(FIELDS, next(csv.reader([line], strict=True)), strict=True))
    record = {name: text or None for name, text in record.items()}
    for name in filter(record.get, MONEY_COLUMNS):
        if not re.fullmatch(r"-?[0-9.]+", record[name]):
            raise ValueError(name)
        record[name] = float(record[name])
    if record["fraud_flag"]:
        record["fraud_flag"] = bool(
            ["false", "true"].index(record["fraud_flag"].lower())
        )
    return record


def read_json_line(line):
    parsed = json.loads(line, parse_constant=int)
    if not isinstance(parsed, dict):
        raise ValueError("not an object")
    record = {name: parsed.get(name) for name in FIELDS}
    allowed_types = {
        "fraud_flag": [bool],
        **{name: [int, float] for name in MONEY_COLUMNS},
    }
    for name, value in record.items():
        if value is not None:
            if name in allowed_types and type(value) not in allowed_types[name]:
                raise ValueError(name)
            record[name] = allowed_types.get(name, [str])[-1](value)
    return record


def reference_parse_lines(lines, parse_line):
    for line_id, file_name, line in lines:
        if line not in ("", CSV_HEADER):
            try:
                yield (line_id, file_name, *parse_line(line).values(), False)
            except (ValueError, csv.Error):
                yield (line_id, file_name, *[None] * len(FIELDS), True)


def csv_line(**overrides):
    return ",".join(
        map(str, ({"transaction_id": "T", **VALID_ROW} | overrides).values())
    )


def assert_parser_matches_reference(spark, parser, reference_parser, lines):
    rows = (
        {"line_id": line_id, "file_name": "export", "line": line}
        for line_id, line in enumerate(lines)
    )
    df = frame(spark, EXPORT_LINES, rows)
    assert_same_rows(
        parser(df).drop("line"), reference_parse_lines(df.collect(), reference_parser)
    )


@pytest.mark.parametrize(
    ("ingest", "table", "read"),
    [
        (csv_ingest, "csv_lines", read_csv_line),
        (json_ingest, "json_lines", read_json_line),
    ],
)
def test_ingest_routes_each_line_to_snapshot_or_quarantine(
    spark, data_root, outputs, ingest, table, read
):
    data_dir = str(data_root / "sf0.1")
    lines = run_duckdb_query(f"FROM {table}", data_dir)
    expected = list(reference_parse_lines(lines, read))
    assert_same_rows(ingest(spark, data_dir, outputs.folder), expected)

    snapshot_df = outputs.table(FULL_SNAPSHOT).read()
    assert snapshot_df.schema == RAW
    assert_same_rows(
        snapshot_df, [(row[0], *row[2:-1]) for row in expected if not row[-1]]
    )
    malformed_ids = {row[0] for row in expected if row[-1]}
    quarantine_df = outputs.table("malformed_lines").read()
    assert_same_rows(
        quarantine_df, [line for line in lines if line.line_id in malformed_ids]
    )


def test_csv_parser_edge_cases(spark):
    names = [
        '"a, ""b"""',
        '""',
        '""""',
        " ",
        " a ",
        '" a "',
        "a\\",
        '"a\\"',
        '5" nails',
        '"open',
        "#a",
    ]
    names += ['"' + 'long, "" ' * 5000 + '"', "null", "\\N", "\t", '"a"",""b"']
    amounts = [
        "",
        "7",
        "-0.5",
        '"12.50"',
        '"12,500.00"',
        " 1.0",
        "NaN",
        "Infinity",
        "1e3",
        "1d",
        "--",
    ]
    flags = ["", "TRUE", '"false"', "maybe", "1", " true", "false,", '"true']
    lines = [
        "",
        " ",
        CSV_HEADER,
        CSV_HEADER.upper(),
        "," * 15,
        "," * 14,
        csv_line(transaction_id="#1"),
    ]
    lines += [csv_line(merchant_name=name) for name in names]
    lines += [csv_line(amount_ngn=amount) for amount in amounts]
    lines += [csv_line(fraud_flag=flag) for flag in flags]
    assert_parser_matches_reference(spark, parse_csv_lines, read_csv_line, lines)


def test_json_parser_edge_cases(spark):
    lines = [
        "",
        " ",
        "{}",
        " {} ",
        "null",
        "17",
        '"text"',
        "[]",
        "[{}]",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
    ]
    lines += [
        '{"status": "a",}',
        "{'status': 'a'}",
        '{"Status": "a"}',
        '{"status": ""}',
    ]
    lines += ['{"extra": {"status": "nested"}, "merchant_category_code": 5411}']
    lines += [
        r'{"merchant_name": " \"é\t\\ "}',
        '{"amount_ngn": 1e3, "fraud_flag": null}',
    ]
    lines += [
        f'{{"amount_ngn": {value}}}'
        for value in ("7", '"7"', '""', '"NaN"', "NaN", "true", "[1]")
    ]
    lines += [
        f'{{"fraud_flag": {value}}}' for value in ("true", '"true"', "1", '""', "{}")
    ]
    assert_parser_matches_reference(spark, parse_json_lines, read_json_line, lines)
