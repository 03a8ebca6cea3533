"""Command-line interface. ``etl`` runs the full pipeline, and ``run`` runs a single job."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.times import DAY_FIRST, ISO
from tallyhouse.jobs import all_jobs
from tallyhouse.operators import reports
from tallyhouse.operators.cleaning import MissingAmountPolicy, CleaningRules
from tallyhouse.operators.constraints import IntegrityError
from tallyhouse.operators.sampling import SAMPLE_FRACTION, SEED
from tallyhouse.plans.cleaning import CLEANING_AUDIT
from tallyhouse.plans.etl import (
    DEFAULT_FOLDER,
    OUTPUT_DIR_ENV_VAR,
    EtlOptions,
    SnapshotNotFoundError,
    resolve_etl_outputs,
    run_etl,
)
from tallyhouse.plans.ingest import quarantine_malformed, to_raw_transactions
from tallyhouse.session import build_session
from tallyhouse.sources.database import Connection
from tallyhouse.sources.exports import parse_csv_lines, parse_json_lines
from tallyhouse.sources.inputs import (
    SchemaMismatchError,
    read_export_files,
    read_source,
)
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.tables import SavedTable

_MAX_DISPLAY_ROWS = 50
_PARSERS = {"csv": parse_csv_lines, "json": parse_json_lines}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        options.command(options)
    except (SnapshotNotFoundError, SchemaMismatchError, IntegrityError) as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    commands = parser.add_subparsers(required=True)

    etl = commands.add_parser("etl", help="extract, clean, report and load")
    etl.set_defaults(command=_run_etl_command)
    source = etl.add_mutually_exclusive_group(required=True)
    source.add_argument("--source", help="file, folder or glob of raw transactions")
    source.add_argument(
        "--skip-extract", action="store_true", help="start from a saved snapshot"
    )
    etl.add_argument(
        "--skip-load", action="store_true", help="leave the warehouse as it is"
    )
    etl.add_argument(
        "--output-dir",
        default=os.environ.get(OUTPUT_DIR_ENV_VAR),
        help=f"folder for snapshots and the warehouse (default: ${OUTPUT_DIR_ENV_VAR}, or else"
        f" {DEFAULT_FOLDER} in spark.checkpoint.dir or, without that, in the working directory)",
    )
    etl.add_argument("--format", choices=["parquet", *_PARSERS], default="parquet")
    etl.add_argument(
        "--number-rows", action="store_true", help="the Parquet has no source_row"
    )
    etl.add_argument(
        "--strict", action="store_true", help="fail rather than quarantine rows"
    )
    etl.add_argument(
        "--catalog-database",
        help="enter the tables in this database of Spark's catalog, dropping the views on them",
    )
    etl.add_argument(
        "--day-first", action="store_true", help="also read dd/MM/yyyy timestamps"
    )
    etl.add_argument(
        "--missing-amounts",
        choices=[policy.value for policy in MissingAmountPolicy],
        default=MissingAmountPolicy.DROP.value,
        help="conditional keeps them unless some other amount is zero or negative",
    )
    etl.add_argument("--sample-fraction", type=float, default=SAMPLE_FRACTION)
    etl.add_argument("--seed", type=int, default=SEED)

    run = commands.add_parser("run", help="run one job and show or save its result")
    run.set_defaults(command=_run_job_command)
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument("data_dir", help="folder with the input tables")
    run.add_argument("--output-dir", help="folder for the tables that the job keeps")
    run.add_argument("--save-as", help="new Parquet folder for the whole result")

    compact = commands.add_parser(
        "compact", help="merge the small files of a saved table"
    )
    compact.set_defaults(command=_run_compact_command)
    compact.add_argument("table", help="path of the table")

    commands.add_parser("list", help="list the jobs").set_defaults(
        command=_run_list_command
    )
    return parser


def _run_etl_command(options: argparse.Namespace) -> None:
    spark = build_session()
    # Without spark.checkpoint.dir the shared directory is temporary, so later runs can't find it.
    fallback_dir = (
        None if spark.conf.get("spark.checkpoint.dir", None) else DEFAULT_FOLDER
    )
    outputs = resolve_etl_outputs(spark, options.output_dir or fallback_dir)
    rules = CleaningRules(
        formats=(ISO, DAY_FIRST) if options.day_first else (ISO,),
        missing_amounts=MissingAmountPolicy(options.missing_amounts),
    )
    etl_options = EtlOptions(
        skip_extract=options.skip_extract,
        skip_load=options.skip_load,
        strict=options.strict,
        sample_fraction=options.sample_fraction,
        seed=options.seed,
        rules=rules,
        database=Connection.from_session(spark),
        catalog_database=options.catalog_database,
    )
    result = run_etl(_read_source(options, outputs), outputs, etl_options)

    _show(CLEANING_AUDIT, outputs.table(CLEANING_AUDIT).read())
    for report in reports.REPORT_SUITE:
        report_df = result.reports.where(result.reports.report == report.name).orderBy(
            "position"
        )
        group_exprs = [f"label AS {report.column}"] if report.column else []
        metric_exprs = (
            f"format_number({c}, 2) AS {c}" if c.endswith("_ngn") else c
            for c in report.figures
        )
        _show(report.name, report_df.selectExpr(*group_exprs, *metric_exprs))
    if result.row_counts is not None:
        _show("warehouse", result.row_counts)


def _read_source(options: argparse.Namespace, outputs: Outputs) -> DataFrame | None:
    if options.skip_extract:
        return None
    if options.format not in _PARSERS:
        return read_source(
            outputs.spark, options.source, numbered=not options.number_rows
        )
    parsed_df = _PARSERS[options.format](
        read_export_files(outputs.spark, options.source)
    )
    return to_raw_transactions(quarantine_malformed(parsed_df, outputs))


def _run_job_command(options: argparse.Namespace) -> None:
    job = all_jobs()[options.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    job_kwargs = {"output_dir": options.output_dir} if accepts_output_dir else {}
    result = job(build_session(), options.data_dir, **job_kwargs)
    if options.save_as:
        result.write.parquet(options.save_as)
    else:
        _show(options.job, result)


def _run_compact_command(options: argparse.Namespace) -> None:
    table = SavedTable(build_session(), options.table)
    table.replace(table.read().hint("rebalance"))
    for path in table.versions.superseded():
        print(f"superseded {path}")


def _run_list_command(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _show(title: str, rows: DataFrame) -> None:
    print(title)
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)
