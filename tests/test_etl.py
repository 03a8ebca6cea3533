import json
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tallyhouse import cli
from tallyhouse.operators.constraints import IntegrityError
from tallyhouse.plans.cleaning import CLEAN_SNAPSHOT, CLEANING_AUDIT
from tallyhouse.plans.etl import (
    EtlOptions,
    SnapshotNotFoundError,
    etl_full_run,
    resolve_etl_outputs,
    run_etl,
)
from tallyhouse.plans.ingest import save_extract
from tallyhouse.schemas import FACTS
from tallyhouse.scratch import get_checkpoint_dir
from tallyhouse.session import temporary_settings
from tallyhouse.sources.database import Connection, Database
from tests.compare import assert_same_rows
from tests.rows import raw, raw_rows, write_tables

ROW_OVERRIDES = [
    {"amount_ngn": 0.0},
    {"customer_id": None},
    {"transaction_id": "T3"},
    *[{}] * 17,
]
OFFLINE_OPTIONS = EtlOptions(skip_extract=True, skip_load=True)


def test_rerun_into_same_folder_is_idempotent(spark, outputs, tmp_path, monkeypatch):
    data_dir = write_tables(tmp_path, raw_transactions=raw_rows(*ROW_OVERRIDES))
    etl_full_run(spark, data_dir, outputs.folder)
    monkeypatch.setenv("OUTPUT_DIR", outputs.folder)
    assert_same_rows(
        etl_full_run(spark, data_dir),
        [
            ("full_snapshot", 20, 17),
            ("sample_snapshot", 2, 17),
            ("clean_snapshot", 18, 25),
            ("dim_customer", 1, 1),
            ("dim_account", 1, 2),
            ("dim_merchant", 1, 3),
            ("dim_location", 1, 3),
            ("fact_transactions", 17, 21),
        ],
    )
    assert_same_rows(outputs.table(CLEANING_AUDIT).read(), [(20, 0, 1, 1, 18)])
    assert len(pq.read_table(f"{outputs.folder}/transactions_full.parquet")) == 20
    assert spark.read.parquet(f"{outputs.folder}/warehouse/{FACTS.name}").count() == 17


@pytest.mark.parametrize(
    ("rows", "sizes"),
    [
        (raw_rows(*ROW_OVERRIDES) * 2, (40, 4, 18)),
        (raw_rows({"transaction_id": None}, {"timestamp": None}), (2, 0, 0)),
        ([], (0, 0, 0)),
    ],
)
def test_run_reports_counts_without_rescanning_snapshots(
    spark, outputs, tmp_path, rows, sizes
):
    data_dir = write_tables(tmp_path, raw_transactions=rows)
    shapes_df = etl_full_run(spark, data_dir, outputs.folder, skip_load=True)
    labels = ("full_snapshot", "sample_snapshot", "clean_snapshot")
    assert_same_rows(shapes_df, zip(labels, sizes, (17, 17, 25), strict=True))
    assert not [file for file in shapes_df.inputFiles() if "/transactions_" in file]


def test_resumed_run_reports_current_clean_snapshot(spark, outputs):
    def resume():
        return etl_full_run(
            spark, "", outputs.folder, skip_extract=True, skip_load=True
        )

    save_extract(raw(spark, *ROW_OVERRIDES), outputs)
    assert_same_rows(resume(), [("clean_snapshot", 18, 25)])
    snapshot = outputs.table(CLEAN_SNAPSHOT)
    snapshot.replace(snapshot.read().where("customer_id IS NOT NULL"))
    assert_same_rows(resume(), [("clean_snapshot", 17, 25)])


def test_full_run_loads_configured_database(spark, outputs, tmp_path):
    data_dir = write_tables(tmp_path, raw_transactions=raw_rows(*ROW_OVERRIDES))
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    with temporary_settings(spark, {"spark.tallyhouse.jdbc.url": url}):
        assert (FACTS.name, 17, 21) in etl_full_run(
            spark, data_dir, outputs.folder
        ).collect()
    assert Database(spark, Connection(url)).read(FACTS).count() == 17
    assert not outputs.warehouse()[FACTS].exists()
    assert outputs.warehouse().load_quarantine.read().count() == 1


def test_runs_without_output_dir_share_default_folder(spark, tmp_path, monkeypatch):
    monkeypatch.delenv("OUTPUT_DIR", raising=False)
    assert resolve_etl_outputs(spark).folder == f"{get_checkpoint_dir(spark)}/data"
    monkeypatch.setattr(cli, "DEFAULT_FOLDER", str(tmp_path / "data"))
    source = f"{write_tables(tmp_path, raw_transactions=raw_rows({}))}/raw_transactions.parquet"
    assert cli.main(["etl", "--source", source, "--skip-load"]) == 0
    assert cli.main(["etl", "--skip-extract", "--skip-load"]) == 0


def test_resumed_run_prefers_clean_snapshot_and_preserves_its_rows(spark, outputs):
    first_run = run_etl(raw(spark, *ROW_OVERRIDES), outputs, EtlOptions(skip_load=True))
    assert not outputs.warehouse()[FACTS].exists()
    first_clean = first_run.clean.collect()
    first_reports = first_run.reports.collect()
    second_run = run_etl(None, outputs, EtlOptions(skip_extract=True))
    assert second_run.started_from == "clean"
    assert second_run.clean.schema == first_run.clean.schema
    assert_same_rows(outputs.table(CLEAN_SNAPSHOT).read(), first_clean)
    assert_same_rows(second_run.reports, first_reports)
    assert_same_rows(outputs.table(CLEANING_AUDIT).read(), [(20, 0, 1, 1, 18)])
    assert dict(second_run.row_counts.collect())[FACTS.name] == 17


def test_uncommitted_clean_snapshot_falls_back_to_full_snapshot(spark, outputs):
    save_extract(raw(spark, *ROW_OVERRIDES), outputs)
    outputs.table(CLEAN_SNAPSHOT).draft(raw(spark, {}))
    result = run_etl(None, outputs, OFFLINE_OPTIONS)
    assert (result.started_from, result.clean.count(), result.row_counts) == (
        "full",
        18,
        None,
    )


def test_skip_extract_fails_without_snapshot(outputs, capsys):
    with pytest.raises(SnapshotNotFoundError):
        run_etl(None, outputs, OFFLINE_OPTIONS)
    assert cli.main(["etl", "--skip-extract", "--output-dir", outputs.folder]) == 1
    assert "run the extract first" in capsys.readouterr().err


def test_strict_run_fails_before_loading(spark, outputs):
    with pytest.raises(IntegrityError, match="1 rows break null:customer_id"):
        run_etl(raw(spark, *ROW_OVERRIDES), outputs, EtlOptions(strict=True))
    assert not outputs.warehouse()[FACTS].exists()


def test_cli_prints_reports_and_saves_results(spark, outputs, tmp_path, capsys):
    data_dir = write_tables(tmp_path, raw_transactions=raw_rows(*ROW_OVERRIDES))
    source = f"{data_dir}/raw_transactions.parquet"
    assert (
        cli.main(
            ["etl", "--source", source, "--skip-load", "--output-dir", outputs.folder]
        )
        == 0
    )
    assert "|Shop         |18 |" in capsys.readouterr().out

    result_path = f"{outputs.folder}/result"
    assert (
        cli.main(["run", "report_status_mix", data_dir, "--save-as", result_path]) == 0
    )
    assert_same_rows(spark.read.parquet(result_path), [("SUCCESS", 18, 1)])


def test_cli_accepts_text_exports_as_source(outputs, tmp_path):
    first, second = raw_rows(
        {"transaction_id": "T"}, {"transaction_id": "T", "amount_ngn": 5.0}
    )
    (tmp_path / "1.jsonl").write_text(json.dumps(first) + "\ncut short")
    (tmp_path / "2.jsonl").write_text(json.dumps(second))
    args = ["etl", "--source", f"{tmp_path}/*.jsonl", "--format", "json", "--skip-load"]
    assert cli.main([*args, "--output-dir", outputs.folder]) == 0
    assert_same_rows(
        outputs.table(CLEAN_SNAPSHOT).read().select("amount_ngn"), [(100.0,)]
    )
    assert_same_rows(
        outputs.table("malformed_lines").read(), [(1, "1.jsonl", "cut short")]
    )
