from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit

from tallyhouse.files import Folder
from tallyhouse.schemas import EXPORT_LINES
from tallyhouse.scratch import materialize, scratch_scope, get_checkpoint_dir
from tallyhouse.session import temporary_settings
from tallyhouse.sources import tables, versions
from tallyhouse.sources.inputs import (
    SchemaMismatchError,
    read_export_files,
    read_source,
)
from tests.compare import assert_same_rows, column
from tests.faults import Stop
from tests.rows import raw


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key STRING, value INT")


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    path = str(tmp_path / "source")
    raw(spark, {}).drop("channel").withColumn("amount_ngn", lit("100")).write.parquet(
        path
    )
    with pytest.raises(
        SchemaMismatchError,
        match="amount_ngn is string, not double; channel is missing",
    ):
        read_source(spark, path)


@pytest.mark.parametrize(
    ("change", "fault"),
    [
        (lambda df: df.drop("amount_ngn"), "amount_ngn is missing"),
        (
            lambda df: df.withColumn("fraud_flag", lit(0)),
            "fraud_flag is int, not boolean",
        ),
    ],
)
def test_schema_mismatch_in_later_file_reports_file_path(
    spark, tmp_path, change, fault
):
    raw(spark, {}).write.parquet(str(tmp_path / "first"))
    change(raw(spark, {})).write.parquet(str(tmp_path / "second"))
    with pytest.raises(SchemaMismatchError, match=f"/second/part-.*: {fault}"):
        read_source(spark, f"{tmp_path}/*")


def test_extra_column_in_later_file_is_preserved(spark, tmp_path):
    raw(spark, {}).write.parquet(str(tmp_path / "day 1"))
    later_df = raw(spark, {"source_row": 1}).withColumn("branch", lit("North"))
    later_df.write.parquet(str(tmp_path / "day 2"))
    assert column(read_source(spark, f"{tmp_path}/*"), "branch") == [None, "North"]


def test_unnumbered_rows_are_ordered_by_file_name_and_position(spark, tmp_path):
    for subdir, ids in (("b", "xy"), ("a", "zw")):
        df = raw(spark, *({"transaction_id": txn_id} for txn_id in ids)).drop(
            "source_row"
        )
        df.coalesce(1).write.parquet(str(tmp_path / subdir))
    source_df = read_source(spark, f"{tmp_path}/*", numbered=False)
    assert column(source_df, "transaction_id") == list("zwxy")


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    lines_by_file = {
        name: [f"{name} {index}" for index in range(300)] for name in ("a.csv", "b.csv")
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_export_files(spark, str(tmp_path))
        assert lines_df.columns == EXPORT_LINES.fieldNames()
        assert (
            column(lines_df, "line", "line_id")
            == lines_by_file["a.csv"] + lines_by_file["b.csv"]
        )


def test_replace_supports_reading_from_same_table(spark, outputs):
    table = outputs.table("t")
    table.replace(make_key_value_df(spark, ("a", 1)))
    table.replace(table.read().withColumn("value", col("value") + 1))
    assert_same_rows(table.read(), [("a", 2)])
    assert_same_rows(spark.read.parquet(f"{outputs.folder}/t"), [("a", 2)])
    assert_same_rows(
        spark.read.parquet(f"{outputs.folder}/_versions/t/*/old"), [("a", 1)]
    )


def test_retention_prunes_only_versions_written_by_current_run(spark, outputs):
    table = outputs.table("t")
    make_key_value_df(spark, ("foreign", -1)).write.parquet(table.path)
    for value in range(6):
        table.replace(make_key_value_df(spark, ("a", value)))
    assert len(table.versions.superseded()) == 1 + versions.RETAINED_VERSIONS
    assert_same_rows(
        spark.read.parquet(f"{outputs.folder}/_versions/t/*/old"),
        [("foreign", -1), ("a", 4)],
    )


@pytest.mark.parametrize(
    ("write", "moves"), [("replace", 2), ("upsert", 2), ("upsert", 4)]
)
def test_write_interrupted_during_file_moves_is_recovered(spark, outputs, write, moves):
    outputs.table("t").replace(make_key_value_df(spark, ("a", 1)).coalesce(1))
    original_move = Folder.move
    remaining_moves = iter(range(moves))

    def move_or_crash(*args):
        if next(remaining_moves, None) is None:
            raise Stop
        original_move(*args)

    with patch.object(Folder, "move", move_or_crash), pytest.raises(Stop):
        getattr(outputs.table("t", ["key"]), write)(make_key_value_df(spark, ("a", 2)))
    assert_same_rows(outputs.table("t").read(), [("a", 2)])


def test_failed_write_leaves_table_unchanged(spark, outputs):
    table = outputs.table("t")
    failing_df = make_key_value_df(spark, ("b", 2)).where(
        "raise_error('disk full') IS NULL"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert not table.exists()
    table.replace(make_key_value_df(spark, ("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert_same_rows(table.read(), [("a", 1)])


def test_append_allows_new_columns_but_rejects_type_changes(spark, outputs):
    table = outputs.table("t")
    table.append(make_key_value_df(spark, ("a", 1)))
    table.append(make_key_value_df(spark, ("b", 2)).toDF("key", "other"))
    assert_same_rows(table.read(), [("a", 1, None), ("b", None, 2)])
    with pytest.raises(TypeError, match="value is saved as int"):
        table.append(make_key_value_df(spark, ("c", 3)).toDF("value", "other"))


@pytest.mark.parametrize(("small_files", "broadcast"), [(32, 0), (0, 0), (0, 100)])
def test_upsert_stores_only_latest_record_per_key(
    spark, outputs, monkeypatch, small_files, broadcast
):
    monkeypatch.setattr(tables, "_SMALL_FILES", small_files)
    monkeypatch.setattr(tables, "_MAX_PLACES_TO_BROADCAST", broadcast)
    table = outputs.table("t", ["key"])
    table.upsert(
        make_key_value_df(spark, ("kept", 1), ("changed", 1), ("deleted", 1), (None, 1))
    )
    table.upsert(
        make_key_value_df(spark, ("changed", 2), ("deleted", 0), (None, 2)),
        delete_when=expr("value = 0"),
    )
    table.upsert(make_key_value_df(spark, ("changed", 3), ("new", None)))
    expected = [("kept", 1), ("changed", 3), ("new", None), (None, 2)]
    assert_same_rows(table.read(), expected)
    assert_same_rows(spark.read.parquet(table.path), expected)


def test_upsert_does_not_rewrite_large_files_without_matching_keys(
    spark, outputs, monkeypatch
):
    monkeypatch.setattr(tables, "_SMALL_FILE_BYTES", 0)
    table = outputs.table("t", ["key"])
    original_files = table.replace(make_key_value_df(spark, ("a", 1))).inputFiles()
    table.append(make_key_value_df(spark, ("b", 1), ("c", 1)).coalesce(1))
    table.upsert(make_key_value_df(spark, ("b", 2)))
    assert_same_rows(table.read(), [("a", 1), ("b", 2), ("c", 1)])
    assert set(original_files) < set(table.read().inputFiles())


@pytest.mark.parametrize("write", ["append", "upsert"])
def test_replayed_batch_is_ignored_after_compaction(spark, outputs, write):
    table = outputs.table("t", ["key"])
    getattr(table, write)(make_key_value_df(spark, ("a", 1)), batch="0")
    getattr(table, write)(make_key_value_df(spark, ("b", 1)), batch="1")
    table.replace(table.read())
    getattr(table, write)(make_key_value_df(spark, ("b", 2)), batch="1")
    assert_same_rows(table.read(), [("a", 1), ("b", 1)])


def test_accumulating_same_keys_keeps_table_size_bounded(spark, outputs):
    table, sizes = outputs.table("t", ["key"]), []
    for batch_id in range(8):
        table.accumulate(
            spark.range(100).selectExpr("id AS key", "1L AS n"),
            lambda partials_df: partials_df.groupBy("key").agg(expr("sum(n) AS n")),
            str(batch_id),
        )
        parquet_files = list(Path(outputs.folder).rglob("*.parquet"))
        sizes.append((spark.read.parquet(table.path).count(), len(parquet_files)))
    assert sizes[3:] == [(100, 1 + versions.RETAINED_VERSIONS)] * 5
    assert_same_rows(table.read(), [(key, 8) for key in range(100)])


def test_streaming_appends_compact_small_files(spark, outputs, monkeypatch):
    monkeypatch.setattr(tables, "_SMALL_FILES", 3)
    table = outputs.table("t")
    for value in range(6):
        table.append(
            make_key_value_df(spark, ("a", value)).coalesce(1), batch=str(value)
        )
        assert len(table.read().inputFiles()) < 3
    assert_same_rows(table.read(), [("a", value) for value in range(6)])
    assert table.last_batch() == "5"


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_df = materialize(spark.range(3))
        assert all(get_checkpoint_dir(spark) in path for path in scoped_df.inputFiles())
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        scoped_df.collect()
    assert outer_df.count() == 3
