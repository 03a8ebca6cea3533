"""Check that core physical plans scan once, prune columns, limit shuffles and avoid Python UDFs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.analytics.estimates import sample_report_estimates
from tallyhouse.analytics.star_queries import star_monthly_volume
from tallyhouse.models.anomalies import anomaly_scores
from tallyhouse.models.fraud_score import features_over_time
from tallyhouse.operators.sampling import fixed_size_sample
from tallyhouse.operators.timeline import Timeline, count, total
from tallyhouse.plans.datasets import read_clean_rows, read_loadable_rows
from tallyhouse.plans.merging import daily_summary_refresh, fact_upsert
from tallyhouse.plans.reporting import report_fraud_by_channel, report_suite
from tallyhouse.session import temporary_settings
from tallyhouse.sources import tables
from tallyhouse.sources.buckets import read_bucketed, write_bucketed
from tallyhouse.sources.inputs import read_raw


@pytest.fixture
def plan(spark, capsys):
    def get_physical_plan(df):
        with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def written(plan, monkeypatch):
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_cleaning_partially_deduplicates_before_single_shuffle(
    spark, awkward_dir, plan
):
    plan_text = plan(read_clean_rows(spark, awkward_dir))
    assert plan_text.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_text)
    assert "Python" not in plan_text


def test_report_uses_column_pruning_and_predicate_pushdown(spark, awkward_dir, plan):
    plan_text = plan(report_fraud_by_channel(spark, awkward_dir))
    scanned_columns = re.findall(r"(\w+):", plan_text.partition("ReadSchema:")[2])
    assert scanned_columns == [
        "source_row",
        "transaction_id",
        "timestamp",
        "amount_ngn",
        "channel",
        "fraud_flag",
    ]
    assert "GreaterThan(amount_ngn,0.0)" in plan_text


def test_report_suite_uses_single_scan(spark, awkward_dir, plan):
    assert plan(report_suite(spark, awkward_dir)).count("FileScan") == 1


def test_filter_only_columns_are_pruned_before_shuffle(spark, awkward_dir, plan):
    pre_shuffle_plan = plan(
        read_loadable_rows(spark, awkward_dir).select("customer_id")
    ).partition("Exchange")[2]
    assert re.search(
        r"Project \[source_row\S+ transaction_id\S+ customer_id\S+ NOT ",
        pre_shuffle_plan,
    )


def test_fixed_size_sample_does_not_shuffle(spark, awkward_dir, plan):
    assert "Exchange" not in plan(fixed_size_sample(read_raw(spark, awkward_dir)))


def test_timeline_measures_share_single_shuffle(spark, awkward_dir, plan):
    timeline = Timeline(read_clean_rows(spark, awkward_dir), ["account_id"])
    with_measures = (
        timeline.before(a=count())
        .after(b=count().per("channel"))
        .then()
        .overall(c=total("b"))
    )
    assert plan(with_measures.rows()).count("Exchange") == 1


@pytest.mark.usefixtures("as_if_huge")
def test_dimension_joins_respect_broadcast_threshold(spark, awkward_dir, plan):
    assert "Broadcast" not in plan(star_monthly_volume(spark, awkward_dir))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("features", [anomaly_scores, features_over_time])
def test_split_timelines_use_single_shuffle_and_no_join(
    spark, awkward_dir, plan, features
):
    plan_text = plan(features(read_clean_rows(spark, awkward_dir)))
    assert "_carried_" in plan_text
    assert re.findall("Exchange|Join", plan_text) == ["Exchange"]


def test_estimates_sample_before_deduplication(spark, awkward_dir, plan):
    plan_text = plan(sample_report_estimates(spark, awkward_dir))
    assert plan_text.index("xxhash64") > plan_text.rindex("Exchange")


@pytest.mark.usefixtures("as_if_huge")
def test_upserted_facts_are_read_without_shuffle_or_join(spark, awkward_dir, plan):
    plan_text = plan(fact_upsert(spark, awkward_dir))
    assert re.findall("Exchange|Join|FileScan", plan_text) == ["FileScan"]


@pytest.mark.usefixtures("as_if_huge")
def test_upsert_shuffles_only_keys_of_large_files(spark, outputs, written, monkeypatch):
    monkeypatch.setattr(tables, "_SMALL_FILE_BYTES", 0)
    table = outputs.table("t", ["id"])
    table.replace(spark.range(100).selectExpr("id", "'old' AS payload"))
    table.upsert(spark.range(3).selectExpr("id", "'new' AS payload"))
    *_, key_lookup_plan, rewrite_plan = written
    assert "payload" not in key_lookup_plan
    assert re.findall(r"\w+Join", rewrite_plan) == ["BroadcastHashJoin"]


@pytest.mark.parametrize("small_file_bytes", [0, 8 << 20])
@pytest.mark.parametrize(("size", "fits"), [(500, True), (3000, False)])
def test_upsert_broadcasts_keys_only_within_broadcast_threshold(
    spark, outputs, written, monkeypatch, small_file_bytes, size, fits
):
    def make_df(version, *bounds):
        constant_exprs = (f"'{version}' AS text{index}" for index in range(12))
        hash_exprs = (
            "sha2(string(id), 256) AS digest",
            "sha2(string(id), 512) AS payload",
        )
        return spark.range(*bounds, numPartitions=1).selectExpr(
            *hash_exprs, *constant_exprs
        )

    monkeypatch.setattr(tables, "_SMALL_FILE_BYTES", small_file_bytes)
    table = outputs.table("t", ["digest"])
    table.replace(make_df("old", -10, 10))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "80kb"}):
        table.upsert(make_df("new", 0, size))
    assert bool(re.search("BroadcastHashJoin.*digest", "".join(written))) == fits
    assert dict(table.read().groupBy("text0").count().collect()) == {
        "old": 10,
        "new": size,
    }


def test_daily_summary_refresh_scans_fact_table_once(
    spark, awkward_dir, outputs, written
):
    daily_summary_refresh(spark, awkward_dir, outputs.folder)
    written.clear()
    daily_summary_refresh(spark, awkward_dir, outputs.folder)
    assert "".join(written).count("stored_facts.parquet") == 1


@pytest.mark.usefixtures("as_if_huge")
def test_join_does_not_shuffle_bucketed_side(spark, tmp_path, plan):
    path = str(tmp_path / "ids")
    write_bucketed(spark.range(50), path, "id", 3)
    unmatched_df = spark.range(52).join(
        read_bucketed(spark, path, "id BIGINT", "id", 3), "id", "left_anti"
    )
    assert plan(unmatched_df).count("Exchange") == 1
    assert unmatched_df.count() == 2
