"""Check that operators that split hot keys match standard window functions and joins."""

from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    first,
    last,
    lit,
    rank,
    spark_partition_id,
)

from tallyhouse.analytics.velocity import compute_rolling_activity
from tallyhouse.operators.histories import Histories
from tallyhouse.operators.joins import lookup, lookup_each, anti_join_history
from tallyhouse.operators.ranking import (
    medians_of_large_groups,
    number_rows,
    rank_descending,
    with_median,
)
from tallyhouse.operators.timeline import Timeline, highest, lowest, nearest, total
from tallyhouse.plans.datasets import read_ledger_rows
from tallyhouse.session import temporary_settings
from tests.compare import assert_same_rows, run_named_statement

pytestmark = pytest.mark.usefixtures("as_if_huge")

ROWS = 3000


@pytest.fixture
def events(spark):
    """Return skewed events: half have a null key, and half of those share one event time."""
    return spark.range(ROWS).selectExpr(
        "id",
        "IF(id % 2 = 0, NULL, IF(id % 3 = 0, 'warm', string(id % 101))) AS key",
        "IF(id % 4 = 0, 500, pmod(hash(id), 1000)) AS instant",
        "nullif(id % 7, 0) AS kind",
        "IF(pmod(hash(id, 1), 150) = 0 OR id % 5 = 1 AND key IS NOT NULL, id % 17, NULL) AS value",
    )


def max_rows_per_task(df):
    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        rows = df.withColumn("task", spark_partition_id()).collect()
    partition_ids = [row.task for row in rows]
    return max(map(partition_ids.count, set(partition_ids)))


@pytest.mark.parametrize("subkeys", [(), ("kind",)])
def test_timeline_matches_window_functions(events, subkeys):
    partition_window = Window.partitionBy("key", *subkeys)
    ordered_window = partition_window.orderBy("instant", "id")
    windows = {
        "before": ordered_window.rowsBetween(Window.unboundedPreceding, -1),
        "after": ordered_window.rowsBetween(1, Window.unboundedFollowing),
        "overall": partition_window,
    }
    cases = [
        (frame, *pair)
        for frame in windows
        for pair in ((total, F.sum), (lowest, F.min), (highest, F.max))
    ]
    cases += [("before", nearest, partial(last, ignorenulls=True))]
    cases += [("after", nearest, partial(first, ignorenulls=True))]

    timeline = Timeline(events, ["key"], ["instant", "id"])
    expected_columns = {}
    for frame, measure, aggregate in cases:
        name = f"{measure.__name__}_{frame}"
        timeline = getattr(timeline, frame)(**{name: measure("value").per(*subkeys)})
        expected_columns[name] = aggregate("value").over(windows[frame])
    assert_same_rows(timeline.rows(), events.withColumns(expected_columns))
    assert max_rows_per_task(timeline.rows()) < ROWS / 3


@pytest.mark.parametrize(
    ("keys", "order"), [(["key"], ["instant", "id"]), (["key", "kind"], ["id"])]
)
def test_timeline_on_shared_histories_matches_window_functions(events, keys, order):
    histories = Histories.save(events, ["key"], ["instant", "id"], busy_from=100)
    timeline = Timeline(histories.where("id % 11 > 0"), keys, order).before(
        spent=total("value")
    )
    preceding_window = (
        Window.partitionBy(keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = events.where("id % 11 > 0").withColumn(
        "spent", F.sum("value").over(preceding_window)
    )
    assert_same_rows(timeline.rows(), expected_df)
    assert max_rows_per_task(timeline.rows()) < ROWS / 3
    with pytest.raises(ValueError, match="can't be grouped"):
        Timeline(histories, ["kind"], order)


def test_row_numbers_are_consecutive(events):
    numbered_rows = number_rows(events, ["instant", "id"], "number").collect()
    sorted_rows = sorted(numbered_rows, key=lambda row: (row.instant, row.id))
    assert [row.number for row in sorted_rows] == list(range(1, ROWS + 1))


def test_ties_share_rank_across_blocks(events):
    expected_df = events.withColumn(
        "rank", rank().over(Window.orderBy(desc("instant")))
    )
    assert_same_rows(
        rank_descending(events, "instant", ["key", "id"], "rank"), expected_df
    )


def test_medians_are_exact(events):
    df = events.selectExpr("key", "id", "instant + 0.5D AS amount")
    expected_df = df.groupBy("key").agg(
        expr("sort_array(collect_list(amount))[(count(*) - 1) DIV 2]")
    )
    with_median_df = with_median(df, ["key"], "amount", "id", "median")
    assert_same_rows(with_median_df.select("key", "median").distinct(), expected_df)
    assert_same_rows(
        medians_of_large_groups(df.withColumn("n", lit(1)), ["key"], "amount"),
        expected_df,
    )


@pytest.mark.parametrize("busy_from", [1, 100])
def test_velocity_matches_reference_sql_for_hot_accounts(spark, awkward_dir, busy_from):
    activity_df = compute_rolling_activity(
        read_ledger_rows(spark, awkward_dir), busy_from
    )
    assert_same_rows(activity_df, run_named_statement("account_velocity", awkward_dir))


def test_lookup_distributes_hot_key_and_is_null_safe(spark, events):
    lookup_df = spark.createDataFrame(
        [(None, "none"), ("warm", "w"), ("unused", "u")], "key STRING, label STRING"
    )
    joined_df = lookup(events, lookup_df, ["key"], spread_by="id")
    expected_label = expr(
        "CASE WHEN key IS NULL THEN 'none' WHEN key = 'warm' THEN 'w' END"
    )
    assert_same_rows(joined_df, events.withColumn("label", expected_label))
    assert max_rows_per_task(joined_df) < ROWS / 3


@pytest.mark.parametrize("max_blocks", [16, 100_000])
def test_lookup_distributes_hot_key_using_precomputed_counts(
    spark, events, monkeypatch, max_blocks
):
    monkeypatch.setattr("tallyhouse.operators.skew._MAX_BLOCKS", max_blocks)
    lookup_df = spark.createDataFrame(
        [(None, "none"), ("warm", "w")], "key STRING, label STRING"
    )
    key_counts_df = events.groupBy("key").agg(count("*").alias("n"))
    joined_df = lookup_each(
        events, [(lookup_df, ["key"])], spread_by="id", counts=[key_counts_df]
    )
    expected_label = expr(
        "CASE WHEN key IS NULL THEN 'none' WHEN key = 'warm' THEN 'w' END"
    )
    assert_same_rows(joined_df, events.withColumn("label", expected_label))
    assert max_rows_per_task(joined_df) < ROWS / 3


def test_joins_small_batch_against_large_history(spark):
    batch_df = spark.range(-2, 2)
    history_df = spark.range(10_000).selectExpr("id", "id + 5 AS value")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        assert_same_rows(
            anti_join_history(batch_df, history_df, ["id"]), [(-2,), (-1,)]
        )
        joined_df = lookup_each(batch_df, [(history_df, ["id"])], spread_by="id")
        assert_same_rows(joined_df, [(-2, None), (-1, None), (0, 5), (1, 6)])
