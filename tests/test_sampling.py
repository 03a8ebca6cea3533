import math
from collections import Counter

import pytest

from tallyhouse.operators import sampling
from tallyhouse.operators.sampling import bernoulli_sample, fixed_size_sample
from tallyhouse.plans.ingest import exact_sample
from tallyhouse.sources.inputs import read_raw
from tests.compare import assert_same_rows


def make_numbered_df(spark, row_count):
    return spark.range(row_count).selectExpr("id * 1024 AS source_row")


@pytest.mark.parametrize(
    ("rows", "fraction", "size"),
    [
        (0, 0.1, 0),
        (5, 0.1, 0),
        (15, 0.1, 2),
        (25, 0.1, 2),
        (35, 0.1, 4),
        (7, 1, 7),
        (999, 0.5, 500),
    ],
)
def test_sample_size_rounds_half_to_even(spark, rows, fraction, size):
    assert fixed_size_sample(make_numbered_df(spark, rows), fraction).count() == size


@pytest.mark.parametrize("draw", [fixed_size_sample, bernoulli_sample])
def test_sample_depends_on_seed_but_not_partitioning(spark, draw):
    df = make_numbered_df(spark, 1000)
    assert_same_rows(draw(df.repartition(3)), draw(df))
    assert draw(df, seed=43).intersect(draw(df)).count() < 30


def test_multi_pass_sample_matches_single_pass(spark, monkeypatch):
    df = make_numbered_df(spark, 20_000)
    single_pass_df = fixed_size_sample(df)
    monkeypatch.setattr(sampling, "_FEW_ENOUGH_TO_SORT", 2)
    assert_same_rows(fixed_size_sample(df), single_pass_df)


def test_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        fixed_size_sample(make_numbered_df(spark, 10), 1.5)


def test_sample_preserves_row_values_and_large_group_proportions(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = read_raw(spark, data_dir).collect()
    sample = exact_sample(spark, data_dir).collect()
    sampled_ids = {row.source_row for row in sample}
    assert len(sampled_ids) == len(rows) // 10
    assert_same_rows(sample, [row for row in rows if row.source_row in sampled_ids])

    deciles = {
        row.source_row: 10 * index // len(rows)
        for index, row in enumerate(sorted(rows))
    }
    for group_key in (
        lambda r: r.channel,
        lambda r: r.account_id,
        lambda r: deciles[r.source_row],
    ):
        sample_counts = Counter(map(group_key, sample))
        for value, size in Counter(map(group_key, rows)).items():
            assert size < 1000 or abs(
                sample_counts[value] - size / 10
            ) <= 1.5 * math.sqrt(size)
