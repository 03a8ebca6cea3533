"""Test retention and cleanup of iteration checkpoints in the shared checkpoint directory."""

import pytest

from tallyhouse.files import Folder
from tallyhouse.scratch import (
    IterationCheckpoints,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)


@pytest.fixture
def saved_copies(spark):
    """Return a function that counts this test's intermediate results on disk."""
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    existing_entries = set(checkpoint_dir.sizes("tallyhouse/scratch"))
    return lambda: len(
        checkpoint_dir.sizes("tallyhouse/scratch").keys() - existing_entries
    )


@pytest.mark.parametrize(("kept", "expected"), [(1, [1, 1, 1]), (2, [1, 2, 2])])
def test_retains_only_latest_iteration_checkpoints(spark, saved_copies, kept, expected):
    df = spark.range(1)
    checkpoints = IterationCheckpoints(kept)
    checkpoint_counts = []
    with scratch_scope():
        for _ in expected:
            with checkpoints.another():
                df = materialize(df.selectExpr("id + 1 AS id"))
            checkpoint_counts.append(saved_copies())
        assert df.collect() == [(3,)]
    assert (checkpoint_counts, saved_copies()) == (expected, 0)


def test_interrupted_iteration_preserves_previous_checkpoint(spark, saved_copies):
    checkpoints = IterationCheckpoints()
    with scratch_scope():
        with checkpoints.another():
            df = materialize(spark.range(1))
        with pytest.raises(InterruptedError), checkpoints.another():
            materialize(df)
            raise InterruptedError
        assert df.collect() == [(0,)]
    assert saved_copies() == 0
